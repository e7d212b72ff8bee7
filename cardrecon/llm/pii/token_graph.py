"""Build the nodes, features and edges of a skip-chain CRF for a batch of texts.

A token is a run of letters and digits, or one Chinese character, as Chinese is not space-delimited.
Every token is a node. *Chain* edges connect adjacent nodes. *Skip* edges connect mentions of the
same token anywhere in a text, ignoring case and accents. The mentions form a balanced binary tree,
so evidence propagates across them in logarithmically many steps, with one edge per mention.

Repetition alone must not accumulate evidence, so a token's surface features apply only at its first
mention, and a bigram is chained only at its first occurrence. Words without capitals or digits
occur next to nearly every mention, so a bigram with one is chained only if both are first mentions.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cardrecon.llm.characters import (
    DIGIT,
    LOWER,
    UPPER,
    RollingHash,
    code_points,
    char_kinds,
    to_lowercase,
    mix64,
)
from cardrecon.llm.pii.patterns import PATTERN_KINDS, Span

CHAIN, SKIP = 0, 1
# Sentinel for a feature that a node lacks. Its weights are always zero.
ABSENT_FEATURE = 0
# Feature rows that describe a mention's context. Earlier rows hold the token's surface features.
CUE_FEATURES = slice(5, None)

# Padding between texts, so the first token of each has the same four words of left context.
_TEXT_SEPARATOR = "\nborder border border border\n"
# Additional letter kinds that extend the bit flags in `characters`.
_CASELESS, _IDEOGRAPH = 32, 64
_IDEOGRAPH_BLOCKS = (
    (0x3400, 0x4DC0),
    (0x4E00, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_MIN_LINKED_TOKEN_LENGTH = 3
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 10, 16, 24)
_LATIN = [chr(point) for point in range(0x250)]
_TO_UNACCENTED = np.array(
    [ord(c) ^ ord(unicodedata.normalize("NFD", c)[0]) for c in _LATIN], np.uint32
)


def _build_token_kinds() -> np.ndarray:
    """Map code points to kinds (0 if non-token). The last entry covers all higher code points."""
    kinds = char_kinds(np.arange(_IDEOGRAPH_BLOCKS[-1][1] + 1)) & (
        LOWER | UPPER | DIGIT
    )
    letters = np.flatnonzero(kinds == LOWER).tolist()
    kinds[
        [point for point in letters if unicodedata.category(chr(point)) == "Lo"]
    ] |= _CASELESS
    for start, stop in _IDEOGRAPH_BLOCKS:
        kinds[start:stop] = _IDEOGRAPH
    return kinds


_TOKEN_KINDS = _build_token_kinds()


class Edges(NamedTuple):
    """Edges that share the potential of one `kind`. Nodes are unique within each endpoint array."""

    kind: int
    earlier: np.ndarray
    later: np.ndarray


class TokenGraph:
    """The token graph for a batch of texts. Edges and features never cross text boundaries.

    `edges` holds the chain edges, followed by the mention tree levels from the roots down.
    """

    def __init__(self, texts: Sequence[str], matches: Sequence[Sequence[Span]]):
        points = code_points(_TEXT_SEPARATOR.join(["", *texts, ""]))
        self._origins = np.cumsum(
            [len(_TEXT_SEPARATOR)]
            + [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        )
        kinds = _TOKEN_KINDS.take(points, mode="clip")
        bounds = (
            np.flatnonzero(
                np.diff(kinds != 0) | ((kinds[:-1] | kinds[1:]) >= _IDEOGRAPH)
            )
            + 1
        )
        starts = bounds[kinds[bounds] != 0]
        ends = bounds[kinds[bounds - 1] != 0]
        kind_flags = np.bitwise_or.reduceat(kinds, starts)
        next_text = np.searchsorted(self._origins, starts, side="right")
        idx = np.flatnonzero(starts < self._origins[next_text] - len(_TEXT_SEPARATOR))
        self._starts = starts[idx]
        self._ends = ends[idx]
        self._text_no = next_text[idx] - 1
        self._matched = self.labels(matches, PATTERN_KINDS)

        lowercased = to_lowercase(points)
        hashes = RollingHash(lowercased ^ _TO_UNACCENTED.take(lowercased, mode="clip"))
        words = hashes.between(starts, ends)
        gaps = hashes.between(ends[:-1], starts[1:])
        word, prev_word, prev2_word, prev3_word, prev4_word = (
            words[idx - n] for n in range(5)
        )
        next_gap, gap, prev_gap = (gaps[idx - n] for n in range(3))
        length = self._ends - self._starts
        shape = kind_flags[idx].astype(np.uint64) * 256 + kinds[self._starts]
        has_upper_or_digit = (kind_flags & (UPPER | DIGIT)) != 0
        is_ideograph = kind_flags[idx] == _IDEOGRAPH

        self.edges = []
        is_linked = (length >= _MIN_LINKED_TOKEN_LENGTH) | is_ideograph
        mentions, rank = _rank_within_groups(
            np.flatnonzero(is_linked), word, self._text_no
        )
        parents = np.arange(len(rank)) - rank + (rank - 1) // 2
        depth = np.frexp(rank + 1)[1] - 1
        for level in range(1, depth.max(initial=0) + 1):
            level_indices = np.flatnonzero(depth == level)
            for side in (1, 0):
                children = level_indices[rank[level_indices] % 2 == side]
                self.edges.append(
                    Edges(SKIP, mentions[parents[children]], mentions[children])
                )

        self.first_mention = np.arange(len(idx))
        self.first_mention[mentions] = mentions[np.arange(len(rank)) - rank]
        is_first = self.first_mention == np.arange(len(idx))

        spacing = self._starts[1:] - self._ends[:-1]
        self._adjoining = np.flatnonzero(
            (spacing <= 1) & (points[self._ends[:-1]] != ord("\n"))
        )
        is_entity_like = has_upper_or_digit[idx] | (self._matched != 0)
        can_chain = (is_entity_like[:-1] & is_entity_like[1:]) | (
            is_first[:-1] & is_first[1:]
        )
        pairs = self._adjoining[can_chain[self._adjoining]] + 1
        pairs, rank = _rank_within_groups(pairs, mix64(prev_word) + word, self._text_no)
        is_repeat = (
            is_linked[pairs]
            & is_linked[pairs - 1]
            & ((rank > 0) | (word == prev_word)[pairs])
        )
        chained = np.sort(pairs[~is_repeat])
        self.edges.insert(0, Edges(CHAIN, chained - 1, chained))

        self.features = _hash_features(
            (is_first, [word]),
            (is_first, [shape]),
            (is_first, [shape, np.digitize(length, _LENGTH_BUCKETS)]),
            (is_first, [shape, gap, kind_flags[idx - 1]]),
            (is_first, [shape, next_gap]),
            (self._matched != 0, [shape, self._matched]),
            (True, [shape, prev_word, gap, kind_flags[idx - 1]]),
            (True, [shape, prev_word, gap, next_gap, kind_flags[idx - 1]]),
            (True, [prev_word, gap]),
            (True, [prev2_word, prev_word]),
            (has_upper_or_digit[idx - 1], [shape, prev2_word, gap]),
            (
                True,
                [
                    shape,
                    prev2_word,
                    prev_gap,
                    gap,
                    kind_flags[idx - 1],
                    kind_flags[idx - 2],
                ],
            ),
            (True, [shape, prev3_word, prev2_word, gap, kind_flags[idx - 1]]),
            (is_ideograph, [prev4_word, prev3_word, prev_gap, gap]),
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], kind_names: Sequence[str]
    ) -> np.ndarray:
        """Label each node with the 1-based index of its span's kind in `kind_names`, or 0."""
        return self._covering(self._starts, self._ends, spans, kind_names)

    def spans(self, labels: np.ndarray, kind_names: Sequence[str]) -> list[list[Span]]:
        """Merge runs of the same nonzero label into spans per text, excluding pattern matches."""
        labels = np.where(self._matched == 0, labels, 0)
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[self._adjoining + 1] = (
            labels[self._adjoining] == labels[self._adjoining + 1]
        )
        first_nodes = np.flatnonzero((labels != 0) & ~continues_span[:-1])
        last_nodes = np.flatnonzero((labels != 0) & ~continues_span[1:])
        text_spans = [[] for _ in self._origins[1:]]
        for first, last in sorted(
            zip(first_nodes, last_nodes), key=lambda pair: labels[pair[0]]
        ):
            offset = self._origins[self._text_no[first]]
            start = int(self._starts[first] - offset)
            end = int(self._ends[last] - offset)
            text_spans[self._text_no[first]].append(
                Span(kind_names[labels[first] - 1], start, end)
            )
        return text_spans

    def _covering(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        spans: Sequence[Sequence[Span]],
        kind_names: Sequence[str],
    ) -> np.ndarray:
        node_labels = np.zeros(len(starts), np.uint8)
        global_spans = [
            (kind_names.index(kind) + 1, offset + start, offset + end)
            for offset, text_spans in zip(self._origins, spans)
            for kind, start, end in text_spans
            if kind in kind_names
        ]
        span_labels, span_starts, span_ends = (
            np.array(global_spans, np.int64).reshape(-1, 3).T
        )
        lo = np.searchsorted(ends, span_starts, "right")
        hi = np.searchsorted(starts, span_ends)
        for label, first, end in zip(span_labels, lo, hi):
            node_labels[first:end] = label
        return node_labels


def _rank_within_groups(
    nodes: np.ndarray, key: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes grouped by key and text, and each node's positional rank in its group."""
    nodes = nodes[np.argsort(key[nodes], kind="stable")]
    is_group_start = np.ones(len(nodes), bool)
    is_group_start[1:] = (np.diff(key[nodes]) != 0) | (np.diff(text_ids[nodes]) != 0)
    positions = np.arange(len(nodes))
    return nodes, positions - np.maximum.accumulate(positions * is_group_start)


def _hash_features(
    *templates: tuple[np.ndarray | bool, list[np.ndarray]]
) -> np.ndarray:
    """Return one row per feature template, holding its hashed value at each node it applies to."""
    rows = []
    for template_id, (mask, parts) in enumerate(templates, 1):
        feature_hash = np.uint64(template_id << 40)
        for part in parts:
            feature_hash = mix64(feature_hash + part.astype(np.uint64))
        rows.append(np.where(mask, feature_hash, ABSENT_FEATURE))
    return np.stack(rows)
