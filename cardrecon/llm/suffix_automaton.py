"""A generalised suffix automaton over the words of test items (Blumer et al., 1987).

It accepts every contiguous word sequence found in any item and has at most two states per item
word. While scanning a text, it tracks the longest match ending at the current word.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np

_ROOT_STATE = 0
_UNKNOWN = -1


class Hits(NamedTuple):
    """Matches between a text and the items, with offsets and lengths measured in words."""

    ranges: list[tuple[int, int]]
    items: list[str]
    longest_match: int


class SuffixAutomaton:
    """Matches item n-grams of `window` words. Shorter items must match in full."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self._numbers: dict[bytes, int] = {}
        encoded_items = [
            (
                name,
                [self._numbers.setdefault(word, len(self._numbers)) for word in words],
            )
            for name, words in items
            if words
        ]
        self._window = window
        self._shortest = min(
            [window, *(len(word_ids) for _, word_ids in encoded_items)]
        )
        transitions, self._links, self._lengths = _build_automaton(
            word_ids for _, word_ids in encoded_items
        )

        # Store all transitions in three flat arrays for compact serialisation and fast loading.
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._move_words = array(
            "i", (word_id for edges in transitions for word_id in sorted(edges))
        )
        self._move_targets = array(
            "i", (edges[word_id] for edges in transitions for word_id in sorted(edges))
        )

        states_by_length = sorted(
            range(1, len(transitions)), key=self._lengths.__getitem__
        )
        self._window_state = array("i", range(len(transitions)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window:
                self._window_state[state] = self._window_state[self._links[state]]

        names_by_state = defaultdict(set)
        for name, word_ids in encoded_items:
            for state, length in self._read(word_ids):
                if length >= min(window, len(word_ids)):
                    names_by_state[self._window_state[state]].add(name)
        counts = (
            len(names_by_state.get(state, ())) for state in range(len(transitions))
        )
        self._first_owner = array("i", accumulate(counts, initial=0))
        self._owners = [
            name for state in sorted(names_by_state) for name in names_by_state[state]
        ]

        # Map each state to its longest suffix that is a complete short item, or the root if none.
        self._short_item = array("i", repeat(_ROOT_STATE, len(transitions)))
        for state in states_by_length:
            is_short_item = state in names_by_state and self._lengths[state] < window
            self._short_item[state] = (
                state if is_short_item else self._short_item[self._links[state]]
            )

    def hits(self, words: list[bytes]) -> Hits:
        """Return the merged matching word ranges, matched item names and longest match length."""
        word_ids = np.fromiter(
            map(self._numbers.get, words, repeat(_UNKNOWN)), np.int32, len(words)
        )
        # Out-of-vocabulary words reset the automaton, so short segments between them cannot match.
        resets = np.concatenate(
            ([-1], np.flatnonzero(word_ids == _UNKNOWN), [len(words)])
        )
        ranges = []
        matched_states = set()
        longest_match = 0
        for segment in np.flatnonzero(resets[1:] - resets[:-1] > self._shortest):
            start = int(resets[segment]) + 1
            steps = self._read(word_ids[start : resets[segment + 1]].tolist())
            for end, (state, length) in enumerate(steps, start + 1):
                if length >= self._window or self._short_item[state] != _ROOT_STATE:
                    for matched_state, width in self._windows_ending(state, length):
                        ranges.append((end - width, end))
                        matched_states.add(matched_state)
                        longest_match = max(longest_match, length)
        offsets = self._first_owner
        names = {
            name
            for s in matched_states
            for name in self._owners[offsets[s] : offsets[s + 1]]
        }
        return Hits(merge_ranges(ranges), sorted(names - {None}), longest_match)

    def _read(self, word_ids: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and longest match length after each word. All must be in the vocabulary."""
        edge_offsets = self._first_move
        edge_labels = self._move_words
        state, length = _ROOT_STATE, 0
        for word_id in word_ids:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(edge_labels, word_id, edge_offsets[state], end)
                if edge < end and edge_labels[edge] == word_id:
                    break
                state = self._links[state]
                length = self._lengths[state]
            state = self._move_targets[edge]
            length = length + 1
            yield state, length

    def _windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        if length >= self._window:
            yield self._window_state[state], self._window
        item_state = self._short_item[state]
        while item_state != _ROOT_STATE:
            if self._lengths[item_state] <= length:
                yield item_state, self._lengths[item_state]
            item_state = self._short_item[self._links[item_state]]


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(map(tuple, ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _build_automaton(
    items: Iterable[list[int]],
) -> tuple[list[dict[int, int]], array, array]:
    """Return each state's transitions, suffix link and maximum match length."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths = array("i", [-1]), array("i", [0])

    def add_state(length: int, link: int, edges: dict[int, int]) -> int:
        transitions.append(edges)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_successor(state: int, word_id: int) -> int:
        """Return the successor exactly one word longer than `state`, cloning the target if needed."""
        target = transitions[state][word_id]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            lengths[state] + 1, links[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(word_id) == target:
            transitions[state][word_id] = clone
            state = links[state]
        return clone

    for word_ids in items:
        last = _ROOT_STATE
        for word_id in word_ids:
            if word_id in transitions[last]:
                last = get_or_clone_successor(last, word_id)
                continue
            state, last = last, add_state(lengths[last] + 1, _ROOT_STATE, {})
            while state >= 0 and word_id not in transitions[state]:
                transitions[state][word_id] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_successor(state, word_id)
    return transitions, links, lengths
