"""A common interface to public tokenizers for token counts, offsets and boundary stability.

A boundary between two tokens is *stable* if the tokens on either side do not depend on the text on
the other side. Encodings of overlapping chunks can only be spliced at stable boundaries.
"""

import base64
import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

# Pre-tokenization pattern for byte-level BPE vocabularies. Rank files do not store it.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Encoding(NamedTuple):
    """Token start offsets and a stability predicate for the boundary before a given token index."""

    starts: list[int]
    is_stable: Callable[[int], bool]


class SentencePieceVocabulary:
    """A SentencePiece model. It merges across words, so stability is checked against its pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=model)

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def encode(self, text: str) -> Encoding:
        """Encode `text`. A boundary is stable if no vocabulary piece matches across it."""
        offsets = self._processor.encode_as_offset_mapping(text)["offsets"]
        starts = [start for start, _ in offsets]
        return Encoding(
            starts, lambda token_index: self._nothing_spans(text, starts[token_index])
        )

    @cached_property
    def _pieces(self) -> frozenset[str]:
        return frozenset(
            self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        )

    @cached_property
    def _reach(self) -> int:
        return max(map(len, self._pieces))

    def _nothing_spans(self, text: str, position: int) -> bool:
        max_piece_length = self._reach
        if not max_piece_length <= position <= len(text) - max_piece_length:
            return False
        context = text[position - max_piece_length : position + max_piece_length]
        escaped_context = context.replace(" ", "▁")
        spanning_substrings = (
            escaped_context[start:end]
            for start in reversed(range(max_piece_length))
            for end in range(max_piece_length + 1, start + max_piece_length + 1)
        )
        if not self._pieces.isdisjoint(spanning_substrings):
            return False
        # The check is only valid if the model's normaliser leaves these characters unchanged.
        return self._processor.normalize(context).endswith(escaped_context)


class HuggingFaceVocabulary:
    """A `tokenizers` model. It pre-tokenizes text into words and never merges across them."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._reach = 2 + max((len(token.content) for token in added_tokens), default=0)

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]

    def encode(self, text: str) -> Encoding:
        """Encode `text`. A boundary is stable if it separates two words at a single space."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        word_ids = encoding.word_ids

        def is_stable(token_index: int) -> bool:
            position = starts[token_index]
            if (
                token_index == 0
                or not self._reach <= position <= len(text) - self._reach
            ):
                return False
            space_position = position - (text[position] != " ")
            return (
                _is_single_space(text, space_position)
                and word_ids[token_index] != word_ids[token_index - 1]
            )

        return Encoding(starts, is_stable)


class TiktokenVocabulary:
    """A `tiktoken` rank file. It has no special tokens, and never merges across words."""

    def __init__(self, model: bytes):
        import tiktoken

        entries = map(bytes.split, model.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(self._encoding.encode_ordinary(text)) for text in texts]

    def encode(self, text: str) -> Encoding:
        """Encode `text`. A boundary is stable before a single space, which always starts a word."""
        _, starts = self._encoding.decode_with_offsets(
            self._encoding.encode_ordinary(text)
        )
        return Encoding(
            starts, lambda token_index: _is_single_space(text, starts[token_index])
        )


Vocabulary = SentencePieceVocabulary | HuggingFaceVocabulary | TiktokenVocabulary

_VOCABULARY_BY_SUFFIX = {
    ".model": SentencePieceVocabulary,
    ".json": HuggingFaceVocabulary,
    ".tiktoken": TiktokenVocabulary,
}


def vocabulary_loader(tokenizer_file: str) -> Callable[[], Vocabulary]:
    """Read a tokenizer file and return a factory that builds the tokenizer from its bytes in a task.

    Relative paths are resolved against the TOKENIZER_DIR environment variable, if it is set.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix not in _VOCABULARY_BY_SUFFIX:
        raise ValueError(
            f"{tokenizer_file} ends in none of {', '.join(_VOCABULARY_BY_SUFFIX)}"
        )
    return partial(_VOCABULARY_BY_SUFFIX[path.suffix], path.read_bytes())


def _is_single_space(text: str, position: int) -> bool:
    return text[position] == " " and len(text[position - 1 : position + 2].split()) == 2
