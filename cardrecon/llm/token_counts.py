"""Exact token counts for texts of any length, using overlap resynchronisation.

Tokenizing a text runs on one core and needs many times its size in memory, so long texts are split
into overlapping chunks that are encoded in separate tasks. Tokens near a chunk's edges may be
wrong, so each chunk is counted only from the first stable boundary after its split point to the
first one after the next split point. If all adjacent chunks agree on their shared boundary, the
counts sum to the exact total. Otherwise the text is retried with a larger overlap.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.rows import (
    batch_udf,
    materialise_and_count,
    expand_struct,
    pack_row,
    sanitise_text,
    unpack_rows,
)
from cardrecon.llm.spread import shuffle_partitions
from cardrecon.llm.vocabularies import Encoding, Vocabulary, vocabulary_loader
from cardrecon.storage.scratch import broadcast_if_small, materialize_with_metrics

_WIDENING_FACTOR = 8
_CHUNK_SCHEMA = (
    "text_no bigint, chunk string, origin bigint, cut bigint, next_cut bigint"
)


class _LazyEncoder:
    """A per-task tokenizer, initialised on first use."""

    def __init__(self, loader: Callable[[], Vocabulary]):
        self._load = loader
        self._loaded = None

    def count(self, texts: list[str]) -> list[int]:
        return self._vocabulary().count(texts)

    def splice(
        self,
        chunk: str,
        chunk_start: int,
        split_point: int,
        next_split_point: int | None,
    ) -> tuple:
        """Return a chunk's stable boundaries and the token count between them, or nulls if missing."""
        encoding = self._vocabulary().encode(chunk)
        offsets = [*encoding.starts, len(chunk)]
        start_index = (
            _first_stable_boundary(encoding, split_point - chunk_start)
            if split_point
            else 0
        )
        end_index = (
            _first_stable_boundary(encoding, next_split_point - chunk_start)
            if next_split_point
            else len(encoding.starts)
        )
        if start_index is None or end_index is None:
            return None, None, None
        return (
            chunk_start + offsets[start_index],
            chunk_start + offsets[end_index],
            end_index - start_index,
        )

    def _vocabulary(self) -> Vocabulary:
        self._loaded = self._loaded or self._load()
        return self._loaded


def with_token_counts(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text with no special tokens added.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates, and an existing
    `n_tokens` is replaced. Only texts longer than `chunk_chars` are materialised and shuffled. A
    text with no stable boundary, such as one repeated letter, falls back to a single chunk.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    encoder = _LazyEncoder(vocabulary_loader(tokenizer_file))
    is_long = F.length(sanitise_text()) > chunk_chars
    n_tokens = batch_udf("bigint", encoder.count)(sanitise_text()).alias("n_tokens")
    result_df = docs_df.where(~is_long).select(pack_row(), n_tokens)

    long_texts_df = docs_df.where(is_long).select(
        pack_row(), F.monotonically_increasing_id().alias("text_no")
    )
    pending_df, num_pending = materialise_and_count(long_texts_df, "huge-texts")
    while num_pending:
        totals_df = _count_tokens_in_chunks(
            pending_df, encoder, chunk_chars, overlap_chars
        )
        totals_df, metrics = materialize_with_metrics(
            totals_df, "token-totals", aligned=F.count("n_tokens")
        )
        joined_df = pending_df.join(
            broadcast_if_small(totals_df, num_pending), "text_no"
        )
        result_df = result_df.unionByName(
            joined_df.where("n_tokens IS NOT NULL").drop("text_no")
        )
        pending_df = joined_df.where("n_tokens IS NULL").drop("n_tokens")
        num_pending = num_pending - metrics["aligned"]
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)
    return unpack_rows(result_df, "n_tokens")


def _count_tokens_in_chunks(
    texts_df: DataFrame, encoder: _LazyEncoder, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return `n_tokens` for each text, or null if its chunk boundaries do not all align."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_no, text in zip(*batch.columns):
                yield _split_into_chunks(
                    text_no.as_py(), text.as_py(), chunk_chars, overlap_chars
                )

    chunks_df = texts_df.select(
        "text_no", sanitise_text("row.text").alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    chunks_df = chunks_df.repartition(
        shuffle_partitions(texts_df.sparkSession), "text_no", "cut"
    )
    splice_udf = batch_udf(
        "head bigint, tail bigint, tokens bigint",
        lambda *columns: map(encoder.splice, *columns),
    )
    chunk_counts_df = chunks_df.select(
        "text_no", expand_struct(splice_udf("chunk", "origin", "cut", "next_cut"))
    )

    num_boundaries = F.count("*").cast("int") - 1
    start_offsets = F.slice(F.sort_array(F.collect_list("head")), 2, num_boundaries)
    end_offsets = F.slice(F.sort_array(F.collect_list("tail")), 1, num_boundaries)
    is_aligned = (F.count("tokens") == F.count("*")) & (start_offsets == end_offsets)
    return chunk_counts_df.groupBy("text_no").agg(
        F.when(is_aligned, F.sum("tokens")).alias("n_tokens")
    )


def _split_into_chunks(
    text_no: int, text: str, chunk_chars: int, overlap_chars: int
) -> pa.RecordBatch:
    num_chunks = math.ceil(len(text) / chunk_chars)
    split_points = [index * len(text) // num_chunks for index in range(num_chunks)]
    starts = [max(split_point - overlap_chars, 0) for split_point in split_points]
    ends = [split_point + overlap_chars for split_point in split_points[1:]] + [
        len(text)
    ]
    return pa.record_batch(
        {
            "text_no": [text_no] * num_chunks,
            "chunk": [text[start:end] for start, end in zip(starts, ends)],
            "origin": starts,
            "cut": split_points,
            "next_cut": pa.array([*split_points[1:], None], pa.int64()),
        }
    )


def _first_stable_boundary(encoding: Encoding, position: int) -> int | None:
    candidate_indices = range(
        bisect_left(encoding.starts, position), len(encoding.starts)
    )
    return next(filter(encoding.is_stable, candidate_indices), None)
