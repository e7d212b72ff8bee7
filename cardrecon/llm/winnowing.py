"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Case and whitespace are ignored. Each n-gram of `gram_size` characters gets a rolling hash, and the
minimum of every `window_size` consecutive hashes is selected with its position (rightmost on ties).
Texts with a common substring of `gram_size + window_size - 1` characters always share a selected
hash, while substrings shorter than `gram_size` cannot match. No shuffle is required.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.characters import (
    SPACE,
    RollingHash,
    code_points,
    char_kinds,
    to_lowercase,
)
from cardrecon.llm.rows import batch_udf, sanitise_text

GRAM_SIZE = 24
WINDOW_SIZE = 40

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_fingerprints(
    docs_df: DataFrame, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add the `fingerprint` of each row's text, replacing any column of that name."""
    return docs_df.withColumn(
        "fingerprint", fingerprint("text", gram_size, window_size)
    )


def fingerprint(
    text_col: Column | str, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return a struct of selected `hashes` and their code point `positions` in the original text.

    A text shorter than one n-gram is hashed whole, and one shorter than a window is treated as a
    single window. Null, empty and blank texts have no hashes. Equal texts have equal fingerprints.
    """
    if gram_size < 1 or window_size < 1:
        raise ValueError("gram and window must be positive")
    winnow_udf = batch_udf(
        "hashes array<bigint>, positions array<int>",
        lambda texts: (winnow(text, gram_size, window_size) for text in texts),
    )
    return winnow_udf(sanitise_text(text_col))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    union_size = F.size(F.array_union(one["hashes"], other["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(one: Column, other: Column) -> Column:
    """Return the first `position` and `other_position` of each hash shared by two fingerprints."""
    match_udf = batch_udf(
        "array<struct<position: int, other_position: int>>",
        lambda left_batch, right_batch: map(_shared_positions, left_batch, right_batch),
    )
    return match_udf(one, other)


def fingerprint_to_json(one: Column) -> Column:
    """Serialise a fingerprint to JSON that can be read back with `from_json`."""
    return F.to_json(one)


def winnow(
    text: str, gram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's selected hashes and positions. Hashes are compared by their upper 32 bits."""
    codepoints = code_points(text)
    positions = np.flatnonzero(char_kinds(codepoints) != SPACE)
    if len(positions) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    gram_size = min(gram_size, len(positions))
    hashes = RollingHash(to_lowercase(codepoints[positions])).between(
        slice(-gram_size), slice(gram_size, None)
    )

    # Pack the inverted index into the low 32 bits so that ties resolve to the rightmost hash.
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span, window_size = 1, min(window_size, len(keys))
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    selected_indices = (
        ~keys[np.append(True, keys[1:] != keys[:-1])] & _LOW_32_BITS_MASK
    ).astype(np.intp)
    return hashes[selected_indices].view(np.int64), positions[selected_indices].astype(
        np.int32
    )


def _shared_positions(one: dict | None, other: dict | None) -> list[tuple[int, int]]:
    if one is None or other is None:
        return []
    _, indices, other_indices = np.intersect1d(
        one["hashes"], other["hashes"], return_indices=True
    )
    return sorted(
        (one["positions"][i], other["positions"][j])
        for i, j in zip(indices, other_indices)
    )
