"""Word shingle sets and their two sketches: MinHash signatures and parity bitmaps."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from cardrecon.llm.characters import mix64
from cardrecon.llm.rows import batch_udf

# Number of leading min-hashes two sets must share to be neighbours in a tree.
ROOT_DEPTH = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their Jaccard similarity is at least `threshold`.

    Texts are compared as sets of n-grams of `shingle_words` words; a shorter text is one shingle.
    Words are split on ASCII whitespace and A-Z is lowercased. The forest uses enough trees that a
    pair exactly at the threshold is missed with probability at most `miss_probability`.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    miss_probability: float = 1e-7

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if not (
            0.5 <= self.threshold < 1
            and 0 < self.miss_probability < 1 <= self.shingle_words
        ):
            raise ValueError(
                f"{self} is out of range; the threshold must be in [0.5, 1)"
            )

    @property
    def trees(self) -> int:
        """The number of LSH trees, each with its own root min-hashes."""
        tree_miss_probability = 1 - float(self.threshold) ** ROOT_DEPTH
        return math.ceil(math.log(self.miss_probability, tree_miss_probability))


def minhash_struct(text: Column, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's `size`, `set_digest` and MinHash `signature`.

    Identical sets have the same digest. The signature stores 16 bits of each min-hash.
    """
    seeds = mix64(
        np.arange(1, config.trees * ROOT_DEPTH + 1, dtype=np.uint64) * _MULTIPLIER
    )
    permutations = (seeds.astype(np.uint32) | 1)[:, None]

    def compute_minhash(text: str) -> tuple[int, bytes, bytes]:
        shingles = shingle_set(text, config.shingle_words)
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(permutations), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = permutations * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        digest = hashlib.sha256(shingles).digest()[:16]
        return len(shingles), digest, (min_hashes >> 1).astype("<u2").tobytes()

    schema = "size bigint, set_digest binary, signature binary"
    return batch_udf(schema, lambda texts: map(compute_minhash, texts))(text)


def shingle_set_struct(text: Column, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's `size`, hashed `shingles` and `parity` bitmap.

    Each shingle flips one bit of the bitmap, whose length is a power of two with at least two bits
    per shingle. The Hamming distance of two bitmaps is a lower bound on the symmetric difference
    size (Sandes, Teodoro and Melo, 2020), even after the longer bitmap is folded in half.
    """

    def compute_shingles_and_parity(text: str) -> tuple[int, np.ndarray, np.ndarray]:
        shingles = shingle_set(text, config.shingle_words).view(np.int64)
        num_bits = max(_MIN_PARITY_BITS, 2 << len(shingles).bit_length())
        flip_counts = np.bincount((shingles >> 24) & (num_bits - 1), minlength=num_bits)
        return len(shingles), shingles, np.packbits(flip_counts & 1).view(np.int64)

    schema = "size bigint, shingles array<bigint>, parity array<bigint>"
    return batch_udf(schema, lambda texts: map(compute_shingles_and_parity, texts))(
        text
    )


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingle_words = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_words + 1
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, shingle_words):
        shingles *= _MULTIPLIER
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
