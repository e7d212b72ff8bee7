"""Benchmark decontamination of training data, using a suffix automaton of the test items.

Documents and items are tokenised into words: runs of digits, letters and non-ASCII characters,
with A-Z lowercased. Each document is streamed through the automaton in the task that reads it, so
the corpus is not shuffled. Items are partitioned into size-bounded blocks, with one automaton per
block. A multi-block benchmark requires one corpus scan per block and a join of the matches.
"""

import re
import string
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.rows import (
    batch_udf,
    expand_struct,
    pack_row,
    sanitise_text,
    unpack_rows,
)
from cardrecon.llm.spread import hash_range_bucket, integer_divide, with_offsets
from cardrecon.llm.suffix_automaton import SuffixAutomaton, merge_ranges
from cardrecon.storage.scratch import materialize, materialize_with_metrics

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_SCHEMA = (
    "struct<ranges: array<array<int>>, items: array<string>, longest_match: bigint>"
)
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, items array<string>, "
    "spans array<struct<start: int, end: int>>, remainder string"
)


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for n-gram overlap between a document and the benchmark items.

    An n-gram is `window` consecutive words of an item, or the entire item if it is shorter. A
    document word inside a matching n-gram is a *hit*. A document is *contaminated* if it has hits
    and their fraction of its words is at least `coverage`. Each automaton holds up to
    `block_bytes` of items, plus at most one extra item.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    block_bytes: int = 4 << 20


def with_overlap(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Add columns describing each document's overlap with benchmark `items` (`item_id`, `text`).

    Adds or replaces `n_words`, `n_hit`, `longest_match` (the longest word sequence from one item
    that ends in a hit), `items` (IDs as sorted strings), `spans` (code point offsets of the hits)
    and `contaminated`. Null document or item text is treated as empty. Items with a null ID still
    match but are not listed. Duplicate items count once.
    """
    overlap_cols = [
        "n_words",
        "n_hit",
        "longest_match",
        "items",
        "spans",
        "contaminated",
    ]
    return unpack_rows(_compute_overlaps(docs, items, limits), *overlap_cols)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    length_column: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove matching spans from the rest.

    If `length_column` exists, it is updated with the character count of each modified text.
    Rows without matches, including those with null text, are returned unchanged.
    """
    cleaned_row = F.col("row").withField("text", F.col("remainder"))
    if length_column in docs.columns:
        length = F.length("remainder").cast(docs.schema[length_column].dataType)
        cleaned_row = cleaned_row.withField(length_column, length)
    retained_docs = _compute_overlaps(docs, items, limits).where(~F.col("contaminated"))
    return unpack_rows(
        retained_docs.select(
            F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row")).alias("row")
        )
    )


def _compute_overlaps(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits
) -> DataFrame:
    blocks, last_block = _assign_blocks(items, limits.block_bytes)

    def build_automaton(block: int) -> SuffixAutomaton:
        rows = blocks.where(F.col("block") == block).collect()
        return SuffixAutomaton(
            ((row.item_id, _split_words(row.text)) for row in rows), limits.window
        )

    df = docs.select(pack_row(), F.sha2(sanitise_text(), 256).alias("digest"))
    if last_block == 0:
        df = df.withColumn("earlier", F.lit(None).cast(f"array<{_HITS_SCHEMA}>"))
    else:
        hits = _find_matching_texts(docs, build_automaton(0))
        for block in range(1, last_block):
            hits = hits.union(_find_matching_texts(docs, build_automaton(block)))
        hits_by_digest = hits.groupBy("digest").agg(
            F.collect_list("hits").alias("earlier")
        )
        df = df.join(materialize(hits_by_digest, "earlier-hits"), "digest", "left")

    last_automaton = build_automaton(last_block)
    overlap_udf = batch_udf(
        _OVERLAP_SCHEMA,
        lambda texts, previous_hits: (
            _compute_text_overlap(last_automaton, *pair)
            for pair in zip(texts, previous_hits)
        ),
    )
    df = df.select(
        "row", expand_struct(overlap_udf(sanitise_text("row.text"), "earlier"))
    )
    n_hit = F.col("n_hit")
    n_words = F.col("n_words")
    threshold = limits.coverage
    return df.withColumn(
        "contaminated",
        (n_hit > 0) & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    )


def _assign_blocks(items: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items with a `block` column, and the last block's index."""
    distinct_items = items.select(
        F.col("item_id").cast("string"), sanitise_text().alias("text")
    ).distinct()
    bucket = hash_range_bucket(items.sparkSession, F.xxhash64("item_id", "text"))
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    item_offsets = with_offsets(
        distinct_items, "offset", [], bucket, ["item_id", "text"], item_bytes
    )
    blocks = item_offsets.withColumn(
        "block", integer_divide(F.col("offset"), block_bytes)
    )
    blocks, metrics = materialize_with_metrics(
        blocks, "item-blocks", last=F.max("block")
    )
    return blocks, metrics["last"] or 0


def _find_matching_texts(docs: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """Return `digest` and `hits` for each distinct text with an n-gram match in one block."""
    hits_udf = batch_udf(
        _HITS_SCHEMA,
        lambda texts: (automaton.hits(_split_words(text)) for text in texts),
    )
    doc_hits = docs.select(
        F.sha2(sanitise_text(), 256).alias("digest"),
        expand_struct(hits_udf(sanitise_text())),
    )
    matched_docs = doc_hits.where("longest_match > 0").dropDuplicates(["digest"])
    hits_struct = F.struct("ranges", "items", "longest_match").alias("hits")
    return materialize(matched_docs.select("digest", hits_struct), "block-hits")


def _compute_text_overlap(
    automaton: SuffixAutomaton, text: str, previous_hits: list[dict] | None
) -> tuple:
    words = _split_words(text)
    block_hits = [automaton.hits(words)._asdict(), *(previous_hits or [])]
    ranges = merge_ranges(
        word_range for hits in block_hits for word_range in hits["ranges"]
    )
    if not ranges:
        return len(words), 0, 0, [], [], None
    word_spans = [word.span() for word in _WORD.finditer(text)]
    hit_spans = [
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in ranges
    ]
    boundaries = [0, *(offset for span in hit_spans for offset in span), len(text)]
    return (
        len(words),
        sum(end - start for start, end in ranges),
        max(hits["longest_match"] for hits in block_hits),
        sorted({item_id for hits in block_hits for item_id in hits["items"]}),
        hit_spans,
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()
