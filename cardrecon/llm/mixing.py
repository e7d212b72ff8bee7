"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into fixed-size token
blocks. The mix is a sequence of slots, one per block. Slot `i` maps to the point `i / φ mod 1`
and is assigned to the source whose cumulative weight interval contains that point; the source's
n-th slot gets its n-th block. Golden-ratio points are so evenly distributed that any contiguous
range of slots, not only the whole mix, matches the target proportions to within a few blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.rows import row_key, join_documents, sanitise_text
from cardrecon.llm.spread import (
    hash_range_bucket,
    join_intervals,
    integer_divide,
    shuffle_partitions,
    with_offsets,
)
from cardrecon.operators.ordered_groups import apply_to_ordered_groups
from cardrecon.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `volume` scales the corpus token count, `max_epochs` caps passes per source."""

    volume: float = 1.0
    max_epochs: float = 2.0
    block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.max_epochs, self.block_tokens) <= 0:
            raise ValueError("volume, max_epochs and block_tokens must be positive")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    `pieces` defines the training order. Each row places `tokens` tokens of a document (`row_key`),
    beginning at `start`, into a `slot` at `slot_offset`, and records the source's `epoch`.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and tokens `taken` per input row."""
        tokens_taken = self.pieces.groupBy("member_no").agg(
            F.sum("tokens").alias("taken")
        )
        return self.members.join(tokens_taken, "member_no", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the full, unmodified documents, once for each epoch in which they are sampled."""
        return join_documents(
            self.pieces.where("start = 0").select("row_key"), self.docs
        )


def word_count() -> Column:
    """Count the words in the text, split on ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(sanitise_text(), F.lit(r"[^\x20\x09-\x0D]+"))


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sources = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
    ranked = apply_to_ordered_groups(
        materialize(sources, "sources"),
        ["all"],
        ["unnamed", "source"],
        lambda df, groups: groups.with_neighbours(df, F.col("all")),
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(F.col("position") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    token_count: Column,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix from per-document token counts and source `weights` (`source`, `weight`).

    Each source contributes its target, rounded down to whole tokens. Any shortfall caused by
    `max_epochs` is redistributed to the other sources by weight. Null is a regular source, sources
    without a positive weight contribute nothing, and documents of null or zero size are skipped.
    Duplicate rows count as separate documents. The mix is deterministic for a given input and seed.
    """
    members = docs.select(
        row_key(docs),
        F.struct("source").alias("source"),
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("member_no"),
    )
    members = materialize(members, "mix-members")
    sources, metrics = materialize_with_metrics(
        _compute_source_targets(members, weights, config),
        "mix-targets",
        count=F.count("*"),
        slots=F.sum("blocks"),
    )
    members = members.join(broadcast_if_small(sources, metrics["count"]), "source")
    slots = schedule_blocks(sources.select("source", "blocks"), metrics["slots"] or 0)
    pieces = _split_into_blocks(members, config).join(slots, ["source", "block"])
    return MixPlan(docs, members, pieces.withColumn("source", F.col("source.source")))


def schedule_blocks(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign a `source` and `block` to each `slot`, given per-source `blocks` and their total.

    Points are rounded to a lattice that visits every multiple of 1/num_slots once, so each source
    gets exactly its number of blocks.
    """
    spark = sources.sparkSession
    source_bucket = hash_range_bucket(spark, F.xxhash64("source"))
    intervals = with_offsets(
        sources, "first_point", [], source_bucket, ["source"], F.col("blocks")
    )
    unwrapped_point = F.col("id").cast("decimal(19,0)") * F.lit(
        _golden_stride(num_slots)
    ).cast("decimal(18,0)")
    point = (unwrapped_point % max(num_slots, 1)).cast("bigint")
    points = spark.range(num_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    assigned_slots = join_intervals(
        points, intervals.withColumnRenamed("blocks", "n_points")
    )
    assigned_slots = materialize(assigned_slots.select("slot", "source"), "mix-slots")
    slot_bucket = integer_divide(
        F.col("slot"), num_slots // (2 * shuffle_partitions(spark)) + 1
    )
    return with_offsets(assigned_slots, "block", ["source"], slot_bucket, ["slot"])


def _compute_source_targets(
    members: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `source_size`, token `target` and required number of `blocks`."""
    source = F.struct("source").alias("source")
    weights = weights.groupBy(source).agg(F.sum("weight").alias("weight"))
    sizes = members.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(sizes.join(weights, "source", "left"), "mix-sources")
    token_cap = F.col("source_size") * float(config.max_epochs)

    # Water-filling: raise the tokens per unit of weight until uncapped sources cover the remainder.
    level = 0.0
    while True:
        is_capped = token_cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        next_level = (
            uncapped_weight
            and (config.volume * total_size - config.max_epochs * capped_size)
            / uncapped_weight
        )
        if not next_level or next_level <= level:
            break
        level = next_level
    sources = sources.select(
        "source", "source_size", F.least(token_cap, weight * level).alias("target")
    )
    num_blocks = integer_divide(
        F.floor("target") + config.block_tokens - 1, config.block_tokens
    )
    return sources.withColumn("blocks", num_blocks)


def _split_into_blocks(members: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled token stream into blocks, truncating it at the target."""
    quota = F.floor("target")
    block_size = config.block_tokens
    last_epoch = F.call_function("div", quota - 1, F.col("source_size"))
    epoch_docs = members.where((F.col("size") > 0) & (quota > 0))
    epoch_docs = epoch_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
    )
    epoch_docs = epoch_docs.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "epoch", "row_key")
    )
    bucket = hash_range_bucket(members.sparkSession, "lot")
    sort_cols = ["lot", "row_key", "member_no"]
    doc_offsets = with_offsets(
        epoch_docs, "offset", ["source", "epoch"], bucket, sort_cols, F.col("size")
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    doc_end = F.least(doc_start + F.col("size"), quota)
    blocks = F.sequence(
        integer_divide(doc_start, block_size), integer_divide(doc_end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest(doc_start, block_start)
    return (
        doc_offsets.where(doc_start < quota)
        .withColumn("block", F.explode(blocks))
        .select(
            "source",
            "block",
            "epoch",
            "member_no",
            "row_key",
            (piece_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + block_size) - piece_start).alias("tokens"),
            (piece_start - block_start).alias("slot_offset"),
        )
    )


def _golden_stride(num_slots: int) -> int:
    """Return the stride near num_slots/φ, coprime to num_slots, with the lowest discrepancy bound.

    The discrepancy of a lattice is bounded by the sum of the terms of its continued fraction.
    """

    def discrepancy_bound(stride: int) -> int:
        term_sum, dividend = 0, num_slots
        while stride:
            term_sum += dividend // stride
            dividend, stride = stride, dividend % stride
        return term_sum

    ideal = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal - 200, 1), ideal + 200), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=discrepancy_bound,
    )
