"""Assign documents to shards by best-fit-decreasing bin packing, without splitting groups.

Spark computes a histogram of total group sizes. The packing plan is built from that histogram alone
and specifies how many groups of each size go into each shard. Spark then ranks the groups within
each size and joins them to the plan. Sizes are rounded up to 16 significant bits (by under 0.004%,
and only above 64 KB), so the histogram never exceeds 1.7 million rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.bin_packing import best_fit_decreasing, pack_evenly
from cardrecon.llm.rows import (
    pack_row,
    row_key,
    join_documents,
    sanitise_text,
    unpack_rows,
)
from cardrecon.llm.spread import (
    hash_range_bucket,
    join_intervals,
    salted_join,
    with_offsets,
)
from cardrecon.storage.scratch import materialize

_SIZE_BITS = 16
_ROW_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return a document's stored size: its UTF-8 byte length (0 if null) plus 8 framing bytes."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )


def text_group_key() -> Column:
    """Return a hash key that groups identical texts. Null and empty texts share a key."""
    return F.unhex(F.sha2(sanitise_text(), 256))


def assign_shards(
    items: DataFrame,
    size: Column,
    group_key: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it to narrow document rows.

    Pass either `capacity`, to pack into as few shards of that size as the heuristic allows, or
    `shards`, to balance across at most that many. A group that exceeds the capacity gets its own
    shard. Slot order is pseudorandom but deterministic. Null or negative sizes count as 0, null
    keys form one group, duplicates get separate slots, and existing `shard`/`slot` are replaced.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    spark = items.sparkSession
    members = items.select(
        pack_row(),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.struct(group_key.alias("value")).alias("group"),
    )
    members = materialize(members, "shard-members")
    groups = members.groupBy("group").agg(F.sum("size").alias("size"))
    groups = materialize(
        groups.withColumn("size", _round_up_size(F.col("size"))), "shard-groups"
    )

    histogram = groups.groupBy("size").count().toArrow().to_pydict()
    counts = dict(zip(histogram["size"], histogram["count"]))
    runs = (
        best_fit_decreasing(counts, capacity)
        if capacity
        else pack_evenly(counts, shards)
    )
    columns = [pa.array([run[field] for run in runs], pa.int64()) for field in range(4)]
    plan = spark.createDataFrame(
        pa.table(columns, ["size", "first_point", "n_points", "shard"])
    )

    ranked = with_offsets(
        groups,
        "point",
        ["size"],
        hash_range_bucket(spark, F.xxhash64("group")),
        ["group"],
    )
    assignments = join_intervals(ranked, plan, ["size"]).select(
        "group", F.col("shard").cast("int")
    )
    members = members.withColumn("lot", F.xxhash64(F.col("row").cast("string")))
    members = materialize(
        salted_join(members, assignments, "group", "lot").drop("group"), "shards"
    )
    slotted = with_offsets(
        members, "slot", ["shard"], hash_range_bucket(spark, "lot"), ["lot"]
    )
    return unpack_rows(slotted, "shard", "slot")


def with_shards(
    docs: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Apply `assign_shards` to full documents by `stored_size`, co-locating identical texts."""
    items = docs.select(
        row_key(docs), stored_size().alias("size"), text_group_key().alias("group")
    )
    assignments = assign_shards(items, F.col("size"), F.col("group"), capacity, shards)
    return join_documents(assignments.select("row_key", "shard", "slot"), docs)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. File names sort in slot order."""
    # Materialise first, as range partitioning samples its input and would compute it twice.
    sharded_df = materialize(sharded, "sharded").repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _round_up_size(size: Column) -> Column:
    dropped_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    granularity = F.call_function("shiftleft", F.lit(1).cast("bigint"), dropped_bits)
    return size + F.pmod(-size, granularity)
