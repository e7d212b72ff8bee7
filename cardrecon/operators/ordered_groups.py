"""Skew-tolerant window operations for comparing adjacent rows in ordered groups.

A window processes each group in a single task, which is cheapest for regular groups. Skewed groups
are instead range-partitioned into consecutive slices. Each slice gets its own window, and one
summary row per slice propagates values across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

SKEW_THRESHOLD_ROWS = 10_000

_SLICE_COLUMN = "slice_no"


class OrderedGroups:
    """Window operations partitioned by non-null `keys` and sorted by `order`, which must not tie."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)

    def gather(self, df: DataFrame, *partition_keys: str) -> DataFrame:
        """Repartition by a subset of the keys, so later steps on those keys need no shuffle."""
        return df.repartition(*partition_keys)

    def with_neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Add `position` (1-based), `group_size`, and the `value` of the `first`, `previous` and
        `following` rows in the group. The optimizer prunes unused columns.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "group_size": F.count("*").over(full_window),
                "first": F.first(value).over(full_window),
                "previous": F.lag(value).over(window),
                "following": F.lead(value).over(window),
            }
        )


class SlicedGroups(OrderedGroups):
    """Equivalent of `OrderedGroups` for skewed groups whose rows have a slice number column."""

    def gather(self, df: DataFrame, *partition_keys: str) -> DataFrame:
        """Return `df` unchanged, since repartitioning would recombine a group's slices."""
        return df

    def with_neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Compute the window columns within each slice, then adjust them across slice boundaries."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        windowed = OrderedGroups(slice_keys, self.order).with_neighbours(df, value)
        is_slice_start = F.col("position") == 1
        is_slice_end = F.col("position") == F.col("group_size")
        context = F.col("outside")
        adjusted_columns = {
            "position": F.col("position") + context["rows_before"],
            "group_size": context["group_size"],
            "first": context["first"],
            "previous": F.when(is_slice_start, context["previous"]).otherwise(
                F.col("previous")
            ),
            "following": F.when(is_slice_end, context["following"]).otherwise(
                F.col("following")
            ),
        }
        joined = windowed.join(self._outside_each_slice(df, value), slice_keys)
        return joined.withColumns(adjusted_columns).drop("outside")

    def _outside_each_slice(self, df: DataFrame, value: Column) -> DataFrame:
        order = F.struct(*self.order)
        slices = df.groupBy(*self.keys, _SLICE_COLUMN).agg(
            F.count("*").alias("size"),
            F.min_by(value, order).alias("head"),
            F.max_by(value, order).alias("tail"),
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        context = F.struct(
            (F.sum("size").over(window) - F.col("size")).alias("rows_before"),
            F.sum("size").over(full_window).alias("group_size"),
            F.first("head").over(full_window).alias("first"),
            F.lag("tail").over(window).alias("previous"),
            F.lead("head").over(window).alias("following"),
        )
        return slices.select(*self.keys, _SLICE_COLUMN, context.alias("outside"))


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    sized_by: DataFrame | None = None,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply `transform` separately to regular and skewed groups, and union the results.

    `transform` may filter rows and add columns between calls to `with_neighbours`, but must keep
    its input columns until the last call. Group sizes are counted eagerly, using only the key
    columns. If `df` is expensive to compute, pass a cheaper superset as `sized_by`.
    """
    key_hash = F.xxhash64(*keys)
    sizes = (
        (df if sized_by is None else sized_by)
        .groupBy(key_hash.alias("heavy_hash"))
        .count()
    )
    skewed_keys = sizes.where(F.col("count") > heavy_rows).drop("count")
    skewed_keys, metrics = materialize_with_metrics(
        skewed_keys, "heavy-groups", groups=F.count("*")
    )
    if metrics["groups"] == 0:
        return transform(df, OrderedGroups(keys, order))

    skewed_keys = broadcast_if_small(skewed_keys, metrics["groups"])
    is_skewed = key_hash == F.col("heavy_hash")
    regular = df.join(skewed_keys, is_skewed, "left_anti")
    skewed = df.join(skewed_keys, is_skewed, "left_semi").repartitionByRange(
        *keys, *order
    )
    # Range boundaries can change between evaluations, so materialize the slices before use.
    sliced = materialize(
        skewed.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "heavy-slices"
    )
    return transform(regular, OrderedGroups(keys, order)).unionByName(
        transform(sliced, SlicedGroups(keys, order)).drop(_SLICE_COLUMN)
    )
