"""Subset-sum matching of open bank credits to the same day's open instalments.

The same rule applies to every day, regardless of volume. A credit matches the subset with the
lowest *complexity* that sums to it: exact sums rank before sums within the rounding tolerance, then
smaller subsets before larger ones. A credit is *ambiguous* if two subsets tie, or if another credit
claims one of its instalments at equal or lower complexity. Each match removes candidates, so
ambiguous credits are retried until their day yields no new match.

The search is partitioned by day and block of credits. Each task receives the day's distinct amounts
rather than individual instalments, and stops searching for a credit once it finds a second subset.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.storage.scratch import materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDING_TOLERANCE_CENTS = 2

_CREDITS_PER_BLOCK = 256
_MATCH_SCHEMA = "bank_date date, cents bigint, complexity bigint, amounts array<bigint>"


def match_subsets(
    receivables: DataFrame, credits: DataFrame, max_subset_size: int
) -> DataFrame:
    """Match credits (`bank_date`, `cents`) to subsets of up to `max_subset_size` instalments.

    `receivables` has the `count` of open instalments per `bank_date` and positive `cents`;
    `credits` has the distinct open credit amounts. In the result, `amounts` lists the matched
    amounts and covers all open instalments with those amounts; it is null for an ambiguous credit.
    Credits with no matching subset are omitted.
    """
    results = []
    is_matched = F.col("amounts").isNotNull()
    while True:
        matches = _resolve_conflicts(
            _find_simplest_subsets(receivables, credits, max_subset_size)
        )
        matches = matches.withColumn(
            "goes_on", F.bool_or(is_matched).over(Window.partitionBy("bank_date"))
        )
        should_retry = F.col("goes_on") & ~is_matched
        matches, metrics = materialize_with_metrics(
            matches, "found-sets", retried=F.count_if(should_retry)
        )
        results.append(
            matches.where(~should_retry).select("bank_date", "cents", "amounts")
        )
        if metrics["retried"] == 0:
            return reduce(DataFrame.union, results)
        matched_amounts = matches.select(
            "bank_date", F.explode("amounts").alias("cents")
        )
        receivables = receivables.join(
            matched_amounts, ["bank_date", "cents"], "left_anti"
        )
        credits = matches.where(should_retry).select("bank_date", "cents")


def _find_simplest_subsets(
    receivables: DataFrame, credits: DataFrame, max_subset_size: int
) -> DataFrame:
    # The daily stats have one row per calendar day, so they are always small enough to broadcast.
    num_blocks = F.ceil(F.count("*") / _CREDITS_PER_BLOCK).cast("int").alias("blocks")
    daily_stats = F.broadcast(
        credits.groupBy("bank_date").agg(num_blocks, F.max("cents").alias("largest"))
    )
    targets = credits.join(daily_stats, "bank_date").select(
        "bank_date", F.pmod(F.hash("cents"), "blocks").alias("block"), "cents"
    )
    candidates = (
        receivables.join(daily_stats, "bank_date")
        .where(F.col("cents") <= F.col("largest") + ROUNDING_TOLERANCE_CENTS)
        .selectExpr(
            "bank_date", "explode(sequence(0, blocks - 1)) AS block", "cents", "count"
        )
    )

    def search_cogroup(block_targets: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _search_block(
            block_targets, block_candidates.sort_by("cents"), max_subset_size
        )

    # Both sides share lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    targets, candidates = (
        df.toDF(*df.columns).groupBy("bank_date", "block")
        for df in (targets, candidates)
    )
    return targets.cogroup(candidates).applyInArrow(search_cogroup, _MATCH_SCHEMA)


def _resolve_conflicts(matches: DataFrame) -> DataFrame:
    claims = matches.withColumn("claimed", F.explode_outer(F.array_distinct("amounts")))
    complexity_window = Window.partitionBy("bank_date", "claimed").orderBy("complexity")
    claims = claims.withColumn("is_alone", F.count("*").over(complexity_window) == 1)
    credits = claims.groupBy("bank_date", "cents", "amounts").agg(
        F.bool_and("is_alone").alias("wins")
    )
    return credits.select(
        "bank_date", "cents", F.when(F.col("wins"), F.col("amounts")).alias("amounts")
    )


def _search_block(
    credits: pa.Table, candidates: pa.Table, max_subset_size: int
) -> pa.Table:
    # Cap each amount at `max_subset_size + 1` copies, since more cannot change the result.
    amounts = (
        candidates["cents"]
        .to_numpy()
        .repeat(np.minimum(candidates["count"].to_numpy(), max_subset_size + 1))
    )
    search_order = list(
        product((0, ROUNDING_TOLERANCE_CENTS), range(1, max_subset_size + 1))
    )
    row_indices = []
    complexities = []
    matched_amounts = []
    for row_index, cents in enumerate(credits["cents"].to_pylist()):
        for complexity, (tolerance, size) in enumerate(search_order):
            if subsets := list(
                islice(
                    iter_subsets_in_range(
                        amounts, size, cents - tolerance, cents + tolerance
                    ),
                    2,
                )
            ):
                row_indices.append(row_index)
                complexities.append(complexity)
                matched_amounts.append(subsets[0] if len(subsets) == 1 else None)
                break
    return (
        credits.select(["bank_date", "cents"])
        .take(pa.array(row_indices, pa.int64()))
        .append_column("complexity", pa.array(complexities, pa.int64()))
        .append_column("amounts", pa.array(matched_amounts, pa.list_(pa.int64())))
    )


def iter_subsets_in_range(
    amounts: np.ndarray, size: int, low: int, high: int
) -> Iterator[list[int]]:
    """Yield each `size`-element subset of the ascending `amounts` with a sum in [`low`, `high`]."""
    if len(amounts) < size or (size > 2 and high - high % np.gcd.reduce(amounts) < low):
        return
    # The largest element is at least the mean, and at most `high` minus the `size - 1` smallest.
    start_index = max(amounts.searchsorted(-(-low // size)), size - 1)
    largest_indices = np.arange(
        start_index, amounts.searchsorted(high - amounts[: size - 1].sum(), "right")
    )
    if size == 2:
        complement_starts = amounts.searchsorted(low - amounts[largest_indices])
        complement_ends = amounts.searchsorted(high - amounts[largest_indices], "right")
        largest_indices = largest_indices[
            complement_starts < np.minimum(complement_ends, largest_indices)
        ]
    for index in largest_indices[::-1]:
        amount = int(amounts[index])
        partial_subsets = iter_subsets_in_range(
            amounts[:index], size - 1, low - amount, high - amount
        )
        for partial_subset in partial_subsets if size > 1 else [[]]:
            yield [*partial_subset, amount]
