"""Verify candidate pairs against their full shingle sets and track the resulting clusters."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.rows import materialise_and_count
from cardrecon.operators.store_groups import connected_components
from cardrecon.storage.scratch import broadcast_if_small, materialize_keys, materialize

EDGES_PER_TASK = 2_000_000


class DuplicateClusters:
    """Incrementally built clusters of `shingle_sets` (`node`, `size`, `shingles`, `parity`).

    Full sets are expensive to shuffle, so they are only joined to pairs that span two clusters and
    pass the bitmap filter. A duplicate group therefore costs about one comparison per member.
    """

    def __init__(self, shingle_sets: DataFrame, threshold: Fraction):
        self._sets = shingle_sets
        self._threshold = threshold
        self.labels = shingle_sets.select(
            "node", F.col("node").alias("component")
        ).limit(0)

    def with_class(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add the cluster label of `node_col` as `output_col`. The label is a member's node id."""
        labelled = df.join(self.labels.toDF(node_col, output_col), node_col, "left")
        return labelled.withColumn(output_col, F.coalesce(output_col, node_col))

    def merge(self, candidates: DataFrame) -> None:
        """Merge the clusters of all candidate pairs (`left`, `right`) that meet the threshold."""
        with_bitmaps = self._with_sets(
            self._apart(candidates).distinct(), self._sets, "parity"
        )
        filtered_pairs = with_bitmaps.where(
            self._is_similar(_min_symmetric_difference())
        ).select("left", "right")
        filtered_pairs, count = materialise_and_count(filtered_pairs, "plausible-pairs")
        if count:
            self._confirm(
                filtered_pairs.groupBy("left").agg(F.min("right").alias("right")), count
            )
            self._confirm(
                *materialise_and_count(self._apart(filtered_pairs), "remaining-pairs")
            )

    def _apart(self, pairs: DataFrame) -> DataFrame:
        labelled = self.with_class(
            self.with_class(pairs, "left", "one"), "right", "other"
        )
        return labelled.where("one != other").select("left", "right")

    def _confirm(self, pairs: DataFrame, max_pairs: int) -> None:
        if max_pairs == 0:
            return
        candidate_nodes = broadcast_if_small(
            pair_nodes(pairs).distinct(), 2 * max_pairs
        )
        with_shingles = self._with_sets(
            pairs, self._sets.join(candidate_nodes, "node", "left_semi"), "shingles"
        )
        overlap = F.size(F.array_intersect("left_shingles", "right_shingles"))
        edges = with_shingles.where(
            self._is_similar(F.expr("left_size + right_size") - 2 * overlap)
        )
        labels = components(edges.select("left", "right").union(self.labels))
        self.labels = materialize_keys(labels, "classes")

    def _is_similar(self, difference_size: Column) -> Column:
        """Check Jaccard similarity against the threshold, given the symmetric difference size."""
        numerator, denominator = self._threshold.as_integer_ratio()
        total_size = F.expr("left_size + right_size")
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    @staticmethod
    def _with_sets(pairs: DataFrame, shingle_sets: DataFrame, column: str) -> DataFrame:
        # High-degree nodes are on the right, which is joined last. By then the rows carry their
        # payload, which matters because AQE splits a skewed join based on size in bytes.
        for side in ("left", "right"):
            side_sets = shingle_sets.select("node", "size", column).toDF(
                side, f"{side}_size", f"{side}_{column}"
            )
            pairs = pairs.join(side_sets, side)
        return pairs


def pair_nodes(pairs: DataFrame) -> DataFrame:
    """Return both endpoints of every pair in a single `node` column."""
    return pairs.select(F.explode(F.array("left", "right")).alias("node"))


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each `node` in `edges` with its connected `component`, identified by a member node.

    Each task contracts a bounded-size partition of edges into star graphs. If there are multiple
    partitions, their stars are then merged by distributed contraction.
    """
    edges, count = materialise_and_count(edges, "links")
    num_partitions = max(math.ceil(count / links_per_task), 1)
    stars = edges.repartition(num_partitions).mapInArrow(
        _contract_to_stars, "node bigint, component bigint"
    )
    if num_partitions == 1:
        return stars
    stars = materialize(stars, "stars")
    labels = connected_components(
        stars.select("node").distinct(), stars.toDF("left", "right")
    )
    return labels.select("node", "component")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _min_symmetric_difference() -> Column:
    """Return a lower bound on the symmetric difference size, using set sizes and parity bitmaps.

    If the bitmaps differ in length by more than one fold, the set sizes alone rule out a match.
    """
    left_parity = F.col("left_parity")
    right_parity = F.col("right_parity")
    num_words = F.least(F.size(left_parity), F.size(right_parity))

    def fold_word(parity: Column, index: Column) -> Column:
        return parity[index].bitwiseXOR(
            F.coalesce(F.get(parity, index + num_words), F.lit(0))
        )

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), num_words - 1),
        F.lit(0),
        lambda acc, index: acc
        + F.bit_count(
            fold_word(left_parity, index).bitwiseXOR(fold_word(right_parity, index))
        ),
    )
    return F.greatest(F.expr("abs(left_size - right_size)"), hamming_distance)
