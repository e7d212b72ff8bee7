"""Exact similarity search in dense regions, where the LSH forest only paired nearest neighbours.

Dense regions come from large duplicate groups or from passages quoted in many texts. Regions that
already form a single cluster are skipped. The rest go through prefix filtering (Xiao et al.,
2008): with shingles sorted by ascending frequency, the prefixes of two similar sets must overlap.
Shingles from a quoted passage are frequent and sort last, so they generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.llm.near_duplicates.links import DuplicateClusters
from cardrecon.llm.rows import materialise_and_count
from cardrecon.llm.spread import find_hot_keys, salted_join
from cardrecon.storage.scratch import broadcast_if_small, materialize

# Whether a set could match any set in a group, based on the group's size bounds.
_SIZE_FILTER = "smallest <= largest_partner AND size <= widest"


def merge_dense_regions(
    dense_nodes: DataFrame,
    shingle_sets: DataFrame,
    clusters: DuplicateClusters,
    threshold: Fraction,
) -> None:
    """Merge all clusters connected by a pair of similar sets in the same dense region."""
    members = clusters.with_class(dense_nodes, "node", "component")
    is_mixed = F.min("component") != F.max("component")
    mixed_regions = members.groupBy("region").agg(
        F.count("*").alias("count"), is_mixed.alias("is_mixed")
    )
    mixed_regions, num_regions = materialise_and_count(
        mixed_regions.where("is_mixed"), "mixed-regions"
    )
    if num_regions == 0:
        return
    unresolved_nodes = salted_join(
        dense_nodes,
        mixed_regions,
        "region",
        "node",
        hot=find_hot_keys(mixed_regions, "region"),
    )
    unresolved_nodes, count = materialise_and_count(
        unresolved_nodes.select("node").distinct(), "unsettled"
    )
    shingle_sets = shingle_sets.join(
        broadcast_if_small(unresolved_nodes, count), "node", "left_semi"
    )
    postings, count = materialise_and_count(
        _with_centres(_prefix_postings(shingle_sets, threshold), clusters),
        "open-prefixes",
    )
    if count == 0:
        return

    # Compare with the centre first, since nearly all members of a large cluster are similar to it.
    clusters.merge(postings.selectExpr("node AS left", "centre AS right"))
    postings = clusters.with_class(postings, "node", "component")
    minority_postings = clusters.with_class(postings, "centre", "majority").where(
        "component != majority"
    )
    minority_postings, count = materialise_and_count(minority_postings, "outsiders")
    if count:
        clusters.merge(cross_cluster_pairs(minority_postings, postings))


def cross_cluster_pairs(minority_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each shingle's cross-cluster pairs (`left` > `right`) that pass the size filter.

    `minority_postings` are the `postings` outside their shingle's `majority` cluster. Each is
    joined first to the other clusters containing its shingle and only then to their members, which
    avoids generating pairs within a duplicate group. Both joins are salted.
    """
    cluster_bounds = postings.groupBy("shingle", F.col("component").alias("rival")).agg(
        F.min("size").alias("smallest"), F.max("largest_partner").alias("widest")
    )
    probes = (
        salted_join(minority_postings, cluster_bounds, "shingle", "node")
        .where(f"(rival = majority OR rival < component) AND {_SIZE_FILTER}")
        .select(
            F.array("shingle", "rival").alias("holding"),
            F.struct("node", "size", "largest_partner").alias("asker"),
        )
    )
    members = postings.withColumn("holding", F.array("shingle", "component"))
    return (
        salted_join(members, probes, "holding", "node")
        .where("size <= asker.largest_partner AND asker.size <= largest_partner")
        .selectExpr(
            "greatest(node, asker.node) AS left", "least(node, asker.node) AS right"
        )
    )


def _prefix_postings(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    The overlap is then at most that shingle plus the more frequent ones, which bounds the other
    set's size.
    """
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    postings = salted_join(
        postings,
        shared_shingles,
        "shingle",
        "node",
        hot=find_hot_keys(shared_shingles, "shingle"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_overlap = F.row_number().over(frequency_window).cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = (
        postings.withColumn("most_shared", max_overlap)
        .where(f"most_shared * {denominator} >= size * {numerator}")
        .withColumn(
            "largest_partner",
            F.expr(f"most_shared * {numerator + denominator} div {numerator} - size"),
        )
    )
    return materialize(
        prefixes.select("shingle", "node", "size", "largest_partner"), "prefixes"
    )


def _with_centres(prefixes: DataFrame, clusters: DuplicateClusters) -> DataFrame:
    """Keep the postings that could match another cluster and add each shingle's `centre`.

    The centre is the set with the fewest rarer shingles in the cluster where the shingle is most
    frequent.
    """
    centrality = F.struct(F.expr("largest_partner / size").alias("reach"), "node")
    cluster_stats = (
        clusters.with_class(prefixes, "node", "component")
        .groupBy("shingle", "component")
        .agg(
            F.struct(
                F.count("*").alias("sets"), F.max(centrality).alias("centre")
            ).alias("claim"),
            F.min("size").alias("smallest"),
            F.max("largest_partner").alias("widest"),
        )
    )
    cross_cluster_shingles = (
        cluster_stats.groupBy("shingle")
        .agg(
            F.count("*").alias("classes"),
            F.max("claim")["centre"]["node"].alias("centre"),
            F.min("smallest").alias("smallest"),
            F.max("widest").alias("widest"),
        )
        .where("classes > 1")
    )
    joined = salted_join(prefixes, cross_cluster_shingles, "shingle", "node")
    return joined.where(_SIZE_FILTER).select(*prefixes.columns, "centre")
