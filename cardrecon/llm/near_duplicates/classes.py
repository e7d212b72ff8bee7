"""Cluster transitively connected near-duplicate documents and keep one per cluster.

1. One scan computes MinHash signatures. Identical shingle sets are deduplicated into one node.
2. The LSH forest generates candidate pairs.
3. A second scan builds full shingle sets for candidate nodes only, which are used to verify pairs.
4. Dense regions that still contain multiple clusters get an exact search.

The text of non-candidate documents is never shuffled, and no edges or sets are sent to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.near_duplicates import crowds, forest
from cardrecon.llm.near_duplicates.links import DuplicateClusters, pair_nodes
from cardrecon.llm.near_duplicates.shingles import (
    SimilarityConfig,
    shingle_set_struct,
    minhash_struct,
)
from cardrecon.llm.rows import expand_struct, row_key, join_documents, sanitise_text
from cardrecon.llm.spread import salted_join
from cardrecon.storage.scratch import (
    materialize_keys,
    job_scope,
    materialize,
    new_scratch_path,
)


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `row_key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's cluster, and `kept` flags the row with that id.
    Null ids sort last, ties are broken by row content, and exact duplicate rows get identical
    results. A text that is null or has no words never matches another.
    """
    signatures = docs.select(
        row_key(docs), expand_struct(minhash_struct(sanitise_text(), config))
    )
    signatures = materialize(signatures, "signatures")
    scratch_path = new_scratch_path(docs.sparkSession, "class-heads")
    with job_scope(docs.sparkSession):
        representatives = _cluster_representatives(docs, signatures, config)
        representatives.write.parquet(scratch_path)
    representatives = docs.sparkSession.read.schema(representatives.schema).parquet(
        scratch_path
    )

    representative_key = F.coalesce("head", "row_key")
    return salted_join(
        signatures.drop("signature"), representatives, "set_digest", "row_key", "left"
    ).select(
        "row_key",
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's smallest-id row, unmodified and only once even if it is duplicated."""
    representative_keys = (
        find_duplicate_clusters(docs, config).where("kept").select("row_key").distinct()
    )
    return join_documents(representative_keys, docs)


def _cluster_representatives(
    docs: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each `set_digest` to `head`, the smallest row key in its cluster."""
    nodes = (
        signatures.where("size > 0")
        .groupBy("set_digest")
        .agg(F.min("row_key").alias("row_key"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(nodes, "nodes")
    pairs, dense_nodes = forest.search(nodes, config.trees)

    candidate_nodes = pair_nodes(pairs).union(dense_nodes.select("node")).distinct()
    candidate_keys = materialize_keys(
        nodes.join(candidate_nodes, "node").select("row_key", "node"), "proposed"
    )
    texts = (
        docs.select(row_key(docs), "text")
        .join(candidate_keys, "row_key")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        texts.select(
            "node", expand_struct(shingle_set_struct(sanitise_text(), config))
        ),
        "sets",
    )

    clusters = DuplicateClusters(shingle_sets, config.threshold)
    clusters.merge(pairs)
    crowds.merge_dense_regions(dense_nodes, shingle_sets, clusters, config.threshold)

    members = clusters.with_class(nodes.drop("signature"), "node", "component")
    representatives = members.groupBy("component").agg(F.min("row_key").alias("head"))
    return salted_join(members, representatives, "component", "node").select(
        "set_digest", "head"
    )
