"""Group stores that share a company or bank account, using connected components."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.storage.scratch import materialize, materialize_with_metrics

_BANK_ACCOUNT_COLUMNS = ["banco", "agencia", "conta"]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` label that two nodes share if and only if a path connects them.

    `nodes` has a `node` column, and `edges` has `left` and `right`. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node in its
    neighbourhood, with a new seed per iteration. Paths of any length contract in a logarithmic
    number of iterations, the graph never grows, and a node's neighbours are aggregated without
    being collected in a single task.
    """
    labelled_nodes = nodes.withColumn("component", F.col("node"))
    for iteration in count():
        edges = (
            edges.where("left != right")
            .select(F.inline(_bidirectional_edges()))
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            edges, "component-edges", edges=F.count("*")
        )
        if metrics["edges"] == 0:
            return labelled_nodes

        representative = F.min(
            F.least(_with_hash("left", iteration), _with_hash("right", iteration))
        )
        node_mapping = edges.groupBy(F.col("left").alias("merged")).agg(
            representative["node"].alias("into")
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "left", node_mapping), "right", node_mapping
        )
        labelled_nodes = _relabel_nodes(labelled_nodes, "component", node_mapping)


def _bidirectional_edges() -> Column:
    reversed_edge = F.struct(F.col("right").alias("left"), F.col("left").alias("right"))
    return F.array(F.struct("left", "right"), reversed_edge)


def _with_hash(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def _relabel_nodes(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        node_mapping.withColumnRenamed("merged", node_col), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("into", node_col)).drop("into")


def assign_payment_groups(reports: DataFrame, stores: DataFrame) -> DataFrame:
    """Assign each store to its reconciliation group, identified by the group's lowest store ID."""
    store_id = F.col("identificacao_loja").alias("node")
    has_full_account = (
        (F.col("banco") != "") & (F.col("agencia") != "") & (F.col("conta") != "")
    )
    account_key = F.when(has_full_account, F.array(*_BANK_ACCOUNT_COLUMNS)).alias(
        "link"
    )
    account_links = (
        reports.groupBy(store_id, *_BANK_ACCOUNT_COLUMNS)
        .count()
        .select("node", account_key, "count")
    )
    tax_id = F.col("cnpj_ec_pagamento")
    company_links = stores.select(
        store_id, F.when(tax_id != "", F.array(tax_id)), F.lit(0)
    )
    links = materialize(account_links.union(company_links), "store-links")

    # Connect each store to one hub store per link to avoid generating an edge for every pair.
    hubs = links.groupBy("link").agg(F.min("node").alias("right"))
    edges = links.join(hubs, "link").select(F.col("node").alias("left"), "right")
    nodes = links.groupBy("node").agg(F.sum("count").alias("count"))
    members = materialize(connected_components(nodes, edges), "store-components")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("store_count"),
        F.sum("count").alias("report_count"),
    )
    return members.join(groups, "component").select(
        F.col("node").alias("identificacao_loja"),
        "group_id",
        "store_count",
        "report_count",
    )
