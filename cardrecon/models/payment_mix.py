"""Segment stores by payment method mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.operators.versions import get_latest_per_sale
from cardrecon.storage.scratch import materialize, materialize_with_metrics

SHARE_COLUMNS = ["debit_share", "voucher_share", "instalment_share"]

_SEEDS = range(20)
_MOST_ITERATIONS = 1000


def compute_store_mix(reports: DataFrame) -> DataFrame:
    """Return each store's sale count and its shares of debit, voucher and instalment sales."""
    sales = get_latest_per_sale(
        reports, "identificacao_loja", "tipo_produto", "numero_total_parcelas"
    )
    payment_conditions = [
        F.col("tipo_produto") == "D",
        F.col("tipo_produto") == "V",
        ~F.col("numero_total_parcelas").isin("0", "1", ""),
    ]
    shares = [
        (F.count_if(cond) / F.count("*")).alias(name)
        for name, cond in zip(SHARE_COLUMNS, payment_conditions)
    ]
    return sales.groupBy("identificacao_loja").agg(
        F.count("*").alias("sale_count"), *shares
    )


def segment_stores(store_mix: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster stores with k-means and add `segment_no`, ordered by each segment's lowest store ID.

    If there are at most `num_segments` distinct mixes, each becomes its own segment.
    """
    store_mix = materialize(store_mix, "payment-mix")
    points = store_mix.groupBy(*SHARE_COLUMNS).agg(
        F.count("*").alias("stores"), F.min("identificacao_loja").alias("least_store")
    )
    points, metrics = materialize_with_metrics(
        points, "mix-points", points=F.count("*")
    )
    if metrics["points"] <= num_segments:
        clustered = points.withColumn("cluster", F.col("least_store"))
    else:
        clustered = _k_means(points, num_segments)

    clusters = clustered.groupBy("cluster").agg(
        F.min("least_store").alias("least_store")
    )
    segment_no = F.row_number().over(Window.orderBy("least_store")).alias("segment_no")
    segmented = clustered.join(
        F.broadcast(clusters.select("cluster", segment_no)), "cluster"
    )
    return store_mix.join(segmented, SHARE_COLUMNS).select(
        *store_mix.columns, "segment_no"
    )


def _k_means(points: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means, retrying with a new seed if it fails to converge or leaves a cluster empty."""
    # Seeded centroid initialization is reproducible only if the row order is deterministic.
    sorted_points = points.orderBy(*SHARE_COLUMNS)
    vectors = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        sorted_points
    )
    estimator = KMeans(
        k=num_segments,
        initSteps=num_segments,
        weightCol="stores",
        predictionCol="cluster",
        maxIter=_MOST_ITERATIONS,
        tol=1e-9,
    )
    for seed in _SEEDS:
        model = estimator.setSeed(seed).fit(vectors)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MOST_ITERATIONS:
            return model.transform(vectors).drop("features")
    raise RuntimeError(f"k-means did not converge on {num_segments} non-empty segments")
