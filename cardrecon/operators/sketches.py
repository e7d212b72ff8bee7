"""Approximate aggregates using fixed-size sketches, where exact results need a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.reports import (
    has_positive_gross,
    has_known_card,
    month_label,
    sale_month,
    sale_rate,
)
from cardrecon.operators.versions import get_latest_per_sale

# A theta sketch retains the 2^14 smallest hashes: exact up to that cardinality, with about 0.8%
# error above it. Unlike HyperLogLog, its estimate does not depend on row order.
_THETA_LOG_SIZE = 14
_QUANTILE_ACCURACY = 2_000
_SKETCH_MERGE_GROUPS = 256


def estimate_distinct_sales(reports: DataFrame) -> DataFrame:
    """Estimate distinct sales and cards per brand and month, with a brand rollup as month 'all'."""
    card_number = F.when(has_known_card(), F.col("numero_cartao"))
    monthly_sketches = reports.groupBy(
        "codigo_bandeira", sale_month().alias("month")
    ).agg(
        F.count("*").alias("report_count"),
        F.theta_sketch_agg("nsu_host_transacao", _THETA_LOG_SIZE).alias("sales"),
        F.theta_sketch_agg(card_number, _THETA_LOG_SIZE).alias("cards"),
    )
    period_sketches = monthly_sketches.withColumn(
        "mes", F.explode(F.array(month_label("month"), F.lit("all")))
    )
    return period_sketches.groupBy("codigo_bandeira", "mes").agg(
        F.sum("report_count").alias("report_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sales", _THETA_LOG_SIZE)).alias(
            "sale_estimate"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("cards", _THETA_LOG_SIZE)).alias(
            "card_estimate"
        ),
    )


def estimate_fee_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of the per-sale fee rate, by product and month."""
    columns = ["codigo_produto", sale_month().alias("mes"), sale_rate().alias("rate")]
    sales = get_latest_per_sale(reports, *columns, keep_if=has_positive_gross())
    quantiles = F.percentile_approx("rate", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return sales.groupBy("codigo_produto", "mes").agg(
        F.count("*").alias("sale_count"),
        quantiles[0].alias("p50_rate"),
        quantiles[1].alias("p90_rate"),
        quantiles[2].alias("p99_rate"),
    )


def find_frequent_cards(reports: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every card with at least `min_share` of the reports, and none below half that share.

    A frequent-items sketch with `n` entries has an error of at most `3.5 / n` of the row count,
    here `min_share / 8`. Partial sketches are merged in two stages so no task merges them all.
    """
    sketch_size = round(28 / min_share)
    card_reports = reports.where(has_known_card())
    partial_sketches = card_reports.groupBy(
        F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).agg(
        F.count("*").alias("reports"),
        F.expr(f"approx_top_k_accumulate(numero_cartao, {sketch_size})").alias(
            "sketch"
        ),
    )
    # Without a grouping key, an empty partition emits an empty sketch that Spark cannot serialize.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("reports").alias("total_reports"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    estimated_counts = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {sketch_size})")),
        "total_reports",
    )
    frequent_cards = estimated_counts.where(
        F.col("count") >= F.col("total_reports") * (0.75 * min_share)
    )
    return frequent_cards.toDF("numero_cartao", "report_estimate", "total_reports")
