"""Queries for approximate statistics, store segmentation and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardrecon.models import early_settlement, fee_rates, payment_mix, seasonal_sales
from cardrecon.operators import sketches, store_groups
from cardrecon.schemas import REPORTS
from cardrecon.sources.tables import read_table, read_tables


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale and card counts per brand, by month and overall."""
    return sketches.estimate_distinct_sales(read_table(spark, data_dir, REPORTS))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail fee rate quantiles by product and month."""
    return sketches.estimate_fee_quantiles(read_table(spark, data_dir, REPORTS))


def approx_frequent_cards(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequent cards across all reports, using `share` as the frequency threshold."""
    return sketches.find_frequent_cards(read_table(spark, data_dir, REPORTS), share)


def store_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores linked directly or transitively by a shared paying company or bank account."""
    return store_groups.assign_payment_groups(
        *read_tables(spark, data_dir, REPORTS, "loja")
    )


def store_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster stores by their mix of debit, voucher and instalment sales."""
    return payment_mix.segment_stores(
        payment_mix.compute_store_mix(read_table(spark, data_dir, REPORTS)), segments
    )


def fee_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's base rate and surcharge per additional instalment from actual fees."""
    return fee_rates.fit(read_table(spark, data_dir, REPORTS))


def early_settlement_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the early settlement probability and actual outcome per recent credit instalment."""
    return early_settlement.predict(read_table(spark, data_dir, REPORTS), train_before)


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 1, 1),
    train_until: date = date(2025, 2, 28),
    forecast_until: date = date(2025, 6, 29),
) -> DataFrame:
    """Return predicted and actual sales per brand for each day after the training period."""
    reports = read_table(spark, data_dir, REPORTS)
    daily_sales = seasonal_sales.daily_sales(reports, train_from, forecast_until)
    return seasonal_sales.forecast(daily_sales, train_until)
