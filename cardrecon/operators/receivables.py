"""Open receivables from the acquirer and settlement delay metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.money import TOTAL_TYPE, difference, ratio, total
from cardrecon.functions.reports import FORECAST, SETTLED, has_status, net_amount
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    group_by_instalment,
    instalment_key,
    latest_struct,
    latest_forecast_date,
    get_latest_per_instalment,
)

# Receivables operation codes that can appear in a statement.
OPERATION_CODES = ("C", "G", "P", "R", "A", "F", "E", "U")


def _receivable_columns() -> list[Column]:
    return [
        F.col("identificacao_loja"),
        F.col("data_lancamento").alias("due_date"),
        net_amount().alias("net"),
    ]


def get_open_instalments(
    reports: DataFrame, overrides: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return instalments whose latest status is forecast and that have no early-payment override.

    Each row has the store, `due_date`, `net` and any `extra_columns` from the latest report.
    """
    forecast = get_latest_per_instalment(
        reports, *_receivable_columns(), *extra_columns, keep_if=has_status(FORECAST)
    )
    return forecast.join(
        overrides.select(*INSTALMENT_KEY).distinct(), INSTALMENT_KEY, "left_anti"
    )


def aging(receivables: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each store's open instalments into aging buckets by days overdue."""
    days_overdue = F.datediff(F.lit(as_of), "due_date")
    age_band = (
        F.when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 60, "31-60")
        .when(days_overdue <= 90, "61-90")
        .otherwise("over_90")
    )
    return receivables.groupBy("identificacao_loja", age_band.alias("age_band")).agg(
        F.count("*").alias("instalment_count"),
        total("net").alias("open_net"),
        F.min("due_date").alias("oldest_due"),
    )


def project_cash_flow(receivables: DataFrame, as_of: date) -> DataFrame:
    """Project each store's daily net inflow after `as_of`, with a running total."""
    daily_totals = (
        receivables.where(F.col("due_date") > as_of)
        .groupBy("identificacao_loja", "due_date")
        .agg(F.count("*").alias("instalment_count"), total("net").alias("expected_net"))
    )
    running_window = Window.partitionBy("identificacao_loja").orderBy("due_date")
    return daily_totals.withColumn(
        "running_net", F.sum("expected_net").over(running_window).cast(TOTAL_TYPE)
    )


def pledged_by_month(
    reports: DataFrame,
    overrides: DataFrame,
    pledge_codes: Sequence[str] = OPERATION_CODES,
) -> DataFrame:
    """Sum the open receivables pledged under `pledge_codes` per store and due month.

    Which operation codes count as a pledge depends on the agreement with the acquirer, so
    `by_code` lists the amount for every code present, including those not in `pledge_codes`.
    """
    operation_col = "tipo_operacao_recebivel"
    amount_col = "valor_operacao_recebivel"
    store_month = [
        "identificacao_loja",
        F.trunc("due_date", "month").alias("due_month"),
    ]
    by_code = (
        get_open_instalments(reports, overrides, operation_col, amount_col)
        .groupBy(*store_month, F.col(operation_col).alias("code"))
        .agg(
            total("net").alias("net"),
            F.count("*").alias("count"),
            total(amount_col).alias("amount"),
        )
    )
    is_pledged = F.col("code").isin(*pledge_codes)
    code_entry = F.when(F.col("code") != "", F.struct("code", "amount"))
    return by_code.groupBy("identificacao_loja", "due_month").agg(
        total("net").alias("open_net"),
        F.sum(F.when(is_pledged, F.col("count")).otherwise(0)).alias("pledged_count"),
        total("amount", is_pledged).alias("pledged_amount"),
        difference(total("net"), total("amount", is_pledged)).alias("free_net"),
        F.sort_array(F.collect_list(code_entry)).alias("by_code"),
    )


def month_end_balances(
    reports: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each store's point-in-time open receivables at every month end in the range.

    Reports are deduplicated to one per instalment and load month. Each is valid until the next,
    so the history is processed once rather than once per month.
    """
    start_month, end_month = (
        F.lit(month.replace(day=1)) for month in (first_month, last_month)
    )
    loaded = reports.where(
        F.col("created_at") < F.add_months(end_month, 1).cast("timestamp_ntz")
    )
    known_from = F.greatest(
        F.trunc(F.col("created_at").cast("date"), "month"), start_month
    )
    monthly_states = loaded.groupBy(
        *instalment_key(), known_from.alias("known_from")
    ).agg(
        latest_struct(
            *_receivable_columns(), has_status(FORECAST).alias("is_open")
        ).alias("state")
    )
    next_known_from = F.lead("known_from").over(
        Window.partitionBy(*INSTALMENT_KEY).orderBy("known_from")
    )
    known_until = F.coalesce(F.add_months(next_known_from, -1), end_month)
    validity_periods = monthly_states.select(
        "state.*", "known_from", known_until.alias("known_until")
    )

    month_offsets = F.sequence(
        F.lit(0), F.months_between("known_until", "known_from").cast("int")
    )
    month_ends = (
        validity_periods.where("is_open")
        .withColumn("months_later", F.explode(month_offsets))
        .withColumn("month_end", F.last_day(F.add_months("known_from", "months_later")))
    )
    return month_ends.groupBy("month_end", "identificacao_loja").agg(
        F.count("*").alias("instalment_count"),
        total("net").alias("open_net"),
        total("net", F.col("due_date") < F.col("month_end")).alias("overdue_net"),
    )


def settlement_delay(reports: DataFrame) -> DataFrame:
    """Summarise the days from the latest forecast date to settlement, per month and product.

    The exact percentile is computed from a histogram of delays, whose size is bounded by the
    date range.
    """
    latest_report = latest_struct(
        has_status(SETTLED).alias("is_settled"), "data_lancamento", "codigo_produto"
    )
    settled = (
        group_by_instalment(reports)
        .agg(
            latest_report.alias("report"), latest_forecast_date().alias("forecast_date")
        )
        .select("report.*", "forecast_date")
        .where("is_settled AND forecast_date IS NOT NULL")
    )
    histogram = settled.groupBy(
        F.trunc("data_lancamento", "month").alias("mes"),
        "codigo_produto",
        F.datediff("data_lancamento", "forecast_date").alias("delay"),
    ).count()

    window = Window.partitionBy("mes", "codigo_produto")
    count, delay = F.col("count"), F.col("delay")
    reaches_p95 = (
        F.sum(count).over(window.orderBy(delay)) * 100 >= F.sum(count).over(window) * 95
    )
    return (
        histogram.withColumn("covers_95", reaches_p95)
        .groupBy("mes", "codigo_produto")
        .agg(
            F.sum(count).alias("instalment_count"),
            F.sum(F.when(delay > 0, count).otherwise(0)).alias("late_count"),
            ratio(F.sum(delay * count), F.sum(count)).alias("mean_delay"),
            F.min(F.when(F.col("covers_95"), delay)).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
