"""Current instalment state, status history and per-sale reconciliation, derived from reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import difference, total
from cardrecon.functions.reports import (
    FORECAST,
    SETTLED,
    SETTLED_EARLY,
    has_status,
    net_amount,
    payment_count,
)
from cardrecon.operators.ordered_groups import (
    SKEW_THRESHOLD_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    ISSUE_ORDER,
    LOAD_ORDER,
    group_by_instalment,
    instalment_key,
    latest_struct,
    get_latest_per_instalment,
)
from cardrecon.settings import BankRules


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each instalment's latest report, with its total and last-load report counts."""
    report_columns = [
        "identificacao_loja",
        "codigo_produto",
        "tipo_lancamento",
        "data_lancamento",
        net_amount().alias("valor_liquido"),
        "file_name",
        "line_no",
    ]
    loads = reports.groupBy(*instalment_key(), "created_at").agg(
        latest_struct(*report_columns, order=ISSUE_ORDER).alias("report"),
        F.count("*").alias("tied_count"),
    )
    instalments = loads.groupBy(*INSTALMENT_KEY).agg(
        F.max_by(F.struct("report", "tied_count"), "created_at").alias("last_load"),
        F.sum("tied_count").alias("report_count"),
    )
    return instalments.select(
        *INSTALMENT_KEY, "last_load.report.*", "report_count", "last_load.tied_count"
    )


def get_latest_forecasts(reports: DataFrame) -> DataFrame:
    """Return the latest forecast payment date for each instalment that ever had a forecast."""
    due_date = F.col("data_lancamento").alias("data_prevista_pagamento")
    return get_latest_per_instalment(reports.where(has_status(FORECAST)), due_date)


def stale_statuses(reports: DataFrame) -> DataFrame:
    """Find instalments whose last loaded and last issued reports differ in status or date."""

    def latest_status(prefix: str, order: tuple[str, ...]) -> Column:
        return latest_struct(
            F.col("tipo_lancamento").alias(f"{prefix}_status"),
            F.col("data_lancamento").alias(f"{prefix}_date"),
            F.col("file_name").alias(f"{prefix}_file"),
            order=order,
        ).alias(prefix)

    statuses = group_by_instalment(reports).agg(
        latest_status("loaded", LOAD_ORDER), latest_status("issued", ISSUE_ORDER)
    )
    statuses = statuses.select(*INSTALMENT_KEY, "loaded.*", "issued.*")
    return statuses.where(
        "loaded_status != issued_status OR loaded_date != issued_date"
    )


def status_history(
    reports: DataFrame, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per instalment state and its validity period.

    A state is a status, date and net amount. Consecutive reports with the same state are merged.
    """
    state_columns = ["tipo_lancamento", "data_lancamento", "valor_liquido"]
    state = F.struct(*state_columns)
    events = reports.withColumn("valor_liquido", net_amount())
    events = events.select(*instalment_key(), *LOAD_ORDER, *state_columns)

    def build_history(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        changes = (
            groups.with_neighbours(df, state)
            .where(~state.eqNullSafe(F.col("previous")))
            .withColumn("reports_left", F.col("group_size") - F.col("position") + 1)
        )
        reports_after_state = F.coalesce("following.reports_left", F.lit(0))
        return groups.with_neighbours(
            changes, F.struct("created_at", "reports_left")
        ).select(
            *INSTALMENT_KEY,
            F.col("position").cast("int").alias("state_no"),
            *state_columns,
            (F.col("reports_left") - reports_after_state).alias("report_count"),
            F.col("created_at").alias("valid_from"),
            F.col("following.created_at").alias("valid_to"),
        )

    return apply_to_ordered_groups(
        events, INSTALMENT_KEY, LOAD_ORDER, build_history, heavy_rows=heavy_rows
    )


def sale_reconciliation(
    reports: DataFrame, tolerance: Decimal = BankRules.tolerance
) -> DataFrame:
    """Check whether each sale's instalments are complete, sum to its net amount and are settled."""
    instalments = get_latest_per_instalment(
        reports,
        *LOAD_ORDER,
        "tipo_lancamento",
        net_amount().alias("net"),
        F.col("valor_liquido_venda").alias("sale_net"),
        payment_count().alias("instalments_expected"),
    )
    is_open = ~has_status(SETTLED, SETTLED_EARLY)
    sales = instalments.groupBy("nsu").agg(
        latest_struct("sale_net", "instalments_expected").alias("sale"),
        F.count("*").alias("instalments_seen"),
        total("net", has_status(SETTLED)).alias("settled_net"),
        total("net", has_status(SETTLED_EARLY)).alias("early_net"),
        total("net", is_open).alias("open_net"),
        F.bool_or(is_open).alias("has_open"),
    )
    net_gap = difference("sale.sale_net", F.expr("settled_net + early_net + open_net"))
    reconciliation_status = (
        F.when(
            F.col("instalments_seen") != F.col("sale.instalments_expected"),
            "incomplete",
        )
        .when(F.abs(net_gap) >= tolerance, "mismatch")
        .when(F.col("has_open"), "open")
        .otherwise("settled")
    )
    return sales.select(
        "nsu",
        "sale.*",
        "instalments_seen",
        "settled_net",
        "early_net",
        "open_net",
        net_gap.alias("net_gap"),
        reconciliation_status.alias("verdict"),
    )
