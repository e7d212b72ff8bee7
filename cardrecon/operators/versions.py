"""Deduplicate reports to the latest version per instalment or sale.

Uses an aggregate rather than a window to handle skew: with map-side partial aggregation, even an
instalment with a very large number of reports shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardrecon.functions.reports import FORECAST, has_status

# Instalment key column names, shared by all derived tables.
INSTALMENT_KEY = ["nsu", "parcela"]

# Reports are ordered by load time; the other columns are only tie-breakers.
ISSUE_ORDER = ("data_geracao", "file_name", "line_no", "id")
LOAD_ORDER = ("created_at", *ISSUE_ORDER)

# Columns required to determine an instalment's latest status.
STATUS_COLUMNS = (
    "nsu_host_transacao",
    "numero_parcela",
    *LOAD_ORDER,
    "tipo_lancamento",
    "data_lancamento",
)


def instalment_key() -> list[Column]:
    """Return the instalment key columns as `nsu` and `parcela`. The key excludes the store."""
    return [
        F.col("nsu_host_transacao").alias("nsu"),
        F.col("numero_parcela").alias("parcela"),
    ]


def group_by_instalment(reports: DataFrame) -> GroupedData:
    """Group reports by instalment key."""
    return reports.groupBy(*instalment_key())


def latest_struct(
    *columns: Column | str,
    where: Column | None = None,
    order: Sequence[str] = LOAD_ORDER,
) -> Column:
    """Aggregate to a struct of `columns` from the latest report matching `where`, or null."""
    version = F.struct(*order)
    return F.max_by(
        F.struct(*columns), version if where is None else F.when(where, version)
    )


def latest_forecast_date() -> Column:
    """Aggregate to the payment date of the latest forecast, even if a settlement followed it."""
    return latest_struct("data_lancamento", where=has_status(FORECAST))[
        "data_lancamento"
    ]


def get_latest_per_instalment(
    reports: DataFrame,
    *columns: Column | str,
    keep_if: Column | None = None,
    order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return `nsu`, `parcela` and `columns` from each instalment's latest report.

    If that report fails `keep_if`, the instalment is dropped, with no fallback to an older report.
    """
    return _get_latest_per_group(group_by_instalment(reports), columns, keep_if, order)


def get_latest_per_sale(
    reports: DataFrame, *columns: Column | str, keep_if: Column | None = None
) -> DataFrame:
    """Return `nsu` and `columns` from each sale's latest report across all of its instalments.

    `keep_if` behaves as in `get_latest_per_instalment`.
    """
    grouped_by_sale = reports.groupBy(F.col("nsu_host_transacao").alias("nsu"))
    return _get_latest_per_group(grouped_by_sale, columns, keep_if, LOAD_ORDER)


def _get_latest_per_group(
    grouped_reports: GroupedData,
    columns: Sequence[Column | str],
    keep_if: Column | None,
    order: Sequence[str],
) -> DataFrame:
    # Null out reports that fail `keep_if`, keeping only their sort key, to reduce shuffle size.
    report = (
        F.struct(*columns) if keep_if is None else F.when(keep_if, F.struct(*columns))
    )
    latest_reports = grouped_reports.agg(
        F.max_by(report, F.struct(*order)).alias("report")
    )
    return (
        latest_reports.where("report IS NOT NULL")
        .select("*", "report.*")
        .drop("report")
    )
