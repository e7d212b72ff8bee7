"""Queries for outstanding receivables and their settlement schedules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardrecon.operators import receivables, tricard_positions
from cardrecon.queries.common import AS_OF
from cardrecon.schemas import REPORTS
from cardrecon.sources import tricard
from cardrecon.sources.tables import read_table, read_tables


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group each store's unpaid instalments into aging buckets by days overdue."""
    return receivables.aging(_read_open_instalments(spark, data_dir), as_of)


def cash_flow_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each store's daily cash inflow from open card receivables."""
    return receivables.project_cash_flow(_read_open_instalments(spark, data_dir), as_of)


def pledged_receivables(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = receivables.OPERATION_CODES,
) -> DataFrame:
    """Return each store's monthly receivables and the amount not pledged to a lender."""
    reports, overrides = read_tables(spark, data_dir, REPORTS, "antecipacao_override")
    return receivables.pledged_by_month(reports, overrides, codes)


def receivables_month_end(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each store's point-in-time open receivables balance at every month end."""
    return receivables.month_end_balances(
        read_table(spark, data_dir, REPORTS), since, as_of
    )


def settlement_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure settlement delays against the acquirer's forecast payment dates."""
    return receivables.settlement_delay(read_table(spark, data_dir, REPORTS))


def tricard_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts paid, by settlement type, and the open balance per TRICARD sales batch."""
    files = read_table(spark, data_dir, "statement_files")
    return tricard_positions.batch_settlement(
        tricard.parse_accepted_details(files, "VENDA"),
        tricard.parse_accepted_details(files, "FINANCEIRO"),
    )


def tricard_open_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each store's open TRICARD balance across consecutive snapshots."""
    files = read_table(spark, data_dir, "statement_files")
    return tricard_positions.open_position(
        tricard.parse_accepted_details(files, "SALDO")
    )


def _read_open_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, overrides = read_tables(spark, data_dir, REPORTS, "antecipacao_override")
    return receivables.get_open_instalments(reports, overrides)
