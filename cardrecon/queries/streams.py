"""Streaming backfills that replay input tables in micro-batches and return the final table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardrecon.queries.common import AS_OF, create_scratch_warehouse
from cardrecon.schemas import LEDGER, REPORTS
from cardrecon.sources.tables import read_table
from cardrecon.streaming import (
    daily_fees,
    deposit_match,
    instalment_state,
    overdue_alerts,
    statements,
)
from cardrecon.streaming.inputs import replay_table


def incremental_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load the downloaded statements as a stream and return a summary for each attempted file."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, LEDGER, REPORTS, "loja", "produto"
    )
    statements.start(
        replay_table(spark, data_dir, "statement_files", batches),
        warehouse,
        partial(read_table, spark, data_dir, "extrato_juridica"),
        partial(read_table, spark, data_dir, "antecipacao_override"),
    ).awaitTermination()
    return statements.read(warehouse).drop("reason")


def stream_instalment_state(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay all reports and return each instalment's final status and forecast date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports = replay_table(
        spark, data_dir, REPORTS, batches, instalment_state.REPORT_COLUMNS
    )
    instalment_state.start(reports, warehouse).awaitTermination()
    return instalment_state.read(warehouse)


def stream_deposit_match(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay all reports and bank entries and return the daily deposit matches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports = replay_table(
        spark, data_dir, REPORTS, batches, deposit_match.REPORT_COLUMNS
    )
    bank_entries = replay_table(spark, data_dir, "extrato_juridica", batches)
    deposit_match.start(reports, bank_entries, warehouse).awaitTermination()
    return deposit_match.read(warehouse)


def stream_daily_fees(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay all reports and return daily sales and fees per product."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports = replay_table(spark, data_dir, REPORTS, batches, daily_fees.REPORT_COLUMNS)
    daily_fees.start(reports, warehouse).awaitTermination()
    return daily_fees.read(warehouse)


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, batches: int = 3
) -> DataFrame:
    """Replay all reports and return alerts for settlements more than a week overdue."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports = replay_table(
        spark, data_dir, REPORTS, batches, overdue_alerts.REPORT_COLUMNS
    )
    overdue_alerts.start(reports, warehouse).awaitTermination()
    return overdue_alerts.read(warehouse, as_of)
