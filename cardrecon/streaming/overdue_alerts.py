"""Alerts for forecast instalments whose settlement is not reported in time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.functions.reports import FORECAST, SETTLED, SETTLED_EARLY, has_status
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    STATUS_COLUMNS,
    group_by_instalment,
    latest_struct,
)
from cardrecon.storage.warehouse import Warehouse
from cardrecon.streaming import sink

REPORT_COLUMNS = (*STATUS_COLUMNS, "identificacao_loja")

ALERTS = sink.MergeOnReadTable(
    "overdue_alerts",
    INSTALMENT_KEY,
    """nsu string, parcela string, identificacao_loja string, due_date date,
    closed_at timestamp_ntz, raised_on date""",
)


def start(
    reports: DataFrame,
    warehouse: Warehouse,
    grace_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that maintains the `overdue_alerts` table.

    Each alert is stored in advance with its `raised_on` date, so it fires on that date even if no
    further report arrives. A later report may reschedule the alert, close it, or retract it by
    showing that the settlement was on time.
    """
    due_date = F.col("data_lancamento").alias("due_date")
    settled_at = F.when(has_status(SETTLED, SETTLED_EARLY), F.col("created_at"))
    instalments = group_by_instalment(reports).agg(
        latest_struct("identificacao_loja", due_date, where=has_status(FORECAST)).alias(
            "forecast"
        ),
        F.min(settled_at).alias("closed_at"),
    )
    first_overdue_date = F.date_add("forecast.due_date", grace_days + 1)
    is_overdue = F.col("closed_at").isNull() | (
        F.col("closed_at").cast("date") >= first_overdue_date
    )
    alerts = instalments.where(F.col("forecast").isNotNull()).select(
        *INSTALMENT_KEY,
        "forecast.*",
        "closed_at",
        F.when(is_overdue, first_overdue_date).alias("raised_on")
    )
    with warehouse.transaction() as txn:
        ALERTS.create(txn)
    return sink.start(alerts, warehouse, ALERTS.name, ALERTS.upsert, every)


def read(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return alerts raised on or before `as_of`. Those with a null `closed_at` are still open."""
    return (
        ALERTS.read(warehouse.snapshot())
        .where(F.col("raised_on") <= as_of)
        .drop("raised_on")
    )
