"""Track each instalment's current status and forecast date, allowing for out-of-order reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.functions.reports import NET_COLUMNS, net_amount
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    STATUS_COLUMNS,
    group_by_instalment,
    latest_struct,
    latest_forecast_date,
)
from cardrecon.storage.warehouse import Warehouse
from cardrecon.streaming import sink

REPORT_COLUMNS = (*STATUS_COLUMNS, *NET_COLUMNS)

STATES = sink.MergeOnReadTable(
    "instalment_state",
    INSTALMENT_KEY,
    """nsu string, parcela string, portal_last_status string, portal_last_status_at timestamp_ntz,
    data_lancamento date, valor_liquido decimal(15,2), data_prevista_pagamento date,
    report_count bigint""",
)


def start(
    reports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains the `instalment_state` table.

    Uses the same aggregation as the batch job, which orders reports by version. A late-arriving
    older report is therefore counted but does not overwrite newer state.
    """
    latest_report = latest_struct(
        F.col("tipo_lancamento").alias("portal_last_status"),
        F.col("created_at").alias("portal_last_status_at"),
        "data_lancamento",
        net_amount().alias("valor_liquido"),
    )
    states = group_by_instalment(reports).agg(
        latest_report.alias("report"),
        latest_forecast_date().alias("data_prevista_pagamento"),
        F.count("*").alias("report_count"),
    )
    with warehouse.transaction() as txn:
        STATES.create(txn)
    return sink.start(
        states.select("*", "report.*"), warehouse, STATES.name, STATES.upsert, every
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the current state, with one row per instalment seen so far."""
    return STATES.read(warehouse.snapshot())
