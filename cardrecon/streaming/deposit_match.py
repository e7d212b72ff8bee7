"""Incremental daily deposit reconciliation from streams of reports and bank entries."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.functions.money import TOTAL_TYPE, difference, total
from cardrecon.functions.reports import NET_COLUMNS
from cardrecon.operators import deposits
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    LOAD_ORDER,
    STATUS_COLUMNS,
    instalment_key,
)
from cardrecon.settings import BankRules
from cardrecon.storage.scratch import materialize
from cardrecon.storage.warehouse import Transaction, Warehouse
from cardrecon.streaming import sink

REPORT_COLUMNS = (*STATUS_COLUMNS, *NET_COLUMNS)

TABLE = "deposit_match"
SCHEMA = """data_liquidacao date, total_liquido_esperado decimal(25,2), qtd_parcelas bigint,
    entry_count bigint, valor_extrato decimal(25,2), match_status string"""

# Version fields come first so that the newer of two report structs compares greater.
_REPORT_STRUCT = """struct<created_at timestamp_ntz, data_geracao date, file_name string, line_no int,
    id string, data_liquidacao_portal date, valor_liquido decimal(15,2)>"""
SETTLEMENTS = sink.MergeOnReadTable(
    "deposit_match_instalments",
    INSTALMENT_KEY,
    f"nsu string, parcela string, report {_REPORT_STRUCT}, replaced {_REPORT_STRUCT}",
)


def start(
    reports: DataFrame,
    bank_entries: DataFrame,
    warehouse: Warehouse,
    rules: BankRules = BankRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that updates `deposit_match` when either stream has new data.

    When a settlement date changes, the settlement must be retracted from its previous date.
    Spark's streaming aggregations do not emit retractions, so each instalment's latest report is
    stored in a table and only the deltas are applied to the daily totals.
    """
    report = F.struct(*LOAD_ORDER, *deposits.settlement_columns()).alias("report")
    credits = deposits.card_credits(bank_entries, rules).select(
        "bank_date", "valorlancamento"
    )
    events = reports.select(*instalment_key(), report).unionByName(
        credits, allowMissingColumns=True
    )
    with warehouse.transaction() as txn:
        txn.create(TABLE, SCHEMA)
        SETTLEMENTS.create(txn)
    return sink.start(
        events, warehouse, TABLE, partial(_apply_events, rules=rules), every
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return dates with an expected deposit. Dates with only bank credits are stored but omitted."""
    return warehouse.read(TABLE).where("qtd_parcelas > 0").drop("entry_count")


def _apply_events(tables: Transaction, events: DataFrame, rules: BankRules) -> None:
    # Aggregate to one row per instalment and one per bank date in a single pass over the batch.
    aggregated_df = events.groupBy(
        *INSTALMENT_KEY, F.col("bank_date").alias("data_liquidacao")
    ).agg(
        F.max("report").alias("report"),
        F.count("bank_date").alias("entry_count"),
        F.sum("valorlancamento").alias("valor_extrato"),
    )
    aggregated_df = materialize(aggregated_df, "deposit-batch")
    settlement_deltas = _upsert_reports(
        tables, aggregated_df.select(*INSTALMENT_KEY, "report").dropna()
    )
    bank_credits = aggregated_df.select(
        "data_liquidacao", "entry_count", "valor_extrato"
    )

    daily_totals = (
        tables.read(TABLE)
        .unionByName(settlement_deltas, allowMissingColumns=True)
        .unionByName(bank_credits, allowMissingColumns=True)
        .where(F.col("data_liquidacao").isNotNull())
        .groupBy("data_liquidacao")
        .agg(
            total("total_liquido_esperado").alias("total_liquido_esperado"),
            F.zeroifnull(F.sum("qtd_parcelas")).alias("qtd_parcelas"),
            F.zeroifnull(F.sum("entry_count")).alias("entry_count"),
            F.sum("valor_extrato").cast(TOTAL_TYPE).alias("valor_extrato"),
        )
    )
    amount_diff = difference("total_liquido_esperado", "valor_extrato")
    status = deposits.match_status(
        F.col("entry_count") > 0, amount_diff, rules.tolerance
    )
    tables.overwrite(TABLE, daily_totals.withColumn("match_status", status))


def _upsert_reports(tables: Transaction, incoming_df: DataFrame) -> DataFrame:
    """Upsert new or more recent reports and return the resulting deltas to the daily totals."""
    existing_df = SETTLEMENTS.read(tables, only=incoming_df)
    existing_df = existing_df.select(*INSTALMENT_KEY, F.col("report").alias("replaced"))
    updates_df = incoming_df.join(existing_df, INSTALMENT_KEY, "left").where(
        "replaced IS NULL OR report > replaced"
    )
    deltas = F.array(_daily_delta("report", 1), _daily_delta("replaced", -1))
    return SETTLEMENTS.upsert(tables, updates_df).select(F.inline(deltas))


def _daily_delta(report_col: str, sign: int) -> Column:
    """Build the delta to a settlement date's totals from adding (1) or retracting (-1) a report."""
    return F.struct(
        F.col(f"{report_col}.data_liquidacao_portal").alias("data_liquidacao"),
        (F.col(f"{report_col}.valor_liquido") * sign).alias("total_liquido_esperado"),
        F.lit(sign).alias("qtd_parcelas"),
    )
