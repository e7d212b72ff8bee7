"""Daily sales and fee totals per product, deduplicating sales that are reported more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.functions.reports import sale_date
from cardrecon.operators.fees import SALE_KEY, sales_aggregates, rollup_aggregates
from cardrecon.storage.warehouse import Transaction, Warehouse
from cardrecon.streaming import sink

REPORT_COLUMNS = (*SALE_KEY, "data_transacao")

TABLE = "daily_fees"
SCHEMA = """sale_date date, codigo_produto string, total_transacoes bigint,
    valor_total decimal(25,2), mdr_nominal decimal(25,2)"""


def start(
    reports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains the `daily_fees` table.

    A sale is new if its earliest and latest batch timestamps are equal. In a stream,
    `current_timestamp` is the micro-batch timestamp and is stable across replays. `dropDuplicates`
    would also work, but causes skew by sending all reports of a hot key to a single task.
    """
    batch_time = F.col("batch_time")
    sales = (
        reports.withColumn("batch_time", F.current_timestamp())
        .groupBy(*REPORT_COLUMNS)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
    )
    with warehouse.transaction() as txn:
        txn.create(TABLE, SCHEMA)
    return sink.start(
        sales.where("is_new"), warehouse, TABLE, _update_daily_totals, every
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the totals, with one row per sale date and product."""
    return warehouse.read(TABLE)


def _update_daily_totals(tables: Transaction, new_sales: DataFrame) -> None:
    batch_totals = new_sales.groupBy(
        sale_date().alias("sale_date"), "codigo_produto"
    ).agg(*sales_aggregates())
    grouped_totals = batch_totals.unionByName(tables.read(TABLE)).groupBy(
        "sale_date", "codigo_produto"
    )
    tables.overwrite(TABLE, grouped_totals.agg(*rollup_aggregates()))
