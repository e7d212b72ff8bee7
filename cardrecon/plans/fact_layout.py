"""Partition layout of the fact tables, which lets reads by month or by file avoid a full scan.

Each partition is a directory whose label describes the rows it can contain:

- `2025-11-01`: facts loaded by the daily run on that day, sorted by date.
- `2024-03_2024-03-02_2025-03-05`: facts dated March 2024, from files whose ledger load date falls
  between those two dates. Rows are clustered by file.
- `2024-03`: that month's facts from all other files. Every lookup by file scans this partition.

Instalments are reported for about a year after the sale, so a file's facts span about a year of
partitions regardless of the size of the history.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.audit import local_timestamp_lit
from cardrecon.operators import ledger
from cardrecon.schemas import FACT_DATE_COLUMNS, LEDGER, REFRESH_DUE
from cardrecon.storage.scratch import (
    broadcast_if_small,
    materialize_keys,
    materialize_with_metrics,
)
from cardrecon.storage.warehouse import Snapshot, Warehouse


def import_history(warehouse: Warehouse, name: str, facts: DataFrame) -> None:
    """Backfill facts from another system, unchanged, in one batch per month of `created_at`.

    The facts are read and written once. Each month is then committed separately, oldest first,
    without rewriting earlier facts. An interrupted import resumes after its last committed month,
    so rerun it with the same facts.
    """
    snapshot = warehouse.snapshot()
    watermark_key = f"{name}.imported_through"
    created_month = _month("created_at")
    pending = facts.where(created_month > snapshot.marks.get(watermark_key, ""))
    dated_facts = _with_month_and_load_day(snapshot, name, pending)
    partition = _partition_label(F.trunc("load_day", "month"), F.last_day("load_day"))
    with warehouse.staged(
        name, dated_facts, created_month, partition, "file_id"
    ) as batches:
        months = sorted(batches)
        for month in months:
            with warehouse.transaction() as tables:
                tables.append(name, batches[month])
                tables.marks |= {REFRESH_DUE: True, watermark_key: month}
                if month == months[-1]:
                    del tables.marks[watermark_key]


def plan_compaction(tables: Snapshot, name: str) -> DataFrame:
    """Return all facts in write order, with their partition label in the `piece` column.

    Each month becomes one partition. The latest day's load is kept separate because it is the most
    likely to be withdrawn. The range partitioning key ends in `id`, so that a skewed month or file
    is still written by many tasks.
    """
    dated_facts = _with_month_and_load_day(tables, name, tables.read(name))
    load_days, metrics = materialize_with_metrics(
        dated_facts.select("month", "load_day").distinct(),
        "months-and-load-days",
        latest=F.max("load_day").cast("string"),
    )
    is_latest = F.col("load_day").cast("string") == F.lit(metrics["latest"])
    recency = (
        F.when(is_latest, "latest").when(~is_latest, "earlier").otherwise("unknown")
    )
    days_with_recency = load_days.withColumn("age", recency)
    group_keys = ["month", "age"]
    # At most three rows per calendar month, so this is always safe to broadcast.
    partitions = days_with_recency.groupBy(group_keys).agg(
        _partition_label(F.min("load_day"), F.max("load_day")).alias("piece")
    )
    labelled_facts = dated_facts.withColumn("age", recency).join(
        F.broadcast(partitions), group_keys
    )
    sort_keys = ["piece", "load_day", "file_id"]
    return labelled_facts.repartitionByRange(*sort_keys, "id").sortWithinPartitions(
        *sort_keys
    )


def read_month_facts(tables: Snapshot, name: str, month: date) -> DataFrame:
    """Read the facts for the given date's month, pruning other partitions before file listing."""

    def may_contain_month(label: str) -> bool:
        prefix = label.partition("_")[0]
        is_daily_load = prefix.count("-") == 2
        return is_daily_load or prefix == month.isoformat()[:7]

    start = datetime(month.year, month.month, 1)
    end = (start + timedelta(31)).replace(day=1)
    df = tables.tables[name].where(may_contain_month).read(tables.spark)
    date_col = F.col(FACT_DATE_COLUMNS[name])
    dtype = df.schema[FACT_DATE_COLUMNS[name]].dataType
    lower_bound, upper_bound = (
        local_timestamp_lit(ts).cast(dtype) for ts in (start, end)
    )
    return df.where((date_col >= lower_bound) & (date_col < upper_bound))


def read_file_facts(tables: Snapshot, name: str, file_names: DataFrame) -> DataFrame:
    """Read the facts of these registered files, pruning partitions by load date before listing."""
    files, load_dates = lookup_registered_files(tables, file_names)
    return tables.lookup(name, files.select("file_id"), load_dates.covers)


def lookup_registered_files(
    tables: Snapshot, file_names: DataFrame
) -> tuple[DataFrame, ledger.LoadDateRange]:
    """Return `file_name` and `file_id` of the matching ledger files, and their load date range."""
    files = ledger.get_load_attempts(tables.read(LEDGER)).join(
        file_names, "file_name", "left_semi"
    )
    files, metrics = materialize_with_metrics(
        files, "registered-files", files=F.count("*"), **ledger.load_date_bounds()
    )
    load_dates = ledger.LoadDateRange(metrics["first_day"], metrics["last_day"])
    return broadcast_if_small(files.drop("attempts"), metrics["files"]), load_dates


def _with_month_and_load_day(
    tables: Snapshot, name: str, facts: DataFrame
) -> DataFrame:
    """Add the `month` and `load_day` columns.

    Incomplete loads get a null `load_day`, so they are partitioned separately and can be deleted
    without a large rewrite.
    """
    latest = ledger.deduplicate_by_file_name(tables.read(LEDGER))
    load_days = latest.where(F.col("status_processamento") == ledger.LOADED).selectExpr(
        "nome_arquivo AS file_name",
        "id AS file_id",
        "date(data_processamento) AS load_day",
    )
    joined = facts.join(
        materialize_keys(load_days, "load-days"), ["file_name", "file_id"], "left"
    )
    return joined.withColumn("month", _month(FACT_DATE_COLUMNS[name]))


def _month(column_name: str) -> Column:
    return F.coalesce(
        F.substring(F.col(column_name).cast("string"), 1, 7), F.lit("undated")
    )


def _partition_label(first_day: Column, last_day: Column) -> Column:
    return F.concat_ws("_", "month", first_day, last_day)
