"""Warehouse maintenance: table setup, compaction and deletion of loaded files."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.operators import ledger, master
from cardrecon.operators.inventory import filter_listing
from cardrecon.operators.versions import INSTALMENT_KEY
from cardrecon.plans import fact_layout
from cardrecon.schemas import (
    ARCHIVE,
    FACT_TABLES,
    INPUT_SCHEMAS,
    LEDGER,
    MASTER,
    REFRESH_DUE,
    STAR_TABLES,
    WAREHOUSE_SCHEMAS,
    WITHDRAWN,
)
from cardrecon.session import run_concurrently
from cardrecon.sources.deliveries import StatementSource
from cardrecon.sources.tables import INPUTS_FOLDER, locate_table
from cardrecon.storage.buckets import BucketSpec
from cardrecon.storage.files import Folder
from cardrecon.storage.scratch import materialize_with_metrics
from cardrecon.storage.warehouse import Snapshot, StoredTable, Transaction


def create_tables(tables: Transaction) -> None:
    """Create any missing tables. Existing tables keep their rows."""
    for name, schema in WAREHOUSE_SCHEMAS.items():
        tables.create(name, schema)


def set_inputs_folder(tables: Transaction, data_dir: str) -> None:
    """Set the directory of the tables supplied by upstream systems, such as the bank statement."""
    tables.marks[INPUTS_FOLDER] = Folder(tables.spark, data_dir).absolute_path()


def register_external_tables(tables: Transaction, data_dir: str, *names: str) -> None:
    """Register tables in `data_dir` as external. They are read in place and never modified."""
    for name in names:
        tables.adopt(name, locate_table(tables.spark, data_dir, name))


def snapshot_source(tables: Transaction, source: StatementSource) -> None:
    """Snapshot the source into `file_listing` and `statement_files`, without loading any facts."""
    files = source.fetch(filter_listing(source.listing).select("file_name"))
    for name, df in {"file_listing": source.listing, "statement_files": files}.items():
        tables.create(name, INPUT_SCHEMAS[name])
        tables.overwrite(name, df)


def reset_tables(tables: Transaction) -> None:
    """Truncate the ledger, dimension and fact tables."""
    for name in STAR_TABLES:
        tables.truncate(name)


def drop_tables(tables: Transaction) -> None:
    """Drop every table created by `create_tables`, leaving the data files in place."""
    for name in WAREHOUSE_SCHEMAS:
        tables.drop(name)


def bucket_master(tables: Transaction, num_buckets: int) -> None:
    """Bucket the master by instalment key, so that a refresh shuffles only new rows.

    Each bucket is processed by one task; aim for a few million instalments per bucket.
    """
    tables.bucket(MASTER, BucketSpec(num_buckets, INSTALMENT_KEY))


def compact(tables: Transaction, *names: str) -> None:
    """Compact tables into a few large files.

    Facts are partitioned by month as described in `fact_layout`. Reports, loads and deletes can
    then prune most partitions, even for a table that was registered as external.
    """
    for name in names:
        df, partition = tables.read(name), None
        if name in FACT_TABLES:
            df = fact_layout.plan_compaction(tables, name)
            partition = F.col("piece")
        elif name == MASTER:
            partition = master.stage_partition()
        elif name == LEDGER:
            partition = F.when(
                F.col("status_processamento") == ledger.LOADED, ledger.LOADED
            )
        tables.overwrite(name, df, partition)


def row_counts(tables: Snapshot, names: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = [
        tables.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in names
    ]
    return reduce(DataFrame.union, counts)


def delete_files(
    tables: Transaction, file_names: DataFrame, from_archive: bool = False
) -> DataFrame:
    """Withdraw files by deleting their ledger rows and the facts that reference those rows.

    Unregistered names are ignored and dimensions are unchanged. The next run reloads the files
    unless `from_archive` is set and they are no longer in the landing directory. An external
    archive is never modified, so its copies are marked as withdrawn instead. Returns `file_name`
    and `file_id` of the deleted files.
    """
    keys, load_dates = fact_layout.lookup_registered_files(tables, file_names)
    delete_args = [
        (name, keys.select("file_id"), load_dates.covers) for name in FACT_TABLES
    ]
    delete_args.append((LEDGER, keys.select(F.col("file_id").alias("id"))))
    operations = [partial(tables.delete, *args) for args in delete_args]
    if from_archive:
        tables.create(WITHDRAWN, WAREHOUSE_SCHEMAS[WITHDRAWN])
        operations.append(partial(tables.delete, ARCHIVE, keys.select("file_name")))
        operations.append(partial(tables.append, WITHDRAWN, keys.select("file_name")))
    run_concurrently(tables.spark, operations)
    tables.marks[REFRESH_DUE] = True
    return keys


def delete_incomplete_loads(tables: Transaction) -> None:
    """Delete orphaned facts from loads that were never recorded as successful in the ledger.

    Partitions labelled with load dates rarely contain orphans and are rescanned only if they do.
    """
    loaded = ledger.get_loaded_files(tables.read(LEDGER))
    is_undated = ledger.LoadDateRange(None, None).covers

    def read_file_ids(partitions: StoredTable, is_dated: bool) -> DataFrame:
        return partitions.read(tables.spark).select(
            "file_id", F.lit(is_dated).alias("is_dated")
        )

    def delete_orphans(name: str) -> None:
        table = tables.tables[name]
        undated = table.where(is_undated)
        dated = table.only(sorted(set(table.folders) - set(undated.folders)))
        file_ids = read_file_ids(dated, True).union(read_file_ids(undated, False))
        file_ids = file_ids.groupBy("file_id").agg(
            F.bool_or("is_dated").alias("is_dated")
        )
        orphans, metrics = materialize_with_metrics(
            file_ids.join(loaded, "file_id", "left_anti"),
            "leftovers",
            dated=F.count_if("is_dated"),
        )
        tables.delete(
            name, orphans.select("file_id"), None if metrics["dated"] else is_undated
        )

    non_empty_tables = [name for name in FACT_TABLES if tables.has_data(name)]
    run_concurrently(
        tables.spark, [partial(delete_orphans, name) for name in non_empty_tables]
    )
    tables.marks[REFRESH_DUE] = True
