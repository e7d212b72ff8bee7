"""Ingest statement files as they arrive and refresh the reconciliation after loading."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.operators.ledger import filter_pending_files
from cardrecon.plans.load import load_statements
from cardrecon.plans.refresh import refresh
from cardrecon.schemas import LEDGER, REFRESH_DUE
from cardrecon.settings import BankRules, StatementRules
from cardrecon.sources.folders import read_files
from cardrecon.sources.lines import filter_by_family
from cardrecon.storage.scratch import materialize_keys, job_scope, materialize
from cardrecon.storage.warehouse import Transaction, Warehouse
from cardrecon.streaming import sink
from cardrecon.streaming.inputs import list_skipped_files

TABLE = "streamed_files"
SCHEMA = """file_name string, family string, status string, reason string, rows_loaded bigint,
    amount_loaded decimal(25,2)"""

_FIRST_VERSION_KEY = f"{TABLE}.first_version"


def start(
    files: DataFrame,
    warehouse: Warehouse,
    read_bank_entries: Callable[[], DataFrame],
    read_overrides: Callable[[], DataFrame],
    clock: Callable[[], datetime] = datetime.now,
    rules: StatementRules = StatementRules(),
    bank_rules: BankRules = BankRules(),
    archive: bool = False,
    every: str | None = None,
    keep_versions: int | None = None,
    drop_folder: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that loads pending statements and logs them in `streamed_files`.

    New stores are detected against the store dimension as of the job's first start, so results do
    not depend on arrival order or restarts. Bank entries and overrides are reloaded for each
    refresh. If `keep_versions` is set, the job vacuums its own folders that are not referenced by
    that many recent versions; each batch commits up to three versions.

    Set `drop_folder` to the source folder of `files` to also process empty and hidden files, which
    Spark's file source skips. The folder is checked for these at startup and after each batch.
    """
    with warehouse.transaction() as txn:
        txn.create(TABLE, SCHEMA)
        first_version = txn.marks.setdefault(_FIRST_VERSION_KEY, txn.version)
    known_stores = warehouse.snapshot(first_version).read("loja")

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        pending_df = filter_pending_files(
            _deduplicate_by_file_name(batch_df), txn.read(LEDGER)
        )
        result = load_statements(txn, pending_df, clock(), rules, archive, known_stores)
        txn.append(TABLE, result.summary())

    def load_skipped_files(txn: Transaction) -> None:
        skipped_df = filter_by_family(list_skipped_files(warehouse.spark, drop_folder))
        if skipped_df.isEmpty():
            return
        unprocessed_df = skipped_df.join(
            txn.read(TABLE).select("file_name"), "file_name", "left_anti"
        )
        pending_df = filter_pending_files(unprocessed_df, txn.read(LEDGER))
        if not pending_df.isEmpty():
            load_batch(
                txn, materialize(read_files(pending_df, tolerant=True), "skipped-files")
            )

    def after_batch() -> None:
        if drop_folder:
            with warehouse.transaction() as txn:
                load_skipped_files(txn)
        if warehouse.snapshot().marks.get(REFRESH_DUE):
            refresh(
                warehouse, read_bank_entries(), read_overrides(), clock(), bank_rules
            )
        if keep_versions is not None:
            warehouse.free_unused(keep_versions)

    if drop_folder:
        with job_scope(warehouse.spark):
            after_batch()
    return sink.start(
        filter_by_family(files), warehouse, TABLE, load_batch, every, after_batch
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per file that the job has attempted to load."""
    return warehouse.read(TABLE)


def _deduplicate_by_file_name(batch_df: DataFrame) -> DataFrame:
    """Keep the latest file per name. Duplicate names only occur when reading from subfolders."""
    if "file_path" not in batch_df.columns:
        return batch_df
    latest_path = F.max(F.struct("arrived_at", "file_path"))["file_path"].alias(
        "file_path"
    )
    latest_df = batch_df.groupBy("file_name").agg(latest_path).select("file_path")
    return batch_df.join(
        materialize_keys(latest_df, "last-arrivals"), "file_path", "left_semi"
    )
