"""Daily pipeline: find pending statement files, load them and refresh the reconciliation."""

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.operators import inventory
from cardrecon.operators.ledger import LOADED
from cardrecon.plans.load import LoadResult, load_statements
from cardrecon.plans.maintenance import delete_incomplete_loads
from cardrecon.plans.refresh import refresh
from cardrecon.schemas import ARCHIVE, LEDGER, REFRESH_DUE, WITHDRAWN
from cardrecon.settings import BankRules, StatementRules
from cardrecon.sources.deliveries import (
    ARCHIVED,
    REMOTE,
    StatementSource,
    exclude_archived_copies,
)
from cardrecon.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from cardrecon.storage.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


class FailedFilesError(RuntimeError):
    """Raised when a run completed but some files were rejected or could not be fetched."""


@dataclass(frozen=True)
class WorkList:
    """The files to load, their contents, and the loaded files missing from the archive."""

    planned: DataFrame
    planned_count: int
    contents: DataFrame
    out_of_sync: DataFrame
    out_of_sync_count: int


@dataclass(frozen=True)
class RunReport:
    """The result of a run. `refresh_counts` is None if the refresh was skipped."""

    work: WorkList
    load: LoadResult
    refresh_counts: DataFrame | None = None
    elapsed_seconds: float | None = None

    @property
    def totals(self) -> dict[str, int]:
        """The `processed`, `failed` and `total` file counts."""
        processed = self.load.files_loaded
        total = self.work.planned_count
        return {"processed": processed, "failed": total - processed, "total": total}

    def files(self) -> DataFrame:
        """Return the source location, `outcome` and loaded row count of each planned file."""
        results = self.load.summary().select("file_name", "status", "rows_loaded")
        status = F.col("status")
        outcome = F.when(status.isNull(), "unavailable").when(
            status == LOADED, "loaded"
        )
        return self.work.planned.join(results, "file_name", "left").select(
            "file_name",
            "family",
            F.when(F.col("is_archived"), ARCHIVED)
            .otherwise(REMOTE)
            .alias("fetched_from"),
            outcome.otherwise("rejected").alias("outcome"),
            F.zeroifnull("rows_loaded").alias("rows_loaded"),
        )

    def files_and_losses(self) -> DataFrame:
        """Return `files` plus the loaded files missing from the archive. The result is cached."""
        return self._files_and_losses

    @cached_property
    def _files_and_losses(self) -> DataFrame:
        missing_files = self.work.out_of_sync.withColumn(
            "outcome", F.lit(inventory.OUT_OF_SYNC)
        )
        all_files = self.files().unionByName(missing_files, allowMissingColumns=True)
        return materialize(all_files.fillna({"rows_loaded": 0}), "run-report")

    def save(self, warehouse: Warehouse, folder: str | None = None) -> dict[str, Any]:
        """Write `files_and_losses` as CSV, by default under the warehouse's `run_reports`.

        Returns the run summary: file totals, refresh counts, elapsed time and the `report` path.
        """
        run_name = f"{self.load.judged.run_at:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        folder = folder or f"{warehouse.root}/run_reports/{run_name}"
        self.files_and_losses().write.csv(folder, header=True)
        counts = (
            {} if self.refresh_counts is None else self.refresh_counts.first().asDict()
        )
        return (
            self.totals
            | counts
            | {"report": folder, "elapsed_seconds": self.elapsed_seconds}
        )

    def raise_for_failures(self) -> None:
        """Raise `FailedFilesError` if any file failed, so that a scheduler can flag the run."""
        totals = self.totals
        if totals["failed"]:
            raise FailedFilesError(
                f"{totals['failed']} of {totals['total']} files failed"
            )


def run(
    warehouse: Warehouse,
    source: StatementSource,
    bank_entries: DataFrame,
    overrides: DataFrame,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    bank_rules: BankRules = BankRules(),
    trial: bool = False,
    always_refresh: bool = False,
) -> RunReport:
    """Load pending files and refresh the reconciliation if any were loaded since the last refresh.

    An invalid file never blocks the others. A `trial` run does everything except archive the files.
    `always_refresh` picks up new bank entries and overrides even when no statements were loaded.
    """
    start_time, counts = time.monotonic(), None
    report = load_pending_files(warehouse, source, run_at, rules, archive=not trial)
    if always_refresh or warehouse.snapshot().marks.get(REFRESH_DUE):
        counts = refresh(warehouse, bank_entries, overrides, run_at, bank_rules)
    return RunReport(
        report.work, report.load, counts, round(time.monotonic() - start_time, 1)
    )


def resume(
    warehouse: Warehouse,
    source: StatementSource,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    archive: bool = False,
) -> RunReport:
    """Recover from a load that wrote facts but no ledger entries, using only persisted state."""
    with warehouse.transaction() as tables:
        delete_incomplete_loads(tables)
    return load_pending_files(warehouse, source, run_at, rules, archive)


def load_pending_files(
    warehouse: Warehouse,
    source: StatementSource,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    archive: bool = False,
) -> RunReport:
    """Load the files selected by `work_list` in one transaction."""
    with warehouse.transaction() as tables:
        work = work_list(tables, source)
        report = RunReport(
            work, load_statements(tables, work.contents, run_at, rules, archive)
        )
    if work.out_of_sync_count:
        log.warning(
            "%d loaded files are missing from the archive", work.out_of_sync_count
        )
    log.info(
        "%(processed)d files loaded, %(failed)d failed, %(total)d in all", report.totals
    )
    return report


def work_list(tables: Snapshot, source: StatementSource) -> WorkList:
    """Find the files to load by comparing the source and the warehouse archive with the ledger.

    The source's archived copies of withdrawn files are excluded because they contain stale facts.
    """
    if WITHDRAWN in tables.tables and tables.has_data(WITHDRAWN):
        source = exclude_archived_copies(source, tables.read(WITHDRAWN))
    archive_listing = tables.read(ARCHIVE).select(
        F.col("file_name").alias("file_path"),
        F.lit(ARCHIVED).alias("folder"),
        "size_bytes",
        F.col("arrived_at").alias("modified_at"),
    )
    decisions = inventory.classify(
        source.listing.unionByName(archive_listing), tables.read(LEDGER)
    )
    is_planned = F.col("decision") == inventory.PROCESS
    is_out_of_sync = F.col("decision") == inventory.OUT_OF_SYNC
    decisions, metrics = materialize_with_metrics(
        decisions.where(is_planned | is_out_of_sync),
        "work-list",
        planned=F.count_if(is_planned),
        archived=F.count_if(is_planned & F.col("is_archived")),
        out_of_sync=F.count_if(is_out_of_sync),
    )

    planned = decisions.where(is_planned).select("file_name", "family", "is_archived")
    file_names = planned.select("file_name")
    archived_files = tables.tables[ARCHIVE].only([]).read(tables.spark)
    if metrics["archived"]:
        archived_files = tables.lookup(ARCHIVE, file_names)
    names_to_fetch = file_names.join(
        archived_files.select("file_name"), "file_name", "left_anti"
    )
    fetched = source.fetch(broadcast_if_small(names_to_fetch, metrics["planned"]))
    contents = fetched.unionByName(archived_files.drop("size_bytes"))
    out_of_sync = decisions.where(is_out_of_sync).select("file_name")
    return WorkList(
        planned, metrics["planned"], contents, out_of_sync, metrics["out_of_sync"]
    )
