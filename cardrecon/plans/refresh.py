"""Refresh the reconciliation tables `conciliacao_master` and `deposito_diario`."""

import logging
import time
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardrecon.operators import deposits, master
from cardrecon.schemas import (
    DEPOSITS,
    MASTER,
    REFRESH_DUE,
    REPORTS,
    SCHEMAS,
    SETTLED_DAYS,
)
from cardrecon.settings import BankRules
from cardrecon.storage.scratch import materialize_keys, materialize
from cardrecon.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

_REFRESH_VERSION_PROPERTY = "refreshed_in_version"
# High watermark: the load time of the latest report processed by the refresh.
_LOAD_WATERMARK_PROPERTY = "refreshed_through"


def refresh(
    warehouse: Warehouse,
    bank_entries: DataFrame,
    overrides: DataFrame,
    run_at: datetime,
    rules: BankRules = BankRules(),
    from_scratch: bool = False,
) -> DataFrame:
    """Refresh both tables in one transaction and return the result of `summarize_counts`.

    After normal loads the refresh is incremental: it reads only the added reports, rewrites only
    master partitions with a changed instalment, and applies the deltas to the deposits. After a
    retry has replaced reports, the whole master is rewritten from its existing rows and the new
    reports. The full history is scanned once if reports were deleted without a replacement or are
    not newer than the watermark. A refresh never deletes rows, so use `from_scratch` after
    withdrawing files.
    """
    start_time, metrics = time.monotonic(), None
    with warehouse.transaction() as tables:
        if from_scratch:
            tables.truncate(MASTER)
            tables.truncate(DEPOSITS)
        last_refresh = _get_last_refresh_snapshot(warehouse, tables)
        new_reports = _get_added_reports(tables, last_refresh) if last_refresh else None
        if (
            new_reports is not None
            and SETTLED_DAYS in tables.tables
            and not tables.tables[MASTER].buckets
        ):
            expected = _refresh_incremental(tables, new_reports, overrides, run_at)
        else:
            if last_refresh and new_reports is None:
                new_reports = _get_superseding_reports(tables, last_refresh)
            only_added = new_reports is not None
            observation = Observation()
            reports = new_reports if only_added else tables.read(REPORTS)
            instalments = refresh_master(
                tables, reports, overrides, run_at, only_added, observation
            )
            expected, metrics = (
                deposits.deposits_of(instalments.where("has_reports")),
                observation.get,
            )
            tables.marks[_LOAD_WATERMARK_PROPERTY] = metrics["last_load"]
        tables.create(SETTLED_DAYS, SCHEMAS[SETTLED_DAYS])
        expected = tables.overwrite(SETTLED_DAYS, expected)
        refresh_deposits(tables, expected, bank_entries, run_at, rules)
        tables.marks[_REFRESH_VERSION_PROPERTY] = tables.version + 1
        tables.marks.pop(REFRESH_DUE, None)
    log.info(
        "refreshed the reconciliation in %.1f seconds", time.monotonic() - start_time
    )
    return summarize_counts(tables, metrics)


def _refresh_incremental(
    tables: Transaction, new_reports: DataFrame, overrides: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert only the changed master rows and return the updated expected deposits per day."""
    changed_keys = master.find_changed_keys(tables.read(MASTER), new_reports, overrides)
    old_rows = tables.delete(
        MASTER, materialize_keys(changed_keys, "changed-instalments")
    )
    old_rows = materialize(old_rows, "replaced-instalments")
    observation = Observation()
    merged = master.merge(
        old_rows, new_reports, overrides, tables.read(DEPOSITS), run_at, only_added=True
    )
    watermark = F.greatest(
        F.max("portal_last_status_at"), _get_load_watermark(tables)
    ).cast("string")
    merged = merged.observe(observation, watermark.alias("last_load"))
    new_rows = tables.append(MASTER, merged, master.stage_partition())
    tables.marks[_LOAD_WATERMARK_PROPERTY] = observation.get["last_load"]
    return deposits.apply_deposit_changes(
        tables.read(SETTLED_DAYS),
        old_rows.where("has_reports"),
        new_rows.where("has_reports"),
    )


def _get_last_refresh_snapshot(
    warehouse: Warehouse, tables: Snapshot
) -> Snapshot | None:
    """Return the last refresh's snapshot, or None if there is none or the master changed since."""
    if _REFRESH_VERSION_PROPERTY not in tables.marks:
        return None
    last_refresh = warehouse.snapshot(tables.marks[_REFRESH_VERSION_PROPERTY])
    return (
        last_refresh if tables.tables[MASTER] == last_refresh.tables[MASTER] else None
    )


def _get_load_watermark(tables: Snapshot) -> Column:
    """Return the load time of the master's latest report, scanning only if none is recorded."""
    if _LOAD_WATERMARK_PROPERTY in tables.marks:
        loaded_at = tables.marks[_LOAD_WATERMARK_PROPERTY]
    else:
        loaded_at = tables.read(MASTER).agg(*_master_metrics()).first()["last_load"]
    return F.lit(loaded_at).cast("timestamp_ntz")


def _get_added_reports(tables: Snapshot, last_refresh: Snapshot) -> DataFrame | None:
    """Return the reports added since the last refresh.

    Returns None unless the changes are append-only and all newer than the watermark.
    """
    added = tables.added_since(REPORTS, last_refresh)
    if added is None:
        return None
    return (
        added
        if added.where(F.col("created_at") <= _get_load_watermark(tables)).isEmpty()
        else None
    )


def _get_superseding_reports(
    tables: Snapshot, last_refresh: Snapshot
) -> DataFrame | None:
    """Return the reports loaded since the last refresh, if they supersede all deleted reports."""
    changes = tables.exchanged_since(REPORTS, last_refresh)
    if changes is None:
        return None
    removed, added = (df.select(*master.REPORT_COLUMNS) for df in changes)
    is_new = F.col("created_at") > _get_load_watermark(tables)
    unresolved_keys = master.find_keys_needing_history(
        tables.read(MASTER), removed, added, is_new
    )
    return None if unresolved_keys.count() else added.where(is_new)


def refresh_master(
    tables: Transaction,
    reports: DataFrame,
    overrides: DataFrame,
    run_at: datetime,
    only_added: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Merge the reports and overrides into the master table and return it.

    `observation`, if given, collects the master's metrics during the write.
    """
    stored_master = tables.read(MASTER)
    stored_deposits = tables.read(DEPOSITS)
    buckets = tables.tables[MASTER].buckets
    merged = master.merge(
        stored_master, reports, overrides, stored_deposits, run_at, only_added, buckets
    )
    if observation is not None:
        merged = merged.observe(observation, *_master_metrics())
    return tables.overwrite(MASTER, merged, master.stage_partition())


def refresh_deposits(
    tables: Transaction,
    expected: DataFrame,
    bank_entries: DataFrame,
    run_at: datetime,
    rules: BankRules = BankRules(),
) -> DataFrame:
    """Upsert the expected deposits, match them to bank entries and return the updated table."""
    merged = deposits.merge(
        tables.read(DEPOSITS), expected, bank_entries, run_at, rules
    )
    return tables.overwrite(DEPOSITS, merged)


def summarize_counts(
    tables: Snapshot, metrics: dict[str, Any] | None = None
) -> DataFrame:
    """Return one row of summary counts for the deposits and master tables.

    Deposit days: total (`depositos`), with card credits (`matched`) and without (`sem_extrato`).
    Instalments: total (`portal`), with a forecast (`previsoes`), with an override (`overrides`) and
    with a deposit (`linked`). Pass the `metrics` observed on write to avoid scanning the master.
    """
    no_credits = F.col("match_status") == deposits.NO_CREDITS
    deposit_counts = tables.read(DEPOSITS).agg(
        F.count("*").alias("depositos"),
        F.count_if(~no_credits).alias("matched"),
        F.count_if(no_credits).alias("sem_extrato"),
    )
    names = ("portal", "previsoes", "overrides", "linked")
    if metrics:
        return deposit_counts.withColumns(
            {name: F.lit(metrics[name]).cast("long") for name in names}
        )
    master_counts = tables.read(MASTER).agg(*_master_metrics()).select(*names)
    all_counts = deposit_counts.unionByName(master_counts, allowMissingColumns=True)
    return all_counts.agg(*(F.max(name).alias(name) for name in all_counts.columns))


def _master_metrics() -> list[Column]:
    return [
        F.count("*").alias("portal"),
        F.count("data_prevista_pagamento").alias("previsoes"),
        F.count_if("antecipado").alias("overrides"),
        F.count("deposito_diario_id").alias("linked"),
        F.max("portal_last_status_at").cast("string").alias("last_load"),
    ]
