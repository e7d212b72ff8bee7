"""The file ledger, `controle_arquivos`: one row per file name, with its latest load status."""

import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.audit import (
    audit_timestamps,
    local_timestamp_lit,
    deterministic_id,
)
from cardrecon.operators.upsert import upsert
from cardrecon.operators.validation import REJECTION_REASONS
from cardrecon.schemas import ARCHIVE, LEDGER
from cardrecon.storage.scratch import materialize_keys

LOADED = "SUCESSO"
FAILED = "ERRO"
STATUSES = (LOADED, FAILED, "PROCESSANDO")


class LoadDateRange(NamedTuple):
    """First and last load attempt dates for a set of files; both None if there were no attempts.

    Fact data is labelled by load date, so labels outside this range can be pruned for these files.
    """

    first_day: str | None
    last_day: str | None

    def covers(self, label: str) -> bool:
        """Return whether this range overlaps the inclusive ISO date range in `label`.

        A label without dates cannot be pruned, so it always matches.
        """
        dates = re.findall(r"\d{4}-\d\d-\d\d", label)
        if not dates or self.first_day is None:
            return not dates
        return self.first_day <= dates[-1] and dates[0] <= self.last_day


def load_date_bounds(condition: Column | bool = True) -> dict[str, Column]:
    """Return aggregates that compute a `LoadDateRange` from the `attempts` of matching rows."""
    dates = F.when(
        F.lit(condition), F.col("attempts").cast("array<date>").cast("array<string>")
    )
    return {
        "first_day": F.min(F.array_min(dates)),
        "last_day": F.max(F.array_max(dates)),
    }


def get_load_attempts(ledger: DataFrame) -> DataFrame:
    """Return each registered file's `file_name`, `file_id`, and first and last load `attempts`."""
    return ledger.select(
        F.col("nome_arquivo").alias("file_name"),
        F.col("id").alias("file_id"),
        F.array("created_at", "data_processamento").alias("attempts"),
    )


def get_entries(ledger: DataFrame) -> DataFrame:
    """Return each registered file's `file_name`, `file_id`, `ledger_status` and `ledger_error`."""
    return ledger.select(
        F.col("nome_arquivo").alias("file_name"),
        F.col("id").alias("file_id"),
        F.col("status_processamento").alias("ledger_status"),
        F.col("erro_processamento").alias("ledger_error"),
    )


def deduplicate_by_file_name(ledger: DataFrame) -> DataFrame:
    """Keep the latest row per file name, since an imported ledger may contain duplicates."""
    row = F.struct(*ledger.drop("nome_arquivo").columns)
    latest = ledger.groupBy("nome_arquivo").agg(
        F.max_by(row, F.struct("updated_at", "id")).alias("row")
    )
    return latest.select("nome_arquivo", "row.*")


def get_loaded_files(ledger: DataFrame) -> DataFrame:
    """Return the `file_name` and `file_id` of successfully loaded files."""
    return (
        get_entries(ledger)
        .where(F.col("ledger_status") == LOADED)
        .select("file_name", "file_id")
    )


def filter_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files that are unregistered or whose load failed or was interrupted.

    Only file names are joined to the ledger, to avoid shuffling file contents.
    """
    pending = files.select("file_name").join(
        get_loaded_files(ledger), "file_name", "left_anti"
    )
    return files.join(
        materialize_keys(pending, "waiting-files"), "file_name", "left_semi"
    )


def new_file_id(run_at: datetime) -> Column:
    """Generate a deterministic ID for a file first registered in this run."""
    return deterministic_id(LEDGER, F.col("file_name"), local_timestamp_lit(run_at))


def with_file_ids(
    validation_results: DataFrame, ledger: DataFrame, run_at: datetime
) -> DataFrame:
    """Add each file's `file_id` and previous `attempts`. A retried file keeps its ID."""
    joined = validation_results.join(
        get_load_attempts(deduplicate_by_file_name(ledger)), "file_name", "left"
    )
    return joined.withColumn("file_id", F.coalesce("file_id", new_file_id(run_at)))


def issue_date(run_at: datetime) -> Column:
    """Return a file's `data_geracao`: the header date, or the run date if that is unreadable."""
    return F.coalesce("header_date", F.lit(run_at.date()))


def outcomes(validation_results: DataFrame, run_at: datetime) -> DataFrame:
    """Add the `status` and `data_geracao` to record for each file after validation."""
    status = F.when(F.col("reason").isNull(), LOADED).otherwise(FAILED)
    return validation_results.withColumns(
        {"status": status, "data_geracao": issue_date(run_at)}
    )


def upsert_outcomes(
    ledger: DataFrame,
    file_outcomes: DataFrame,
    run_at: datetime,
    archived: bool = False,
) -> DataFrame:
    """Upsert a run's file outcomes into the ledger. A retry overwrites the previous failure."""
    is_archived = F.lit(archived) & (F.col("status") == LOADED)
    archive_path = F.when(is_archived, F.concat(F.lit(f"{ARCHIVE}/"), "file_name"))
    updates = file_outcomes.select(
        F.col("file_id").alias("id"),
        F.col("file_name").alias("nome_arquivo"),
        "data_geracao",
        local_timestamp_lit(run_at).alias("data_processamento"),
        F.col("status").alias("status_processamento"),
        _error_message().alias("erro_processamento"),
        archive_path.alias("arquivo_google_drive_path"),
    ).withColumns(audit_timestamps(run_at))
    coalesce_columns = ["arquivo_google_drive_path"]
    return upsert(
        deduplicate_by_file_name(ledger),
        updates,
        ["nome_arquivo"],
        never_cleared=coalesce_columns,
    )


def _error_message() -> Column:
    reason_messages = F.create_map(
        *(F.lit(text) for pair in REJECTION_REASONS.items() for text in pair)
    )
    fields = F.concat(F.lit(": "), F.replace("failed_fields", F.lit("\n"), F.lit(", ")))
    return F.concat(
        "reason",
        F.lit(": "),
        reason_messages[F.col("reason")],
        F.when(F.col("reason") == "fields", fields).otherwise(""),
    )
