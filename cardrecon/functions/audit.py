"""Deterministic row IDs and audit timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hyphens that format 32 hex digits as a UUID. Two also set the version and variant digits.
_UUID_SEPARATORS = {9: "-", 14: "-3", 19: "-8", 24: "-"}


def local_timestamp_lit(timestamp: datetime) -> Column:
    """Return a wall-clock time as a `timestamp_ntz` literal, unaffected by time zone settings."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def deterministic_id(table: str, *key_cols: Column) -> Column:
    """Build a name-based UUID from the table name and the row's natural key.

    Unlike a random ID, it is stable across task retries and job reruns.
    """
    row_id = F.md5(
        F.concat_ws("|", F.lit(table), *(col.cast("string") for col in key_cols))
    )
    for position, separator in _UUID_SEPARATORS.items():
        row_id = F.overlay(row_id, F.lit(separator), position, len(separator) - 1)
    return row_id


def audit_timestamps(run_at: datetime) -> dict[str, Column]:
    """Return the `created_at` and `updated_at` audit columns, both set to `run_at`."""
    return {
        "created_at": local_timestamp_lit(run_at),
        "updated_at": local_timestamp_lit(run_at),
    }
