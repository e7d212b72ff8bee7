"""Statement sources backed by tables of downloaded files or by folders Spark can read."""

import copy
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.functions.names import base_name
from cardrecon.sources.folders import list_files, read_files

REMOTE = "remote"
ARCHIVED = "archive"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StatementSource(Protocol):
    """Interface the daily run uses to list and fetch statements."""

    listing: DataFrame

    def fetch(self, file_names: DataFrame) -> DataFrame:
        """Return one `file_name`, `arrived_at`, `raw_bytes` row per available requested file."""


@dataclass
class TableSource:
    """Source backed by a file listing and a table of files downloaded by another process."""

    listing: DataFrame
    files: DataFrame

    def fetch(self, file_names: DataFrame) -> DataFrame:
        """Return the requested files. A broadcast hint on `file_names` avoids shuffling them."""
        return self.files.join(file_names, "file_name", "left_semi")


class FolderSource:
    """Source backed by the acquirer's drop folder and an optional archive folder.

    An unreachable folder logs a warning and is treated as empty so the run can continue.
    """

    def __init__(
        self, spark: SparkSession, drop_folder: str, archive_folder: str | None = None
    ):
        def list_folder(folder: str, label: str) -> DataFrame:
            return list_files(spark, folder, tolerant=True).withColumn(
                "folder", F.lit(label)
            )

        self.listing = list_folder(drop_folder, REMOTE)
        if archive_folder:
            self.listing = self.listing.union(list_folder(archive_folder, ARCHIVED))

    def fetch(self, file_names: DataFrame) -> DataFrame:
        """Read one copy of each requested file, preferring archived copies, then the latest.

        Only the selected copies are opened. Missing or unreadable ones are skipped.
        """
        copies = self.listing.withColumn("file_name", base_name("file_path"))
        priority = F.struct(F.col("folder") == ARCHIVED, "modified_at", "file_path")
        selected = copies.join(file_names, "file_name", "left_semi").groupBy(
            "file_name"
        )
        selected = selected.agg(F.max(priority).alias("copy")).select("copy.*")
        return read_files(selected, tolerant=True).drop("file_path")


def exclude_archived_copies(
    source: StatementSource, file_names: DataFrame
) -> StatementSource:
    """Copy the source, excluding these files from its archive listing but not its drop folder."""
    is_excluded = (F.col("folder") == ARCHIVED) & (
        base_name("file_path") == F.col("file_name")
    )
    filtered_source = copy.copy(source)
    filtered_source.listing = source.listing.join(file_names, is_excluded, "left_anti")
    return filtered_source


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning each file's base name, `file_path` and bytes."""
    return read_files(list_files(spark, folder))


def as_statement_files(binary_files: DataFrame) -> DataFrame:
    """Convert Spark `binaryFile` rows to the `statement_files` schema plus `file_path`."""
    return binary_files.select(
        base_name("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("content").alias("raw_bytes"),
        F.col("path").alias("file_path"),
    )
