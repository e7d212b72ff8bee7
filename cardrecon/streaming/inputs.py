"""Streaming sources for folders and tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrecon.functions.names import base_name
from cardrecon.schemas import SCHEMAS
from cardrecon.sources.deliveries import BINARY_FILE_SCHEMA, as_statement_files
from cardrecon.sources.folders import list_files
from cardrecon.sources.tables import locate_table
from cardrecon.storage.files import Folder
from cardrecon.storage.scratch import new_scratch_path

# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"
# Matches files and subfolders that Spark's file sources treat as hidden.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|\z))"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's rows from Parquet files as they arrive in a folder.

    Pass the required `columns` explicitly: Spark does not prune columns of a streaming source.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    reader = spark.readStream.schema(
        StructType([schema[name] for name in columns or schema.names])
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", _NO_AGE_LIMIT).parquet(folder)


def read_statement_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream statement files as they arrive in a folder or its subfolders.

    Spark ignores the files returned by `list_skipped_files` and attempts every other path only
    once. Files that were unreadable or are corrected in place are picked up by the daily run.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    reader = reader.options(ignoreMissingFiles=True, ignoreCorruptFiles=True)
    return as_statement_files(reader.option("maxFileAge", _NO_AGE_LIMIT).load(folder))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty or hidden files that Spark's file sources skip, adding a `file_name` column."""
    files_df = list_files(spark, folder, tolerant=True)
    relative_path = F.substr(
        "file_path", F.lit(len(Folder(spark, folder).absolute_path().rstrip("/")) + 1)
    )
    skipped_df = files_df.where(
        (F.col("size_bytes") == 0) | relative_path.rlike(_HIDDEN_PATH_PATTERN)
    )
    return skipped_df.withColumn("file_name", base_name("file_path"))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batches: int,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replay a table from `data_dir` in roughly equal micro-batches to backfill a streaming job.

    A single folder with enough files is streamed in place. Other tables are first split into
    scratch files.
    """
    source_table = locate_table(spark, data_dir, table)
    df = source_table.read(spark).select(*(columns or ["*"]))
    if len(source_table.folders) == 1 and _count_input_files(df) > batches:
        [folder] = source_table.folders
    else:
        folder = new_scratch_path(spark, f"replay-{table}")
        rows_per_file = math.ceil(
            df.count() / batches / spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return read_table_stream(
        spark, folder, table, columns, math.ceil(_count_input_files(df) / batches)
    )


def _count_input_files(df: DataFrame) -> int:
    """Count input files on the JVM side to avoid copying their paths into Python."""
    return len(df._jdf.inputFiles())
