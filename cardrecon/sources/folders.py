"""List, read and write folders of raw files on the executors.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, hold every path
on the driver, and fail the whole job on one unreadable file. Here each task opens files directly
with PyArrow, which accesses local paths, HDFS, S3, GCS and Azure with the executor's credentials.
"""

import logging
import re
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.functions.names import base_name
from cardrecon.storage.files import Folder
from cardrecon.storage.scratch import materialize_with_metrics

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "problem": pa.string(),
    }
)
_ENTRY_DDL = """file_path string, is_folder boolean, size_bytes bigint, modified_ns bigint,
    problem string"""
_CONTENT_DDL = "file_path string, arrived_at timestamp_ntz, raw_bytes binary"
_BATCH_BYTES = 16 << 20


def list_files(spark: SparkSession, folder: str, tolerant: bool = False) -> DataFrame:
    """Recursively list `file_path`, `size_bytes` and `modified_at`, including for hidden files.

    Runs one job per level of subfolders. A folder that cannot be listed raises `OSError`
    or, if `tolerant`, is skipped with a warning.
    """
    folders = spark.range(1, numPartitions=1).select(
        F.lit(Folder(spark, folder).absolute_path())
    )
    listings = []
    while True:
        entries, metrics = materialize_with_metrics(
            folders.toDF("path").mapInArrow(_list_folder_entries, _ENTRY_DDL),
            "listing",
            files=F.count_if(~F.col("is_folder")),
            folders=F.count_if("is_folder"),
            problems=F.count("problem"),
            example=F.min("problem"),
        )
        if metrics["problems"] and not tolerant:
            raise OSError(metrics["example"])
        if metrics["problems"]:
            log.warning(
                "going on without %(problems)d unreadable folders: %(example)s", metrics
            )
        if metrics["files"]:
            listings.append(entries)
        if not metrics["folders"]:
            break
        folders = entries.where("is_folder").select("file_path")
        if metrics["folders"] > 1:
            folders = _repartition_paths(folders)
    modified_at = F.timestamp_micros(F.expr("modified_ns div 1000")).cast(
        "timestamp_ntz"
    )
    files = reduce(DataFrame.union, listings or [entries]).where("NOT is_folder")
    return files.select("file_path", "size_bytes", modified_at.alias("modified_at"))


def read_files(listing: DataFrame, tolerant: bool = False) -> DataFrame:
    """Read the listed files into the `statement_files` schema plus `file_path`.

    A missing or unreadable file fails the job or, if `tolerant`, is skipped.
    """
    paths = _repartition_paths(
        listing.select("file_path", F.col("modified_at").alias("arrived_at"))
    )
    files = paths.mapInArrow(lambda batches: _read(batches, tolerant), _CONTENT_DDL)
    return files.select(
        base_name("file_path").alias("file_name"),
        "arrived_at",
        "raw_bytes",
        "file_path",
    )


def write_files(files: DataFrame, folder: str, subfolders: int = 0) -> int:
    """Write each row's `raw_bytes` to `file_name` in a new folder and return the file count.

    Names must be unique; one that would escape the folder fails the job. Task retries are
    idempotent. Writes to a single folder contend with each other, and only one task lists it, so
    very large file sets are better hash-partitioned across several numbered `subfolders`.
    """
    target = Folder(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    path = target.create()
    prefix = F.lit("")
    if subfolders:
        prefix = F.concat(
            F.pmod(F.xxhash64("file_name"), subfolders).cast("string"), F.lit("/")
        )
    contents = files.select(prefix.alias("below"), "file_name", "raw_bytes")
    write_counts = contents.mapInArrow(
        lambda batches: _write(batches, path), "files bigint"
    )
    return write_counts.agg(F.zeroifnull(F.sum("files"))).first()[0]


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths across all cores. The rows are so small that Spark would use one task."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            filesystem, fs_path = _resolve_filesystem(folder, fs_cache)
            entries = [
                {
                    "file_path": f"{folder.rstrip('/')}/{entry.base_name}",
                    "is_folder": not entry.is_file,
                    "size_bytes": entry.size,
                    "modified_ns": entry.mtime_ns,
                }
                for entry in filesystem.get_file_info(fs.FileSelector(fs_path))
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
        except (OSError, UnicodeError) as error:
            entries = [{"problem": f"{folder}: {error}"}]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read(
    batches: Iterator[pa.RecordBatch], tolerant: bool
) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        contents, buffered_bytes = {}, 0
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            try:
                filesystem, fs_path = _resolve_filesystem(path, fs_cache)
                with filesystem.open_input_stream(fs_path, compression=None) as stream:
                    contents[row_index] = stream.read()
                buffered_bytes += len(contents[row_index])
            except OSError as error:
                if not tolerant:
                    raise
                log.warning("cannot read %s: %s", path, error)
            if contents and (
                buffered_bytes >= _BATCH_BYTES or row_index == len(batch) - 1
            ):
                yield batch.take(list(contents)).append_column(
                    "raw_bytes", pa.array(contents.values())
                )
                contents, buffered_bytes = {}, 0


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(folder, {})
    created_prefixes = {""}
    for batch in batches:
        prefixes = batch["below"].to_pylist()
        names = batch["file_name"].to_pylist()
        for prefix in set(prefixes) - created_prefixes:
            filesystem.create_dir(f"{fs_path}/{prefix}")
            created_prefixes.add(prefix)
        for prefix, name, content in zip(prefixes, names, batch["raw_bytes"]):
            if name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} is not the name of a file")
            with filesystem.open_output_stream(
                f"{fs_path}/{prefix}{name}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"files": [len(batch)]})


def _resolve_filesystem(path: str, fs_cache: dict) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a cached PyArrow filesystem and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    root_uri = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/"
    if root_uri not in fs_cache:
        fs_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root_path = fs_cache[root_uri]
    return filesystem, root_path.rstrip("/") + uri_path
