"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage and has a known size, so
Spark can safely decide whether to broadcast it.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardrecon.storage.files import ManagedFolder, write_parquet

_MAX_BROADCAST_KEYS = 500_000

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`."""
    return (
        f"{_job_folder.get() or _get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a dedicated folder, deleted on exit.

    Tables created outside a job scope are kept, because a returned DataFrame may still read them.
    """
    with ManagedFolder(spark, _get_scratch_root(spark)) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back to avoid recomputation."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    write_parquet(rows, folder, *partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *partition_by: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics during the write."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize(rows.observe(observation, *metric_cols), purpose, *partition_by),
        observation.get,
    )


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to `keys` if their row `count` is within the broadcast threshold.

    A broadcast join avoids shuffling the other side, regardless of key skew. Above the threshold,
    the join shuffles and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(keys) if count <= _MAX_BROADCAST_KEYS else keys


def materialize_keys(keys: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow DataFrame of join keys, adding a broadcast hint if it is small."""
    keys, metrics = materialize_with_metrics(keys, purpose, count=F.count("*"))
    return broadcast_if_small(keys, metrics["count"])


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_temp_folder()


@functools.cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cardrecon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
