"""Bucketed Parquet folders, which Spark can join on their bucket keys without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketSpec:
    """Specification for hashing rows by `keys` into `count` buckets."""

    count: int
    keys: list[str]

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket, ready for a join or write."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write to a new folder. Unaligned input produces one file per task and bucket."""
        with _temp_table_name(df.sparkSession) as table_name:
            writer = df.write.format("parquet").bucketBy(self.count, *self.keys)
            writer.saveAsTable(table_name, path=folder)

    def append(self, df: DataFrame, schema: str, folder: str) -> None:
        """Append rows to a bucketed folder, creating it if needed."""
        with self._table(df.sparkSession, schema, folder) as table_name:
            df.write.insertInto(table_name, overwrite=False)

    def read(self, spark: SparkSession, schema: str, folder: str) -> DataFrame:
        """Read the folder as a bucketed table so that Spark can use its partitioning."""
        with self._table(spark, schema, folder) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _table(self, spark: SparkSession, schema: str, folder: str) -> Iterator[str]:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :folder"
            spark.sql(ddl, {"folder": folder})
            yield table_name


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, keeping its data files.

    A table is needed because Spark only tracks bucketing metadata in its catalog.
    """
    table_name = f"cardrecon_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
