"""Read tables from a data folder using explicit schemas.

A data folder stores each table as `<name>.parquet`. It may also be a warehouse root, in which case
the warehouse tables take precedence so that every query can run on data loaded by the daily run.
A warehouse may point to another folder for tables that it does not manage.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrecon.schemas import SCHEMAS
from cardrecon.storage.warehouse import StoredTable, Warehouse

INPUTS_FOLDER = "inputs_folder"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table that is not managed by a warehouse."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Resolve a table name to its data files, preferring the warehouse table if there is one."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    path = table_path(snapshot.marks.get(INPUTS_FOLDER, warehouse.root), name)
    return snapshot.tables.get(name) or StoredTable(SCHEMAS[name], [path])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder.

    Statements compress well, so a few input splits can require a lot of parsing. They are
    repartitioned only if there are fewer splits than cores, which avoids shuffling a large table.
    """
    df = locate_table(spark, data_dir, name).read(spark)
    parallelism = spark.sparkContext.defaultParallelism
    if name == "statement_files" and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "file_name")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
