"""Default dates and scratch warehouse setup shared by the queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from cardrecon.plans.maintenance import register_external_tables, create_tables
from cardrecon.storage.scratch import new_scratch_path
from cardrecon.storage.warehouse import Warehouse

# Default reporting date and load timestamp.
AS_OF = date(2025, 6, 30)
RUN_AT = datetime(2025, 11, 1, 12)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *external_tables: str
) -> Warehouse:
    """Create a warehouse with `external_tables` registered from `data_dir` and the rest empty."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as tables:
        create_tables(tables)
        register_external_tables(tables, data_dir, *external_tables)
    return warehouse
