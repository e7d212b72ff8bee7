"""Built-in queries: each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the input tables as `<name>.parquet` and is treated as read-only. Queries
that need to write use their own scratch warehouse under `spark.checkpoint.dir`.
"""
