"""Helpers to run DuckDB SQL over a data directory and compare the results with Spark's."""

import math
import re

import duckdb
from pyspark.sql import DataFrame

from cardrecon.sources.tables import table_path
from tests.made_up import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, for comparison with a literal list."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_plan_nodes(df: DataFrame, node_type: str) -> list[str]:
    """Return the descriptions of plan nodes of one type, such as "Exchange" or "Scan parquet"."""
    return re.findall(rf"(?ms)^\(\d+\) {node_type}\b.*?^$", get_query_plan(df))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and actual_row[column] is not None:
                assert math.isclose(
                    actual_row[column], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)
