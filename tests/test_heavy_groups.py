"""Tests that slicing skewed groups across multiple tasks does not change the results."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from cardrecon.operators import instalments, integrity, inventory
from cardrecon.operators.ordered_groups import SlicedGroups, apply_to_ordered_groups
from cardrecon.queries.catalog import get_sql
from cardrecon.sources.tables import read_table
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing, which would merge the slices of these small tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lag_and_lead_match_python_reference(spark):
    rng = Random(3)
    keys = ["heavy"] * 300 + ["also heavy"] * 60 + ["alone", "pair", "pair"]
    rows = sorted(
        (key, rank, rng.choice([None, 1, 2, 3])) for rank, key in enumerate(keys)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        expected += [
            (
                *row,
                position,
                len(group),
                values[1],
                values[position - 1],
                values[position + 1],
            )
            for position, row in enumerate(group, 1)
        ]

    max_slice_sizes = []

    def add_window_columns(df, groups):
        if isinstance(groups, SlicedGroups):
            max_slice_sizes.append(
                df.groupBy("slice_no").count().agg(F.max("count")).first()[0]
            )
        windowed_df = groups.with_neighbours(df, F.col("value"))
        return windowed_df.select(
            *input_df.columns,
            "position",
            "group_size",
            "first",
            "previous",
            "following"
        )

    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, rank int, value int"
    )
    result_df = apply_to_ordered_groups(
        input_df, ["key"], ["rank"], add_window_columns, heavy_rows=50
    )
    assert collect_sorted_tuples(result_df) == expected
    assert max_slice_sizes[0] < 100


@pytest.mark.parametrize(
    "name, table, operator",
    [
        ("status_history", "transacoes", instalments.status_history),
        ("duplicate_charges", "transacoes", integrity.duplicate_charges),
        ("duplicate_files", "statement_files", inventory.duplicate_files),
    ],
)
def test_sliced_results_match_reference_sql(spark, awkward_dir, name, table, operator):
    expected = run_sql(awkward_dir, get_sql(name))
    assert len(expected) > 10
    assert_same_rows(
        collect_dicts(operator(read_table(spark, awkward_dir, table), heavy_rows=2)),
        expected,
    )
