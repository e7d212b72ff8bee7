from collections import Counter

from pyspark.sql import functions as F

from cardrecon.llm.rows import bounded_sample, row_key, join_documents
from cardrecon.llm.spread import (
    find_hot_keys,
    join_intervals,
    salted_join,
    with_offsets,
)
from cardrecon.storage.scratch import materialize
from tests.comparing import get_plan_nodes
from tests.llm.made_up import create_df, to_sorted_tuples


def test_salted_join_matches_unsalted_join_and_splits_hot_key(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, -1, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(-1, 3000).selectExpr("id AS key", "id * 2 AS value")
    for how in ("inner", "left"):
        expected = skewed_df.join(lookup_df, "key", how).collect()
        assert to_sorted_tuples(
            salted_join(skewed_df, lookup_df, "key", "id", how).collect()
        ) == to_sorted_tuples(expected)
    assert [
        row.lanes
        for row in find_hot_keys(skewed_df.groupBy("key").count(), "key").collect()
    ] == [8]


def test_offsets_accumulate_across_slices(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS key", "id % 7 AS length")
    offsets_df = with_offsets(
        df, "at", ["key"], F.expr("id div 40"), ["id"], F.col("length")
    )
    running_totals = Counter()
    for row in sorted(offsets_df.collect()):
        assert row.at == running_totals[row.key]
        running_totals[row.key] += row.length


def test_interval_join_matches_points_at_bin_boundaries(spark):
    intervals = [("a", 0, 256), ("none", 256, 0), ("b", 256, 1), ("c", 257, 700)]
    intervals = create_df(
        spark, intervals, "name string, first_point bigint, n_points bigint"
    )
    joined_rows = join_intervals(spark.range(1000).toDF("point"), intervals).collect()
    assert [row.name for row in sorted(joined_rows)] == ["a"] * 256 + ["b"] + [
        "c"
    ] * 700


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 100).collect()
    assert len(sample) == 100
    assert bounded_sample(df.repartition(7), 100).collect() == sample


def test_row_key_distinguishes_null_positions(spark):
    docs_df = create_df(
        spark,
        [(1, None, "a"), (1, "a", None)],
        "doc_id int, text string, source string",
    )
    assert docs_df.select(row_key(docs_df)).distinct().count() == 2


def test_join_documents_shuffles_each_side_once(
    sample_docs, without_automatic_broadcasts
):
    decisions_df = materialize(sample_docs.select(row_key(sample_docs)), "decisions")
    shuffles = get_plan_nodes(join_documents(decisions_df, sample_docs), "Exchange")
    assert len(shuffles) == 2
