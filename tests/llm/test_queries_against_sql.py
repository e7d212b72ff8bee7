import duckdb
import pytest

from cardrecon.llm import queries
from tests.llm.made_up import to_sorted_tuples

REFERENCE_SQL = {
    "archived_pages": queries.ARCHIVED_PAGES_SQL,
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "near_duplicates": queries.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(REFERENCE_SQL[name])
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected.fetchall()
    )
