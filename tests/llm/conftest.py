import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and long texts, duplicate rows and IDs, and column name conflicts."""
    return create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
