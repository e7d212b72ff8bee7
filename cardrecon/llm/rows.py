"""Helpers for passing document text to Python UDFs and identifying rows by a compact key.

Documents have a `doc_id` and a `text`. Cross-document operators compute their results on a narrow
table with one `row_key` per input row, so that the texts are shuffled at most once, at the end.
"""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardrecon.storage.scratch import materialize_with_metrics

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 19


def sanitise_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def batch_udf(
    return_ddl: str, batch_fn: Callable[..., Iterable]
) -> Callable[..., Column]:
    """Build an Arrow UDF whose `batch_fn` takes a list per argument and yields a result per row.

    `batch_fn` receives about 512 KB at a time to limit memory use. For the same reason, the
    session's Arrow batch size is capped at 8 MB unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        rows_per_slice = (
            math.ceil(num_rows * _SLICE_BYTES / max(columns[0].nbytes, 1)) or 1
        )
        chunks = [pa.array([], arrow_type)]
        for start in range(0, num_rows, rows_per_slice):
            args = [
                column.slice(start, rows_per_slice).to_pylist() for column in columns
            ]
            chunks.append(pa.array(list(batch_fn(*args)), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply_in_slices, result_type)


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not recompute it."""
    return F.inline_outer(F.array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, replacing existing columns with the same names."""
    new_cols = df.select(expand_struct(struct)).columns
    return df.select(
        *map(_quoted_col, _exclude_names(new_cols, df.columns)), expand_struct(struct)
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the `pack_row` struct and append `extra_cols`, which replace same-named fields."""
    field_names = _exclude_names(extra_cols, df.schema["row"].dataType.names)
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def row_key(docs: DataFrame) -> Column:
    """Build a compact key shared only by identical rows. It sorts by `doc_id`, nulls last."""
    columns = [_quoted_col(name) for name in docs.columns]
    content_hash = F.xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )
    is_null_id = F.isnull("doc_id").alias("unnamed")
    return F.struct(is_null_id, "doc_id", content_hash.alias("content")).alias(
        "row_key"
    )


def join_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of `results` to its full document on `row_key`, then drop the key."""
    # A stored key has nullable fields. Cast up front, as an implicit cast would add a shuffle.
    join_key = row_key(docs).cast(results.schema["row_key"].dataType).alias("row_key")
    distinct_docs = docs.select(join_key, pack_row()).dropDuplicates(["row_key"])
    return unpack_rows(
        distinct_docs.join(results, "row_key"), *results.drop("row_key").columns
    )


def materialise_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialise `df` as a scratch table and return it with its row count."""
    table, metrics = materialize_with_metrics(df, label, count=F.count("*"))
    return table, metrics["count"]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, independently of partitioning."""
    row_hash = F.pmod(F.xxhash64(*map(_quoted_col, df.columns)), F.lit(1 << 48))
    # Prefilter to about twice the required rows to keep the final sort small.
    candidates = df.where(row_hash < (1 << 48) * 2.0 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(row_hash).limit(max_rows)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _exclude_names(excluded: Iterable[str], names: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
