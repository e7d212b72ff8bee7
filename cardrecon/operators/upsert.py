"""Upsert rows into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    immutable_columns: Sequence[str] = ("id", "created_at"),
    never_cleared: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target` on `keys`. No rows are deleted.

    Both inputs must have unique, non-null keys. A source null overwrites the target value, except
    in the `never_cleared` columns. Existing rows keep their `immutable_columns` and any columns
    missing from `source`.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(alias))

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return name
        if name not in source_columns:
            return f"old.{name}"
        if name in immutable_columns:
            return f"coalesce(old.{name}, new.{name})"
        if name in never_cleared:
            return f"coalesce(new.{name}, old.{name})"
        return f"IF(new IS NULL, old.{name}, new.{name})"

    source_columns = source.columns
    joined = pack_values(target, "old").join(
        pack_values(source, "new"), list(keys), "full"
    )
    return joined.selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in target.columns)
    )
