"""Skew-resistant joins and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

_ROWS_PER_SALT = 250
_MAX_HOT_KEYS = 10_000
_RANGE_BIN_SIZE = 256


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(counts_df: DataFrame, key: str) -> DataFrame:
    """Return `hot_hash` and the salt count (`lanes`) for each hot key, given a `count` per key.

    The result is capped at 10,000 keys and broadcast; keys beyond the cap each have under 0.01% of
    the rows.
    """
    max_salts = 4 * shuffle_partitions(counts_df.sparkSession)
    num_salts = F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(max_salts)).cast(
        "int"
    )
    hot_keys_df = counts_df.where(F.col("count") > _ROWS_PER_SALT)
    hot_keys_df = hot_keys_df.select(F.xxhash64(key).alias("hot_hash"), "count")
    top_keys_df = hot_keys_df.orderBy(F.desc("count"), "hot_hash").limit(_MAX_HOT_KEYS)
    return F.broadcast(top_keys_df.select("hot_hash", num_salts.alias("lanes")))


def hot_key_condition(key: str) -> Column:
    """Return the condition for joining to the result of `find_hot_keys`."""
    return F.xxhash64(key) == F.col("hot_hash")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `left_df` to `right_df` on `key`, salting hot keys to reduce skew.

    For each hot key, left rows are salted by a hash of `salt_by` and right rows are replicated for
    every salt value. Pass the result of `find_hot_keys` as `hot` to skip counting the keys.
    """
    hot = find_hot_keys(left_df.groupBy(key).count(), key) if hot is None else hot
    num_salts = F.coalesce("lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot, hot_key_condition(key), "left").select(
            *df.columns, salt.alias("lane")
        )

    salted_df = add_salt(left_df, F.pmod(F.hash(salt_by), num_salts))
    replicated_df = add_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, "lane"], how).drop("lane")


def hash_range_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Map a 64-bit hash to an equal-width range bucket, with a few buckets per shuffle partition."""
    return F.shiftright(hash_col, 64 - (2 * shuffle_partitions(spark)).bit_length())


def with_offsets(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    slice_no: Column,
    order_by: Sequence[Column | str],
    length: Column | int = 1,
) -> DataFrame:
    """Add the exclusive prefix sum of `length` within each group of non-null `keys`.

    With the default length this is a zero-based row number. Rows are ordered by `slice_no`, then by
    `order_by`. Slices are summed independently, and only their totals are combined across slices.
    """
    sliced_df = df.withColumns(
        {"slice_no": slice_no, "step": F.lit(length).cast("bigint")}
    )
    slice_keys = [*keys, "slice_no"]

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("step").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("step")

    totals_df = sliced_df.groupBy(*slice_keys).agg(F.sum("step").alias("step"))
    slice_start = exclusive_prefix_sum(Window.partitionBy(*keys).orderBy("slice_no"))
    slice_starts_df = totals_df.select(*slice_keys, slice_start.alias("slice_start"))
    local_offsets_df = sliced_df.withColumn(
        output_col,
        exclusive_prefix_sum(Window.partitionBy(*slice_keys).orderBy(*order_by)),
    )
    offset = F.col("slice_start") + F.col(output_col)
    return local_offsets_df.join(slice_starts_df, slice_keys).select(
        *df.columns, offset.alias(output_col)
    )


def join_intervals(
    points_df: DataFrame, intervals_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Range join each `point` to the interval that contains it and has the same `keys`.

    An interval covers `n_points` non-negative integers starting at `first_point`. Both sides are
    split into fixed-width bins, which turns the range join into an equi-join with no hot keys.
    """
    start = F.col("first_point")
    end = F.col("first_point") + F.col("n_points")
    covered_bins = F.sequence(
        integer_divide(start, _RANGE_BIN_SIZE), integer_divide(end - 1, _RANGE_BIN_SIZE)
    )
    binned_intervals_df = intervals_df.where("n_points > 0").withColumn(
        "cell", F.explode(covered_bins)
    )
    binned_points_df = points_df.withColumn(
        "cell", integer_divide(F.col("point"), _RANGE_BIN_SIZE)
    )
    joined_df = binned_points_df.join(binned_intervals_df, [*keys, "cell"]).where(
        F.col("point").between(start, end - 1)
    )
    return joined_df.drop("cell", "first_point", "n_points")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the exact integer quotient."""
    return F.call_function("div", dividend, F.lit(divisor))
