"""Estimate the acquirer's effective rate card from the fees it charged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.reports import has_positive_gross, payment_count, sale_rate
from cardrecon.operators.versions import get_latest_per_sale


def fit(reports: DataFrame) -> DataFrame:
    """Fit a per-product linear regression of fee rate on the number of additional instalments.

    The count, mean and variance of the rates per instalment count are sufficient statistics for
    the least-squares fit and its RMSE. They need one pass and at most 100 rows per product.
    """
    columns = [
        "codigo_produto",
        (payment_count() - 1).alias("x"),
        sale_rate().alias("y"),
    ]
    rate_stats = (
        get_latest_per_sale(reports, *columns, keep_if=has_positive_gross())
        .groupBy("codigo_produto", "x")
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("y"),
            F.var_pop("y").alias("variance"),
        )
    )
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    product_window = Window.partitionBy("codigo_produto")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value).over(product_window) / F.sum(n).over(product_window)

    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    fits = rate_stats.withColumns(
        {"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)}
    )
    fits = fits.withColumn(
        "slope",
        F.zeroifnull(F.try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx))),
    )
    squared_error = F.col("variance") + F.pow(dy - F.col("slope") * dx, 2)
    return fits.groupBy("codigo_produto").agg(
        F.sum(n).alias("sale_count"),
        F.max(F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("base_rate"),
        F.max("slope").alias("rate_per_instalment"),
        F.sqrt(F.sum(n * squared_error) / F.sum(n)).alias("rmse"),
    )
