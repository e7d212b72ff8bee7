"""Forecast daily card sale counts per brand from historical seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.reports import sale_date
from cardrecon.operators.versions import get_latest_per_sale

# Smoothing pseudocounts: the expected sales at which an observed effect gets half weight. In
# retail, weekly seasonality is certain, payday and December peaks are likely, and other patterns
# are only possible.
_SURE, _LIKELY, _POSSIBLE = 5, 100, 1000
_TREND_REGULARISATION = 25


def daily_sales(reports: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return `actual_sales` per brand and day in the date range, filling missing days with 0."""
    sales = get_latest_per_sale(
        reports, "codigo_bandeira", sale_date().alias("sale_date")
    )
    counts = sales.where(F.col("sale_date").between(start_date, end_date))
    counts = counts.groupBy("codigo_bandeira", "sale_date").count()
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("sale_date", "count")))
    day_offsets = F.sequence(F.lit(0), F.lit((end_date - start_date).days))
    day = F.date_add(F.lit(start_date), "day_no")
    return (
        counts.groupBy("codigo_bandeira")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("day_no", F.explode(day_offsets))
        .select(
            "codigo_bandeira",
            day.alias("sale_date"),
            F.zeroifnull(F.try_element_at("by_day", day)).alias("actual_sales"),
        )
    )


def forecast(daily_df: DataFrame, train_until: date) -> DataFrame:
    """Return the `daily_sales` rows after `train_until` with `predicted_sales` added.

    The baseline is the brand's mean daily sales in the training period. Multiplicative factors for
    weekday, week of month, yearly trend and month are applied in sequence. Each is the ratio of
    observed to predicted training sales, shrunk towards 1 for small samples. Every step operates
    on one row per brand and day.
    """
    brand = F.col("codigo_bandeira")
    day = F.col("sale_date")
    daily_df = daily_df.withColumn(
        "observed", F.when(day <= train_until, F.col("actual_sales"))
    )
    daily_df = daily_df.withColumn(
        "predicted_sales", F.avg("observed").over(Window.partitionBy(brand))
    )
    daily_df = daily_df.where("predicted_sales > 0")

    week_of_month = F.least(F.floor((F.day(day) - 1) / 7), F.lit(3))
    daily_df = _with_seasonal_factor(daily_df, _SURE, F.weekday(day))
    daily_df = _with_seasonal_factor(daily_df, _LIKELY, week_of_month)
    daily_df = _with_seasonal_factor(daily_df, _LIKELY, F.month(day) == 12)
    daily_df = _with_trend(daily_df, F.datediff(day, F.lit(train_until)) / 365)
    daily_df = _with_seasonal_factor(daily_df, _POSSIBLE, F.month(day))
    daily_df = _with_seasonal_factor(daily_df, _POSSIBLE, brand, F.weekday(day))
    return daily_df.where(day > train_until).select(
        brand,
        day,
        "actual_sales",
        F.round("predicted_sales", 6).alias("predicted_sales"),
    )


def _fitted_sales() -> Column:
    return F.when(F.col("observed").isNotNull(), F.col("predicted_sales"))


def _with_seasonal_factor(
    daily_df: DataFrame, pseudocount: float, *group_keys: Column
) -> DataFrame:
    window = Window.partitionBy(*group_keys)
    observed, fitted = (
        F.zeroifnull(F.sum(sales).over(window))
        for sales in ("observed", _fitted_sales())
    )
    factor = (observed + pseudocount) / (fitted + pseudocount)
    return daily_df.withColumn("predicted_sales", F.col("predicted_sales") * factor)


def _with_trend(daily_df: DataFrame, years: Column) -> DataFrame:
    """Apply a per-brand trend from one Fisher scoring step of a Poisson regression on time."""
    brand_window = Window.partitionBy("codigo_bandeira")
    mean_time = F.sum(_fitted_sales() * years).over(brand_window) / F.sum(
        _fitted_sales()
    ).over(brand_window)
    time = F.col("time")
    growth_rate = F.sum((F.col("observed") - _fitted_sales()) * time).over(
        brand_window
    ) / (
        F.sum(_fitted_sales() * time * time).over(brand_window) + _TREND_REGULARISATION
    )
    adjusted_sales = F.col("predicted_sales") * F.greatest(
        1 + growth_rate * time, F.lit(0.0)
    )
    daily_df = daily_df.withColumn("time", years - mean_time)
    return daily_df.withColumn("predicted_sales", adjusted_sales).drop("time")
