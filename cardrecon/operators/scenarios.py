"""Reprice the trailing year under per-brand rate scenarios.

A scenario consists of the default rates, a list of rate edits by brand and category, and a fixed
monthly fee. Scenarios are priced on the fee aggregates by brand, never on the raw reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import (
    RATE_TYPE,
    STATED_RATE_TYPE,
    TOTAL_TYPE,
    difference,
    fee_at_rate,
    zero_if_null,
    percent,
    total,
)

# Default rate per fee category, in percent. Applies to every brand unless an edit overrides it.
DEFAULT_RATES = {
    "Debit": "1.2",
    "Sight": "1.8",
    "2-6x": "2.5",
    "7-12x": "3.5",
    "Other": "0",
}

_RATE_TEXT_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def default_rates(scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario and category with its `monthly_fee` and `default_rate`."""
    rate_map = F.create_map(
        *(F.lit(text) for entry in DEFAULT_RATES.items() for text in entry)
    )
    return scenarios.select(
        "scenario_id",
        zero_if_null("monthly_fee").alias("monthly_fee"),
        F.explode(rate_map.cast(f"map<string,{RATE_TYPE}>")).alias(
            "category", "default_rate"
        ),
    )


def edited_rates(scenarios: DataFrame) -> DataFrame:
    """Return the latest edited rate per scenario, brand and category.

    Non-numeric text is treated as 0. A number with more than 30 digits raises an error instead.
    """
    edits = scenarios.select(
        "scenario_id", F.posexplode("edits").alias("typed_at", "edit")
    )
    rate_text = F.col("edit.rate_text")
    overflow_error = F.raise_error(
        F.concat(F.lit("a scenario has a rate too large to price: "), rate_text)
    )
    rate = F.when(
        rate_text.rlike(_RATE_TEXT_PATTERN),
        F.coalesce(rate_text.try_cast(STATED_RATE_TYPE), overflow_error),
    )
    rate = rate.otherwise(F.lit(0).cast(STATED_RATE_TYPE))
    grouped_edits = edits.groupBy("scenario_id", "edit.bandeira", "edit.category")
    return grouped_edits.agg(F.max_by(rate, "typed_at").alias("edited_rate"))


def reprice(brand_fees: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute the unrounded proposed fee per scenario, month, brand and category.

    A rate with more than eight integer digits is still applied, but its `rate_percent` is null.
    """
    rate = F.coalesce("edited_rate", "default_rate")
    return (
        brand_fees.join(default_rates(scenarios), "category")
        .join(edited_rates(scenarios), ["scenario_id", "bandeira", "category"], "left")
        .select(
            "scenario_id",
            *brand_fees.columns,
            rate.try_cast(RATE_TYPE).alias("rate_percent"),
            fee_at_rate("volume_bruto", rate).alias("mdr_proposto"),
            "monthly_fee",
        )
    )


def by_month(repriced: DataFrame) -> DataFrame:
    """Sum actual and proposed fees per scenario and month, adding the fixed fee before rounding."""
    # Reserve one digit of precision so adding the fixed fee does not reduce the decimal scale.
    proposed_fee = F.sum("mdr_proposto").cast("decimal(37,8)") + F.col("monthly_fee")
    monthly_totals = repriced.groupBy("scenario_id", "mes", "monthly_fee").agg(
        total("mdr_cobrado").alias("mdr_atual"),
        F.round(proposed_fee, 2).cast(TOTAL_TYPE).alias("mdr_proposto"),
    )
    return monthly_totals.drop("monthly_fee")


def totals(monthly_totals: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compare total proposed and actual fees per scenario. A negative difference is a saving."""
    scenario_totals = (
        scenarios.join(monthly_totals, "scenario_id", "left")
        .groupBy("scenario_id")
        .agg(
            total("mdr_atual").alias("total_atual"),
            total("mdr_proposto").alias("total_proposto"),
        )
    )
    fee_difference = difference("total_proposto", "total_atual")
    return scenario_totals.withColumns(
        {
            "diferenca": fee_difference,
            "diferenca_percentual": percent(fee_difference, "total_atual"),
        }
    )
