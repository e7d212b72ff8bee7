"""Exact decimal arithmetic on BRL amounts. Only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(25,2)"
UNROUNDED_TYPE = "decimal(38,8)"
RATE_TYPE = "decimal(12,4)"
# Input rates use a wide type so that even implausibly large values are applied as given.
STATED_RATE_TYPE = "decimal(34,4)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Return `left - right` as `TOTAL_TYPE`, or null if either operand is null."""
    return (as_column(left) - as_column(right)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return ratio(as_column(numerator) * 100, denominator)


def fee_at_rate(volume: Column | str, rate_percent: Column | str) -> Column:
    """Compute the unrounded fee on `volume`, or null if it exceeds 28 integer digits.

    The rate is split into integer and fractional parts to keep both products within 38 digits
    of precision, beyond which Spark would reduce the scale.
    """
    volume = as_column(volume).cast(TOTAL_TYPE)
    rate = as_column(rate_percent).cast(STATED_RATE_TYPE)
    multiplier = rate * F.lit(Decimal("0.01"))
    fractional_part = (multiplier % 1).cast("decimal(7,6)")
    integer_part = (multiplier - fractional_part).cast("decimal(28,0)")
    integer_part_fee = F.try_multiply(volume, integer_part).try_cast("decimal(30,2)")
    return (integer_part_fee + volume * fractional_part).cast(UNROUNDED_TYPE)
