"""Reprice historical sales against a product rate card.

Sales with no matching rate in the card keep their actual fee.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.money import (
    TOTAL_TYPE,
    UNROUNDED_TYPE,
    difference,
    fee_at_rate,
    total,
)
from cardrecon.functions.reports import instalment_type, sale_fee
from cardrecon.operators.versions import get_latest_per_sale
from cardrecon.sources.rate_cards import RateCard, card_rate

_RATE_JOIN_KEYS = ["codigo_produto", "tipo_parcelamento"]


def _with_proposed_fees(df: DataFrame) -> DataFrame:
    # Reserve one digit of precision so the subtraction does not reduce the decimal scale.
    proposed_fee = F.coalesce(fee_at_rate("volume_total", "rate"), "mdr_atual").cast(
        "decimal(37,8)"
    )
    return df.withColumns(
        {
            "mdr_proposto": proposed_fee.cast(UNROUNDED_TYPE),
            "diferenca_mdr": proposed_fee - F.col("mdr_atual"),
        }
    )


def reprice(monthly_fees: DataFrame, rate_card: RateCard) -> DataFrame:
    """Add unrounded `mdr_proposto` and `diferenca_mdr` columns to the monthly fees by product."""
    return _with_proposed_fees(
        monthly_fees.withColumn("rate", card_rate(rate_card))
    ).drop("rate")


def by_month(repriced: DataFrame) -> DataFrame:
    """Sum current and proposed fees per month, adding the overall impact to every row."""
    monthly_totals = repriced.groupBy("mes").agg(
        total("volume_total").alias("volume_total"),
        total("mdr_atual").alias("mdr_atual"),
        F.sum("mdr_proposto").alias("mdr_proposto"),
        F.sum("diferenca_mdr").alias("diferenca_mdr"),
    )
    unbounded_window = Window.orderBy("mes").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_totals.withColumn(
        "impacto_total", F.sum("diferenca_mdr").over(unbounded_window)
    )


def get_card_errors(card_entries: DataFrame) -> DataFrame:
    """Return all validation errors for each rejected rate card."""
    return card_entries.where(F.col("problem").isNotNull()).select("card_id", "problem")


def rank_cards(card_entries: DataFrame, monthly_fees: DataFrame) -> DataFrame:
    """Price multiple rate cards at once and rank the valid ones, cheapest first.

    Sales are pre-aggregated by product and instalment type, so each extra card adds little work.
    A valid card whose fees overflow the decimal type gets a null impact and rank.
    """
    product_totals = monthly_fees.groupBy(*_RATE_JOIN_KEYS).agg(
        F.sum("total_transacoes").alias("total_transacoes"),
        total("volume_total").alias("volume_total"),
        total("mdr_atual").alias("mdr_atual"),
    )
    priced = _with_proposed_fees(
        card_entries.join(product_totals, _RATE_JOIN_KEYS, "left")
    )
    is_valid = F.count("problem") == 0
    is_fully_priced = is_valid & (
        F.count(fee_at_rate("volume_total", "rate")) == F.count("volume_total")
    )
    card_totals = priced.groupBy("card_id").agg(
        is_valid.alias("is_valid"),
        F.when(is_valid, F.zeroifnull(F.sum("total_transacoes"))).alias(
            "repriced_sales"
        ),
        F.when(is_fully_priced, F.zeroifnull(F.sum("diferenca_mdr"))).alias(
            "impacto_total"
        ),
    )
    rank_window = Window.orderBy(F.asc_nulls_last("impacto_total"))
    has_impact = F.col("impacto_total").isNotNull()
    return card_totals.withColumn(
        "card_rank", F.when(has_impact, F.rank().over(rank_window))
    )


def find_overcharged_sales(
    reports: DataFrame, rate_card: RateCard, min_excess: Decimal = Decimal("0.02")
) -> DataFrame:
    """Return sales whose actual fee exceeds the rate card fee by at least `min_excess`."""
    sales = get_latest_per_sale(
        reports,
        "identificacao_loja",
        "codigo_produto",
        instalment_type().alias("tipo_parcelamento"),
        sale_fee().cast(TOTAL_TYPE).alias("actual_fee"),
        "valor_bruto_venda",
    )
    expected_fee = F.round(
        fee_at_rate("valor_bruto_venda", card_rate(rate_card)), 2
    ).cast(TOTAL_TYPE)
    fee_comparison = sales.withColumns(
        {"card_fee": expected_fee, "excess_fee": difference("actual_fee", expected_fee)}
    )
    return fee_comparison.where(F.col("excess_fee") >= min_excess).drop(
        "valor_bruto_venda"
    )
