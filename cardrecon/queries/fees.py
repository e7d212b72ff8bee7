"""Queries for card fee (MDR) analysis and repricing simulations."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardrecon.operators import (
    early_settlement,
    fees,
    ledger,
    repricing,
    scenarios,
    tricard_positions,
    validation,
)
from cardrecon.queries.common import AS_OF
from cardrecon.schemas import LEDGER, REPORTS
from cardrecon.sources import tricard
from cardrecon.sources.rate_cards import PROPOSED_CARD, RateCard, parse_cards
from cardrecon.sources.tables import read_table, read_tables
from cardrecon.storage.scratch import materialize_keys, new_scratch_path

log = logging.getLogger(__name__)


def mdr_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card products by fees, reported in BRL and as a percentage of gross sales."""
    return fees.by_product(*read_tables(spark, data_dir, REPORTS, "produto"))


def mdr_by_product_month(
    spark: SparkSession, data_dir: str, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Rank card products by fees for sales in the given month."""
    return fees.by_product(*read_tables(spark, data_dir, REPORTS, "produto"), month)


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales behind the product ranking, for drill-down."""
    reports, products = read_tables(spark, data_dir, REPORTS, "produto")
    product_keys = materialize_keys(products.select("codigo_produto"), "known-products")
    return fees.distinct_sales(reports).join(
        product_keys, "codigo_produto", "left_semi"
    )


def mdr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, volume and fees by month, product and instalment type."""
    return fees.monthly_by_product(*read_tables(spark, data_dir, REPORTS, "produto"))


def mdr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in each product's effective fee rate."""
    return fees.monthly_rate_trend(mdr_monthly(spark, data_dir))


def mdr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fees by year, month, paying company, store and product, with all subtotals."""
    return fees.rollup(*read_tables(spark, data_dir, REPORTS, "loja"))


def store_fee_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top stores by fees for each month."""
    return fees.rank_stores(read_table(spark, data_dir, REPORTS), top)


def fee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's monthly fees into interchange and negotiable components."""
    return fees.fee_breakdown(read_table(spark, data_dir, REPORTS))


def tricard_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TRICARD fees by month and instalment count. No other report includes them."""
    sales = tricard.parse_accepted_details(
        read_table(spark, data_dir, "statement_files"), "VENDA"
    )
    return tricard_positions.monthly_fees(sales)


def statement_fee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fees per product with and without the pending statements that pass validation."""
    files, file_ledger, stores = read_tables(
        spark, data_dir, "statement_files", LEDGER, "loja"
    )
    stored_reports, products = read_tables(spark, data_dir, REPORTS, "produto")
    pending_reports = validation.accepted_reports(
        ledger.filter_pending_files(files, file_ledger), stores, fees.SALE_KEY
    )
    return fees.compare_with_pending(stored_reports, pending_reports, products)


def reprice_by_product(
    spark: SparkSession, data_dir: str, card: RateCard = PROPOSED_CARD
) -> DataFrame:
    """Reprice all historical sales with a rate card, by month, product and instalment type."""
    repriced = repricing.reprice(mdr_monthly(spark, data_dir), card)
    return repriced.orderBy("mes", "codigo_produto", "tipo_parcelamento")


def repricing_monthly(
    spark: SparkSession, data_dir: str, card: RateCard = PROPOSED_CARD
) -> DataFrame:
    """Return the monthly and total fee impact of applying a rate card."""
    return repricing.by_month(repricing.reprice(mdr_monthly(spark, data_dir), card))


def repricing_impact(
    spark: SparkSession, data_dir: str, refusals_folder: str | None = None
) -> DataFrame:
    """Rank all proposed rate cards by simulated savings.

    Validation errors for rejected cards are written as JSON to `refusals_folder`, which must not
    already exist. It defaults to a scratch directory.
    """
    card_entries = parse_cards(read_table(spark, data_dir, "rate_cards"))
    refusals_folder = refusals_folder or new_scratch_path(spark, "refused-rate-cards")
    repricing.get_card_errors(card_entries).write.json(refusals_folder)
    log.info("the reasons for refusing rate cards are in %s", refusals_folder)
    return repricing.rank_cards(card_entries, mdr_monthly(spark, data_dir))


def rate_card_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each invalid rate card."""
    return repricing.get_card_errors(
        parse_cards(read_table(spark, data_dir, "rate_cards"))
    )


def sales_above_rate_card(
    spark: SparkSession, data_dir: str, card: RateCard = PROPOSED_CARD
) -> DataFrame:
    """Return individual sales charged above the rate card, to raise with the acquirer."""
    return repricing.find_overcharged_sales(read_table(spark, data_dir, REPORTS), card)


def mdr_by_brand(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate the trailing year's volume and fees by month, card brand and fee category."""
    return _brand_cells(spark, data_dir, as_of).orderBy("mes", "bandeira", "category")


def nest_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    json_folder: str | None = None,
) -> DataFrame:
    """Write the trailing year's fees as one JSON document per month and return the documents.

    The output path, `json_folder`, must not already exist. It defaults to a scratch directory.
    """
    documents = fees.nest_by_month(_brand_cells(spark, data_dir, as_of))
    json_folder = json_folder or new_scratch_path(spark, "monthly-fees")
    documents.write.json(json_folder)
    return spark.read.schema(documents.schema).json(json_folder).orderBy("mes")


def scenario_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return scenario rates (defaults plus overrides) for each brand and category in use."""
    repriced = _repriced_cells(spark, data_dir, as_of)
    return repriced.select(
        "scenario_id", "bandeira", "category", "rate_percent"
    ).distinct()


def reprice_by_brand(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reprice the trailing year under each brand scenario, by month, brand and category."""
    return _repriced_cells(spark, data_dir, as_of).drop("monthly_fee")


def scenario_monthly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the simulated monthly cost of each brand scenario, including the fixed fee."""
    monthly_costs = scenarios.by_month(_repriced_cells(spark, data_dir, as_of))
    return monthly_costs.orderBy("mes", "scenario_id")


def scenario_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each brand scenario's simulated savings or extra cost over the trailing year."""
    monthly_costs = scenarios.by_month(_repriced_cells(spark, data_dir, as_of))
    return scenarios.totals(
        monthly_costs, read_table(spark, data_dir, "brand_scenarios")
    )


def anticipation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate early settlement costs by month and brand."""
    return early_settlement.monthly_cost(read_table(spark, data_dir, REPORTS))


def anticipation_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective monthly interest rate each store paid for early settlement."""
    return early_settlement.effective_rate(read_table(spark, data_dir, REPORTS))


def _brand_cells(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return fees.by_brand(read_table(spark, data_dir, REPORTS), as_of)


def _repriced_cells(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    brand_scenarios = read_table(spark, data_dir, "brand_scenarios")
    return scenarios.reprice(_brand_cells(spark, data_dir, as_of), brand_scenarios)
