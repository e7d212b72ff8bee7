"""Card processing fee reports, based on the merchant discount rate (MDR).

Sale amounts are repeated on every report, so the product and store aggregations deduplicate by
sale, treating a corrected amount as a separate sale. The brand aggregation is per instalment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.money import difference, percent, ratio, total
from cardrecon.functions.reports import (
    charged_fee,
    fee_category,
    instalment_type,
    month_label,
    sale_fee,
    sale_month,
    sold_in_month,
    sold_in_trailing_year,
    volume,
)
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    group_by_instalment,
    instalment_key,
    get_latest_per_sale,
)
from cardrecon.storage.scratch import materialize_keys

SALE_KEY = [
    "nsu_host_transacao",
    "codigo_produto",
    "valor_bruto_venda",
    "valor_liquido_venda",
]


def distinct_sales(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate reports by sale number, product, amounts and any extra columns."""
    return reports.select(*SALE_KEY, *extra_columns).distinct()


def sales_aggregates() -> list[Column]:
    """Return the sales aggregates: `total_transacoes`, `valor_total` and `mdr_nominal` (fees)."""
    return [
        F.count("*").alias("total_transacoes"),
        total("valor_bruto_venda").alias("valor_total"),
        total(sale_fee()).alias("mdr_nominal"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the output of `sales_aggregates`."""
    return [
        F.sum("total_transacoes").alias("total_transacoes"),
        total("valor_total").alias("valor_total"),
        total("mdr_nominal").alias("mdr_nominal"),
    ]


def _effective_rate() -> Column:
    return percent("mdr_nominal", "valor_total").alias("mdr_percentual")


def by_product(
    reports: DataFrame, products: DataFrame, month: date | None = None
) -> DataFrame:
    """Rank known products by total fees, over all time or for one sale month."""
    if month is not None:
        reports = reports.where(sold_in_month(month))
    totals = distinct_sales(reports).groupBy("codigo_produto")
    totals = totals.agg(
        *sales_aggregates(), total("valor_liquido_venda").alias("valor_liquido")
    )
    fee_rank_window = Window.orderBy(F.desc("mdr_nominal"), "codigo_produto")
    descriptions = products.groupBy("codigo_produto").agg(
        F.min("descricao").alias("descricao")
    )
    return totals.join(descriptions, "codigo_produto").select(
        "codigo_produto",
        "descricao",
        "total_transacoes",
        "valor_total",
        "valor_liquido",
        "mdr_nominal",
        _effective_rate(),
        F.row_number().over(fee_rank_window).alias("fee_rank"),
    )


def compare_with_pending(
    stored: DataFrame, pending: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare fees per product before and after adding the pending reports to the stored ones."""
    reports = stored.select(*SALE_KEY, F.lit(True).alias("is_stored")).union(
        pending.select(*SALE_KEY, F.lit(False))
    )
    is_stored = F.col("is_stored")
    sales = reports.groupBy(*SALE_KEY).agg(
        F.bool_or(is_stored).alias("is_stored"),
        F.bool_or(~is_stored).alias("is_waiting"),
    )
    totals = sales.groupBy("codigo_produto").agg(
        *sales_aggregates(),
        F.count_if(is_stored).alias("sales_before"),
        total(sale_fee(), is_stored).alias("mdr_before"),
        F.bool_or("is_waiting").alias("is_waiting"),
    )
    known_products = products.select(
        "codigo_produto", F.lit(True).alias("is_known")
    ).distinct()
    return (
        totals.join(known_products, "codigo_produto", "left")
        .where("is_known OR is_waiting")
        .select(
            "codigo_produto",
            "total_transacoes",
            "valor_total",
            "mdr_nominal",
            _effective_rate(),
            "sales_before",
            "mdr_before",
        )
    )


def monthly_by_product(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, volume and fees for known products by month and instalment type.

    This matches the grain of a product rate card, so this small table can price any rate card.
    """
    sales = distinct_sales(reports, "data_transacao", "numero_total_parcelas")
    totals = sales.groupBy(
        sale_month().alias("mes"),
        "codigo_produto",
        instalment_type().alias("tipo_parcelamento"),
    ).agg(
        F.count("*").alias("total_transacoes"),
        total("valor_bruto_venda").alias("volume_total"),
        total(sale_fee()).alias("mdr_atual"),
    )
    return totals.join(products, "codigo_produto", "left_semi").select(*totals.columns)


def monthly_rate_trend(monthly: DataFrame) -> DataFrame:
    """Compute each product's monthly, previous-month and rolling three-month effective rates."""
    monthly_totals = monthly.groupBy("codigo_produto", "mes").agg(
        total("volume_total").alias("volume_total"),
        total("mdr_atual").alias("mdr_atual"),
    )
    month_window = Window.partitionBy("codigo_produto").orderBy(
        F.year("mes") * 12 + F.month("mes")
    )

    def rate_over_range(start: int, end: int) -> Column:
        frame = month_window.rangeBetween(start, end)
        return percent(
            F.sum("mdr_atual").over(frame), F.sum("volume_total").over(frame)
        )

    return monthly_totals.withColumns(
        {
            "mdr_percentual": percent("mdr_atual", "volume_total"),
            "previous_percentual": rate_over_range(-1, -1),
            "three_month_percentual": rate_over_range(-2, 0),
            "fee_share": ratio(
                "mdr_atual", F.sum("mdr_atual").over(Window.partitionBy("mes"))
            ),
        }
    )


def fee_breakdown(reports: DataFrame) -> DataFrame:
    """Split monthly fees per product into interchange and acquirer margin.

    Interchange goes to the card issuer regardless of acquirer, so only the margin is negotiable.
    """
    sales = get_latest_per_sale(
        reports,
        sale_month().alias("mes"),
        "codigo_produto",
        "valor_bruto_venda",
        "valor_desconto",
        "valor_tx_interchange_tarifa",
        "valor_tx_administracao",
    )
    gross = total("valor_bruto_venda")
    fee = total("valor_desconto")
    interchange = total("valor_tx_interchange_tarifa")
    margin = total("valor_tx_administracao")
    return sales.groupBy("mes", "codigo_produto").agg(
        gross.alias("valor_total"),
        fee.alias("stated_fee"),
        interchange.alias("interchange"),
        margin.alias("acquirer_margin"),
        difference(fee, interchange + margin).alias("other"),
        percent(margin, gross).alias("margin_percent"),
    )


def _monthly_by_store(reports: DataFrame) -> DataFrame:
    sales = distinct_sales(reports, "data_transacao", "identificacao_loja")
    group_keys = [sale_month().alias("mes"), "identificacao_loja", "codigo_produto"]
    return sales.groupBy(*group_keys).agg(*sales_aggregates())


def rollup(reports: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up fees at every level, from the grand total (0) to month, store and product (5)."""
    hierarchy = [
        "ano",
        "mes",
        "cnpj_ec_pagamento",
        "identificacao_loja",
        "codigo_produto",
    ]
    company = F.min("cnpj_ec_pagamento").alias("cnpj_ec_pagamento")
    companies = stores.groupBy("identificacao_loja").agg(company)
    totals = _monthly_by_store(reports).join(companies, "identificacao_loja", "left")
    totals = totals.fillna({"cnpj_ec_pagamento": ""})
    totals = totals.withColumns({"ano": F.year("mes"), "mes": F.month("mes")})
    level_no = len(hierarchy) - F.bit_count(F.grouping_id())
    levels = totals.rollup(*hierarchy).agg(
        *rollup_aggregates(), level_no.alias("level_no")
    )
    return levels.select(
        "level_no", *levels.drop("level_no").columns, _effective_rate()
    )


def rank_stores(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top stores by fees for each month, with each store's highest-fee product."""
    top_product = F.min(F.struct(-F.col("mdr_nominal"), "codigo_produto"))[
        "codigo_produto"
    ]
    stores = _monthly_by_store(reports).groupBy("mes", "identificacao_loja")
    stores = stores.agg(top_product.alias("top_product"), *rollup_aggregates())
    fee_rank_window = Window.partitionBy("mes").orderBy(
        F.desc("mdr_nominal"), "identificacao_loja"
    )
    ranked = stores.select(
        "mes",
        F.row_number().over(fee_rank_window).alias("fee_rank"),
        "identificacao_loja",
        "valor_total",
        "mdr_nominal",
        _effective_rate(),
        "top_product",
    )
    return ranked.where(F.col("fee_rank") <= top_n)


def by_brand(reports: DataFrame, as_of: date) -> DataFrame:
    """Aggregate trailing-year volume and charged fees by month, card brand and fee category.

    This matches the grain of a brand rate card. Each instalment contributes all of its reports,
    including duplicates, from the latest load that dated its sale within that year. The earliest
    load with a sale in that year is computed eagerly and used as a lower bound for the amounts scan.
    """
    trailing_year = reports.where(sold_in_trailing_year(as_of))
    [first_load] = trailing_year.agg(F.min("created_at").cast("string")).first()
    group_keys = ["mes", "bandeira", "category"]
    amounts = reports.where(
        F.col("created_at") >= F.lit(first_load).cast("timestamp_ntz")
    ).select(
        *instalment_key(),
        "created_at",
        sale_month().alias("mes"),
        F.col("codigo_bandeira").alias("bandeira"),
        fee_category().alias("category"),
        volume().alias("volume_bruto"),
        charged_fee().alias("mdr_cobrado"),
    )
    sums = [total(name).alias(name) for name in ("volume_bruto", "mdr_cobrado")]
    last_loads = group_by_instalment(trailing_year).agg(
        F.max("created_at").alias("created_at")
    )
    # Materialize so Spark has size statistics and can split join partitions skewed by duplicates.
    last_loads = materialize_keys(last_loads, "last-loads")
    latest_amounts = amounts.join(
        last_loads, [*INSTALMENT_KEY, "created_at"], "left_semi"
    )
    return (
        latest_amounts.groupBy(*group_keys)
        .agg(*sums)
        .withColumn("mes", month_label("mes"))
    )


def nest_by_month(brand_totals: DataFrame) -> DataFrame:
    """Return one row per month, with an array of entries sorted by brand and category."""
    entry = F.struct("bandeira", "category", "volume_bruto", "mdr_cobrado")
    return brand_totals.groupBy("mes").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
