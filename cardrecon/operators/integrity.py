"""Data quality checks on stored data, covering the constraints that Parquet cannot enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import difference
from cardrecon.functions.reports import (
    has_known_card,
    has_valid_sale_time,
    net_amount,
    sale_date,
)
from cardrecon.operators.ledger import STATUSES
from cardrecon.operators.ordered_groups import (
    SKEW_THRESHOLD_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from cardrecon.operators.versions import instalment_key, get_latest_per_sale
from cardrecon.sources.extrato import FIRST_SALE_YEAR
from cardrecon.sources.extrato_layout import LABELS
from cardrecon.storage.scratch import broadcast_if_small, materialize_with_metrics


def check_table(
    df: DataFrame, checks: dict[str, Column], unique: tuple[str, str] | None = None
) -> DataFrame:
    """Return `check_name`, `rows_checked` and `violation_count` per check, in a single pass.

    `checks` maps check names to conditions that are true for violating rows. `unique` adds a
    uniqueness check, given as a (check name, key column) pair.
    """
    counts = [F.count("*").alias("row_count")]
    counts += [
        F.count_if(is_violation).alias(name) for name, is_violation in checks.items()
    ]
    if unique:
        check_name, key = unique
        duplicate_count = F.when(F.col("row_count") > 1, F.col("row_count"))
        per_key = (
            df.groupBy(key)
            .agg(*counts)
            .withColumn(check_name, duplicate_count)
            .drop(key)
        )
        df = per_key
        counts = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in per_key.columns
        ]
    results = df.agg(*counts).unpivot(
        "row_count", None, "check_name", "violation_count"
    )
    return results.select(
        "check_name", F.col("row_count").alias("rows_checked"), "violation_count"
    )


def check_constraints(
    reports: DataFrame, stores: DataFrame, products: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Validate the schema's check constraints and unique keys, plus sale amounts and times."""
    gross = F.col("valor_bruto_venda")
    sale_net = F.col("valor_liquido_venda")
    report_checks = {
        "gross_negative": gross < 0,
        "net_negative": sale_net < 0,
        "sale_year": F.year(sale_date()) < FIRST_SALE_YEAR,
        "net_mismatch": gross - F.col("valor_desconto") != sale_net,
        "sale_time": ~has_valid_sale_time(),
    }
    store_checks = {"cnpj_form": ~F.col("cnpj_ec_pagamento").rlike(r"^[0-9]{14}\z")}
    ledger_checks = {"ledger_status": ~F.col("status_processamento").isin(*STATUSES)}
    results = [
        check_table(reports, report_checks),
        check_table(
            stores, store_checks, unique=("store_unique", "identificacao_loja")
        ),
        check_table(products, {}, unique=("product_unique", "codigo_produto")),
        check_table(ledger, ledger_checks, unique=("file_unique", "nome_arquivo")),
    ]
    return reduce(DataFrame.unionByName, results)


def find_orphan_keys(
    reports: DataFrame, stores: DataFrame, products: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find stores, products, brands and files that are referenced by reports but do not exist.

    Reports are aggregated to distinct foreign key values first, to avoid joining the full table.
    """
    join_keys = ["reference_name", "missing_value"]
    referenced_keys = (
        reports.select(
            "created_at",
            F.col("identificacao_loja").alias("store"),
            F.col("codigo_produto").alias("product"),
            F.col("codigo_bandeira").alias("brand"),
            F.col("file_id").alias("file"),
        )
        .unpivot("created_at", None, *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("orphan_count"),
            F.min("created_at").alias("first_loaded_at"),
            F.max("created_at").alias("last_loaded_at"),
        )
    )
    existing_keys = (
        stores.select(F.lit("store"), "identificacao_loja")
        .union(products.select(F.lit("product"), "codigo_produto"))
        .union(ledger.select(F.lit("file"), "id"))
        .toDF(*join_keys)
    )
    is_known_brand = (F.col("reference_name") == "brand") & F.col("missing_value").isin(
        *LABELS["codigo_bandeira"].values()
    )
    return referenced_keys.where(~is_known_brand).join(
        existing_keys, join_keys, "left_anti"
    )


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Find duplicate reports, with metrics that distinguish resends, corrections and key reuse.

    Counting distinct files and stores triples the shuffle size. Duplicates are rare, so reports
    are prefiltered to repeated key hashes; the exact count then removes any hash collisions.
    """
    key_hash = F.xxhash64(
        "nsu_host_transacao", "numero_parcela", "tipo_lancamento", "data_lancamento"
    )
    hashes = (
        reports.groupBy(key_hash.alias("repeated_hash"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    hashes, metrics = materialize_with_metrics(
        hashes, "repeated-hashes", hashes=F.count("*")
    )
    hashes = broadcast_if_small(hashes, metrics["hashes"])
    return (
        reports.join(hashes, key_hash == F.col("repeated_hash"), "left_semi")
        .groupBy(*instalment_key(), "tipo_lancamento", "data_lancamento")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct("identificacao_loja").alias("store_count"),
            F.count_if(F.col("indicador_reenvio") == "R").alias("resent_count"),
            difference(F.max(net_amount()), F.min(net_amount())).alias("net_spread"),
        )
        .where("report_count > 1")
    )


def duplicate_charges(
    reports: DataFrame, within_seconds: int = 120, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Find sales at most `within_seconds` after another with the same store, card and amount."""
    match_keys = ["identificacao_loja", "numero_cartao", "valor_bruto_venda"]
    day = sale_date()
    sale_time = F.col("horario_transacao")
    hour, minute, second = (
        sale_time.substr(start, 2).try_cast("int") for start in (1, 3, 5)
    )
    sold_at = F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), hour, minute, second
    )
    is_comparable = has_valid_sale_time() & has_known_card()
    sales = get_latest_per_sale(
        reports, *match_keys, sold_at.alias("sold_at"), keep_if=is_comparable
    )

    def find_duplicates(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        gap_seconds = (F.col("sold_at") - F.col("previous.sold_at")).cast("bigint")
        with_previous = groups.with_neighbours(df, F.struct("nsu", "sold_at"))
        return with_previous.where(gap_seconds <= within_seconds).select(
            "nsu",
            F.col("previous.nsu").alias("previous_nsu"),
            "identificacao_loja",
            "valor_bruto_venda",
            "sold_at",
            gap_seconds.cast("int").alias("gap_seconds"),
        )

    with_card = reports.where(has_known_card())
    return apply_to_ordered_groups(
        sales,
        match_keys,
        ["sold_at", "nsu"],
        find_duplicates,
        sized_by=with_card,
        heavy_rows=heavy_rows,
    )
