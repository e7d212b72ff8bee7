"""Build dimension rows from reports. Dimensions are append-only."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.audit import audit_timestamps, deterministic_id
from cardrecon.functions.reports import sale_date
from cardrecon.schemas import DIMENSION_KEYS
from cardrecon.sources.extrato import STORE_VARIANT


def build_date_dimension(reports: DataFrame) -> DataFrame:
    """Build one `tempo` row per distinct sale date. Gaps are not filled."""
    sale_dates = reports.select(sale_date().alias("data")).distinct()
    return sale_dates.withColumns(
        {
            "dia_semana": F.date_format("data", "EEEE"),
            "mes": F.month("data"),
            "ano": F.year("data"),
        }
    )


def build_store_dimension(store_records: DataFrame) -> DataFrame:
    """Build one `loja` row per store, using the codes from the earliest file that contains it.

    `store_records` holds the store ID, its codes, and the source `file_name` and `header_date`.
    """
    earliest_record = F.min(F.struct("header_date", "file_name", *STORE_VARIANT)).alias(
        "first"
    )
    return (
        store_records.groupBy("identificacao_loja")
        .agg(earliest_record)
        .select(
            "identificacao_loja",
            *(f"first.{name}" for name in STORE_VARIANT),
            F.col("first.file_name").alias("source_file"),
        )
    )


def build_product_dimension(reports: DataFrame) -> DataFrame:
    """Build `produto` rows, using the product code as the description."""
    product_codes = reports.select("codigo_produto").distinct()
    return product_codes.withColumn("descricao", F.col("codigo_produto"))


def build_brand_dimension(reports: DataFrame) -> DataFrame:
    """Build one `pagamento` row per card brand, with its most frequent transaction type."""
    return reports.groupBy("codigo_bandeira").agg(
        F.mode("tipo_transacao").alias("tipo_pagamento")
    )


def get_new_rows(
    table: str, stored: DataFrame, candidates: DataFrame, run_at: datetime
) -> DataFrame:
    """Return candidates whose key is not in the dimension, with IDs and audit timestamps."""
    key = DIMENSION_KEYS[table]
    new_rows = candidates.join(stored, key, "left_anti")
    return new_rows.withColumns(
        {"id": deterministic_id(table, F.col(key)), **audit_timestamps(run_at)}
    )


def store_conflicts(reports: DataFrame, known_stores: DataFrame) -> DataFrame:
    """Return the reported codes of known stores that conflict with the store dimension."""
    store_columns = ["identificacao_loja", *STORE_VARIANT]
    reported_codes = reports.groupBy(*store_columns).agg(
        F.count("*").alias("detail_count"),
        F.min("header_date").alias("first_seen"),
        F.max("header_date").alias("last_seen"),
    )
    known_store_codes = reported_codes.join(
        known_stores, "identificacao_loja", "left_semi"
    )
    return known_store_codes.join(known_stores, store_columns, "left_anti")
