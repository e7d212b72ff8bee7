"""Validate statement files. Each is accepted or rejected as a whole, independently of the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions import names
from cardrecon.functions.money import ratio
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato, tricard
from cardrecon.sources.extrato_layout import RULES
from cardrecon.sources.lines import explode_lines, filter_by_family, decode_files
from cardrecon.storage.scratch import materialize

# Rejection reason codes and the descriptions recorded for them in the ledger.
REJECTION_REASONS = {
    "no_kind": "the name states no kind of TRICARD file",
    "no_header": "the first line is not the expected header",
    "no_trailer": "the last line is not a trailer",
    "layout": "the header states another layout version",
    "recipient": "the header states another recipient",
    "header_date": "the header has no readable date",
    "no_details": "the file has no detail lines",
    "fields": "details break field rules",
    "sale_year": f"a sale is dated before {extrato.FIRST_SALE_YEAR}",
    "new_store": "a new store has a malformed tax number or conflicting codes",
}

_FIELD_ORDER = list(dict.fromkeys([*RULES, *tricard.VALIDATED_FIELDS]))


def inspect_files(
    files: DataFrame, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Run all checks that depend only on the file itself, in one pass and without a shuffle.

    Keeps the columns of `files` and adds `family`, `reason` (null if these checks pass),
    `header_date`, `detail_count`, `bad_detail_count`, `failed_fields` and `stores`. `stores` is
    null for rejected files, because a corrupt file could yield a different store on every line.
    """
    validated = tricard.with_findings(
        extrato.with_validation_results(decode_files(filter_by_family(files)), rules)
    )

    def get_result_field(name: str) -> Column:
        return F.coalesce(f"extrato_findings.{name}", f"tricard_findings.{name}")

    field_order = F.split(F.lit(" ".join(_FIELD_ORDER)), " ")
    failed_fields = F.array_intersect(
        field_order, F.flatten(get_result_field("faults"))
    )
    return validated.select(
        *files.columns,
        "family",
        get_result_field("reason").alias("reason"),
        get_result_field("header_date").alias("header_date"),
        get_result_field("detail_count").cast("bigint").alias("detail_count"),
        F.size(get_result_field("faults")).cast("bigint").alias("bad_detail_count"),
        F.array_join(failed_fields, "\n").alias("failed_fields"),
        F.when(
            get_result_field("reason").isNull(), F.col("extrato_findings.stores")
        ).alias("stores"),
    )


def apply_store_rule(inspected_files: DataFrame, stores: DataFrame) -> DataFrame:
    """Complete validation by rejecting files that would add an invalid new store to `stores`.

    A new store must have a digits-only tax ID and a single set of codes within the file. The
    result has one small row per file: `new_stores` replaces the `stores` column, and `raw_bytes`
    is dropped.
    """
    result_columns = [
        name for name in inspected_files.columns if name not in ("raw_bytes", "stores")
    ]
    known_stores = stores.select("identificacao_loja", F.lit(True).alias("is_known"))
    new_store = F.when(F.col("is_known").isNull(), F.col("store"))
    new_store_ids = F.col("new_stores.identificacao_loja")
    has_conflicting_codes = F.size(new_store_ids) > F.size(
        F.array_distinct(new_store_ids)
    )
    has_invalid_tax_id = F.exists(
        "new_stores.cnpj_ec_pagamento", lambda tax_id: ~tax_id.rlike(r"^[0-9]+\z")
    )
    store_error = F.when(has_conflicting_codes | has_invalid_tax_id, "new_store")
    return (
        inspected_files.select(
            *result_columns, F.explode_outer("stores").alias("store")
        )
        .join(
            known_stores,
            F.col("store.identificacao_loja") == F.col("identificacao_loja"),
            "left",
        )
        .groupBy(*result_columns)
        .agg(F.collect_list(new_store).alias("new_stores"))
        .withColumn("reason", F.coalesce("reason", store_error))
    )


def extract_new_stores(validation_results: DataFrame) -> DataFrame:
    """Return the new stores in accepted files, with their source `file_name` and `header_date`."""
    accepted = validation_results.where(F.col("reason").isNull())
    return accepted.select("file_name", "header_date", F.inline("new_stores"))


def verdicts(
    files: DataFrame, stores: DataFrame, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Return one validation result per statement file; `reason` is null if it is accepted."""
    return apply_store_rule(inspect_files(files, rules), stores)


def accepted_reports(
    files: DataFrame,
    stores: DataFrame,
    fields: Sequence[str],
    rules: StatementRules = StatementRules(),
) -> DataFrame:
    """Parse reports from the EXTRATO files that pass validation, with `fields` and `header_date`."""
    statements = filter_by_family(files, names.EXTRATO)
    rejected = verdicts(statements, stores, rules).where(F.col("reason").isNotNull())
    rejected = materialize(rejected.select("file_name"), "rejected-files")
    accepted = statements.join(rejected, "file_name", "left_anti")
    return extrato.parse_reports(accepted, "header_date", fields=fields)


def rejection_trend(validation_results: DataFrame) -> DataFrame:
    """Count files and detail records by arrival month, file family and validation outcome."""
    outcomes = validation_results.groupBy(
        F.trunc(F.col("arrived_at").cast("date"), "month").alias("mes"),
        "family",
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
    ).agg(F.count("*").alias("file_count"), F.sum("detail_count").alias("detail_count"))
    monthly_file_count = F.sum("file_count").over(Window.partitionBy("mes", "family"))
    return outcomes.withColumn("file_share", ratio("file_count", monthly_file_count))


def find_trailer_mismatches(envelopes: DataFrame) -> DataFrame:
    """Return EXTRATO files whose trailer record count does not match their actual line count."""
    trailer_count = F.col("total_registros")
    record_counts = envelopes.where(trailer_count.isNotNull()).select(
        "file_name",
        F.when(trailer_count.rlike(r"^[0-9]+\z"), trailer_count.cast("bigint")).alias(
            "stated_count"
        ),
        "line_count",
    )
    return record_counts.where(~F.col("stated_count").eqNullSafe(F.col("line_count")))


def ignored_records(files: DataFrame) -> DataFrame:
    """Count lines that are not header, trailer or detail records, by family and record code."""
    is_extrato = F.col("family") == names.EXTRATO
    is_known_record = F.when(is_extrato, extrato.is_record()).otherwise(
        tricard.is_record()
    )
    record_code = F.left("line_text", F.when(is_extrato, 2).otherwise(3))
    return (
        explode_lines(decode_files(filter_by_family(files)), "family", "kind")
        .where(~is_known_record)
        .groupBy("family", record_code.alias("record_code"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
    )
