"""Data quality checks for statement files and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.functions.names import EXTRATO
from cardrecon.operators import dimensions, fact_audit, integrity, validation
from cardrecon.schemas import LEDGER, REPORTS
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato
from cardrecon.sources.lines import filter_by_family
from cardrecon.sources.tables import read_table, read_tables


def validate_files(
    spark: SparkSession, data_dir: str, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Validate each EXTRATO file and return its status, rejection reason and failed fields."""
    files, stores = read_tables(spark, data_dir, "statement_files", "loja")
    extrato.validate_schema(extrato.details(files))
    return validation.verdicts(filter_by_family(files, EXTRATO), stores, rules).select(
        "file_name",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "detail_count",
        "bad_detail_count",
        "failed_fields",
    )


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid value with its file, line and field, to report to the acquirer."""
    return extrato.invalid_values(read_table(spark, data_dir, "statement_files"))


def ignored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines skipped by the loader, by record code. A new code may indicate data loss."""
    return validation.ignored_records(read_table(spark, data_dir, "statement_files"))


def trailer_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find EXTRATO files with a trailer count mismatch, which may indicate lines lost in transit.

    The loader does not enforce the trailer count.
    """
    files = read_table(spark, data_dir, "statement_files")
    return validation.find_trailer_mismatches(extrato.parse_envelopes(files))


def rejection_trend(
    spark: SparkSession, data_dir: str, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Count rejected statements and affected lines by month and rejection reason."""
    files, stores = read_tables(spark, data_dir, "statement_files", "loja")
    return validation.rejection_trend(validation.verdicts(files, stores, rules))


def store_conflicts(
    spark: SparkSession, data_dir: str, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Find existing stores with conflicting codes in statements. The loader does not check this."""
    files, stores = read_tables(spark, data_dir, "statement_files", "loja")
    fields = ["identificacao_loja", *extrato.STORE_VARIANT]
    incoming_reports = validation.accepted_reports(files, stores, fields, rules)
    return dimensions.store_conflicts(incoming_reports, stores)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each schema constraint."""
    tables = read_tables(spark, data_dir, REPORTS, "loja", "produto", LEDGER)
    return integrity.check_constraints(*tables)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys from reports to stores, products, brands and files."""
    return integrity.find_orphan_keys(
        *read_tables(spark, data_dir, REPORTS, "loja", "produto", LEDGER)
    )


def audit_stored_facts(
    spark: SparkSession, data_dir: str, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Classify stored reports against their source lines: unchanged, changed, missing or extra."""
    tables = read_tables(spark, data_dir, "statement_files", REPORTS, LEDGER, "loja")
    return fact_audit.audit_files(*tables, rules)


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports and show whether their files, stores or amounts differ."""
    return integrity.repeated_reports(read_table(spark, data_dir, REPORTS))


def duplicate_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find sales that are likely duplicate charges to a customer."""
    return integrity.duplicate_charges(
        read_table(spark, data_dir, REPORTS), within_seconds
    )
