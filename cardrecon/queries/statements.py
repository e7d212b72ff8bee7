"""Queries for listing and inspecting statement files without loading them."""

from pyspark.sql import DataFrame, SparkSession

from cardrecon.operators import inventory, ledger
from cardrecon.schemas import LEDGER
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato, lines, tricard
from cardrecon.sources.deliveries import read_folder
from cardrecon.sources.tables import read_table, read_tables


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the drop folder or archive, with its copies, family and kind."""
    return inventory.build_file_inventory(read_table(spark, data_dir, "file_listing"))


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed statement by the next run's action: process, report as lost or skip."""
    decisions = inventory.classify(
        *read_tables(spark, data_dir, "file_listing", LEDGER)
    )
    return decisions.select(
        "file_name", "ledger_status", "ledger_error", "rule_no", "decision"
    )


def ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load status of each file in the ledger."""
    return ledger.get_entries(read_table(spark, data_dir, LEDGER))


def processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that have been loaded successfully."""
    return ledger.get_loaded_files(read_table(spark, data_dir, LEDGER))


def missing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence gaps in each feed to identify statements to request from the acquirer."""
    listing, file_ledger = read_tables(spark, data_dir, "file_listing", LEDGER)
    return inventory.find_sequence_gaps(
        inventory.get_known_file_names(listing, file_ledger)
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier statements, which would be double-counted."""
    return inventory.duplicate_files(read_table(spark, data_dir, "statement_files"))


def statement_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return numbered lines from all downloaded files, or from all files under `folder` if set."""
    files = (
        read_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "statement_files")
    )
    return lines.numbered_lines(files)


def header_gate(
    spark: SparkSession, data_dir: str, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Parse each EXTRATO file's header and trailer, and validate its layout and recipient."""
    return extrato.parse_envelopes(
        read_table(spark, data_dir, "statement_files"), rules
    )


def extrato_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of all EXTRATO detail records, including those in rejected files."""
    return extrato.details(read_table(spark, data_dir, "statement_files"))


def tricard_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each TRICARD file's header if it matches the type indicated by the file name."""
    return tricard.parse_headers(read_table(spark, data_dir, "statement_files"))


def tricard_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-payment and instalment sales from valid TRICARD sales files."""
    return _read_tricard_details(spark, data_dir, "VENDA")


def tricard_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits, adjustments and early settlements from valid TRICARD financial files."""
    return _read_tricard_details(spark, data_dir, "FINANCEIRO")


def tricard_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open receivables from valid TRICARD balance files."""
    return _read_tricard_details(spark, data_dir, "SALDO")


def _read_tricard_details(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    files = read_table(spark, data_dir, "statement_files")
    return tricard.parse_accepted_details(files, kind).drop("header_date")
