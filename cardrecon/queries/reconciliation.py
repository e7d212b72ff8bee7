"""Queries for reconciling acquirer reports with bank credits."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.functions.reports import start_of_day
from cardrecon.operators import credit_matching, deposits, instalments, master
from cardrecon.operators.versions import INSTALMENT_KEY
from cardrecon.plans import refresh
from cardrecon.queries.common import RUN_AT, create_scratch_warehouse
from cardrecon.schemas import DEPOSITS, MASTER, REPORTS
from cardrecon.settings import BankRules
from cardrecon.sources.tables import read_table, read_tables

_BANK_TABLE = "extrato_juridica"
_OVERRIDES_TABLE = "antecipacao_override"
_METADATA_COLUMNS = ("id", "matched_at", "has_reports", "created_at", "updated_at")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    rules: BankRules = BankRules(),
) -> DataFrame:
    """Build the deposits and master tables from scratch and return their counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, REPORTS)
    return refresh.refresh(
        warehouse,
        *read_tables(spark, data_dir, _BANK_TABLE, _OVERRIDES_TABLE),
        run_at,
        rules,
    )


def match_deposits(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    rules: BankRules = BankRules(),
) -> DataFrame:
    """Match expected deposits to bank credits by day, then write and return the result."""
    reports, bank_entries = read_tables(spark, data_dir, REPORTS, _BANK_TABLE)
    expected_deposits = deposits.expected_deposits(reports)
    with create_scratch_warehouse(spark, data_dir).transaction() as txn:
        daily_matches = refresh.refresh_deposits(
            txn, expected_deposits, bank_entries, run_at, rules
        )
    return daily_matches.drop(*_METADATA_COLUMNS)


def reconciliation_master(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write and return the master table: status, forecast, override and deposit per instalment."""
    reports, overrides = read_tables(spark, data_dir, REPORTS, _OVERRIDES_TABLE)
    with create_scratch_warehouse(spark, data_dir).transaction() as txn:
        master_rows = refresh.refresh_master(txn, reports, overrides, run_at)
    return master_rows.drop("linked_deposit_date", *_METADATA_COLUMNS)


def upsert_deposits(
    spark: SparkSession,
    data_dir: str,
    first_refresh: date = date(2025, 4, 1),
    purged_before: date = date(2024, 7, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the deposits table after an upsert that simulates a purge of old bank entries.

    The table is built as of `first_refresh`, then refreshed with all reports, excluding bank
    entries booked before `purged_before`.
    """
    reports, bank_entries = read_tables(spark, data_dir, REPORTS, _BANK_TABLE)
    booked_at = F.col("datalancamento")
    initial_reports = reports.where(F.col("created_at") < start_of_day(first_refresh))
    refresh_inputs = [
        (initial_reports, bank_entries.where(booked_at < start_of_day(first_refresh))),
        (reports, bank_entries.where(booked_at >= start_of_day(purged_before))),
    ]
    warehouse = create_scratch_warehouse(spark, data_dir)
    for report_batch, bank_batch in refresh_inputs:
        with warehouse.transaction() as txn:
            refresh.refresh_deposits(
                txn, deposits.expected_deposits(report_batch), bank_batch, run_at
            )
    return warehouse.read(DEPOSITS).drop(*_METADATA_COLUMNS)


def upsert_master(
    spark: SparkSession,
    data_dir: str,
    first_refresh: date = date(2025, 4, 1),
    purged_before: date = date(2024, 7, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the master table after an upsert with old reports and undated overrides purged.

    The table is built as of `first_refresh`, then refreshed excluding reports loaded before
    `purged_before` and overrides with a null date.
    """
    reports, overrides = read_tables(spark, data_dir, REPORTS, _OVERRIDES_TABLE)
    loaded_at = F.col("created_at")
    dated_overrides = overrides.where(F.col("data_antecipacao").isNotNull())
    refresh_inputs = [
        (reports.where(loaded_at < start_of_day(first_refresh)), overrides),
        (reports.where(loaded_at >= start_of_day(purged_before)), dated_overrides),
    ]
    warehouse = create_scratch_warehouse(spark, data_dir)
    for report_batch, override_batch in refresh_inputs:
        with warehouse.transaction() as txn:
            refresh.refresh_master(txn, report_batch, override_batch, run_at)
    return warehouse.read(MASTER).select(
        *INSTALMENT_KEY,
        "valor_liquido",
        "portal_last_status",
        "last_status",
        "data_liquidacao_portal",
        "antecipado",
        "data_antecipacao",
        "valor_antecipado",
        "data_prevista_pagamento",
        "linked_deposit_date",
        "remessa_bb",
    )


def latest_instalment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each instalment, with its source line."""
    return instalments.get_latest_reports(read_table(spark, data_dir, REPORTS))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast payment date for each instalment, including settled ones."""
    return instalments.get_latest_forecasts(read_table(spark, data_dir, REPORTS))


def stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instalments whose status is stale because statements were loaded out of order."""
    return instalments.stale_statuses(read_table(spark, data_dir, REPORTS))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instalment's status history with validity intervals."""
    return instalments.status_history(read_table(spark, data_dir, REPORTS))


def sale_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sale's instalments are complete, sum to the sale amount and are paid."""
    return instalments.sale_reconciliation(read_table(spark, data_dir, REPORTS))


def latest_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective manual early settlement override for each key."""
    return master.resolve_overrides(read_table(spark, data_dir, _OVERRIDES_TABLE))


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit manual early settlement overrides against the acquirer's reports."""
    return master.override_audit(
        *read_tables(spark, data_dir, _OVERRIDES_TABLE, REPORTS)
    )


def daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily deposit totals reported by the acquirer."""
    return deposits.expected_deposits(read_table(spark, data_dir, REPORTS))


def bank_daily(
    spark: SparkSession, data_dir: str, rules: BankRules = BankRules()
) -> DataFrame:
    """Aggregate bank credits for card sales by day."""
    return deposits.daily_card_credits(_read_card_credits(spark, data_dir, rules))


def bank_only_days(
    spark: SparkSession, data_dir: str, rules: BankRules = BankRules()
) -> DataFrame:
    """Find days with bank credits for card sales but no deposit reported by the acquirer."""
    card_credits = _read_card_credits(spark, data_dir, rules)
    return deposits.bank_only_days(daily_deposits(spark, data_dir), card_credits)


def divergence_alerts(
    spark: SparkSession, data_dir: str, rules: BankRules = BankRules()
) -> DataFrame:
    """Find runs of consecutive deposit days that do not match the bank and flag shortfalls."""
    bank_entries = read_table(spark, data_dir, _BANK_TABLE)
    daily_matches = deposits.match(daily_deposits(spark, data_dir), bank_entries, rules)
    return deposits.divergence_alerts(daily_matches, rules.tolerance)


def deposit_allocation(
    spark: SparkSession, data_dir: str, rules: BankRules = BankRules()
) -> DataFrame:
    """Allocate daily bank receipts to expected deposits in FIFO order."""
    return deposits.allocate_receipts(
        daily_deposits(spark, data_dir), _read_card_credits(spark, data_dir, rules)
    )


def explain_divergence(
    spark: SparkSession,
    data_dir: str,
    rules: BankRules = BankRules(),
    largest_set: int = 4,
) -> DataFrame:
    """Match bank credits to instalments on divergent days and report any unmatched remainder."""
    tables = read_tables(spark, data_dir, REPORTS, _BANK_TABLE, _OVERRIDES_TABLE)
    return credit_matching.explain_divergence(*tables, rules, largest_set=largest_set)


def _read_card_credits(
    spark: SparkSession, data_dir: str, rules: BankRules
) -> DataFrame:
    return deposits.card_credits(read_table(spark, data_dir, _BANK_TABLE), rules)
