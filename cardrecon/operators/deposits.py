"""Reconcile expected daily deposits with the bank statement.

Both sides are aggregated to one row per day before the join. Row counts are then bounded by the
number of days, regardless of report volume, so unpartitioned windows are safe.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.audit import (
    audit_timestamps,
    local_timestamp_lit,
    deterministic_id,
)
from cardrecon.functions.money import difference, total
from cardrecon.functions.reports import SETTLED, has_status, net_amount
from cardrecon.operators.upsert import upsert
from cardrecon.operators.versions import get_latest_per_instalment
from cardrecon.schemas import DEPOSITS
from cardrecon.settings import BankRules

MATCHED = "ok"
DIVERGENT = "divergente"
NO_CREDITS = "sem_extrato"


def settlement_columns() -> list[Column]:
    """Return `data_liquidacao_portal` (null unless settled normally) and `valor_liquido`."""
    settlement_date = F.when(has_status(SETTLED), F.col("data_lancamento"))
    return [
        settlement_date.alias("data_liquidacao_portal"),
        net_amount().alias("valor_liquido"),
    ]


def deposits_of(instalments: DataFrame) -> DataFrame:
    """Aggregate instalments into one deposit per day. Requires the `settlement_columns`."""
    settled = instalments.where(F.col("data_liquidacao_portal").isNotNull())
    return settled.groupBy(
        F.col("data_liquidacao_portal").alias("data_liquidacao")
    ).agg(
        total("valor_liquido").alias("total_liquido_esperado"),
        F.count("*").alias("qtd_parcelas"),
    )


def apply_deposit_changes(
    deposits: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update `deposits_of` totals with the `removed` and `added` instalments."""
    retractions = deposits_of(removed).selectExpr(
        "data_liquidacao", "-total_liquido_esperado", "-qtd_parcelas"
    )
    changes = (
        deposits.union(retractions).union(deposits_of(added)).groupBy("data_liquidacao")
    )
    return changes.agg(
        total("total_liquido_esperado").alias("total_liquido_esperado"),
        F.sum("qtd_parcelas").alias("qtd_parcelas"),
    ).where("qtd_parcelas > 0")


def settled_instalments(reports: DataFrame) -> DataFrame:
    """Return normally settled instalments with the `settlement_columns`.

    The status filter runs after selecting the latest report, which excludes settlements that were
    later rescheduled or reversed.
    """
    return get_latest_per_instalment(
        reports, *settlement_columns(), keep_if=has_status(SETTLED)
    )


def expected_deposits(reports: DataFrame) -> DataFrame:
    """Return the daily deposit totals reported by the acquirer."""
    return deposits_of(settled_instalments(reports))


def deposit_id(settlement_date: Column) -> Column:
    """Return the deterministic ID for a new `deposito_diario` row."""
    return deterministic_id(DEPOSITS, settlement_date)


def card_credits(bank_entries: DataFrame, rules: BankRules = BankRules()) -> DataFrame:
    """Filter bank entries to regular card deposits and add `bank_date`."""
    description = F.col("textodescricaohistorico")
    credits = bank_entries.where(
        F.col("datalancamento").isNotNull()
        & description.contains(rules.credit_keyword)
        & ~description.contains(rules.excluded_keyword)
    )
    return credits.withColumn("bank_date", F.col("datalancamento").cast("date"))


def daily_card_credits(credits: DataFrame) -> DataFrame:
    """Aggregate card credits by day. `valor_extrato` is null if all amounts are null."""
    return credits.groupBy("bank_date").agg(
        F.count("*").alias("entry_count"),
        F.min("id").alias("extrato_id"),
        F.sum("valorlancamento").alias("valor_extrato"),
    )


def match_status(
    has_credits: Column, discrepancy: Column, tolerance: Decimal
) -> Column:
    """Return a day's reconciliation status. A null discrepancy counts as divergent."""
    is_within_tolerance = F.abs(discrepancy) < tolerance
    return (
        F.when(~has_credits, NO_CREDITS)
        .when(is_within_tolerance, MATCHED)
        .otherwise(DIVERGENT)
    )


def match(
    deposits: DataFrame, bank_entries: DataFrame, rules: BankRules = BankRules()
) -> DataFrame:
    """Join deposits to same-day card credits and add the difference and `match_status`."""
    credited = daily_card_credits(card_credits(bank_entries, rules))
    discrepancy = difference("total_liquido_esperado", "valor_extrato")
    status = match_status(F.col("bank_date").isNotNull(), discrepancy, rules.tolerance)
    return deposits.join(
        credited, F.col("data_liquidacao") == F.col("bank_date"), "left"
    ).select(
        *deposits.columns,
        "extrato_id",
        "valor_extrato",
        discrepancy.alias("diferenca"),
        status.alias("match_status"),
    )


def merge(
    stored: DataFrame,
    expected: DataFrame,
    bank_entries: DataFrame,
    run_at: datetime,
    rules: BankRules = BankRules(),
) -> DataFrame:
    """Return `deposito_diario` with the expected deposits upserted and reconciled.

    Rows are inserted or updated, never deleted. A day whose credits are no longer on the bank
    statement keeps its previous match, since old bank entries get purged.
    """
    match_columns = [
        "extrato_id",
        "valor_extrato",
        "diferenca",
        "match_status",
        "matched_at",
    ]
    incoming = expected.withColumns(
        {"id": deposit_id(F.col("data_liquidacao")), **audit_timestamps(run_at)}
    )
    merged = upsert(stored, incoming, ["data_liquidacao"])
    merged = merged.withColumn("earlier", F.struct(*match_columns)).drop(*match_columns)

    has_credits = F.col("match_status") != NO_CREDITS
    keep_previous_match = ~has_credits & F.col("earlier.extrato_id").isNotNull()
    final_match = F.when(keep_previous_match, F.col("earlier")).otherwise(
        F.struct(*match_columns)
    )
    return (
        match(merged, bank_entries, rules)
        .withColumn("matched_at", F.when(has_credits, local_timestamp_lit(run_at)))
        .withColumn("updated_at", F.coalesce("matched_at", "updated_at"))
        .withColumns({name: final_match[name] for name in match_columns})
        .select(*stored.columns)
    )


def bank_only_days(deposits: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the days that have card credits but no expected deposit."""
    is_deposit_day = F.col("bank_date") == F.col("data_liquidacao")
    return daily_card_credits(credits).join(deposits, is_deposit_day, "left_anti")


def divergence_alerts(
    match_results: DataFrame, tolerance: Decimal = BankRules.tolerance
) -> DataFrame:
    """Return one row per streak of unmatched deposit days. `evens_out` indicates late payment."""
    is_matched = F.col("match_status") == MATCHED
    streak_id = F.count_if(is_matched).over(Window.orderBy("data_liquidacao"))
    streaks = (
        match_results.withColumn("stretch", streak_id)
        .where(~is_matched)
        .groupBy("stretch")
        .agg(
            F.min("data_liquidacao").alias("first_date"),
            F.max("data_liquidacao").alias("last_date"),
            F.count("*").alias("day_count"),
            total("total_liquido_esperado").alias("expected_total"),
            total("valor_extrato").alias("received_total"),
        )
        .drop("stretch")
    )
    shortfall = difference("expected_total", "received_total")
    return streaks.withColumns(
        {"shortfall": shortfall, "evens_out": F.abs(shortfall) < tolerance}
    )


def allocate_receipts(deposits: DataFrame, credits: DataFrame) -> DataFrame:
    """Allocate daily receipts to the oldest unpaid deposits (FIFO).

    The running totals of deposits and receipts split the cumulative amount into intervals. Each
    interval is assigned to the first deposit and first receipt whose running totals reach its
    upper bound. This avoids a cross join of deposits and receipts.
    """
    cumulative_due = _running_totals(
        deposits, "data_liquidacao", "total_liquido_esperado"
    )
    cumulative_paid = _running_totals(
        daily_card_credits(credits), "bank_date", "valor_extrato"
    )
    boundaries = cumulative_due.join(cumulative_paid, "running_total", "full")
    descending_window = Window.orderBy(F.desc("running_total"))
    interval_start = F.lead("running_total", 1, 0).over(descending_window)
    allocations = boundaries.select(
        F.min("data_liquidacao").over(descending_window).alias("deposit_date"),
        F.min("bank_date").over(descending_window).alias("bank_date"),
        difference("running_total", interval_start).alias("amount"),
    )
    return allocations.withColumn("lag_days", F.datediff("bank_date", "deposit_date"))


def _running_totals(daily_df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    running_total = F.sum(amount_col).over(Window.orderBy(date_col))
    return daily_df.where(F.col(amount_col) > 0).select(
        date_col, running_total.alias("running_total")
    )
