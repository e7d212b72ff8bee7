"""Identify the instalments and bank credits behind daily deposit discrepancies.

Bank credits carry only an amount, so matching is by amount, in three steps:

1. Join credits one-to-one to instalments of the same amount.
2. Match each remaining credit to the simplest subset that sums to it, as defined in `set_search`.
3. Compare each day's remaining items as a single pool, regardless of size.

Every instalment and credit on those days appears exactly once, so the result always sums to the
difference between the expected deposits and the bank credits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.money import TOTAL_TYPE, difference, total
from cardrecon.functions.reports import FORECAST, SETTLED, has_status
from cardrecon.operators import deposits, set_search
from cardrecon.operators.ordered_groups import (
    SKEW_THRESHOLD_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from cardrecon.operators.versions import INSTALMENT_KEY, get_latest_per_instalment
from cardrecon.settings import BankRules
from cardrecon.storage.scratch import materialize


def explain_divergence(
    reports: DataFrame,
    bank_entries: DataFrame,
    overrides: DataFrame,
    rules: BankRules = BankRules(),
    max_days_late: int = 4,
    largest_set: int = 4,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one row per `item` (instalment, credit or forecast) on unreconciled days.

    `bank_date` is the date of the credits the item was compared with, `item_date` is its own date,
    and `extrato_id` identifies the matched credit. `gap_share` is the item's contribution to the
    expected total minus the credited total. The `finding` is

    - for a settled instalment: paid, paid_late, paid_in_pool, paid_early (an override explains
      it), unpaid or unresolved;
    - for a credit: matched, off_by_cents, in_pool, repeated, reversal, no_amount, ambiguous (two
      subsets match equally well) or unexplained (no subset of up to `largest_set` items matches);
    - for a forecast: paid_unreported. Forecasts are considered only on days with a surplus, which
      usually indicates a missing statement, and are returned only if matched to a credit.
    """
    instalments = materialize(_due_instalments(reports, overrides), "due-instalments")
    credits = deposits.card_credits(bank_entries, rules)
    divergent_days = _days_to_explain(instalments, credits, rules, max_days_late)
    divergent_days = materialize(divergent_days, "divergent-days")

    items = _union_as_items(instalments, credits).join(
        F.broadcast(divergent_days), "item_date"
    )
    items = items.where("has_surplus OR NOT is_forecast")
    items = materialize(_pair_equal_amounts(items, heavy_rows), "paired-items")
    items = _match_sets(items, largest_set).where(
        "credit_key IS NOT NULL OR NOT is_forecast"
    )
    return _build_findings(materialize(items, "matched-items"), rules)


def _due_instalments(reports: DataFrame, overrides: DataFrame) -> DataFrame:
    instalments = get_latest_per_instalment(
        reports,
        *deposits.settlement_columns(),
        F.col("data_lancamento").alias("item_date"),
        keep_if=has_status(SETTLED, FORECAST),
    )
    override_flags = overrides.select(
        *INSTALMENT_KEY, F.lit(True).alias("has_override")
    ).distinct()
    return instalments.join(override_flags, INSTALMENT_KEY, "left")


def _days_to_explain(
    instalments: DataFrame, credits: DataFrame, rules: BankRules, max_days_late: int
) -> DataFrame:
    """Map each unreconciled day to the `bank_date` whose credits should cover it.

    A day maps to itself unless it has no credits and the next day with credits has a surplus. The
    result has at most one row per calendar day, so it is safe to broadcast.
    """
    expected = deposits.deposits_of(instalments).withColumnRenamed(
        "data_liquidacao", "item_date"
    )
    credited = deposits.daily_card_credits(credits).withColumnRenamed(
        "bank_date", "item_date"
    )
    day = F.col("item_date")
    has_credits = F.col("entry_count").isNotNull()
    amount_due = F.zeroifnull("total_liquido_esperado")
    status = deposits.match_status(
        has_credits, difference(amount_due, "valor_extrato"), rules.tolerance
    )
    surplus = difference(F.zeroifnull("valor_extrato"), amount_due)

    credited_day = F.when(
        has_credits, F.struct(day.alias("day"), surplus.alias("surplus"))
    )
    next_credited_day = F.min(credited_day).over(Window.orderBy(F.desc(day)))
    is_within_max_delay = F.datediff(next_credited_day["day"], day) <= max_days_late
    is_paid_late = is_within_max_delay & (
        next_credited_day["surplus"] >= rules.tolerance
    )
    bank_date_window = Window.partitionBy("bank_date")
    return (
        expected.join(credited, "item_date", "full")
        .withColumn(
            "bank_date", F.when(is_paid_late, next_credited_day["day"]).otherwise(day)
        )
        .where(status != deposits.MATCHED)
        .withColumn("deposits", F.count("qtd_parcelas").over(bank_date_window))
        .withColumn(
            "has_surplus", F.sum(surplus).over(bank_date_window) >= rules.tolerance
        )
        .where("deposits > 0")
        .select("item_date", "bank_date", "has_surplus")
    )


def _union_as_items(instalments: DataFrame, credits: DataFrame) -> DataFrame:
    instalment_items = instalments.select(
        "item_date",
        F.lit(False).alias("is_credit"),
        F.to_json(F.array(*INSTALMENT_KEY)).alias("item_key"),
        _to_cents("valor_liquido"),
        F.col("data_liquidacao_portal").isNull().alias("is_forecast"),
        "has_override",
        *INSTALMENT_KEY,
    )
    credit_items = credits.select(
        F.col("bank_date").alias("item_date"),
        F.lit(True).alias("is_credit"),
        F.col("id").cast("string").alias("item_key"),
        _to_cents("valorlancamento"),
        F.col("valorlancamento").isNull().alias("lacks_amount"),
    )
    return instalment_items.unionByName(credit_items, allowMissingColumns=True).fillna(
        False
    )


def _to_cents(amount_col: str) -> Column:
    return F.zeroifnull((F.col(amount_col) * 100).cast("bigint")).alias("cents")


def _to_reais(cents: Column) -> Column:
    return (cents.cast("decimal(25,0)") / 100).cast(TOTAL_TYPE)


def _pair_equal_amounts(items: DataFrame, heavy_rows: int) -> DataFrame:
    """Pair the n-th credit with the n-th instalment within each bank date and amount."""

    def add_position(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_neighbours(df, F.lit(0)).select(*items.columns, "position")

    group_keys = ["bank_date", "cents", "is_credit"]
    sort_keys = ["is_forecast", "item_key"]
    ranked = apply_to_ordered_groups(
        items, group_keys, sort_keys, add_position, heavy_rows=heavy_rows
    )
    pair_window = Window.partitionBy("bank_date", "cents", "position")
    is_paired = (F.count("*").over(pair_window) == 2) & (F.col("cents") > 0)
    credit_key = F.max(F.when(F.col("is_credit"), F.col("item_key"))).over(pair_window)
    return ranked.withColumns(
        {
            "credit_key": F.when(is_paired | F.col("is_credit"), credit_key),
            "paid_cents": F.when(
                is_paired & F.col("is_credit"), F.col("cents")
            ).otherwise(0),
        }
    )


def _is_open() -> Column:
    """Return whether the item is unmatched and has a positive amount."""
    is_unmatched = F.when(F.col("is_credit"), F.col("paid_cents") == 0)
    return is_unmatched.otherwise(F.col("credit_key").isNull()) & (F.col("cents") > 0)


def _match_sets(items: DataFrame, largest_set: int) -> DataFrame:
    """Match open credits to subsets of open instalments.

    Sets `credit_key` on matched instalments, and `paid_cents` or `is_ambiguous` on credits. If
    several open credits have the same amount, the subset is assigned to the first.
    """
    join_keys = ["bank_date", "cents"]
    is_credit = F.col("is_credit")
    amounts = items.where(_is_open()).groupBy(*join_keys, "is_credit")
    amounts = amounts.agg(F.count("*").alias("count"), F.min("item_key").alias("payer"))
    amounts = materialize(amounts, "open-amounts")
    receivables = amounts.where(~is_credit)
    credits = amounts.where(is_credit).select(*join_keys, "payer")
    matches = set_search.match_subsets(receivables, credits, largest_set).join(
        credits, join_keys
    )

    set_cents = F.aggregate("amounts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    credit_matches = matches.select(
        *join_keys,
        F.lit(True).alias("is_credit"),
        "payer",
        set_cents.alias("set_cents"),
    )
    paid_amount = F.explode(F.array_distinct("amounts"))
    instalment_matches = matches.select(
        "bank_date", paid_amount, F.lit(False), "payer", F.lit(None)
    )
    matched_credit_key = F.when(_is_open(), F.col("payer"))
    matched_cents = F.when(
        is_credit & (matched_credit_key == F.col("item_key")), F.col("set_cents")
    )
    return items.join(
        credit_matches.union(instalment_matches), [*join_keys, "is_credit"], "left"
    ).withColumns(
        {
            "credit_key": F.coalesce("credit_key", matched_credit_key),
            "paid_cents": F.coalesce(matched_cents, "paid_cents"),
            "is_ambiguous": matched_credit_key.isNotNull()
            & F.col("set_cents").isNull(),
        }
    )


def _build_findings(items: DataFrame, rules: BankRules) -> DataFrame:
    is_credit = F.col("is_credit")
    is_forecast = F.col("is_forecast")
    cents = F.col("cents")
    is_duplicate = is_credit & (F.col("position") > 1) & F.col("has_surplus")
    pools = items.where((_is_open() & ~is_duplicate) | F.col("lacks_amount")).groupBy(
        "bank_date"
    )
    pools = pools.agg(
        F.bool_or(is_credit).alias("has_open_credit"),
        total(_to_reais(F.when(is_credit, -cents).otherwise(cents))).alias("pool_gap"),
    )
    is_pool_balanced = F.col("has_open_credit") & (F.abs("pool_gap") < rules.tolerance)

    is_paid = F.col("credit_key").isNotNull()
    instalment_finding = (
        F.when(is_forecast, "paid_unreported")
        .when(is_paid & (F.col("item_date") < F.col("bank_date")), "paid_late")
        .when(is_paid | (cents == 0), "paid")
        .when(is_pool_balanced & (cents > 0), "paid_in_pool")
        .when(F.col("has_open_credit") | (cents < 0), "unresolved")
        .when(F.col("has_override"), "paid_early")
        .otherwise("unpaid")
    )
    credit_finding = (
        F.when(cents == 0, "no_amount")
        .when(cents < 0, "reversal")
        .when(F.col("paid_cents") == cents, "matched")
        .when(F.col("paid_cents") > 0, "off_by_cents")
        .when(is_duplicate, "repeated")
        .when(is_pool_balanced, "in_pool")
        .when(F.col("is_ambiguous"), "ambiguous")
        .otherwise("unexplained")
    )
    gap_share = (
        F.when(is_credit, F.col("paid_cents") - cents)
        .when(is_forecast, -cents)
        .when(is_paid, 0)
        .otherwise(cents)
    )
    item_type = (
        F.when(is_credit, "credit")
        .when(is_forecast, "forecast")
        .otherwise("instalment")
    )
    return items.join(F.broadcast(pools), "bank_date", "left").select(
        "bank_date",
        item_type.alias("item"),
        "item_date",
        *INSTALMENT_KEY,
        F.col("credit_key").cast("bigint").alias("extrato_id"),
        _to_reais(cents).alias("amount"),
        F.when(is_credit, credit_finding)
        .otherwise(instalment_finding)
        .alias("finding"),
        _to_reais(gap_share).alias("gap_share"),
    )
