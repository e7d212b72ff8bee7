"""Calculate the cost of settling instalments before their due date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import percent, total
from cardrecon.functions.reports import SETTLED_EARLY, has_status, net_amount
from cardrecon.operators.versions import get_latest_per_instalment

_DAYS_PER_MONTH = 30
_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-14
# A final step up to this size may be floating-point noise; a larger one means non-convergence.
_NOISE_THRESHOLD = 1e-10


def _early_settled_instalments(reports: DataFrame, *columns: Column | str) -> DataFrame:
    return get_latest_per_instalment(
        reports,
        F.trunc("data_lancamento", "month").alias("mes"),
        F.datediff("data_vencimento_original", "data_lancamento").alias("days_early"),
        F.col("valor_liquido_antecipado").alias("received"),
        F.col("valor_tx_antecipacao").alias("charge"),
        *columns,
        keep_if=has_status(SETTLED_EARLY),
    )


def monthly_cost(reports: DataFrame) -> DataFrame:
    """Aggregate early settlement charges by month and brand, excluding the card fee."""
    instalments = _early_settled_instalments(
        reports, "codigo_bandeira", net_amount().alias("net")
    )
    return instalments.groupBy("mes", "codigo_bandeira").agg(
        F.count("*").alias("instalment_count"),
        total("net").alias("net_due"),
        total("received").alias("net_received"),
        total("charge").alias("early_cost"),
        percent(total("charge"), total("net")).alias("cost_percent"),
        F.avg("days_early").alias("mean_days_early"),
    )


def effective_rate(reports: DataFrame) -> DataFrame:
    """Compute the effective monthly compound rate of early settlements per store and month.

    This is the rate that discounts the face values to the amount received. Face values are
    pre-aggregated by `days_early`, so each group has at most one cash flow per calendar day.
    """
    group_keys = ["identificacao_loja", "mes"]
    instalments = _early_settled_instalments(reports, "identificacao_loja").where(
        "days_early > 0 AND received > 0 AND charge >= 0"
    )
    totals_by_term = instalments.groupBy(*group_keys, "days_early").agg(
        F.count("*").alias("instalment_count"),
        total(F.col("received") + F.col("charge")).alias("face"),
        total("received").alias("received"),
    )
    cash_flow = F.struct(
        (F.col("days_early") / _DAYS_PER_MONTH).alias("months"),
        F.col("face").cast("double").alias("face"),
    )
    advances = totals_by_term.groupBy(*group_keys).agg(
        F.sum("instalment_count").alias("instalment_count"),
        total("face").alias("face_total"),
        total("received").alias("received_total"),
        F.sort_array(F.collect_list(cash_flow)).alias("flows"),
    )
    rate = _solve_discount_rate(F.col("flows"), F.col("received_total").cast("double"))
    is_zero_cost = F.col("face_total") == F.col("received_total")
    return advances.withColumn(
        "monthly_rate", F.when(is_zero_cost, 0.0).otherwise(rate)
    ).drop("flows")


def _solve_discount_rate(cash_flows: Column, received: Column) -> Column:
    """Solve for the discount rate using Newton's method.

    The log present value is convex and decreasing in the force of interest,
    `force = ln(1 + rate)`, so iterations starting at 0 approach the root without overshooting.
    """

    def newton_step(state: Column, _: Column) -> Column:
        force = state["force"]
        discounted = F.transform(
            cash_flows, lambda flow: flow["face"] * F.exp(-force * flow["months"])
        )
        present_value = _array_sum(discounted)
        duration = (
            _array_sum(F.zip_with(discounted, cash_flows["months"], lambda a, b: a * b))
            / present_value
        )
        delta = F.log(present_value / received) / duration
        next_state = F.struct((force + delta).alias("force"), delta.alias("change"))
        return F.when(state["change"] > _CONVERGENCE_TOLERANCE, next_state).otherwise(
            state
        )

    def to_rate(state: Column) -> Column:
        convergence_error = F.raise_error("the effective rate did not converge")
        rate = F.expm1(F.greatest(state["force"], F.lit(0.0)))
        return F.when(state["change"] > _NOISE_THRESHOLD, convergence_error).otherwise(
            rate
        )

    initial_state = F.struct(F.lit(0.0).alias("force"), F.lit(1.0).alias("change"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), initial_state, newton_step, to_rate
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
