"""The reconciliation master: one row per instalment, with manual early payment overrides."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.audit import audit_timestamps, local_timestamp_lit
from cardrecon.functions.reports import (
    FORECAST,
    SETTLED,
    SETTLED_EARLY,
    has_status,
    sale_date,
)
from cardrecon.operators.deposits import deposit_id, settlement_columns
from cardrecon.operators.upsert import upsert
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    STATUS_COLUMNS,
    group_by_instalment,
    instalment_key,
    latest_struct,
    latest_forecast_date,
    get_latest_per_instalment,
)
from cardrecon.storage.buckets import BucketSpec

OVERRIDDEN = "Antecipado"

# The report columns required to build the master.
REPORT_COLUMNS = (
    *STATUS_COLUMNS,
    "data_transacao",
    "numero_total_parcelas",
    "valor_bruto_venda",
    "valor_liquido_venda",
    "valor_liquido_parcela",
)


def resolve_overrides(overrides: DataFrame) -> DataFrame:
    """Return the effective override and the number of entries for each instalment key.

    A null date takes precedence, then the latest date. Ties are broken by the largest amount.
    """
    priority = F.struct(
        F.col("data_antecipacao").isNull(), "data_antecipacao", "valor_antecipado"
    )
    return (
        overrides.groupBy(*INSTALMENT_KEY)
        .agg(F.count("*").alias("entry_count"), F.max(priority).alias("winner"))
        .select(
            *INSTALMENT_KEY,
            "entry_count",
            "winner.data_antecipacao",
            "winner.valor_antecipado",
        )
    )


def build_reported_states(reports: DataFrame) -> DataFrame:
    """Build master rows from the acquirer's reports, without overrides, in a single shuffle."""
    latest_report = latest_struct(
        sale_date().alias("data_venda"),
        "valor_bruto_venda",
        "numero_total_parcelas",
        F.col("tipo_lancamento").alias("portal_last_status"),
        F.col("created_at").alias("portal_last_status_at"),
        *settlement_columns(),
    )
    states = group_by_instalment(reports).agg(
        latest_report.alias("report"),
        latest_forecast_date().alias("data_prevista_pagamento"),
    )
    states = states.select(*INSTALMENT_KEY, "report.*", "data_prevista_pagamento")
    return states.withColumns(_override_reset_columns())


def _override_reset_columns() -> dict[str, Column]:
    return {
        "last_status": F.col("portal_last_status"),
        "antecipado": F.lit(False),
        "data_antecipacao": F.lit(None).cast("date"),
        "valor_antecipado": F.lit(None).cast("decimal(15,2)"),
    }


def _update_where(
    rows: DataFrame, condition: Column, values: dict[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def apply_overrides(states: DataFrame, resolved_overrides: DataFrame) -> DataFrame:
    """Mark instalments from `resolve_overrides` as paid early, leaving portal columns unchanged."""
    override = F.struct("data_antecipacao", "valor_antecipado").alias("override")
    override_columns = {
        "last_status": F.lit(OVERRIDDEN),
        "antecipado": F.lit(True),
        "data_antecipacao": F.col("override.data_antecipacao"),
        "valor_antecipado": F.col("override.valor_antecipado"),
    }
    joined = states.join(
        resolved_overrides.select(*INSTALMENT_KEY, override), INSTALMENT_KEY, "left"
    )
    return _update_where(joined, F.col("override").isNotNull(), override_columns).drop(
        "override"
    )


def find_changed_keys(
    stored: DataFrame, added: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Find instalment keys with an added report or an override that differs from the stored row."""
    override = F.struct("data_antecipacao", "valor_antecipado")
    applied = stored.where("antecipado").select(
        *INSTALMENT_KEY, "has_reports", override.alias("applied")
    )
    resolved = resolve_overrides(overrides).select(
        *INSTALMENT_KEY, override.alias("entered")
    )
    changed = applied.join(resolved, INSTALMENT_KEY, "full").where(
        "NOT applied <=> entered AND (has_reports OR entered IS NOT NULL)"
    )
    return (
        added.select(*instalment_key())
        .union(changed.select(*INSTALMENT_KEY))
        .distinct()
    )


def find_keys_needing_history(
    stored: DataFrame, removed: DataFrame, added: DataFrame, is_new: Column
) -> DataFrame:
    """Find instalment keys whose state cannot be derived from the stored row and new reports alone.

    `is_new` marks the `added` reports loaded after all those used to build `stored`. Adding or
    removing an older report has no effect if a new one supersedes it; only a new forecast can
    supersede a forecast. Stored rows with a null key always need the full history.
    """
    deltas = added.withColumn("copies", F.lit(1)).union(
        removed.withColumn("copies", F.lit(-1))
    )
    net_changes = deltas.groupBy(added.columns).agg(F.sum("copies").alias("copies"))
    is_new = F.coalesce(is_new, F.lit(False))
    changed = group_by_instalment(net_changes.where("copies != 0")).agg(
        F.bool_or(is_new).alias("has_new_report"),
        F.bool_or(F.when(has_status(FORECAST), is_new)).alias("has_new_forecast"),
    )
    unresolved = changed.where("NOT has_new_report OR NOT has_new_forecast").select(
        *INSTALMENT_KEY
    )
    return unresolved.union(
        stored.where("nsu IS NULL OR parcela IS NULL").select(*INSTALMENT_KEY)
    )


def stage_partition() -> Column:
    """Return the partition value, `open` or `paid`. Paid rows are separated as they rarely change."""
    return F.when(F.col("portal_last_status") == FORECAST, "open").otherwise("paid")


def link_deposits(states: DataFrame, stored_deposits: DataFrame) -> DataFrame:
    """Link each normally settled instalment to its daily deposit, even one not yet stored.

    The deposits table has one row per calendar day, so it is always small enough to broadcast.
    """
    settled_on = F.col("data_liquidacao_portal")
    stored_ids = stored_deposits.select(
        "data_liquidacao", F.col("id").alias("stored_id")
    )
    link_columns = {
        "linked_deposit_date": settled_on,
        "deposito_diario_id": F.when(
            settled_on.isNotNull(), F.coalesce("stored_id", deposit_id(settled_on))
        ),
    }
    joined = states.join(
        F.broadcast(stored_ids), settled_on == F.col("data_liquidacao"), "left"
    )
    return joined.withColumns(link_columns).drop("data_liquidacao", "stored_id")


def merge(
    stored: DataFrame,
    reports: DataFrame,
    overrides: DataFrame,
    stored_deposits: DataFrame,
    run_at: datetime,
    only_added: bool = False,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Merge reports and overrides into `stored` and return the refreshed `conciliacao_master`.

    Reported instalments are rebuilt from their latest report. Other rows are retained with
    `has_reports` false. Forecast dates and deposit links are never overwritten with null.

    With `only_added`, the merge is incremental: `reports` holds only rows added since `stored` was
    built, all loaded after the existing ones. Stored rows are used in place of the older reports,
    giving the same result as a full refresh. If `stored` is bucketed by `buckets`, the other
    inputs are aligned with it so that it is not shuffled.
    """
    if only_added:
        stored = _update_where(stored, F.col("has_reports"), _override_reset_columns())
    else:
        stored = stored.withColumn("has_reports", F.lit(False))
    states = build_reported_states(reports)
    resolved_overrides = resolve_overrides(overrides)
    if buckets:
        states = buckets.align(states)
        resolved_overrides = buckets.align(resolved_overrides)
    # Overrides are joined before the merge, while each side is still partitioned by instalment.
    updates = link_deposits(
        apply_overrides(states, resolved_overrides), stored_deposits
    )
    merged = upsert(
        apply_overrides(stored, resolved_overrides),
        updates.withColumns({"has_reports": F.lit(True), **audit_timestamps(run_at)}),
        INSTALMENT_KEY,
        never_cleared=[
            "data_prevista_pagamento",
            "linked_deposit_date",
            "deposito_diario_id",
        ],
    )
    remitted_on = F.when(F.col("antecipado"), F.col("data_antecipacao")).otherwise(
        F.col("data_liquidacao_portal")
    )
    return merged.withColumns(
        {"remessa_bb": remitted_on, "updated_at": local_timestamp_lit(run_at)}
    )


def override_audit(overrides: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each key's effective manual override with the acquirer's latest status."""
    status = F.col("portal_last_status")
    statuses = get_latest_per_instalment(
        reports, F.col("tipo_lancamento").alias("portal_last_status")
    )
    audit_result = (
        F.when(F.col("nsu").isNull() | F.col("parcela").isNull(), "no_key")
        .when(status.isNull(), "unknown")
        .when(status == SETTLED_EARLY, "confirmed")
        .when(status == SETTLED, "also_settled")
        .otherwise("unconfirmed")
    )
    joined = resolve_overrides(overrides).join(statuses, INSTALMENT_KEY, "left")
    return joined.withColumn("verdict", audit_result)
