"""Audit stored reports against their source statements, row by row.

A partial load shows up as `missing` reports, a duplicate load as `extra` reports, and a corrected
statement as `changed` reports, without reloading anything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import difference, zero_if_null
from cardrecon.functions.names import EXTRATO
from cardrecon.functions.reports import net_amount
from cardrecon.operators import validation
from cardrecon.operators.ledger import get_loaded_files
from cardrecon.operators.ordered_groups import (
    SKEW_THRESHOLD_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from cardrecon.operators.versions import INSTALMENT_KEY, instalment_key
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato
from cardrecon.sources.lines import filter_by_family
from cardrecon.storage.scratch import materialize_keys

_GROUP_KEYS = ["file_name", *INSTALMENT_KEY]


def audit_files(
    files: DataFrame,
    reports: DataFrame,
    ledger: DataFrame,
    stores: DataFrame,
    rules: StatementRules = StatementRules(),
) -> DataFrame:
    """Run `compare_reports` on each valid EXTRATO file that is marked loaded or has stored reports.

    Files are filtered by name to avoid shuffling their contents.
    """
    statements = filter_by_family(files, EXTRATO)
    stored_names = (
        get_loaded_files(ledger).select("file_name").union(reports.select("file_name"))
    )
    available_names = statements.select("file_name").join(
        stored_names.distinct(), "file_name", "left_semi"
    )
    candidates = statements.join(
        materialize_keys(available_names, "files-on-hand"), "file_name", "left_semi"
    )
    valid_files = validation.verdicts(candidates, stores, rules).where(
        F.col("reason").isNull()
    )
    audited_names = materialize_keys(valid_files.select("file_name"), "audited-files")
    source_reports = extrato.parse_reports(
        statements.join(audited_names, "file_name", "left_semi")
    )
    return compare_reports(
        source_reports, reports.join(audited_names, "file_name", "left_semi")
    )


def compare_reports(
    source: DataFrame, stored: DataFrame, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compare the n-th source report with the n-th stored report for each file and instalment.

    Line numbers determine the order but need not match, since a correction may add or drop lines.
    Each pair gets a `verdict`, its `changed_fields` in layout order, and the `net_change` that a
    reload would cause. A stored null is treated as equal to an empty string or a zero amount.
    """

    def add_occurrence(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        ordered = groups.with_neighbours(
            groups.gather(df, *_GROUP_KEYS), F.col("line_no")
        )
        occurrence = F.col("position").cast("int").alias("occurrence")
        return ordered.select(*_GROUP_KEYS, occurrence, "is_stored", "report")

    facts = _prepare_for_comparison(stored, is_stored=True)
    combined = facts.union(
        _prepare_for_comparison(source.withColumn("id", F.lit("")), is_stored=False)
    )
    # Check only stored groups for skew: a source group is bounded by the size of its statement.
    occurrences = apply_to_ordered_groups(
        combined,
        [*_GROUP_KEYS, "is_stored"],
        ["line_no", "id"],
        add_occurrence,
        facts,
        heavy_rows,
    )
    is_stored = F.col("is_stored")
    report = F.col("report")
    pairs = occurrences.groupBy(*_GROUP_KEYS, "occurrence").agg(
        F.first(F.when(~is_stored, report), ignorenulls=True).alias("stated"),
        F.first(F.when(is_stored, report), ignorenulls=True).alias("stored"),
    )
    verdict = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("stated"), "extra")
        .when(F.col("changed_fields") != "", "changed")
        .otherwise("same")
    )
    return pairs.withColumn("changed_fields", _changed_fields()).select(
        *_GROUP_KEYS,
        "occurrence",
        F.col("stated.line_no").alias("statement_line"),
        F.col("stored.line_no").alias("stored_line"),
        verdict.alias("verdict"),
        "changed_fields",
        difference(zero_if_null("stated.net"), zero_if_null("stored.net")).alias(
            "net_change"
        ),
    )


def _prepare_for_comparison(reports: DataFrame, is_stored: bool) -> DataFrame:
    fields = list(extrato.FACT_FIELDS)
    filled = reports.fillna("", fields).fillna(0, fields)
    return filled.select(
        "file_name",
        *instalment_key(),
        F.lit(is_stored).alias("is_stored"),
        "line_no",
        "id",
        F.struct("line_no", net_amount().alias("net"), *fields).alias("report"),
    )


def _changed_fields() -> Column:
    diff_exprs = (
        f"IF(stated.{name} <=> stored.{name}, NULL, '{name}')"
        for name in extrato.FACT_FIELDS
    )
    is_paired = F.isnotnull("stated") & F.isnotnull("stored")
    return F.when(
        is_paired, F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")
    ).otherwise("")
