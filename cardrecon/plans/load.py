"""Load statement files into the star schema, atomically per file.

All files in a load are processed as one batch. They are validated first, then their facts and
outcomes are written concurrently, and finally any missing dimension rows are inserted.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions import names
from cardrecon.functions.audit import audit_timestamps, deterministic_id
from cardrecon.functions.money import zero_if_null
from cardrecon.operators import dimensions, ledger, validation
from cardrecon.plans.maintenance import create_tables, delete_files, reset_tables
from cardrecon.schemas import (
    ARCHIVE,
    FACT_DATE_COLUMNS,
    FACT_TABLES,
    LEDGER,
    REFRESH_DUE,
    REPORTS,
)
from cardrecon.session import run_concurrently
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato, lines, tricard
from cardrecon.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from cardrecon.storage.warehouse import Snapshot, Transaction

# The amount column used for each fact table's control total.
_CONTROL_AMOUNTS = {
    REPORTS: "valor_liquido_venda",
    "tricard_vendas": "valor_liquido",
    "tricard_financeiro": "valor_lancamento",
    "tricard_saldos": "valor_liquido",
}
_TRICARD_KINDS = {table: kind for kind, table in names.TRICARD_TABLES.items()}


@dataclass(frozen=True)
class ValidatedFiles:
    """The files in a load and their validation results.

    `outcomes` has one small row for each of the `file_count` files. `contents` holds the bytes of
    the accepted files, and `accepted` their count per fact table. `earlier_loads` is the date range
    in which any of them may have been loaded before. `loaded_names` lists the files from all
    previous successful loads.
    """

    run_at: datetime
    outcomes: DataFrame
    contents: DataFrame
    file_count: int
    accepted: dict[str, int]
    earlier_loads: ledger.LoadDateRange
    loaded_names: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. `facts` maps each fact table to the rows written to it."""

    judged: ValidatedFiles
    facts: dict[str, DataFrame]

    @property
    def files_loaded(self) -> int:
        """The number of accepted files."""
        return sum(self.judged.accepted.values())

    def summary(self) -> DataFrame:
        """Return the outcomes with `rows_loaded` and `amount_loaded` computed from written rows."""
        amounts = [
            df.select("file_name", F.col(_CONTROL_AMOUNTS[table]).alias("amount"))
            for table, df in self.facts.items()
        ]
        file_totals = reduce(DataFrame.union, amounts).groupBy("file_name")
        file_totals = file_totals.agg(
            F.count("*").alias("rows_loaded"), F.sum("amount").alias("amount_loaded")
        )
        return self.judged.outcomes.join(file_totals, "file_name", "left").withColumns(
            {
                "rows_loaded": F.zeroifnull("rows_loaded"),
                "amount_loaded": zero_if_null("amount_loaded"),
            }
        )


def load_statements(
    tables: Transaction,
    files: DataFrame,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    archive: bool = False,
    known_stores: DataFrame | None = None,
) -> LoadResult:
    """Load the statements in `files` and record every outcome. File names must be unique.

    An accepted file replaces the facts stored under its name, so reloading creates no duplicates.
    `known_stores`, if given, is used instead of the store dimension to detect new stores.
    """
    validated = validate_and_stage_files(tables, files, run_at, rules, known_stores)
    write_facts = partial(store_facts, tables, validated, run_at.date().isoformat())
    result, _ = run_concurrently(
        tables.spark,
        [write_facts, partial(_record_outcomes, tables, validated, archive)],
    )
    if validated.accepted[REPORTS]:
        _extend_dimensions(tables, result)
    if result.files_loaded:
        tables.marks[REFRESH_DUE] = True
    return result


def validate_and_stage_files(
    tables: Snapshot,
    files: DataFrame,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    known_stores: DataFrame | None = None,
) -> ValidatedFiles:
    """Read the files once, validate them, and stage them partitioned by fact table.

    Later steps read only their own partition and see exactly the bytes that were validated, even if
    the source changes. File contents are never shuffled: only validation results join the ledger.
    """
    partition_cols = {
        "target_table": names.target_table(F.col("file_name")),
        "is_long": lines.is_long(),
    }
    inspected = validation.inspect_files(files.withColumns(partition_cols), rules)
    inspected = materialize(inspected, "judged-files", *partition_cols)

    stores = tables.read("loja") if known_stores is None else known_stores
    validated = validation.apply_store_rule(inspected, stores)
    outcomes = ledger.outcomes(
        ledger.with_file_ids(validated, tables.read(LEDGER), run_at), run_at
    )
    is_accepted = F.col("reason").isNull()
    fails_store_rule = F.col("reason") == "new_store"
    # Most outcomes need not be joined back: the store rule rarely rejects an otherwise valid
    # file, and only a retried file has an ID that cannot be derived from its name.
    is_exception = fails_store_rule | (is_accepted & F.col("attempts").isNotNull())
    outcomes, metrics = materialize_with_metrics(
        outcomes,
        "file-outcomes",
        files=F.count("*"),
        exceptions=F.count_if(is_exception),
        **ledger.load_date_bounds(is_accepted),
        **{
            table: F.count_if(is_accepted & (F.col("target_table") == table))
            for table in FACT_TABLES
        },
    )

    exceptions = outcomes.where(is_exception).select("file_name", "file_id", "status")
    contents = (
        inspected.where(is_accepted)
        .join(
            broadcast_if_small(exceptions, metrics["exceptions"]), "file_name", "left"
        )
        .where(~F.col("status").eqNullSafe(ledger.FAILED))
        .withColumn("file_id", F.coalesce("file_id", ledger.new_file_id(run_at)))
        .withColumn("data_geracao", ledger.issue_date(run_at))
    )
    accepted = {table: metrics[table] for table in FACT_TABLES}
    earlier_loads = ledger.LoadDateRange(metrics["first_day"], metrics["last_day"])
    loaded = ledger.get_loaded_files(tables.read(LEDGER)).select("file_name")
    return ValidatedFiles(
        run_at, outcomes, contents, metrics["files"], accepted, earlier_loads, loaded
    )


def store_facts(
    tables: Transaction, judged: ValidatedFiles, load_day: str | None = None
) -> LoadResult:
    """Parse the accepted files into their fact tables, replacing existing rows from those files.

    Pass `load_day` only if the same transaction records the files in the ledger, because later
    loads prune this partition unless the ledger references that day. When existing facts must be
    rewritten, rows from other incomplete loads are moved to a separate partition, so that retrying
    those loads does not rewrite the rest again.
    """

    def write_table(table: str) -> DataFrame:
        if not judged.accepted[table]:
            return tables.tables[table].only([]).read(tables.spark)
        files = judged.contents.where(F.col("target_table") == table)
        facts = _build_facts(table, files, judged.run_at).sortWithinPartitions(
            FACT_DATE_COLUMNS[table]
        )
        keys = files.select("file_name")
        partition_filter = judged.earlier_loads.covers
        return tables.replace_keys(
            table, keys, facts, load_day, partition_filter, judged.loaded_names
        )

    written_facts = run_concurrently(
        tables.spark, [partial(write_table, table) for table in FACT_TABLES]
    )
    return LoadResult(judged, dict(zip(FACT_TABLES, written_facts)))


def register_outcomes(
    tables: Transaction, outcomes: DataFrame, run_at: datetime, archived: bool = False
) -> None:
    """Upsert the materialized outcomes into the ledger.

    The ledger is partitioned by status, so a retry rewrites only partitions that contain failures.
    """
    retried_names = outcomes.where("attempts IS NOT NULL").selectExpr(
        "file_name AS nome_arquivo"
    )
    merged = ledger.upsert_outcomes(
        tables.delete(LEDGER, retried_names), outcomes, run_at, archived
    )
    tables.append(LEDGER, merged, F.col("status_processamento"))


def insert_unseen(
    tables: Transaction, dimension: str, candidates: DataFrame, run_at: datetime
) -> DataFrame:
    """Append and return the candidate rows whose key is not yet in the dimension."""
    new_rows = dimensions.get_new_rows(
        dimension, tables.read(dimension), candidates, run_at
    )
    return tables.append(dimension, new_rows)


def reload_files(
    tables: Transaction,
    files: DataFrame,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
    archive: bool = False,
) -> LoadResult:
    """Replace loaded files with corrected copies.

    The old facts are deleted even if a copy is rejected. The archived contents are deleted too,
    since the next run would otherwise reload the old facts from them.
    """
    delete_files(tables, files.select("file_name"), from_archive=True)
    return load_statements(tables, files, run_at, rules, archive)


def rebuild(
    tables: Transaction,
    files: DataFrame,
    run_at: datetime,
    rules: StatementRules = StatementRules(),
) -> LoadResult:
    """Create any missing tables, truncate the star schema and reload it from only these files."""
    create_tables(tables)
    reset_tables(tables)
    return load_statements(tables, files, run_at, rules)


def _build_facts(table: str, files: DataFrame, run_at: datetime) -> DataFrame:
    lineage_cols = ("file_id", "data_geracao")
    if table == REPORTS:
        details = extrato.parse_reports(files, *lineage_cols)
    else:
        details = tricard.details(files, _TRICARD_KINDS[table], *lineage_cols)
    row_id = deterministic_id(table, F.col("file_id"), F.col("line_no"))
    return details.withColumns({"id": row_id, **audit_timestamps(run_at)})


def _record_outcomes(
    tables: Transaction, judged: ValidatedFiles, archive: bool
) -> None:
    if judged.file_count:
        register_outcomes(tables, judged.outcomes, judged.run_at, archive)
    if archive and any(judged.accepted.values()):
        archive_rows = judged.contents.withColumn("size_bytes", F.length("raw_bytes"))
        tables.replace_keys(ARCHIVE, archive_rows.select("file_name"), archive_rows)


def _extend_dimensions(tables: Transaction, result: LoadResult) -> None:
    validated = result.judged
    reports = result.facts[REPORTS]
    dim_values = reports.select(
        "data_transacao", "codigo_produto", "codigo_bandeira", "tipo_transacao"
    )
    # Cardinality is bounded by calendar days and the file layout's codes, so one task can process
    # these rows without a shuffle.
    dim_values = materialize(dim_values.distinct(), "days-and-labels").coalesce(1)
    candidates = {
        "tempo": dimensions.build_date_dimension(dim_values),
        "loja": dimensions.build_store_dimension(
            validation.extract_new_stores(validated.outcomes)
        ),
        "produto": dimensions.build_product_dimension(dim_values),
        "pagamento": dimensions.build_brand_dimension(dim_values),
    }
    inserts = [
        partial(insert_unseen, tables, *item, validated.run_at)
        for item in candidates.items()
    ]
    run_concurrently(tables.spark, inserts)
