"""Load and maintenance jobs, run on a scratch warehouse to preview their effect on the data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.functions.money import zero_if_null, total
from cardrecon.functions.names import EXTRATO, TRICARD
from cardrecon.operators import dimensions, inventory, ledger, validation
from cardrecon.operators.versions import INSTALMENT_KEY, get_latest_per_instalment
from cardrecon.plans import daily_run, fact_layout, load, maintenance
from cardrecon.queries.common import RUN_AT, create_scratch_warehouse
from cardrecon.schemas import DEPOSITS, LEDGER, MASTER, REPORTS
from cardrecon.session import run_concurrently
from cardrecon.settings import StatementRules
from cardrecon.sources.deliveries import TableSource
from cardrecon.sources.lines import filter_by_family
from cardrecon.sources.tables import read_table, read_tables
from cardrecon.storage.scratch import job_scope, materialize
from cardrecon.storage.warehouse import Warehouse


def incremental_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT, trial: bool = False
) -> DataFrame:
    """Run the daily load and return the load status and row count of each pending file."""
    _, run_report = _run_daily_load(spark, data_dir, run_at, trial)
    return run_report.files()


def ingest_and_reconcile(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the daily load and return each instalment's before/after status and deposit match."""
    warehouse, _ = _run_daily_load(
        spark, data_dir, run_at, trial=True, always_refresh=True
    )
    status_before = F.col("tipo_lancamento").alias("status_before")
    before = get_latest_per_instalment(
        read_table(spark, data_dir, REPORTS), status_before
    )
    # One row per calendar day, so this is always small enough to broadcast.
    daily_matches = warehouse.read(DEPOSITS).select(
        F.col("data_liquidacao").alias("data_liquidacao_portal"), "match_status"
    )
    return (
        warehouse.read(MASTER)
        .join(before, INSTALMENT_KEY, "left")
        .join(F.broadcast(daily_matches), "data_liquidacao_portal", "left")
        .select(
            *INSTALMENT_KEY,
            "status_before",
            "portal_last_status",
            "last_status",
            "valor_liquido",
            "data_liquidacao_portal",
            "match_status",
        )
    )


def _run_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime,
    trial: bool,
    always_refresh: bool = False,
) -> tuple[Warehouse, daily_run.RunReport]:
    warehouse = create_scratch_warehouse(
        spark, data_dir, LEDGER, REPORTS, "loja", "produto"
    )
    source = TableSource(
        *read_tables(spark, data_dir, "file_listing", "statement_files")
    )
    bank_entries, overrides = read_tables(
        spark, data_dir, "extrato_juridica", "antecipacao_override"
    )
    run_report = daily_run.run(
        warehouse,
        source,
        bank_entries,
        overrides,
        run_at,
        trial=trial,
        always_refresh=always_refresh,
    )
    return warehouse, run_report


def load_extrato(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    rules: StatementRules = StatementRules(),
) -> DataFrame:
    """Load all EXTRATO files into an empty fact table and return the stored reports."""
    warehouse = create_scratch_warehouse(spark, data_dir, "loja", "produto")
    files = filter_by_family(read_table(spark, data_dir, "statement_files"), EXTRATO)
    with warehouse.transaction() as txn:
        load.load_statements(txn, files, run_at, rules)
    stored_reports = warehouse.read(REPORTS).drop(
        "id", "file_id", "created_at", "updated_at"
    )
    return _move_columns_first(stored_reports, "file_name", "line_no", "data_geracao")


def load_tricard(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load all TRICARD files into their three target tables and return a per-file summary."""
    files = filter_by_family(read_table(spark, data_dir, "statement_files"), TRICARD)
    with create_scratch_warehouse(spark, data_dir).transaction() as txn:
        result = load.load_statements(txn, files, run_at)
    return result.summary().select(
        "file_name",
        "target_table",
        "status",
        "reason",
        "data_geracao",
        "rows_loaded",
        "amount_loaded",
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Simulate a load interrupted after writing its facts, then resume from the warehouse state.

    For each file, return the orphaned row count from earlier incomplete loads, along with the
    final row count and gross amount.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER, REPORTS, "loja")
    source = TableSource(
        *read_tables(spark, data_dir, "file_listing", "statement_files")
    )
    baseline = warehouse.snapshot()
    with warehouse.transaction() as txn:
        maintenance.delete_incomplete_loads(txn)
        pending_files = daily_run.work_list(txn, source).contents
        load.store_facts(txn, load.validate_and_stage_files(txn, pending_files, run_at))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    daily_run.resume(reopened_warehouse, source, run_at)

    loaded_files = ledger.get_loaded_files(baseline.read(LEDGER)).select(
        "file_id", F.lit(True).alias("ok")
    )
    leftover_rows = F.when(F.col("ok").isNull(), F.col("count")).alias("leftover_rows")
    before = baseline.read(REPORTS).groupBy("file_name", "file_id").count()
    before = before.join(loaded_files, "file_id", "left").select(
        "file_name", leftover_rows
    )
    after = reopened_warehouse.read(REPORTS).select("file_name", "valor_bruto_venda")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.zeroifnull(F.sum("leftover_rows")).alias("leftover_rows"),
            F.count("valor_bruto_venda").alias("final_rows"),
            total("valor_bruto_venda").alias("final_gross"),
        )
    )


def register_files(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Validate all pending statements, record the outcomes and return the updated ledger."""
    files = read_table(spark, data_dir, "statement_files")
    with create_scratch_warehouse(spark, data_dir, LEDGER, "loja").transaction() as txn:
        file_ledger = txn.read(LEDGER)
        validation_results = validation.verdicts(
            ledger.filter_pending_files(files, file_ledger), txn.read("loja")
        )
        outcomes = ledger.outcomes(
            ledger.with_file_ids(validation_results, file_ledger, run_at), run_at
        )
        load.register_outcomes(txn, materialize(outcomes, "file-outcomes"), run_at)
    return _move_columns_first(
        txn.read(LEDGER).drop("arquivo_google_drive_path"), "nome_arquivo"
    )


def delete_files(
    spark: SparkSession, data_dir: str, name_part: str = "_202503"
) -> DataFrame:
    """Delete loads whose file name contains `name_part` and return before/after fact counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER, REPORTS)
    baseline = warehouse.snapshot()
    known_files = inventory.get_known_file_names(
        read_table(spark, data_dir, "file_listing"), baseline.read(LEDGER)
    )
    files_to_delete = known_files.where(
        F.col("file_name").contains(name_part)
    ).distinct()
    with warehouse.transaction() as txn:
        maintenance.delete_files(txn, files_to_delete)

    remaining_files = ledger.get_entries(txn.read(LEDGER)).select(
        "file_id", F.lit(True).alias("is_kept")
    )
    counts_before, counts_after = (
        snapshot.read(REPORTS).groupBy("file_id").agg(F.count("*").alias(column_name))
        for snapshot, column_name in ((baseline, "facts_before"), (txn, "facts_after"))
    )
    file_outcomes = (
        ledger.get_entries(baseline.read(LEDGER))
        .join(remaining_files, "file_id", "left")
        .join(counts_before, "file_id", "left")
        .join(counts_after, "file_id", "left")
        .withColumn("outcome", F.when(F.col("is_kept"), "kept").otherwise("deleted"))
    )
    return (
        file_outcomes.join(files_to_delete, "file_name", "full")
        .select("file_name", "outcome", "facts_before", "facts_after")
        .fillna({"outcome": "unknown", "facts_before": 0, "facts_after": 0})
    )


def reload_files(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reload EXTRATO files from their latest downloads and compare row counts and fees."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER, REPORTS, "loja")
    baseline = warehouse.snapshot()
    loaded_files = ledger.get_loaded_files(baseline.read(LEDGER))
    files = filter_by_family(read_table(spark, data_dir, "statement_files"), EXTRATO)
    with warehouse.transaction() as txn:
        result = load.reload_files(
            txn, files.join(loaded_files, "file_name", "left_semi"), run_at
        )

    def aggregate_by_file(reports: DataFrame, suffix: str) -> DataFrame:
        return reports.groupBy("file_id").agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("valor_desconto").alias(f"fee_{suffix}"),
        )

    before = loaded_files.join(
        aggregate_by_file(baseline.read(REPORTS), "before"), "file_id"
    ).drop("file_id")
    return (
        result.judged.outcomes.join(
            aggregate_by_file(result.facts[REPORTS], "after"), "file_id", "left"
        )
        .join(before, "file_name", "left")
        .select(
            "file_name",
            "status",
            F.zeroifnull("rows_before").alias("rows_before"),
            zero_if_null("fee_before").alias("fee_before"),
            F.zeroifnull("rows_after").alias("rows_after"),
            zero_if_null("fee_after").alias("fee_after"),
        )
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Truncate the star schema, backfill from all downloaded statements and return row counts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, LEDGER, REPORTS, "loja", "produto"
    )
    with warehouse.transaction() as txn:
        load.rebuild(txn, read_table(spark, data_dir, "statement_files"), run_at)
    return maintenance.row_counts(warehouse.snapshot())


def compact_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the reports, delete incomplete loads, compact, and aggregate by month and file.

    Storage left unused after the import and delete steps is freed before the table is read.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    with job_scope(spark):
        fact_layout.import_history(
            warehouse, REPORTS, read_table(spark, data_dir, REPORTS)
        )
        with warehouse.transaction() as txn:
            maintenance.delete_incomplete_loads(txn)
        with warehouse.transaction() as txn:
            maintenance.compact(txn, REPORTS)
    warehouse.free_unused()
    sale_date = F.col("data_transacao").cast("date")
    return (
        warehouse.read(REPORTS)
        .groupBy(F.trunc(sale_date, "month").alias("mes"), "file_id")
        .agg(
            F.count("*").alias("report_count"),
            total("valor_bruto_venda").alias("gross_total"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def dim_time(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Populate `tempo` from stored reports, then insert new sale dates from incoming statements."""
    reports, files, stores = read_tables(
        spark, data_dir, REPORTS, "statement_files", "loja"
    )
    with create_scratch_warehouse(spark, data_dir).transaction() as txn:
        _, incoming_reports = run_concurrently(
            spark,
            [
                partial(
                    load.insert_unseen,
                    txn,
                    "tempo",
                    dimensions.build_date_dimension(reports),
                    run_at,
                ),
                partial(validation.accepted_reports, files, stores, ["data_transacao"]),
            ],
        )
        inserted_rows = load.insert_unseen(
            txn, "tempo", dimensions.build_date_dimension(incoming_reports), run_at
        )
    date_dimension = _with_inserted_flag(txn.read("tempo"), inserted_rows)
    return date_dimension.select("data", "dia_semana", "mes", "ano", "inserted")


def dim_store(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return `loja` after inserting new stores from statements, each with its source file."""
    files = filter_by_family(read_table(spark, data_dir, "statement_files"), EXTRATO)
    with create_scratch_warehouse(spark, data_dir, "loja").transaction() as txn:
        new_stores = validation.extract_new_stores(
            validation.verdicts(files, txn.read("loja"))
        )
        load.insert_unseen(
            txn, "loja", dimensions.build_store_dimension(new_stores), run_at
        )
    return txn.read("loja").drop("id", "created_at", "updated_at")


def dim_product_payment(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Insert new statement codes into `produto` and `pagamento`; return both with usage counts."""
    files, stores = read_tables(spark, data_dir, "statement_files", "loja")
    fields = ["codigo_produto", "codigo_bandeira", "tipo_transacao"]
    incoming_reports = validation.accepted_reports(files, stores, fields)
    code_counts = materialize(incoming_reports.groupBy(*fields).count(), "labels")

    def load_dimension(table_name: str, candidates: DataFrame) -> DataFrame:
        key_col, description_col = candidates.columns
        inserted_rows = load.insert_unseen(txn, table_name, candidates, run_at)
        usage_counts = code_counts.groupBy(key_col).agg(
            F.sum("count").alias("detail_count")
        )
        dimension = _with_inserted_flag(txn.read(table_name), inserted_rows).join(
            usage_counts, key_col, "left"
        )
        return dimension.select(
            F.lit(table_name).alias("dimension_name"),
            F.col(key_col).alias("codigo"),
            F.col(description_col).alias("descricao"),
            "inserted",
            F.zeroifnull("detail_count").alias("detail_count"),
        )

    candidates = {
        "produto": dimensions.build_product_dimension(code_counts),
        "pagamento": dimensions.build_brand_dimension(code_counts),
    }
    with create_scratch_warehouse(spark, data_dir, "produto").transaction() as txn:
        products, brands = run_concurrently(
            spark, [partial(load_dimension, *item) for item in candidates.items()]
        )
    return products.union(brands)


def _move_columns_first(rows: DataFrame, *key: str) -> DataFrame:
    return rows.select(*key, *rows.drop(*key).columns)


def _with_inserted_flag(dimension: DataFrame, inserted_rows: DataFrame) -> DataFrame:
    flags = inserted_rows.select("id", F.lit(True).alias("inserted"))
    return dimension.join(flags, "id", "left").fillna({"inserted": False})
