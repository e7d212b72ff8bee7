"""Tests for warehouse state after loads, deletes and daily runs, using synthetic statements."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from cardrecon.plans import daily_run, load, maintenance, refresh
from cardrecon.queries import loading, statements
from cardrecon.queries.catalog import get_sql
from cardrecon.schemas import ARCHIVE, FACT_TABLES, LEDGER, MASTER, REPORTS, STAR_TABLES
from cardrecon.sources.deliveries import FolderSource, TableSource
from cardrecon.sources.tables import table_path
from cardrecon.storage import scratch
from cardrecon.storage import warehouse as storage
from cardrecon.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import (
    collect_dicts,
    run_sql,
    get_plan_nodes,
    collect_sorted_tuples,
)
from tests.made_up import (
    PAST_TIMESTAMP,
    RUN_AT,
    encode_lines,
    make_detail_line,
    make_tricard_header,
)

NEW_STORE_ID = "099999999000199"
NEXT_DAY = RUN_AT + timedelta(1)

VALID_FILES = {
    "EXTRATO_new": made_up.make_extrato_file(
        make_detail_line(),
        make_detail_line(identificacao_loja=NEW_STORE_ID, numero_parcela="2"),
    ),
    "EXTRATO_retried": made_up.make_extrato_file(
        make_detail_line(tipo_lancamento="1"), issued="20250409"
    ),
    "TRICARD_VENDA.txt": encode_lines(
        make_tricard_header("002"), made_up.make_single_sale_line()
    ),
    "TRICARD_FINANCEIRO.txt": encode_lines(
        make_tricard_header("030"), made_up.make_credit_line()
    ),
    "TRICARD_SALDO.txt": encode_lines(
        make_tricard_header("060", issued="99999999"), made_up.balance()
    ),
}
INVALID_FILES = {
    "EXTRATO_bad": made_up.make_extrato_file(
        make_detail_line(codigo_produto="005"), make_detail_line(conta="", banco="")
    )
}


def run(warehouse, contents, listed, run_at=RUN_AT, **options) -> daily_run.RunReport:
    spark = warehouse.spark
    listing = made_up.create_df(
        spark, "file_listing", made_up.make_file_listing_rows(*listed)
    )
    source = TableSource(listing, made_up.files(spark, contents))
    bank = made_up.create_df(
        spark, "extrato_juridica", [made_up.bank_entry(date(2025, 4, 9), "97.50")]
    )
    overrides = made_up.create_df(spark, "antecipacao_override", [])
    return daily_run.run(warehouse, source, bank, overrides, run_at, **options)


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    """Run the daily job on valid, invalid and unavailable files against a seeded warehouse."""
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("history"),
        loja=[made_up.make_store_row()],
        transacoes=[
            made_up.report("9", file_name="EXTRATO_retried", file_id="stopped")
        ],
        controle_arquivos=[
            made_up.make_ledger_row("EXTRATO_retried", "ERRO"),
            made_up.make_ledger_row("EXTRATO_lost"),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    with warehouse.transaction() as txn:
        maintenance.create_tables(txn)
        maintenance.register_external_tables(txn, data_dir, "loja", REPORTS, LEDGER)
    report = run(
        warehouse,
        VALID_FILES | INVALID_FILES,
        [*VALID_FILES, *INVALID_FILES, "EXTRATO_gone", "EXTRATO_lost", "notes.txt"],
    )
    return SimpleNamespace(report=report, warehouse=warehouse)


@pytest.fixture
def loaded(first_run, warehouse) -> Warehouse:
    """Return a per-test warehouse initialized with the tables from the first run."""
    with warehouse.transaction() as txn:
        maintenance.register_external_tables(txn, first_run.warehouse.root, *txn.tables)
    return warehouse


def names(spark, *file_names: str):
    return made_up.files(spark, dict.fromkeys(file_names, b"")).select("file_name")


def get_row_counts(warehouse) -> dict[str, int]:
    return dict(collect_sorted_tuples(maintenance.row_counts(warehouse.snapshot())))


def test_run_completes_before_reporting_failures(first_run):
    report = first_run.report
    assert report.totals == {"processed": 5, "failed": 2, "total": 7}
    assert collect_sorted_tuples(report.files_and_losses(), "file_name", "outcome")[
        :4
    ] == [
        ("EXTRATO_bad", "rejected"),
        ("EXTRATO_gone", "unavailable"),
        ("EXTRATO_lost", "DESINCRONIZADO"),
        ("EXTRATO_new", "loaded"),
    ]
    assert collect_sorted_tuples(
        report.refresh_counts, "depositos", "matched", "portal"
    ) == [(1, 1, 2)]
    with pytest.raises(daily_run.FailedFilesError, match="2 of 7"):
        report.raise_for_failures()


def test_ledger_records_attempts_and_preserves_id_on_retry(first_run):
    ledger = {
        row["nome_arquivo"]: row
        for row in collect_dicts(first_run.warehouse.read(LEDGER))
    }
    assert set(ledger) == {*VALID_FILES, *INVALID_FILES, "EXTRATO_lost"}
    assert ledger["EXTRATO_retried"] == {
        "id": "id-EXTRATO_retried",
        "nome_arquivo": "EXTRATO_retried",
        "data_geracao": date(2025, 4, 9),
        "data_processamento": RUN_AT,
        "status_processamento": "SUCESSO",
        "erro_processamento": None,
        "arquivo_google_drive_path": "statement_archive/EXTRATO_retried",
        "created_at": PAST_TIMESTAMP,
        "updated_at": RUN_AT,
    }
    message = ledger["EXTRATO_bad"]["erro_processamento"]
    assert message == "fields: details break field rules: banco, conta"
    assert ledger["TRICARD_SALDO.txt"]["data_geracao"] == RUN_AT.date()
    assert ledger["EXTRATO_lost"]["updated_at"] == PAST_TIMESTAMP


def test_ids_are_unique_and_facts_reference_ledger_rows(first_run):
    rows_by_table = {
        table: collect_dicts(first_run.warehouse.read(table)) for table in STAR_TABLES
    }
    rows = [row for table_rows in rows_by_table.values() for row in table_rows]
    assert len({row["id"] for row in rows}) == len(rows)
    assert all(row["id"] and row["created_at"] and row["updated_at"] for row in rows)

    file_ids = {row["nome_arquivo"]: row["id"] for row in rows_by_table[LEDGER]}
    facts = [row for table in FACT_TABLES for row in rows_by_table[table]]
    assert sorted(row["file_name"] for row in facts) == sorted(
        [*VALID_FILES, "EXTRATO_new"]
    )
    assert all(row["file_id"] == file_ids[row["file_name"]] for row in facts)


def test_dimensions_insert_only_new_keys_from_valid_files(first_run):
    read = first_run.warehouse.read
    assert collect_sorted_tuples(
        read("loja"), "identificacao_loja", "created_at", "source_file"
    ) == [
        (made_up.STORE_ID, PAST_TIMESTAMP, None),
        (NEW_STORE_ID, RUN_AT, "EXTRATO_new"),
    ]
    assert collect_sorted_tuples(read("produto"), "codigo_produto") == [
        ("Visa Crédito",)
    ]
    assert collect_sorted_tuples(
        read("pagamento"), "codigo_bandeira", "tipo_pagamento"
    ) == [("Visa", "Normal")]
    assert collect_sorted_tuples(read("tempo"), "data", "dia_semana") == [
        (date(2025, 3, 10), "Monday")
    ]


def test_run_scans_facts_once_each_for_dimensions_refresh_and_report(warehouse, reads):
    report = run(warehouse, VALID_FILES, ["EXTRATO_new"])
    assert report.save(warehouse)["portal"] == 2
    facts = warehouse.read(REPORTS)
    instalments = warehouse.read(MASTER)
    assert set(reads(facts)) == {3}
    assert not set(report.files_and_losses().inputFiles()) & set(facts.inputFiles())
    assert not set(report.refresh_counts.inputFiles()) & set(instalments.inputFiles())
    assert collect_dicts(report.refresh_counts) == collect_dicts(
        refresh.summarize_counts(warehouse.snapshot())
    )


def test_loaded_files_are_archived_byte_for_byte(first_run):
    assert (
        dict(
            collect_sorted_tuples(
                first_run.warehouse.read(ARCHIVE), "file_name", "raw_bytes"
            )
        )
        == VALID_FILES
    )


def test_rerun_retries_only_failed_files_and_skips_unneeded_refresh(loaded):
    counts_before = get_row_counts(loaded)
    report = run(
        loaded, VALID_FILES | INVALID_FILES, [*VALID_FILES, *INVALID_FILES], NEXT_DAY
    )
    assert collect_sorted_tuples(report.files(), "file_name", "outcome") == [
        ("EXTRATO_bad", "rejected")
    ]
    assert report.refresh_counts is None
    assert report.work.out_of_sync_count == 0
    assert get_row_counts(loaded) == counts_before


def test_trial_run_skips_only_archiving_and_failed_refresh_is_retried(
    loaded, monkeypatch
):
    corrected = {
        "EXTRATO_bad": made_up.make_extrato_file(
            make_detail_line(nsu_host_transacao="000000000007")
        )
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_run, "refresh", lambda *args: 1 / 0)
        run(loaded, corrected, corrected, NEXT_DAY, trial=True)
    assert set(collect_sorted_tuples(loaded.read(LEDGER), "status_processamento")) == {
        ("SUCESSO",)
    }
    assert loaded.read(ARCHIVE).count() == len(VALID_FILES)

    assert run(loaded, corrected, corrected, NEXT_DAY).totals["total"] == 0
    assert ("7", "1") in collect_sorted_tuples(loaded.read(MASTER), "nsu", "parcela")


def test_deleted_files_are_removed_from_all_fact_tables_and_restored_from_archive(
    spark, loaded
):
    counts_before = get_row_counts(loaded)
    for expected_removals in (len(VALID_FILES), 0):
        with loaded.transaction() as txn:
            removed = maintenance.delete_files(
                txn, names(spark, *VALID_FILES, "EXTRATO_unknown")
            )
        assert removed.count() == expected_removals
    assert get_row_counts(loaded) == counts_before | dict.fromkeys(FACT_TABLES, 0) | {
        LEDGER: 2
    }

    report = run(loaded, contents={}, listed=[], run_at=NEXT_DAY)
    assert set(collect_sorted_tuples(report.files(), "fetched_from", "outcome")) == {
        ("archive", "loaded")
    }
    assert get_row_counts(loaded) == counts_before


def test_file_deleted_from_archive_is_not_reloaded_and_noop_run_writes_nothing(
    spark, loaded
):
    with loaded.transaction() as txn:
        maintenance.delete_files(txn, names(spark, "EXTRATO_new"), from_archive=True)
    version = loaded.snapshot().version
    empty_source = TableSource(
        made_up.create_df(spark, "file_listing", []), made_up.files(spark, {})
    )
    assert (
        daily_run.load_pending_files(loaded, empty_source, NEXT_DAY).totals["total"]
        == 0
    )
    assert loaded.snapshot().version == version


def test_load_is_idempotent(spark, loaded):
    rows_before = {
        table: collect_sorted_tuples(loaded.read(table)) for table in STAR_TABLES
    }
    with loaded.transaction() as txn:
        load.load_statements(
            txn,
            made_up.files(spark, INVALID_FILES | VALID_FILES).repartition(3),
            RUN_AT,
        )
    assert {
        table: collect_sorted_tuples(loaded.read(table)) for table in STAR_TABLES
    } == rows_before


def test_task_retries_do_not_change_loaded_facts(spark, first_run, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    files = made_up.files(spark, VALID_FILES | INVALID_FILES)
    with warehouse.transaction() as txn:
        result = load.load_statements(
            txn, files.mapInArrow(fail_first_attempt, files.schema), RUN_AT
        )
    assert result.files_loaded == len(VALID_FILES)
    for table in FACT_TABLES:
        actual_df, expected_df = (
            wh.read(table) for wh in (warehouse, first_run.warehouse)
        )
        is_new = "file_name != 'EXTRATO_retried'"
        assert collect_sorted_tuples(actual_df.where(is_new)) == collect_sorted_tuples(
            expected_df.where(is_new)
        )


def test_rejected_reload_still_deletes_existing_facts(spark, loaded):
    with loaded.transaction() as txn:
        load.reload_files(txn, made_up.files(spark, {"EXTRATO_new": b""}), NEXT_DAY)
    assert collect_sorted_tuples(loaded.read(REPORTS), "file_name") == [
        ("EXTRATO_retried",)
    ]


def test_run_after_rejected_reload_loads_latest_file_version(spark, warehouse):
    def make_files(net_amount: str) -> dict[str, bytes]:
        return {
            "EXTRATO_1": made_up.make_extrato_file(
                make_detail_line(valor_liquido_venda=net_amount)
            )
        }

    run(warehouse, make_files("11.00"), ["EXTRATO_1"])
    with warehouse.transaction() as txn:
        load.reload_files(
            txn, made_up.files(spark, make_files("broken")), NEXT_DAY, archive=True
        )
    run(warehouse, make_files("22.00"), ["EXTRATO_1"], NEXT_DAY + timedelta(1))
    assert collect_sorted_tuples(warehouse.read(REPORTS), "valor_liquido_venda") == [
        (22,)
    ]


def test_daily_load_does_not_shuffle_raw_bytes_or_parse_files_twice(
    spark, loaded, tmp_path, monkeypatch, without_automatic_broadcasts
):
    source_files = dict.fromkeys(
        ["EXTRATO_bad", "EXTRATO_more"], VALID_FILES["EXTRATO_new"]
    )
    data_dir = made_up.write_tables(
        tmp_path / "offered",
        statement_files=made_up.make_statement_file_rows(source_files),
        file_listing=made_up.make_file_listing_rows(*source_files),
    )
    tables = ("file_listing", "statement_files")
    source = TableSource(
        *(spark.read.parquet(table_path(data_dir, name)) for name in tables)
    )
    shuffles = []
    scans = []
    original_write = scratch.write_parquet

    def spy_write(df, *args):
        shuffles.extend(get_plan_nodes(df, "Exchange"))
        scans.extend(
            node for node in get_plan_nodes(df, "Scan parquet") if "raw_bytes" in node
        )
        original_write(df, *args)

    for module in (scratch, storage):
        monkeypatch.setattr(module, "write_parquet", spy_write)
    assert (
        daily_run.load_pending_files(loaded, source, NEXT_DAY).totals["processed"] == 2
    )
    assert shuffles and not any("raw_bytes" in node for node in shuffles)
    # One scan validates the files; the two parsing scans are each pruned to a separate partition.
    partition_filters = [
        node.partition("PartitionFilters")[2].partition("\n")[0] for node in scans
    ]
    assert sorted(("is_long" in f, "NOT is_long" in f) for f in partition_filters) == [
        (False, False),
        (True, False),
        (True, True),
    ]
    assert (
        len(get_plan_nodes(statements.extrato_details(spark, data_dir), "Scan parquet"))
        == 1
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_loads_and_deletes_skip_fact_files_from_other_load_dates(
    spark, warehouse, compacted
):
    def load_file(day_offset: int, name: str) -> None:
        with warehouse.transaction() as txn:
            files = made_up.files(
                spark, {name: made_up.make_extrato_file(make_detail_line())}
            )
            load.load_statements(txn, files, RUN_AT + timedelta(day_offset))

    load_file(0, "EXTRATO_old")
    load_file(1, "EXTRATO_wrong")
    if compacted:
        with warehouse.transaction() as txn:
            maintenance.compact(txn, REPORTS, LEDGER)
    old_facts = warehouse.read(REPORTS).where("file_name = 'EXTRATO_old'")
    part_file = Path(
        old_facts.select("_metadata.file_path").first()[0].removeprefix("file:")
    )
    # Corrupt the part file so that any attempt to read it fails.
    original_bytes = part_file.read_bytes()
    part_file.write_bytes(b"unreadable")
    load_file(2, "EXTRATO_new")
    with warehouse.transaction() as txn:
        maintenance.delete_files(txn, names(spark, "EXTRATO_wrong"))
    part_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(warehouse.read(REPORTS), "file_name") == [
        ("EXTRATO_new",),
        ("EXTRATO_old",),
    ]


def test_backfill_clusters_each_month_into_few_row_groups(spark, warehouse):
    details = [
        make_detail_line(data_transacao=f"2024{n % 12 + 1:02}15") for n in range(2400)
    ]
    spark.conf.set("parquet.block.size", 1024)
    try:
        with warehouse.transaction() as txn:
            files = made_up.files(
                spark, {"EXTRATO_1": made_up.make_extrato_file(*details)}
            )
            load.load_statements(txn, files, RUN_AT)
    finally:
        spark.conf.unset("parquet.block.size")
    footers = [
        pq.read_metadata(uri.removeprefix("file://"))
        for uri in txn.read(REPORTS).inputFiles()
    ]
    sale_date_stats = [
        footer.row_group(n).column(1).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert (
        0
        < sum(stats.min.month <= 6 <= stats.max.month for stats in sale_date_stats)
        <= len(sale_date_stats) / 6
    )


def test_resumed_run_loads_each_file_once_and_updates_ledger(
    spark, tmp_path, monkeypatch
):
    source_files = {
        name: VALID_FILES["EXTRATO_new"] for name in ("EXTRATO_new", "EXTRATO_stopped")
    } | INVALID_FILES
    data_dir = made_up.write_tables(
        tmp_path,
        statement_files=made_up.make_statement_file_rows(source_files),
        file_listing=made_up.make_file_listing_rows(*source_files),
        controle_arquivos=[
            made_up.make_ledger_row("EXTRATO_done"),
            made_up.make_ledger_row("EXTRATO_stopped", "PROCESSANDO"),
        ],
        transacoes=[
            made_up.report(file_name=f"EXTRATO_{name}", file_id=f"id-EXTRATO_{name}")
            for name in ("done", "stopped", "unregistered")
        ],
    )
    resumed_warehouses = []
    original_resume = daily_run.resume

    def spy_resume(warehouse, *args):
        resumed_warehouses.append(warehouse)
        return original_resume(warehouse, *args)

    monkeypatch.setattr(daily_run, "resume", spy_resume)
    assert collect_sorted_tuples(loading.resume_stopped_run(spark, data_dir)) == [
        ("EXTRATO_done", 0, 1, 100),
        ("EXTRATO_new", 0, 2, 400),
        ("EXTRATO_stopped", 1, 2, 400),
        ("EXTRATO_unregistered", 1, 0, 0),
    ]
    [warehouse] = resumed_warehouses
    successful_files = warehouse.read(LEDGER).where("status_processamento = 'SUCESSO'")
    files_with_facts = set(
        collect_sorted_tuples(warehouse.read(REPORTS), "file_name", "file_id")
    )
    assert Counter(
        collect_sorted_tuples(successful_files, "nome_arquivo", "id")
    ) == Counter(files_with_facts)


def test_tables_can_be_truncated_dropped_and_recreated(loaded):
    with loaded.transaction() as txn:
        maintenance.create_tables(txn)
        assert txn.read(REPORTS).count() == 3
        maintenance.reset_tables(txn)
        assert not any(map(txn.has_data, STAR_TABLES)) and txn.has_data(ARCHIVE)
        maintenance.drop_tables(txn)
        assert txn.tables == {}
        maintenance.create_tables(txn)
    assert get_row_counts(loaded) == dict.fromkeys(STAR_TABLES, 0)


def test_register_files_upserts_only_attempted_files(spark, awkward_dir):
    original_ledger = {
        row["nome_arquivo"]: row for row in run_sql(awkward_dir, f"FROM {LEDGER}")
    }
    attempts = run_sql(awkward_dir, get_sql("incremental_stream"))
    statuses = {row["file_name"]: row["status"] for row in attempts}
    ledger = collect_dicts(loading.register_files(spark, awkward_dir))

    assert sorted(row["nome_arquivo"] for row in ledger) == sorted(
        {*original_ledger, *statuses}
    )
    assert len({row["id"] for row in ledger}) == len(ledger)
    for row in ledger:
        original_row = original_ledger.get(
            row["nome_arquivo"], row | {"created_at": RUN_AT}
        )
        if status := statuses.get(row["nome_arquivo"]):
            assert (row["status_processamento"], row["updated_at"]) == (status, RUN_AT)
            assert bool(row["erro_processamento"]) == (status == "ERRO")
            assert (row["id"], row["created_at"]) == (
                original_row["id"],
                original_row["created_at"],
            )
        else:
            assert row.items() <= original_row.items()


def test_duplicate_ledger_entries_do_not_duplicate_facts(spark, warehouse):
    duplicate_rows = [
        made_up.make_ledger_row("EXTRATO_new", "ERRO") | {"id": row_id}
        for row_id in "ab"
    ]
    with warehouse.transaction() as txn:
        txn.append(LEDGER, made_up.create_df(spark, LEDGER, duplicate_rows))
        files = made_up.files(spark, {"EXTRATO_new": VALID_FILES["EXTRATO_new"]})
        load.load_statements(txn, files, RUN_AT)
    assert collect_sorted_tuples(warehouse.read(REPORTS), "file_id", "line_no") == [
        ("b", 1),
        ("b", 2),
    ]
    assert collect_sorted_tuples(
        warehouse.read(LEDGER), "id", "status_processamento"
    ) == [("b", "SUCESSO")]


def test_external_archive_does_not_restore_superseded_facts(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "drop"
    archive_dir = tmp_path / "archive"
    for folder, net_amount in {archive_dir: "11.00", landing_dir: "22.00"}.items():
        folder.mkdir()
        for name in ("EXTRATO_corrected", "EXTRATO_other"):
            (folder / name).write_bytes(
                made_up.make_extrato_file(
                    make_detail_line(valor_liquido_venda=net_amount)
                )
            )
    original_bytes = (archive_dir / "EXTRATO_corrected").read_bytes()
    with warehouse.transaction() as txn:
        load.load_statements(
            txn, made_up.files(spark, {"EXTRATO_corrected": original_bytes}), RUN_AT
        )
    with warehouse.transaction() as txn:
        load.reload_files(txn, made_up.files(spark, {"EXTRATO_corrected": b""}), RUN_AT)

    source = FolderSource(spark, str(landing_dir), str(archive_dir))
    report = daily_run.load_pending_files(warehouse, source, NEXT_DAY)
    facts = collect_sorted_tuples(
        warehouse.read(REPORTS), "file_name", "valor_liquido_venda"
    )
    assert facts == [("EXTRATO_corrected", 22), ("EXTRATO_other", 11)]
    origins = collect_sorted_tuples(report.files(), "file_name", "fetched_from")
    assert origins == [("EXTRATO_corrected", "remote"), ("EXTRATO_other", "archive")]
    assert (archive_dir / "EXTRATO_corrected").read_bytes() == original_bytes


def test_daily_retries_of_interrupted_loads_rewrite_history_only_once(
    warehouse, tmp_path
):
    interrupted_files = ["EXTRATO_first", "EXTRATO_second", "EXTRATO_unregistered"]
    data_dir = made_up.write_tables(
        tmp_path / "history",
        transacoes=[
            made_up.report("9", file_name=name)
            for name in ["EXTRATO_done"] * 5 + interrupted_files
        ],
        controle_arquivos=[
            made_up.make_ledger_row("EXTRATO_done"),
            *(
                made_up.make_ledger_row(name, "PROCESSANDO")
                for name in interrupted_files[:2]
            ),
        ],
    )
    with warehouse.transaction() as txn:
        maintenance.register_external_tables(txn, data_dir, LEDGER, REPORTS)

    history_paths = []
    for day_offset, name in enumerate(interrupted_files):
        files = made_up.files(
            warehouse.spark,
            {name: made_up.make_extrato_file(make_detail_line(), make_detail_line())},
        )
        with warehouse.transaction() as txn:
            load.load_statements(txn, files, RUN_AT + timedelta(day_offset))
        history = warehouse.read(REPORTS).where("file_name = 'EXTRATO_done'")
        history_paths.append(
            collect_sorted_tuples(history.select("_metadata.file_path"))
        )
    assert history_paths == [history_paths[0]] * 3
    counts_by_file = Counter(
        name for (name,) in collect_sorted_tuples(warehouse.read(REPORTS), "file_name")
    )
    assert counts_by_file == {"EXTRATO_done": 5, **dict.fromkeys(interrupted_files, 2)}
