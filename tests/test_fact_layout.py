"""Tests for fact table import, partition pruning, compaction and vacuum, on synthetic reports."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from cardrecon.operators.ledger import LoadDateRange
from cardrecon.plans import fact_layout, maintenance
from cardrecon.schemas import LEDGER, REPORTS
from cardrecon.sources.tables import read_table
from cardrecon.storage.files import Folder, write_parquet
from cardrecon.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import collect_sorted_tuples

LOAD_TIMESTAMPS = {
    "january": datetime(2025, 1, 31, 23),
    "february": datetime(2025, 2, 1),
    "march": datetime(2025, 3, 5),
    "wrong": datetime(2025, 3, 6),
    "april": datetime(2025, 4, 2),
    "unregistered": datetime(2025, 4, 3),
}
SALES = [
    ("january", datetime(2024, 12, 31)),
    ("february", datetime(2024, 12, 1)),
    ("february", datetime(2025, 1, 1)),
    ("march", datetime(2025, 1, 31)),
    ("march", datetime(2025, 2, 1)),
    ("wrong", datetime(2025, 1, 15)),
    ("wrong", datetime(2025, 2, 15)),
    ("april", datetime(2025, 2, 28)),
    ("unregistered", datetime(2025, 2, 28)),
]


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    reports = [
        made_up.report(
            file_name=name,
            file_id=f"id-{name}",
            data_transacao=sold_at,
            created_at=LOAD_TIMESTAMPS[name],
        )
        for name, sold_at in SALES
    ]
    ledger_rows = [
        made_up.make_ledger_row(name)
        | {"created_at": loaded_at, "data_processamento": loaded_at}
        for name, loaded_at in LOAD_TIMESTAMPS.items()
        if name != "unregistered"
    ]
    folder = tmp_path_factory.mktemp("history")
    return made_up.write_tables(
        folder, transacoes=reports, controle_arquivos=ledger_rows
    )


@pytest.fixture
def imported(spark, tmp_path, history) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "armazém 100%"))
    with warehouse.transaction() as txn:
        maintenance.create_tables(txn)
        maintenance.register_external_tables(txn, history, LEDGER)
    fact_layout.import_history(warehouse, REPORTS, read_table(spark, history, REPORTS))
    return warehouse


def compact(warehouse: Warehouse) -> None:
    with warehouse.transaction() as txn:
        maintenance.compact(txn, REPORTS)


def labels(warehouse: Warehouse) -> list[str]:
    return sorted(warehouse.snapshot().tables[REPORTS].labels.values())


def parts(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root.removeprefix("file:"), REPORTS).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("label", "covered"),
    [
        ("2025-03-05", True),
        ("2025-03-07", False),
        ("2025-01_2025-02-01_2025-03-04", False),
        ("2025-01_2025-02-01_2025-03-05", True),
        ("2025-01_2025-03-06_2025-09-01", True),
        ("2025-03_2025-03-07_2025-09-01", False),
        ("2020-01", True),
    ],
)
def test_load_date_range_covers_overlapping_partition_labels(label, covered):
    assert LoadDateRange("2025-03-05", "2025-03-06").covers(label) == covered
    assert LoadDateRange(None, None).covers(label) == (label == "2020-01")


def test_import_is_append_only_and_compaction_preserves_facts(spark, imported, history):
    expected = collect_sorted_tuples(read_table(spark, history, REPORTS))
    snapshots = [imported.snapshot(version) for version in range(1, 6)]
    added_counts = [
        curr.added_since(REPORTS, prev).count()
        for prev, curr in zip(snapshots, snapshots[1:])
    ]
    assert added_counts == [1, 2, 4, 2] and len(labels(imported)) == 7
    for _ in range(2):
        compact(imported)
        assert collect_sorted_tuples(imported.read(REPORTS)) == expected
        assert labels(imported) == [
            "2024-12_2025-01-31_2025-02-01",
            "2025-01_2025-02-01_2025-03-06",
            "2025-02",
            "2025-02_2025-03-05_2025-03-06",
            "2025-02_2025-04-02_2025-04-02",
        ]


@pytest.mark.parametrize("compacted", [False, True])
def test_month_and_file_lookups_prune_partitions(spark, imported, compacted):
    if compacted:
        compact(imported)
    labels_before = labels(imported)
    december_df = fact_layout.read_month_facts(
        imported.snapshot(), REPORTS, date(2024, 12, 9)
    )
    assert collect_sorted_tuples(december_df, "file_name") == [
        ("february",),
        ("january",),
    ]
    for part_file in parts(december_df):
        # Corrupted on purpose, so that any attempt to read it fails.
        part_file.write_bytes(b"unreadable")

    wrong_file_df = spark.sql("SELECT 'wrong' AS file_name")
    file_facts_df = fact_layout.read_file_facts(
        imported.snapshot(), REPORTS, wrong_file_df
    )
    assert (
        collect_sorted_tuples(file_facts_df, "file_name", "data_transacao")
        == SALES[5:7]
    )
    with imported.transaction() as txn:
        maintenance.delete_files(txn, wrong_file_df)
    january_df = fact_layout.read_month_facts(
        imported.snapshot(), REPORTS, date(2025, 1, 1)
    )
    assert (
        collect_sorted_tuples(january_df, "file_name", "data_transacao") == SALES[2:4]
    )
    assert labels(imported) == labels_before


def test_interrupted_compaction_preserves_data_and_vacuum_deletes_only_owned_files(
    spark, imported, history, monkeypatch
):
    def failing_publish(*_):
        raise ConnectionError("stopped")

    expected = collect_sorted_tuples(read_table(spark, history, REPORTS))
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "publish", failing_publish)
        compact(imported)
    assert imported.free_unused() == []
    assert collect_sorted_tuples(imported.read(REPORTS)) == expected

    with imported.transaction() as txn:
        maintenance.compact(txn, REPORTS, LEDGER)
    reopened = Warehouse(spark, imported.root)
    assert len(reopened.unused_folders()) == 5 and reopened.free_unused() == []
    assert len(imported.free_unused(keep_versions=2)) == 1
    assert collect_sorted_tuples(imported.snapshot(5).read(REPORTS)) == expected
    with imported.transaction() as txn:
        txn.marks["reader.first_version"] = 2
    assert len(imported.free_unused()) == 3

    referenced_files = parts(imported.read(REPORTS)) | parts(
        imported.snapshot(2).read(REPORTS)
    )
    assert list_parquet_files(imported) == referenced_files
    assert collect_sorted_tuples(imported.read(REPORTS)) == expected
    assert read_table(spark, history, LEDGER).count() == 5


def test_interrupted_import_resumes_without_duplicates(
    spark, warehouse, history, monkeypatch
):
    facts_df = read_table(spark, history, REPORTS)
    original_publish = Folder.publish

    def fail_on_third_month(folder, name, text):
        if warehouse.snapshot().version == 3:
            raise ConnectionError("stopped")
        original_publish(folder, name, text)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "publish", fail_on_third_month)
        fact_layout.import_history(warehouse, REPORTS, facts_df)
    assert warehouse.read(REPORTS).count() == 3
    fact_layout.import_history(warehouse, REPORTS, facts_df)
    assert collect_sorted_tuples(warehouse.read(REPORTS)) == collect_sorted_tuples(
        facts_df
    )
    assert warehouse.snapshot().marks == {"refresh_due": True}


def test_import_cleanup_and_compaction_write_each_fact_at_most_twice(
    spark, warehouse, monkeypatch
):
    written_counts = []

    def write_and_count(df, folder, *partition_by):
        write_parquet(df, folder, *partition_by)
        if "valor_bruto_venda" in df.columns:
            written_counts.append(
                spark.read.schema("id string").parquet(folder).count()
            )

    for module in ("scratch", "warehouse"):
        monkeypatch.setattr(
            f"cardrecon.storage.{module}.write_parquet", write_and_count
        )
    ledger_rows = [
        made_up.make_ledger_row("done"),
        made_up.make_ledger_row("stopped", "PROCESSANDO"),
    ]
    reports = [
        made_up.report(file_name=n, file_id=f"id-{n}")
        for n in ("done", "done", "stopped")
    ]
    with warehouse.transaction() as txn:
        txn.append(LEDGER, made_up.create_df(spark, LEDGER, ledger_rows))
    facts_df = made_up.create_df(spark, REPORTS, reports).coalesce(1)
    fact_layout.import_history(warehouse, REPORTS, facts_df)
    with warehouse.transaction() as txn:
        maintenance.delete_incomplete_loads(txn)
    compact(warehouse)
    assert written_counts == [3, 0, 2]


def test_cleanup_keeps_duplicates_and_nulls_and_deletes_orphaned_facts(
    spark, warehouse
):
    duplicate = made_up.report(file_name="done", file_id="id-done")
    undated = duplicate | {"created_at": None, "data_transacao": None}
    expected_rows = [
        duplicate,
        duplicate,
        undated,
        made_up.report(file_name=None, file_id=None),
    ]
    orphaned_rows = [
        made_up.report(file_name=n, file_id=f"id-{n}") for n in ("revoked", "unknown")
    ]
    ledger_df = made_up.create_df(
        spark, LEDGER, [made_up.make_ledger_row(n) for n in ("done", "revoked")]
    )
    with warehouse.transaction() as txn:
        txn.append(LEDGER, ledger_df)
    for rows in ([], expected_rows + orphaned_rows):
        fact_layout.import_history(
            warehouse, REPORTS, made_up.create_df(spark, REPORTS, rows)
        )
    with warehouse.transaction() as txn:
        txn.overwrite(LEDGER, ledger_df.where("nome_arquivo = 'done'"))
        maintenance.delete_incomplete_loads(txn)
    compact(warehouse)
    assert collect_sorted_tuples(warehouse.read(REPORTS)) == collect_sorted_tuples(
        made_up.create_df(spark, REPORTS, expected_rows)
    )
