"""Test the streaming jobs with restarts, replayed batches and late-arriving data."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardrecon.schemas import LEDGER, MASTER, REPORTS
from cardrecon.storage.files import Folder
from cardrecon.streaming import (
    daily_fees,
    deposit_match,
    instalment_state,
    overdue_alerts,
    sink,
    statements,
)
from cardrecon.streaming.inputs import (
    replay_table,
    read_statement_stream,
    read_table_stream,
)
from tests import made_up
from tests.comparing import collect_sorted_tuples
from tests.made_up import FORECAST, SETTLED, report

DUE, MOVED = date(2025, 4, 9), date(2025, 4, 10)


class FileStreamFeeder:
    """Feed a file stream by writing table rows to its source directory, one file at a time."""

    def __init__(self, spark, folder: Path, table: str):
        folder.mkdir()
        self._folder, self._table = folder, table
        self.stream = read_table_stream(spark, str(folder), table)

    def deliver(self, *rows: dict) -> Path:
        path = self._folder / f"{len(os.listdir(self._folder))}.parquet"
        made_up.write_rows(path, self._table, list(rows))
        return path


@pytest.fixture
def reports(spark, tmp_path) -> FileStreamFeeder:
    return FileStreamFeeder(spark, tmp_path / "reports", REPORTS)


def crash_during_commit(monkeypatch, start_query, after_publishing: bool) -> None:
    """Run a streaming query and inject a failure just before or after a batch's warehouse commit."""
    original_publish = Folder.publish

    def failing_publish(self, name: str, text: str) -> None:
        is_batch_commit = "last_batch" in text
        if after_publishing or not is_batch_commit:
            original_publish(self, name, text)
        if is_batch_commit:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_sale_is_counted_exactly_once_across_restarts(
    warehouse, reports, monkeypatch, after_publishing
):
    def start_query():
        return daily_fees.start(reports.stream, warehouse)

    reports.deliver(report("1"), report("1"))
    crash_during_commit(monkeypatch, start_query, after_publishing)
    reports.deliver(report("1", status=SETTLED), report("1", valor_liquido_venda=97))
    start_query().awaitTermination()
    assert collect_sorted_tuples(daily_fees.read(warehouse)) == [
        (date(2025, 3, 10), "Visa Crédito", 2, 200, 5)
    ]


def test_late_report_is_counted_without_overwriting_newer_state(
    spark, warehouse, reports
):
    forecast = report()
    settlement = report(status=SETTLED, data_lancamento=MOVED)
    columns = ("portal_last_status", "data_prevista_pagamento", "report_count")
    reports.deliver(settlement)
    instalment_state.start(reports.stream, warehouse).awaitTermination()
    assert collect_sorted_tuples(instalment_state.read(warehouse), *columns) == [
        (SETTLED, None, 1)
    ]

    os.utime(reports.deliver(forecast), (1e9, 1e9))
    query = instalment_state.start(reports.stream, warehouse)
    query.awaitTermination()
    assert collect_sorted_tuples(instalment_state.read(warehouse), *columns) == [
        (SETTLED, DUE, 2)
    ]
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rescheduled_settlement_is_retracted_from_original_date(
    spark, warehouse, reports, tmp_path, monkeypatch
):
    bank_feeder = FileStreamFeeder(spark, tmp_path / "bank", "extrato_juridica")

    def start_query():
        return deposit_match.start(reports.stream, bank_feeder.stream, warehouse)

    bank_feeder.deliver(made_up.bank_entry(MOVED, "98"))
    reports.deliver(report(status=SETTLED))
    crash_during_commit(monkeypatch, start_query, after_publishing=True)
    assert collect_sorted_tuples(deposit_match.read(warehouse)) == [
        (DUE, 98, 1, None, "sem_extrato")
    ]

    reports.deliver(report(status=SETTLED, data_lancamento=MOVED))
    start_query().awaitTermination()
    assert collect_sorted_tuples(deposit_match.read(warehouse)) == [
        (MOVED, 98, 1, 98, "ok")
    ]


def test_alerts_fire_when_overdue_and_are_closed_or_retracted(warehouse, reports):
    def read_alerts(as_of: date) -> list:
        return collect_sorted_tuples(
            overdue_alerts.read(warehouse, as_of), "nsu", "closed_at"
        )

    reports.deliver(
        report("late", status=FORECAST), report("punctual", status=FORECAST)
    )
    overdue_alerts.start(reports.stream, warehouse).awaitTermination()
    assert read_alerts(date(2025, 4, 16)) == []
    assert read_alerts(date(2025, 4, 17)) == [("late", None), ("punctual", None)]

    reports.deliver(
        report("late", status=SETTLED, created_at=datetime(2025, 4, 17)),
        report("punctual", status=SETTLED, created_at=datetime(2025, 4, 16, 23, 59)),
    )
    overdue_alerts.start(reports.stream, warehouse).awaitTermination()
    assert read_alerts(date(2025, 5, 1)) == [("late", datetime(2025, 4, 17))]


def test_statements_load_exactly_once_and_validate_consistently_after_restart(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_query():
        return statements.start(
            read_statement_stream(spark, str(tmp_path / "drop")),
            warehouse,
            lambda: made_up.create_df(spark, "extrato_juridica", []),
            lambda: made_up.create_df(spark, "antecipacao_override", []),
        )

    (tmp_path / "drop/again").mkdir(parents=True)
    for path in ("drop/EXTRATO_1", "drop/again/EXTRATO_1", "drop/notes.txt"):
        (tmp_path / path).write_bytes(
            made_up.make_extrato_file(made_up.make_detail_line())
        )
    crash_during_commit(monkeypatch, start_query, after_publishing=True)

    # The store is now in the dimension table, but it was new when the job first started.
    invalid_store_file = made_up.make_extrato_file(
        made_up.make_detail_line(cnpj_ec_pagamento="X" * 14)
    )
    (tmp_path / "drop/EXTRATO_2").write_bytes(invalid_store_file)
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        statements.read(warehouse), "file_name", "reason", "rows_loaded"
    ) == [
        ("EXTRATO_1", None, 1),
        ("EXTRATO_2", "new_store", 0),
    ]
    assert [warehouse.read(table).count() for table in (LEDGER, REPORTS, MASTER)] == [
        2,
        1,
        1,
    ]


def test_merge_on_read_compaction_preserves_all_upserts(spark, warehouse):
    table = sink.MergeOnReadTable(
        "latest", ["id"], "id bigint, batch int", most_appends=2
    )
    for batch_id in range(4):
        with warehouse.transaction() as txn:
            table.create(txn)
            table.upsert(
                txn, spark.range(batch_id, 5).selectExpr("id", f"{batch_id} AS batch")
            )
    assert collect_sorted_tuples(table.read(txn)) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(txn.tables["latest"].folders) == 2


def test_replay_emits_all_rows_in_requested_number_of_batches(
    spark, awkward_dir, warehouse
):
    batch_sizes = []
    stream = replay_table(spark, awkward_dir, REPORTS, batches=3, columns=["id"])
    sink.start(
        stream,
        warehouse,
        "sizes",
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 1800
