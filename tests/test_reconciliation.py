"""Tests for the reconciliation rules, using small datasets."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardrecon.operators import deposits, master, versions
from cardrecon.plans import maintenance, refresh
from cardrecon.schemas import DEPOSITS, MASTER, REPORTS
from cardrecon.settings import BankRules
from cardrecon.sources.tables import read_tables
from tests.comparing import get_query_plan, collect_sorted_tuples
from tests.made_up import (
    FORECAST,
    RUN_AT,
    SETTLED,
    bank_entry,
    create_df,
    make_override_row,
    report,
)

DAYS = [date(2025, 4, day) for day in range(1, 8)]


def make_settled_report(
    nsu: str, settlement_date: date, net_amount: str = "98"
) -> dict:
    return report(
        nsu,
        status=SETTLED,
        data_lancamento=settlement_date,
        valor_liquido_venda=net_amount,
    )


def run_refresh(warehouse, reports, bank=(), overrides=(), run_at=RUN_AT, **options):
    spark = warehouse.spark
    with warehouse.transaction() as txn:
        txn.overwrite(REPORTS, create_df(spark, REPORTS, reports))
    bank = create_df(spark, "extrato_juridica", list(bank))
    overrides = create_df(spark, "antecipacao_override", list(overrides))
    return refresh.refresh(warehouse, bank, overrides, run_at, **options)


def test_latest_report_defaults_to_load_order_and_supports_issue_order(spark):
    late_forecast = report(
        created_at=datetime(2025, 5, 1), data_geracao=date(2025, 3, 1)
    )
    reports = create_df(spark, REPORTS, [late_forecast, report(status=SETTLED)])
    latest_by_load = versions.get_latest_per_instalment(reports, "tipo_lancamento")
    latest_by_issue = versions.get_latest_per_instalment(
        reports, "tipo_lancamento", order=versions.ISSUE_ORDER
    )
    assert (latest_by_load.first()[2], latest_by_issue.first()[2]) == (
        FORECAST,
        SETTLED,
    )


def test_daily_deposit_matches_when_difference_is_below_tolerance(spark):
    expected = deposits.expected_deposits(
        create_df(spark, REPORTS, [make_settled_report(str(d), d) for d in DAYS])
    )
    credits = map(bank_entry, DAYS, ["98.01", "97.99", "98.02", "97.98", None])
    bank = create_df(
        spark, "extrato_juridica", [*credits, bank_entry(DAYS[5], "98", "Cartões")]
    )

    def get_match_statuses(rules: BankRules) -> list[str]:
        matched = deposits.match(expected, bank, rules)
        return [
            status
            for _, status in collect_sorted_tuples(
                matched, "data_liquidacao", "match_status"
            )
        ]

    assert (
        get_match_statuses(BankRules())
        == ["ok"] * 2 + ["divergente"] * 3 + ["sem_extrato"] * 2
    )
    lenient_rules = BankRules(credit_keyword="C", tolerance=Decimal("0.05"))
    assert get_match_statuses(lenient_rules) == ["ok"] * 4 + [
        "divergente",
        "ok",
        "sem_extrato",
    ]


def test_receipts_are_allocated_to_deposits_in_fifo_order(spark):
    reports = create_df(
        spark,
        REPORTS,
        [
            make_settled_report("1", DAYS[0], "100"),
            make_settled_report("2", DAYS[2], "50"),
        ],
    )
    bank = create_df(
        spark,
        "extrato_juridica",
        [bank_entry(DAYS[1], "120"), bank_entry(DAYS[3], "40")],
    )
    allocation = deposits.allocate_receipts(
        deposits.expected_deposits(reports), deposits.card_credits(bank)
    )
    assert collect_sorted_tuples(allocation) == [
        (DAYS[0], DAYS[1], 100, 1),
        (DAYS[2], DAYS[1], 20, -1),
        (DAYS[2], DAYS[3], 30, 1),
        (None, DAYS[3], 10, None),
    ]


def test_refresh_is_idempotent_except_for_audit_timestamps(warehouse):
    reports = [
        report("1"),
        make_settled_report("1", DAYS[0]),
        report("2"),
        make_settled_report("3", DAYS[1]),
    ]
    inputs = (
        reports,
        [bank_entry(DAYS[0], "98")],
        [make_override_row("2", "0", DAYS[0], "90")],
    )

    def collect_business_values() -> list:
        tables = [warehouse.read(name) for name in (DEPOSITS, MASTER)]
        return [
            collect_sorted_tuples(table.drop("updated_at", "matched_at"))
            for table in tables
        ]

    run_refresh(warehouse, *inputs)
    values_before = collect_business_values()
    run_refresh(warehouse, *inputs, run_at=RUN_AT + timedelta(1))
    assert collect_business_values() == values_before


def test_stale_deposit_is_retained_until_full_refresh(warehouse):
    reports = [make_settled_report("1", DAYS[0]), make_settled_report("1", DAYS[1])]
    run_refresh(
        warehouse, reports[:1], overrides=[make_override_row("1", "0", None, None)]
    )
    assert collect_sorted_tuples(
        warehouse.read(MASTER), "last_status", "remessa_bb"
    ) == [("Antecipado", None)]

    run_refresh(warehouse, reports)
    assert collect_sorted_tuples(
        warehouse.read(MASTER), "last_status", "remessa_bb"
    ) == [(SETTLED, DAYS[1])]
    assert collect_sorted_tuples(warehouse.read(DEPOSITS), "data_liquidacao") == [
        (DAYS[0],),
        (DAYS[1],),
    ]

    run_refresh(warehouse, reports, from_scratch=True)
    assert collect_sorted_tuples(warehouse.read(DEPOSITS), "data_liquidacao") == [
        (DAYS[1],)
    ]


def test_instalments_reference_existing_and_new_deposit_ids(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(
            DEPOSITS,
            create_df(spark, DEPOSITS, [{"id": "old", "data_liquidacao": DAYS[0]}]),
        )
    run_refresh(
        warehouse,
        [make_settled_report("1", DAYS[0]), make_settled_report("2", DAYS[1])],
    )
    deposit_refs = collect_sorted_tuples(
        warehouse.read(MASTER), "data_liquidacao_portal", "deposito_diario_id"
    )
    assert deposit_refs == collect_sorted_tuples(
        warehouse.read(DEPOSITS), "data_liquidacao", "id"
    )
    assert deposit_refs[0] == (DAYS[0], "old")


@pytest.mark.parametrize("bucket_count", [None, 3])
def test_incremental_refresh_matches_full_recompute(
    spark, awkward_dir, warehouse, monkeypatch, bucket_count
):
    reports, bank, overrides = read_tables(
        spark, awkward_dir, REPORTS, "extrato_juridica", "antecipacao_override"
    )
    original_merge = master.merge
    incremental_flags = []

    def spy_merge(
        master_df,
        reports_df,
        overrides_df,
        deposits_df,
        run_at,
        only_added,
        buckets=None,
    ):
        incremental_flags.append(only_added)
        return original_merge(
            master_df,
            reports_df,
            overrides_df,
            deposits_df,
            run_at,
            only_added,
            buckets,
        )

    monkeypatch.setattr(master, "merge", spy_merge)
    batch_filters = [
        ("created_at < '2024-07-01'", "true"),
        ("created_at = '2024-07-01'", "valor_antecipado > 0"),
        ("year(created_at) = 2025 AND line_no = 1", "data_antecipacao IS NULL"),
        ("year(created_at) = 2025 AND line_no > 1", "true"),
    ]
    for step, (report_filter, override_filter) in enumerate(batch_filters):
        with warehouse.transaction() as txn:
            txn.append(REPORTS, reports.where(report_filter))
            if step == 1:
                txn.delete(REPORTS, reports.where("line_no = 2").select("id"))
            if step == 1 and bucket_count:
                maintenance.bucket_master(txn, bucket_count)
        refresh.refresh(warehouse, bank, overrides.where(override_filter), RUN_AT)
        master_df, history, deposits_df = map(txn.read, (MASTER, REPORTS, DEPOSITS))
        expected_df = original_merge(
            master_df, history, overrides.where(override_filter), deposits_df, RUN_AT
        )
        assert collect_sorted_tuples(warehouse.read(MASTER)) == collect_sorted_tuples(
            expected_df
        )
        deposits_df = deposits.merge(
            deposits_df, deposits.expected_deposits(history), bank, RUN_AT
        )
        assert collect_sorted_tuples(warehouse.read(DEPOSITS)) == collect_sorted_tuples(
            deposits_df
        )
    assert incremental_flags == [False, False, True, False]


def test_small_load_rewrites_only_affected_master_files(spark, warehouse):
    history = [make_settled_report(str(n), DAYS[n % 2]) for n in range(200)]
    history += [make_settled_report("moved", DAYS[2]), report("due"), report("later")]
    run_refresh(warehouse, history)
    empty_inputs = create_df(spark, "extrato_juridica", []), create_df(
        spark, "antecipacao_override", []
    )

    def load_and_refresh(row: dict, run_at: datetime) -> set[str]:
        files_before = set(warehouse.read(MASTER).inputFiles())
        with warehouse.transaction() as txn:
            txn.append(
                REPORTS, create_df(spark, REPORTS, [row | {"created_at": run_at}])
            )
        refresh.refresh(warehouse, *empty_inputs, run_at)
        return files_before - set(warehouse.read(MASTER).inputFiles())

    [rewritten_file] = load_and_refresh(
        make_settled_report("due", DAYS[0], "2"), RUN_AT
    )
    assert spark.read.parquet(rewritten_file).count() <= 2
    assert (
        len(
            load_and_refresh(
                make_settled_report("moved", DAYS[1], "3"), RUN_AT + timedelta(1)
            )
        )
        == 1
    )
    assert warehouse.read(MASTER).count() == 203
    assert collect_sorted_tuples(
        warehouse.read(DEPOSITS), "data_liquidacao", "total_liquido_esperado"
    ) == [
        (DAYS[0], 9802),
        (DAYS[1], 9803),
        (DAYS[2], 98),
    ]


def test_refresh_reads_replaced_master_rows_only_once(spark, warehouse, reads):
    run_refresh(warehouse, [make_settled_report("1", DAYS[0])])
    empty_inputs = create_df(spark, "extrato_juridica", []), create_df(
        spark, "antecipacao_override", []
    )

    def load_and_refresh(settlement_date: date, run_at: datetime) -> None:
        with warehouse.transaction() as txn:
            txn.append(
                REPORTS,
                create_df(
                    spark,
                    REPORTS,
                    [
                        make_settled_report("1", settlement_date)
                        | {"created_at": run_at}
                    ],
                ),
            )
        refresh.refresh(warehouse, *empty_inputs, run_at)

    with warehouse.transaction() as txn:
        # Simulate a legacy warehouse that has no load-time watermark.
        txn.marks.pop("refreshed_through", None)
    master_df = warehouse.read(MASTER)
    [reads_before] = reads(master_df)
    load_and_refresh(DAYS[1], RUN_AT)
    # One scan each for overrides, keys, retained rows and replaced rows.
    assert reads(master_df) == [reads_before + 4]
    load_and_refresh(DAYS[2], RUN_AT - timedelta(1))
    assert collect_sorted_tuples(warehouse.read(MASTER), "data_liquidacao_portal") == [
        (DAYS[1],)
    ]


def test_refresh_after_retry_scans_history_only_when_needed(spark, warehouse, reads):
    def make_reports_df(rows: list[dict], file_name: str, created_at: datetime | None):
        return create_df(
            spark,
            REPORTS,
            [row | {"file_name": file_name, "created_at": created_at} for row in rows],
        )

    settled_1, settled_2, settled_3 = (
        make_settled_report(nsu, DAYS[1]) for nsu in "123"
    )
    bank = create_df(spark, "extrato_juridica", [])
    overrides = create_df(
        spark, "antecipacao_override", [make_override_row("5", "0", DAYS[0], "90")]
    )
    with warehouse.transaction() as txn:
        forecasts = create_df(spark, REPORTS, [report(str(nsu)) for nsu in range(200)])
        history = txn.append(REPORTS, forecasts.repartition(12))
        interrupted_df = make_reports_df(
            [make_settled_report("1", DAYS[0]), report("2")], "retried", RUN_AT
        )
        other_interrupted_df = make_reports_df(
            [make_settled_report("4", DAYS[0])] * 2, "also stopped", None
        )
        txn.append(REPORTS, interrupted_df.union(other_interrupted_df).coalesce(1))
    refresh.refresh(warehouse, bank, overrides.limit(0), RUN_AT)

    retries = [
        (
            [settled_1, settled_1, report("2", data_lancamento=DAYS[3]), settled_3],
            False,
        ),
        ([settled_1, settled_2, settled_3], True),
        ([settled_1, settled_2, report(None)], True),
        ([settled_1, settled_2, report(None)], True),
    ]
    for day_offset, (rows, needs_history) in enumerate(retries, 1):
        run_at = RUN_AT + timedelta(day_offset)
        with warehouse.transaction() as txn:
            retried_df = make_reports_df(rows, "retried", run_at).coalesce(1)
            txn.replace_keys(REPORTS, retried_df.select("file_name"), retried_df)
        reads_before = reads(history)
        refresh.refresh(warehouse, bank, overrides, run_at)
        assert (reads(history) != reads_before) == needs_history
        master_df, reports_df, deposits_df = map(txn.read, (MASTER, REPORTS, DEPOSITS))
        expected_df = master.merge(
            master_df, reports_df, overrides, deposits_df, run_at
        )
        assert collect_sorted_tuples(warehouse.read(MASTER)) == collect_sorted_tuples(
            expected_df
        )


def test_refresh_preserves_master_bucketing_and_uses_bucketed_scan(warehouse):
    with warehouse.transaction() as tables:
        maintenance.bucket_master(tables, 3)
    for start_nsu in (0, 100):
        reports = [
            make_settled_report(str(nsu), DAYS[0])
            for nsu in range(start_nsu, start_nsu + 200)
        ]
        run_refresh(
            warehouse, reports, overrides=[make_override_row("1", "0", None, None)]
        )
        assert len(warehouse.read(MASTER).inputFiles()) == 3

    tables = warehouse.snapshot()
    overrides = create_df(
        warehouse.spark,
        "antecipacao_override",
        [make_override_row("1", "0", None, None)],
    )
    inputs = (
        tables.read(MASTER),
        tables.read(REPORTS),
        overrides,
        tables.read(DEPOSITS),
    )
    merged = master.merge(*inputs, RUN_AT, buckets=tables.tables[MASTER].buckets)
    assert merged.count() == 300
    assert "Bucketed: true" in get_query_plan(merged)


def test_failed_refresh_rolls_back_master_and_deposits(warehouse, monkeypatch):
    monkeypatch.setattr(refresh, "refresh_deposits", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_refresh(warehouse, [make_settled_report("1", DAYS[0])])
    assert warehouse.read(MASTER).isEmpty() and warehouse.read(DEPOSITS).isEmpty()
