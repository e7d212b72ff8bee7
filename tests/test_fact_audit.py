"""Tests for auditing stored reports against statements: synthetic data, hand-computed results."""

from decimal import Decimal

import pytest

from cardrecon.operators import fact_audit
from cardrecon.queries import quality
from cardrecon.schemas import REPORTS
from cardrecon.sources import extrato
from tests import made_up
from tests.comparing import collect_dicts, get_plan_nodes, collect_sorted_tuples
from tests.made_up import make_detail_line


@pytest.fixture(scope="module")
def stored(spark):
    """Return a factory for the report parsed from the default detail line, with field overrides."""
    files_df = made_up.files(
        spark, {"EXTRATO_1": made_up.make_extrato_file(make_detail_line())}
    )
    [default_report] = collect_dicts(extrato.parse_reports(files_df))
    return lambda **overrides: made_up.report(**default_report | overrides)


def test_assigns_verdict_to_each_report(
    spark, tmp_path, stored, without_automatic_broadcasts
):
    blanks = {"codigo_pedido": "", "valor_operacao_recebivel": "000"}
    corrected = {
        "numero_parcela": "02",
        "valor_liquido_parcela": "90.00",
        "banco": "902",
    }
    contents = {
        "EXTRATO_1": made_up.make_extrato_file(
            make_detail_line(**blanks),
            make_detail_line(**corrected),
            make_detail_line(),
        ),
        "EXTRATO_factless": made_up.make_extrato_file(
            make_detail_line(numero_total_parcelas="01")
        ),
        "EXTRATO_waiting": made_up.make_extrato_file(make_detail_line()),
        "EXTRATO_rejected": made_up.make_extrato_file(make_detail_line(banco="")),
    }
    data_dir = made_up.write_tables(
        tmp_path,
        statement_files=made_up.make_statement_file_rows(contents),
        controle_arquivos=[
            made_up.make_ledger_row("EXTRATO_factless"),
            made_up.make_ledger_row("EXTRATO_waiting", "ERRO"),
        ],
        transacoes=[
            stored(line_no=7, codigo_pedido=None) | {"valor_operacao_recebivel": None},
            stored(line_no=2, numero_parcela="2"),
            stored(line_no=3, numero_parcela="3"),
            stored(file_name="EXTRATO_rejected"),
            stored(file_name="EXTRATO_not_on_hand"),
        ],
    )
    audit_df = quality.audit_stored_facts(spark, data_dir)
    assert (
        sum("report#" in shuffle for shuffle in get_plan_nodes(audit_df, "Exchange"))
        == 1
    )
    changed_columns = "valor_liquido_parcela,banco"
    assert collect_sorted_tuples(audit_df) == [
        ("EXTRATO_1", "123", "1", 1, 1, 7, "same", "", 0),
        ("EXTRATO_1", "123", "1", 2, 3, None, "missing", "", Decimal("97.50")),
        (
            "EXTRATO_1",
            "123",
            "2",
            1,
            2,
            2,
            "changed",
            changed_columns,
            Decimal("-7.50"),
        ),
        ("EXTRATO_1", "123", "3", 1, None, 3, "extra", "", Decimal("-97.50")),
        ("EXTRATO_factless", "123", "1", 1, 1, None, "missing", "", 195),
    ]


def test_numbers_occurrences_of_skewed_key_across_slices(spark, stored):
    files_df = made_up.files(
        spark,
        {
            "EXTRATO_1": made_up.make_extrato_file(
                make_detail_line(), make_detail_line()
            )
        },
    )
    duplicates = [stored(line_no=n // 2, valor_liquido_parcela=n) for n in range(200)]
    facts_df = made_up.create_df(spark, REPORTS, duplicates).repartition(3)
    audit_df = fact_audit.compare_reports(
        extrato.parse_reports(files_df), facts_df, heavy_rows=10
    )
    assert collect_sorted_tuples(audit_df, "occurrence", "verdict", "net_change") == [
        (1, "changed", Decimal("97.50")),
        (2, "changed", Decimal("96.50")),
        *((n + 1, "extra", -n) for n in range(2, 200)),
    ]
