"""Tests for fee reports and repricing: parameters, rounding, ordering and scan pushdown."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardrecon.functions import reports as terms
from cardrecon.queries import fees
from cardrecon.schemas import REPORTS
from tests import made_up
from tests.comparing import get_query_plan, get_plan_nodes, collect_sorted_tuples


@pytest.fixture
def two_sales(tmp_path, spark):
    sales = [
        made_up.report("1", valor_bruto_venda="100.25", valor_liquido_venda="98.25"),
        made_up.report("2", codigo_produto="Outros", tipo_produto="V"),
    ]
    rate_edit = {"bandeira": "Visa", "category": "Sight", "rate_text": "2"}
    cards = [
        "[]",
        '{"Outros": 3, "Elo": {"a_vista": {"mdr_percentual": "2"}}}',
        '{"Outros": {"a_vista": {"mdr_percentual": 1.5}}}',
    ]
    return made_up.write_tables(
        tmp_path / "data",
        transacoes=sales,
        produto=[
            made_up.make_product_row("Visa Crédito"),
            made_up.make_product_row("Outros"),
        ],
        brand_scenarios=[
            {"scenario_id": 1, "monthly_fee": Decimal(10), "edits": [rate_edit]}
        ],
        rate_cards=[
            {"card_id": n, "taxas_json": card} for n, card in enumerate(cards, 1)
        ],
    )


def test_instalment_count_of_one_uses_sale_net_but_instalment_volume(spark):
    rows = [
        made_up.report(
            numero_total_parcelas=count,
            valor_bruto_parcela=50,
            valor_liquido_parcela=49,
        )
        for count in ("0", "1", "10", "2")
    ]
    result_df = made_up.create_df(spark, REPORTS, rows).select(
        "numero_total_parcelas",
        terms.net_amount(),
        terms.volume(),
        terms.instalment_type(),
        terms.fee_category(),
    )
    assert collect_sorted_tuples(result_df) == [
        ("0", 98, 100, "a_vista", "Sight"),
        ("1", 98, 50, "parcelado", "Sight"),
        ("10", 49, 50, "parcelado", "7-12x"),
        ("2", 49, 50, "parcelado", "2-6x"),
    ]


def test_repricing_keeps_fee_when_rate_is_missing_and_does_not_round(spark, two_sales):
    card = {"Visa Crédito": {"a_vista": {"mdr_percentual": 1.2345}}}
    repriced_df = fees.reprice_by_product(spark, two_sales, card)
    assert collect_sorted_tuples(
        repriced_df, "codigo_produto", "mdr_proposto", "diferenca_mdr"
    ) == [
        ("Outros", 2, 0),
        ("Visa Crédito", Decimal("1.23758625"), Decimal("-0.76241375")),
    ]


def test_scenario_defaults_missing_rate_to_zero_and_rounds_half_up(spark, two_sales):
    assert collect_sorted_tuples(fees.scenario_monthly(spark, two_sales)) == [
        (1, "2025-03", 4, Decimal("12.01"))
    ]


@pytest.mark.parametrize(
    "card",
    [
        [],
        {"Outros": 2},
        {"Outros": {"a_vista": 2}},
        {"Outros": {"a_vista": {}}},
        {"Outros": {"a_vista": {"mdr_percentual": "2"}}},
        {"Outros": {"a_vista": {"mdr_percentual": True}}},
        {"Outros": {"a_vista": {"mdr_percentual": float("nan")}}},
    ],
)
def test_rejects_malformed_rate_card(spark, empty_dir, card):
    with pytest.raises(ValueError):
        fees.reprice_by_product(spark, empty_dir, card)


def read_json_documents(folder) -> list[dict]:
    texts = [path.read_text(encoding="utf-8") for path in folder.glob("*.json")]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_writes_rejection_reasons_and_ranks_valid_rate_cards(
    spark, two_sales, tmp_path
):
    ranking_df = fees.repricing_impact(spark, two_sales, str(tmp_path / "refusals"))
    assert collect_sorted_tuples(ranking_df)[2] == (3, True, 1, Decimal("-0.5"), 1)
    assert sorted(
        tuple(rejection.values())
        for rejection in read_json_documents(tmp_path / "refusals")
    ) == [
        (1, "the rate card is not a JSON object"),
        (2, "Elo / a_vista has no numeric mdr_percentual"),
        (2, "Outros is not an object"),
    ]


def test_monthly_documents_are_written_as_json(spark, two_sales, tmp_path):
    fees.nest_by_month(spark, two_sales, json_folder=str(tmp_path / "months"))
    entries = [
        {
            "bandeira": "Visa",
            "category": "Other",
            "volume_bruto": 100,
            "mdr_cobrado": 2,
        },
        {
            "bandeira": "Visa",
            "category": "Sight",
            "volume_bruto": 100.25,
            "mdr_cobrado": 2,
        },
    ]
    assert read_json_documents(tmp_path / "months") == [
        {"mes": "2025-03", "entries": entries}
    ]


@pytest.mark.parametrize(
    "query, order",
    [
        (fees.mdr_by_product, ["fee_rank"]),
        (fees.reprice_by_product, ["mes"]),
        (fees.mdr_by_brand, ["mes", "bandeira", "category"]),
        (fees.scenario_monthly, ["mes"]),
    ],
)
def test_reports_are_sorted(spark, sample_dir, query, order):
    keys = [[row[name] for name in order] for row in query(spark, sample_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_month_argument_must_be_first_day_of_month(spark, empty_dir):
    with pytest.raises(ValueError, match="first day"):
        fees.mdr_by_product_month(spark, empty_dir, date(2024, 12, 15))


def test_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    month_plan = get_query_plan(fees.mdr_by_product_month(spark, sample_dir))
    assert "GreaterThanOrEqual(data_transacao,2024-12-01" in month_plan
    assert "LessThan(data_transacao,2025-01-01" in month_plan
    assert "numero_cartao" not in month_plan
    scans = get_plan_nodes(fees.mdr_by_brand(spark, sample_dir), "Scan parquet")
    [fact_scan] = [scan for scan in scans if REPORTS in scan]
    assert "GreaterThanOrEqual(created_at,2024-07" in fact_scan


def test_year_window_includes_tied_report_with_older_sale_date(spark, tmp_path):
    old_sale = {"data_transacao": datetime(2023, 1, 5)}
    earlier_load = made_up.report(created_at=datetime(2025, 3, 1))
    reports = [
        earlier_load,
        made_up.report(),
        made_up.report(**old_sale),
        made_up.report("2", **old_sale),
    ]
    mdr_df = fees.mdr_by_brand(
        spark, made_up.write_tables(tmp_path, transacoes=reports)
    )
    assert collect_sorted_tuples(mdr_df, "mes", "volume_bruto") == [
        ("2023-01", 100),
        ("2025-03", 100),
    ]


def test_extreme_rates_are_exact_or_null_on_overflow(spark, tmp_path):
    rates = ["100000000.0001", "-250.5", "1e40", "1e999"]
    cards = [
        f'{{"Outros": {{"a_vista": {{"mdr_percentual": {rate}}}}}}}' for rate in rates
    ]
    rate_edit = {"bandeira": "Visa", "category": "Sight", "rate_text": "100000000"}
    data_dir = made_up.write_tables(
        tmp_path,
        transacoes=[made_up.report(codigo_produto="Outros")],
        produto=[made_up.make_product_row("Outros")],
        rate_cards=[{"card_id": n, "taxas_json": card} for n, card in enumerate(cards)],
        brand_scenarios=[{"scenario_id": 1, "edits": [rate_edit]}],
    )
    assert collect_sorted_tuples(fees.repricing_impact(spark, data_dir)) == [
        (0, True, 1, Decimal("99999998.0001"), 2),
        (1, True, 1, Decimal("-252.5"), 1),
        (2, True, 1, None, None),
        (3, True, 1, None, None),
    ]
    assert collect_sorted_tuples(
        fees.scenario_totals(spark, data_dir), "total_proposto"
    ) == [(100_000_000,)]
