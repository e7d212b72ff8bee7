"""Edge-case tests for queries, using small synthetic datasets and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pytest import approx

from cardrecon.models import payment_mix
from cardrecon.operators import early_settlement
from cardrecon.queries.catalog import QUERIES
from cardrecon.queries.common import AS_OF
from tests import made_up
from tests.comparing import collect_sorted_tuples
from tests.made_up import (
    FORECAST,
    SETTLED,
    SETTLED_EARLY,
    STORE_ID,
    encode_lines,
    bank_entry,
    make_detail_line,
    make_statement_file_rows,
    make_extrato_file,
    make_override_row,
    report,
    make_tricard_header,
)

VISA = "Visa Crédito"
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
LOADED_AT = datetime(2025, 3, 11, 12)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner for them."""

    def write_inputs(reports=(), **tables):
        defaults = {
            "produto": [made_up.make_product_row(VISA)],
            "loja": [made_up.make_store_row()],
        }
        data_dir = made_up.write_tables(
            tmp_path, transacoes=list(reports), **defaults | tables
        )
        return lambda query_name, *columns, **options: collect_sorted_tuples(
            QUERIES[query_name](spark, data_dir, **options), *columns
        )

    return write_inputs


def april(day: int) -> date:
    return date(2025, 4, day)


def make_sale_report(
    nsu: str, gross: str, net: str, month: int = 3, **overrides
) -> dict:
    amounts = {"valor_bruto_venda": gross, "valor_liquido_venda": net}
    return report(nsu, data_transacao=datetime(2025, month, 10), **amounts | overrides)


def test_late_arriving_forecast_is_stale_and_starts_new_history_state(given):
    second_load = LOADED_AT + timedelta(1)
    third_load = LOADED_AT + timedelta(2)
    settlement = {
        "created_at": second_load,
        "data_geracao": APRIL,
        "file_name": "EXTRATO_2",
    }
    run = given(
        [
            report(),
            report(),
            report(status=SETTLED, **settlement),
            report(created_at=third_load),
        ]
    )
    assert run("stale_statuses") == [
        ("1", "0", FORECAST, april(9), "EXTRATO_1", SETTLED, april(9), "EXTRATO_2")
    ]
    assert run(
        "status_history", "state_no", "report_count", "valid_from", "valid_to"
    ) == [
        (1, 2, LOADED_AT, second_load),
        (2, 1, second_load, third_load),
        (3, 1, third_load, None),
    ]


def test_sale_reconciliation_has_one_cent_tolerance(given):
    def make_instalment_reports(nsu: str, *instalments: tuple[str, str]) -> list[dict]:
        return [
            report(
                nsu,
                str(n),
                status,
                numero_total_parcelas="2",
                valor_liquido_parcela=net,
            )
            for n, (status, net) in enumerate(instalments, 1)
        ]

    run = given(
        make_instalment_reports("1", (SETTLED, "49"))
        + make_instalment_reports("2", (SETTLED, "49"), (SETTLED, "48.98"))
        + make_instalment_reports("3", (SETTLED, "49"), (SETTLED_EARLY, "48.99"))
        + make_instalment_reports("4", (SETTLED, "49"), (FORECAST, "49"))
    )
    assert run("sale_reconciliation") == [
        ("1", 98, 2, 1, 49, 0, 0, 49, "incomplete"),
        ("2", 98, 2, 2, D("97.98"), 0, 0, D("0.02"), "mismatch"),
        ("3", 98, 2, 2, 49, D("48.99"), 0, D("0.01"), "settled"),
        ("4", 98, 2, 2, 49, 0, 49, 0, "open"),
    ]


def test_override_audit_prefers_null_date_and_requires_exact_key_match(given):
    overrides = [
        make_override_row(nsu, "0", april(2), "90")
        for nsu in ("1", "2", "3", "03", None)
    ]
    run = given(
        [report("1", status=SETTLED_EARLY), report("2", status=SETTLED), report("3")],
        antecipacao_override=[*overrides, make_override_row("1", "0", None, "80")],
    )
    assert run("override_audit") == [
        ("03", "0", 1, april(2), 90, None, "unknown"),
        ("1", "0", 2, None, 80, SETTLED_EARLY, "confirmed"),
        ("2", "0", 1, april(2), 90, SETTLED, "also_settled"),
        ("3", "0", 1, april(2), 90, FORECAST, "unconfirmed"),
        (None, "0", 1, april(2), 90, None, "no_key"),
    ]


def test_divergence_alert_ends_only_on_matching_deposit(given):
    unmatched_deposit = bank_entry(april(3), "5")
    run = given(
        [
            report(str(day), status=SETTLED, data_lancamento=april(day))
            for day in (1, 7, 8, 9)
        ],
        extrato_juridica=[
            unmatched_deposit,
            *map(bank_entry, map(april, (7, 8, 9)), ["195.99", "98.01", "97.98"]),
            bank_entry(april(4), "7", "Antecipação Triangulo"),
        ],
    )
    assert run("divergence_alerts") == [
        (april(1), april(7), 2, 196, D("195.99"), D("0.01"), True),
        (april(9), april(9), 1, 98, D("97.98"), D("0.02"), False),
    ]
    assert run("bank_only_days") == [(april(3), 1, unmatched_deposit["id"], 5)]


def test_previous_rate_is_null_after_month_without_sales(given):
    run = given(
        [
            make_sale_report("1", "100", "99", 1),
            make_sale_report("2", "100", "97", 2),
            make_sale_report("3", "300", "297", 4),
        ]
    )
    assert run("mdr_trend") == [
        (VISA, date(2025, 1, 1), 100, 1, 1.0, None, 1.0, 1.0),
        (VISA, date(2025, 2, 1), 100, 3, 3.0, 1.0, 2.0, 1.0),
        (VISA, APRIL, 300, 3, 1.0, None, 1.5, 1.0),
    ]
    assert run("repricing_monthly") == [
        (date(2025, 1, 1), 100, 1, D("1.74"), D("0.74"), D("1.70")),
        (date(2025, 2, 1), 100, 3, D("1.74"), D("-1.26"), D("1.70")),
        (APRIL, 300, 3, D("5.22"), D("2.22"), D("1.70")),
    ]


def test_unknown_store_rolls_up_under_empty_company(given):
    run = given(
        [make_sale_report("1", "100", "98")] * 2
        + [make_sale_report("2", "300", "294", identificacao_loja="x")]
    )
    company = made_up.make_store_row()["cnpj_ec_pagamento"]
    assert run("mdr_rollup") == [
        (0, None, None, None, None, None, 2, 400, 8, 2.0),
        (1, 2025, None, None, None, None, 2, 400, 8, 2.0),
        (2, 2025, 3, None, None, None, 2, 400, 8, 2.0),
        (3, 2025, 3, "", None, None, 1, 300, 6, 2.0),
        (3, 2025, 3, company, None, None, 1, 100, 2, 2.0),
        (4, 2025, 3, "", "x", None, 1, 300, 6, 2.0),
        (4, 2025, 3, company, STORE_ID, None, 1, 100, 2, 2.0),
        (5, 2025, 3, "", "x", VISA, 1, 300, 6, 2.0),
        (5, 2025, 3, company, STORE_ID, VISA, 1, 100, 2, 2.0),
    ]


def test_store_fee_ranking_breaks_ties_and_keeps_top_ten(given):
    sales = [
        make_sale_report(store_id, "100", "98", identificacao_loja=store_id)
        for store_id in "abcdefghijk"
    ]
    sales.append(
        make_sale_report(
            "extra", "100", "98", identificacao_loja="k", codigo_produto="Elo Débito"
        )
    )
    assert given(sales)(
        "store_fee_ranking", "fee_rank", "identificacao_loja", "top_product"
    ) == [
        (1, "k", "Elo Débito"),
        *((rank, store_id, VISA) for rank, store_id in enumerate("abcdefghi", 2)),
    ]


def test_flags_fee_two_cents_above_rounded_rate_card_fee(given):
    # 1.74% of 25.00 is 0.435, which rounds to 0.44.
    run = given(
        [make_sale_report("1", "25", "24.55"), make_sale_report("2", "25", "24.54")]
    )
    assert run("sales_above_rate_card") == [
        ("2", STORE_ID, VISA, "a_vista", D("0.46"), D("0.44"), D("0.02"))
    ]


def test_fee_rate_model_and_fee_components(given):
    fees = {
        "valor_desconto": 3,
        "valor_tx_interchange_tarifa": 1,
        "valor_tx_administracao": "1.5",
    }
    net_amounts = {"1": "98", "2": "96", "3": "97"}
    run = given(
        [
            make_sale_report(n, "100", net, numero_total_parcelas=n, **fees)
            for n, net in net_amounts.items()
        ]
    )
    assert run("fee_rate_model") == [
        (VISA, 3, approx(2.5), approx(0.5), approx(0.5**0.5))
    ]
    assert run("fee_components") == [(MARCH, VISA, 300, 9, 3, D("4.5"), D("1.5"), 1.5)]


def test_early_settlement_cost_uses_only_latest_report(given, monkeypatch):
    def make_early_settlement(nsu: str, due_date: date) -> dict:
        amounts = {"valor_tx_antecipacao": "4.90", "valor_liquido_antecipado": "93.10"}
        return report(
            nsu, status=SETTLED_EARLY, data_vencimento_original=due_date, **amounts
        )

    run = given(
        [
            make_early_settlement("1", date(2025, 5, 9)),
            make_early_settlement("2", april(7)),
            make_early_settlement("3", APRIL),
            report("3"),
        ]
    )
    assert run("anticipation_cost") == [
        (APRIL, "Visa", 2, 196, D("186.20"), D("9.80"), 5.0, 14.0)
    ]
    assert run("anticipation_effective_rate", "monthly_rate") == [(approx(4.9 / 93.1),)]
    monkeypatch.setattr(early_settlement, "_NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        run("anticipation_effective_rate")


def test_segment_stores_raises_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(payment_mix, "_MOST_ITERATIONS", 1)
    monkeypatch.setattr(payment_mix, "_SEEDS", [0])
    share_exprs = [f"id / 9 AS {column}" for column in payment_mix.SHARE_COLUMNS]
    with pytest.raises(RuntimeError, match="did not converge"):
        payment_mix.segment_stores(
            spark.range(9).selectExpr("string(id) AS identificacao_loja", *share_exprs)
        )


def test_deduplicates_sales_across_loaded_and_pending_reports(given):
    pending_files = {
        "EXTRATO_2": make_extrato_file(
            make_detail_line(), make_detail_line(codigo_produto="005")
        ),
        "EXTRATO_3": make_extrato_file(
            make_detail_line(nsu_host_transacao="000000000009"),
            make_detail_line(banco=""),
        ),
    }
    run = given(
        [make_sale_report("123", "200", "195"), make_sale_report("7", "100", "99")],
        statement_files=make_statement_file_rows(pending_files),
    )
    assert run("statement_fee_report") == [
        ("Elo Crédito", 1, 200, 5, 2.5, 0, 0),
        (VISA, 2, 300, 6, 2.0, 2, 6),
    ]


def test_receivables_change_aging_bucket_after_30_60_and_90_days(given):
    days_overdue = (-3, -1, 0, 1, 30, 31, 60, 61, 90, 91, 500)
    run = given(
        [
            report(str(days), data_lancamento=AS_OF - timedelta(days))
            for days in days_overdue
        ],
        antecipacao_override=[make_override_row("500", "0", None, None)],
    )
    assert run("receivables_aging") == [
        (STORE_ID, "1-30", 2, 196, date(2025, 5, 31)),
        (STORE_ID, "31-60", 2, 196, date(2025, 5, 1)),
        (STORE_ID, "61-90", 2, 196, APRIL),
        (STORE_ID, "not_due", 3, 294, AS_OF),
        (STORE_ID, "over_90", 1, 98, date(2025, 3, 31)),
    ]
    assert run("cash_flow_schedule") == [
        (STORE_ID, date(2025, 7, 1), 1, 98, 98),
        (STORE_ID, date(2025, 7, 3), 1, 98, 196),
    ]


def test_only_selected_operation_codes_count_as_pledged(given):
    operations = {"G": 40, "R": 10, "": 7}
    run = given(
        report(code, tipo_operacao_recebivel=code, valor_operacao_recebivel=amount)
        for code, amount in operations.items()
    )
    by_code = [("G", 40), ("R", 10)]
    assert run("pledged_receivables") == [(STORE_ID, APRIL, 294, 2, 50, 244, by_code)]
    assert run("pledged_receivables", codes=["G"]) == [
        (STORE_ID, APRIL, 294, 1, 40, 254, by_code)
    ]


def test_month_end_snapshot_uses_only_reports_loaded_before_midnight(given):
    forecast = report(
        created_at=datetime(2025, 3, 31, 23, 59), data_lancamento=april(30)
    )
    run = given([forecast, report(status=SETTLED, created_at=datetime(2025, 6, 1))])
    assert run("receivables_month_end") == [
        (date(2025, 3, 31), STORE_ID, 1, 98, 0),
        (april(30), STORE_ID, 1, 98, 0),
        (date(2025, 5, 31), STORE_ID, 1, 98, 98),
    ]


def test_one_late_payment_in_twenty_is_above_the_95th_percentile(given):
    payment_dates = [april(8)] + [april(9)] * 18 + [april(20)]
    reports = [report(str(n)) for n in range(20)]
    reports += [
        report(str(n), status=SETTLED, data_lancamento=d)
        for n, d in enumerate(payment_dates)
    ]
    assert given(reports)("settlement_delay") == [(APRIL, VISA, 20, 1, 0.5, 0, 11)]


def test_tricard_batches_balances_and_fees(given):
    def make_balance_file(issue_date: str, *due_dates: str) -> bytes:
        return encode_lines(
            make_tricard_header("060", issue_date), *map(made_up.balance, due_dates)
        )

    financial_lines = (
        made_up.make_credit_line(),
        made_up.make_early_payment_line(),
        made_up.make_adjustment_line(),
    )
    sale_lines = made_up.make_single_sale_line(), made_up.make_instalment_sale_line()
    files = {
        "TRICARD_VENDA.1": encode_lines(make_tricard_header("002"), *sale_lines),
        "TRICARD_FINANCEIRO.1": encode_lines(
            make_tricard_header("030"), *financial_lines
        ),
        "TRICARD_SALDO.1": make_balance_file("01032025", "31032025", "01042025"),
        "TRICARD_SALDO.2": make_balance_file("01042025", "31032025"),
        "TRICARD_SALDO.3": make_balance_file("99999999", "31032025"),
    }
    run = given(statement_files=make_statement_file_rows(files))
    merchant_id = "000000042"
    assert run("tricard_settlement") == [
        (merchant_id, "000000001", 2, 389, 98, 97, 3, D("-1.5"), 194)
    ]
    assert run("tricard_open_position") == [
        (merchant_id, MARCH, 2, 194, 97, None),
        (merchant_id, APRIL, 1, 97, 97, -97),
    ]
    assert run("tricard_fees") == [
        (MARCH, 1, 1, 100, 2, 2.0),
        (MARCH, 3, 1, 300, 9, 3.0),
    ]


def test_counts_constraint_and_referential_integrity_violations(given):
    unmatched_keys = {
        "identificacao_loja": "x",
        "codigo_produto": "y",
        "codigo_bandeira": "visa",
    }
    run = given(
        [
            report(
                file_id="id-A",
                horario_transacao="235959",
                data_transacao=datetime(2000, 1, 1),
            ),
            report(file_id="id-A", horario_transacao="240000", valor_bruto_venda=-1),
            report(data_transacao=datetime(1999, 12, 31), **unmatched_keys),
        ],
        loja=[made_up.make_store_row(), made_up.make_store_row(tax_number="1" * 13)],
        controle_arquivos=[made_up.make_ledger_row("A", "sucesso")],
    )
    assert run("check_constraints") == [
        ("cnpj_form", 2, 1),
        ("file_unique", 1, 0),
        ("gross_negative", 3, 1),
        ("ledger_status", 1, 1),
        ("net_mismatch", 3, 1),
        ("net_negative", 3, 0),
        ("product_unique", 1, 0),
        ("sale_time", 3, 1),
        ("sale_year", 3, 1),
        ("store_unique", 2, 2),
    ]
    assert run("check_references") == [
        (*missing, 1, LOADED_AT, LOADED_AT)
        for missing in [
            ("brand", "visa"),
            ("file", "file-1"),
            ("product", "y"),
            ("store", "x"),
        ]
    ]


def test_distinguishes_duplicate_reports_from_corrections(given):
    corrected = report(
        file_id="file-2", indicador_reenvio="R", valor_liquido_venda="97.50"
    )
    run = given([report(), corrected, report(status=SETTLED), report("2"), report("2")])
    assert run("repeated_reports") == [
        ("1", "0", FORECAST, april(9), 2, 2, 1, 1, D("0.50")),
        ("2", "0", FORECAST, april(9), 2, 1, 1, 0, 0),
    ]


def test_flags_duplicate_charge_at_120_seconds_but_not_121(given):
    next_day = {"data_transacao": datetime(2025, 3, 11)}
    run = given(
        [
            report("1", horario_transacao="235900"),
            report("2", horario_transacao="000100", **next_day),
            report("3", horario_transacao="000301", **next_day),
            *(report(nsu, numero_cartao="0" * 19) for nsu in "45"),
        ]
    )
    assert run("duplicate_charges") == [
        ("2", "1", STORE_ID, 100, datetime(2025, 3, 11, 0, 1), 120)
    ]


def test_finds_sequence_number_gaps_per_feed(given):
    def make_file_name(feed: int, sequence_number: int) -> str:
        return f"EXTRATO_LOTE_{feed:05}_20250311_{sequence_number:05}"

    run = given(
        file_listing=made_up.make_file_listing_rows(
            make_file_name(1, 2),
            make_file_name(1, 8),
            make_file_name(2, 5),
            make_file_name(1, 6) + ".bak",
        ),
        controle_arquivos=[made_up.make_ledger_row(make_file_name(1, 4), "ERRO")],
    )
    assert run("missing_statements") == [("00001", 3, 3, 1), ("00001", 5, 7, 3)]


def test_finds_duplicate_files_ignored_records_rejections_and_store_conflicts(given):
    conflicting = make_extrato_file(
        make_detail_line(), make_detail_line(codigo_ec_venda="000000099"), "ZZ stray"
    )
    files = {
        "EXTRATO_1": conflicting,
        "EXTRATO_2": conflicting,
        "EXTRATO_3": b"",
        "EXTRATO_4": b"",
    }
    run = given(
        statement_files=make_statement_file_rows(files | {"notes": conflicting})
    )
    assert run("duplicate_files") == [("EXTRATO_2", "EXTRATO_1", len(conflicting), 2)]
    assert run("ignored_records") == [("EXTRATO", "ZZ", 2, 2, "EXTRATO_1")]
    assert run("rejection_trend") == [
        (MARCH, "EXTRATO", "accepted", 2, 4, 0.5),
        (MARCH, "EXTRATO", "no_header", 2, 0, 0.5),
    ]
    issue_date = date(2025, 3, 11)
    assert run("store_conflicts") == [
        (
            STORE_ID,
            "000000099",
            "000000022",
            "11111111000100",
            2,
            issue_date,
            issue_date,
        )
    ]
