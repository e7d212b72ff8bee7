"""Test file validation using synthetic statements, most of them deliberately corrupted."""

from datetime import date, timedelta

from cardrecon.operators import validation
from cardrecon.queries import quality
from cardrecon.queries.catalog import get_sql
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato
from cardrecon.sources.extrato_layout import RULES
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.made_up import TRAILER, encode_lines, make_detail_line, header

NEW_STORE_ID = "099999999000199"

# For each field with a validation rule: (valid edge case, invalid value).
VALID_AND_INVALID_VALUES = {
    "identificacao_loja": ("X11111111000111", "01111111100011X"),
    "nsu_host_transacao": ("999999999999", "123"),
    "data_transacao": ("20240229", "20250229"),
    "horario_transacao": ("999999", "10153"),
    "tipo_lancamento": ("2", "3"),
    "data_lancamento": ("99991231", "2025 409"),
    "tipo_produto": ("V", "c"),
    "meio_captura": ("9", "7"),
    "valor_bruto_venda": ("12.5", "12"),
    "valor_desconto": ("123", ""),
    "valor_liquido_venda": ("5.", "-0000000123"),
    "numero_parcela": ("", "x"),
    "numero_total_parcelas": (" 3", "-1"),
    "nsu_host_parcela": ("7", "1 2"),
    "valor_bruto_parcela": (".5", "."),
    "valor_desconto_parcela": ("  500", "1.2.3"),
    "valor_liquido_parcela": ("0.000", "1,50"),
    "banco": ("A B", "90"),
    "agencia": ("Sé 123", "42"),
    "conta": ("          7", ""),
    "codigo_bandeira": ("7", "003"),
    "codigo_produto": ("13", "014"),
    "valor_tx_interchange_tarifa": ("\t310", "+310"),
    "valor_tx_administracao": ("190\xa0", "1²0"),
    "valor_tx_interchange_parcela": ("1.555", "1e3"),
    "valor_tx_administracao_parcela": ("-1", "95"),
    "valor_redutor_multi_fronteira": ("+.5", "-"),
    "valor_tx_antecipacao": ("-2.", "--2"),
    "valor_liquido_antecipado": ("+0000000003", "3-"),
    "tipo_transacao": ("00", "01"),
    "sigla_pais": ("BRA", "BR"),
    "codigo_ec_venda": ("ABCD 1234", "11"),
    "codigo_ec_pagamento": ("é00000022", ""),
    "cnpj_ec_pagamento": ("11.111.111/001", "1111111100010"),
    "data_vencimento_original": ("00010101", "00000000"),
    "indicador_deb_balance": ("D", "C"),
    "indicador_reenvio": ("\t", "r"),
    "nsu_origem": ("  7", ""),
    "sequencial_operacao_recebivel": ("ab", "7"),
    "tipo_operacao_recebivel": ("", "X"),
    "valor_operacao_recebivel": ("0.0", "N/D"),
    "nseq": ("abcdef", "2"),
}


def get_validation_results(
    spark, contents: dict[str, bytes], *columns: str, **settings
) -> dict:
    stores_df = made_up.create_df(spark, "loja", [made_up.make_store_row()])
    results_df = validation.verdicts(
        made_up.files(spark, contents), stores_df, StatementRules(**settings)
    )
    return {
        name: values
        for name, *values in results_df.select("file_name", *columns).collect()
    }


def test_each_field_rule_accepts_valid_and_rejects_invalid_value(spark):
    assert list(VALID_AND_INVALID_VALUES) == list(RULES)
    contents, expected = {}, {}
    for field, (valid_value, invalid_value) in VALID_AND_INVALID_VALUES.items():
        contents[f"EXTRATO good {field}"] = made_up.make_extrato_file(
            make_detail_line(**{field: valid_value})
        )
        contents[f"EXTRATO bad {field}"] = made_up.make_extrato_file(
            make_detail_line(), make_detail_line(**{field: invalid_value})
        )
        expected[f"EXTRATO good {field}"] = [None, ""]
        expected[f"EXTRATO bad {field}"] = ["fields", field]
    assert (
        get_validation_results(spark, contents, "reason", "failed_fields") == expected
    )


def test_reports_first_applicable_rejection_reason(spark):
    invalid_store_line = make_detail_line(
        identificacao_loja=NEW_STORE_ID, cnpj_ec_pagamento="X" * 14
    )
    old_sale_line = make_detail_line(data_transacao="19991231")
    invalid_lines = [invalid_store_line, old_sale_line, make_detail_line(conta="")]
    contents = {
        "no_header": encode_lines(*invalid_lines),
        "no_trailer": encode_lines(
            header("2025", "001", "1"), *invalid_lines, TRAILER, ""
        ),
        "layout": encode_lines(
            header("20251311", "002.0b", "000000001"), *invalid_lines, TRAILER
        ),
        "recipient": encode_lines(
            header("20251311", recipient="000000001"), *invalid_lines, TRAILER
        ),
        "header_date": encode_lines(header("20251311"), TRAILER),
        "no_details": encode_lines(header(), "AJ unknown record", TRAILER),
        "fields": made_up.make_extrato_file(*invalid_lines),
        "sale_year": made_up.make_extrato_file(invalid_store_line, old_sale_line),
        "new_store": made_up.make_extrato_file(invalid_store_line),
    }
    reasons = get_validation_results(
        spark,
        {f"EXTRATO {reason}": content for reason, content in contents.items()},
        "reason",
    )
    assert reasons == {f"EXTRATO {reason}": [reason] for reason in contents}


def test_validation_failure_does_not_mask_other_failures(spark):
    lines = [
        "junk",
        make_detail_line(nseq="", codigo_produto="999"),
        make_detail_line(banco=""),
        make_detail_line(),
        "junk",
    ]
    columns = ("reason", "detail_count", "bad_detail_count", "failed_fields")
    assert get_validation_results(
        spark, {"EXTRATO": encode_lines(*lines)}, *columns
    ) == {"EXTRATO": ["no_header", 3, 2, "banco\ncodigo_produto\nnseq"]}


def test_conflicting_codes_are_rejected_only_for_new_stores(spark):
    def make_conflicting_codes_file(store_id: str) -> bytes:
        conflicting_line = make_detail_line(
            identificacao_loja=store_id, codigo_ec_venda="000000012"
        )
        return made_up.make_extrato_file(
            make_detail_line(identificacao_loja=store_id), conflicting_line
        )

    contents = {
        "EXTRATO known": make_conflicting_codes_file(made_up.STORE_ID),
        "EXTRATO new": make_conflicting_codes_file(NEW_STORE_ID),
    }
    assert get_validation_results(spark, contents, "reason") == {
        "EXTRATO known": [None],
        "EXTRATO new": ["new_store"],
    }


def test_layout_and_recipient_are_configurable(spark):
    custom_header = header(layout="003.1b", recipient="000000007")
    contents = {
        "EXTRATO default": made_up.make_extrato_file(make_detail_line()),
        "EXTRATO other": encode_lines(custom_header, make_detail_line(), TRAILER),
    }
    reasons = get_validation_results(
        spark, contents, "reason", layout_version="003.1b", recipient="000000007"
    )
    assert reasons == {"EXTRATO default": ["layout"], "EXTRATO other": [None]}


def test_validates_tricard_files(spark):
    sales_header = made_up.make_tricard_header("002")
    contents = {
        "TRICARD_bare_VENDA.txt": encode_lines(sales_header),
        "TRICARD_date_VENDA.txt": encode_lines(
            sales_header, made_up.make_single_sale_line(sold="00000000")
        ),
        "TRICARD_count_VENDA.txt": encode_lines(
            sales_header, made_up.make_instalment_sale_line(payments="x")
        ),
        "TRICARD_foreign_VENDA.txt": encode_lines(
            sales_header, made_up.make_credit_line(paid="00000000")
        ),
        "TRICARD_SALDO.txt": encode_lines(sales_header, made_up.balance()),
        "TRICARD_venda.txt": encode_lines(
            sales_header, made_up.make_single_sale_line()
        ),
    }
    assert get_validation_results(
        spark, contents, "reason", "detail_count", "failed_fields"
    ) == {
        "TRICARD_bare_VENDA.txt": [None, 0, ""],
        "TRICARD_date_VENDA.txt": ["fields", 1, "data_venda"],
        "TRICARD_count_VENDA.txt": ["fields", 1, "numero_parcelas"],
        "TRICARD_foreign_VENDA.txt": [None, 0, ""],
        "TRICARD_SALDO.txt": ["no_header", 1, ""],
        "TRICARD_venda.txt": ["no_kind", 0, ""],
    }


def test_single_character_corruption_detection_matches_reference_sql(spark, tmp_path):
    line = make_detail_line()
    corrupted_lines = [
        line[:pos] + char + line[pos + 1 :] for pos in range(2, 397) for char in " 09X"
    ]
    file_rows = made_up.make_statement_file_rows(
        {"EXTRATO": made_up.make_extrato_file(*corrupted_lines)}
    )
    data_dir = made_up.write_tables(tmp_path, statement_files=file_rows)
    expected = run_sql(data_dir, get_sql("invalid_values"))
    assert len(expected) > 400
    assert_same_rows(collect_dicts(quality.invalid_values(spark, data_dir)), expected)


def test_accepts_only_valid_calendar_dates(spark):
    candidate_dates = {
        f"{y}{m:02d}{d:02d}" for y in (2024, 2025) for m in range(14) for d in range(33)
    }
    valid_dates = {
        f"{date(2024, 1, 1) + timedelta(days):%Y%m%d}" for days in range(731)
    }
    content = made_up.make_extrato_file(
        *(make_detail_line(data_lancamento=text) for text in candidate_dates)
    )
    invalid_df = extrato.invalid_values(made_up.files(spark, {"EXTRATO": content}))
    assert {
        text for (text,) in collect_sorted_tuples(invalid_df, "bad_value")
    } == candidate_dates - valid_dates
