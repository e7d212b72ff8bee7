"""Test each record layout against hand-written expected values, using synthetic statements."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardrecon.sources import extrato, lines, tricard
from tests import made_up
from tests.comparing import collect_dicts, collect_sorted_tuples


def test_splits_lines_only_on_crlf_cr_and_lf(spark):
    contents = {
        "mixed": b"a\r\n\xe7\x85b\r\rc \n",
        "open": b"x",
        "blank": b"\n",
        "empty": b"",
    }
    assert collect_sorted_tuples(
        lines.numbered_lines(made_up.files(spark, contents))
    ) == [
        ("blank", 0, True, ""),
        ("mixed", 0, False, "a"),
        ("mixed", 1, False, "ç\x85b"),
        ("mixed", 2, False, ""),
        ("mixed", 3, True, "c "),
        ("open", 0, True, "x"),
    ]


def test_long_line_is_not_truncated(spark):
    content = b"\t\xe9x" * 1_000_000
    lines_df = lines.numbered_lines(made_up.files(spark, {"long": content}))
    assert collect_sorted_tuples(lines_df.selectExpr("length(line_text)")) == [
        (3_000_000,)
    ]


def test_large_file_is_parsed_across_partitions(spark):
    detail_count = lines.LARGE_FILE_BYTES // 396 + 1
    large_file = made_up.make_extrato_file(
        *(
            made_up.make_detail_line(nsu_origem=str(n))
            for n in range(1, detail_count + 1)
        )
    )
    contents = {
        "EXTRATO_long": large_file,
        "EXTRATO_short": made_up.make_extrato_file(made_up.make_detail_line()),
    }
    parsed_df = extrato.details(
        made_up.files(spark, contents).withColumn("is_long", lines.is_long())
    )
    rows = parsed_df.select("line_no", "nsu_origem", F.spark_partition_id()).collect()
    expected = [(1, "123"), *((n, str(n)) for n in range(1, detail_count + 1))]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert (
        len({row[2] for row in rows})
        > min(spark.sparkContext.defaultParallelism, 8) // 2
    )


def test_parses_extrato_header_and_trailer(spark):
    files_df = made_up.files(
        spark, {"EXTRATO_1": made_up.make_extrato_file(made_up.make_detail_line())}
    )
    assert collect_dicts(extrato.parse_envelopes(files_df)) == [
        {
            "file_name": "EXTRATO_1",
            "versao_layout": "002.0a",
            "data_geracao": "20250311",
            "hora_geracao": "010203",
            "id_movimento": "000009",
            "nome_admin": "Cartões São João",
            "remetente": "0417",
            "destinatario": "000074120",
            "tipo_processamento": "N",
            "nseq_registro": "000001",
            "total_registros": "000003",
            "trailer_nseq": "000004",
            "line_count": 3,
            "verdict": "ok",
        }
    ]


@pytest.mark.parametrize(
    "written, order", [("Pedido 7", "Pedido 7"), ("\xa0Nº 7\t", "Nº 7")]
)
def test_parses_extrato_detail_into_stored_format(spark, written, order):
    content = made_up.make_extrato_file(made_up.make_detail_line(codigo_pedido=written))
    assert collect_dicts(
        extrato.parse_reports(made_up.files(spark, {"EXTRATO_1": content}))
    ) == [
        {
            "file_name": "EXTRATO_1",
            "line_no": 1,
            "identificacao_loja": "011111111000111",
            "nsu_host_transacao": "123",
            "data_transacao": datetime(2025, 3, 10),
            "horario_transacao": "101530",
            "tipo_lancamento": "Previsão",
            "data_lancamento": date(2025, 4, 9),
            "tipo_produto": "C",
            "meio_captura": "Pos",
            "valor_bruto_venda": Decimal("200"),
            "valor_desconto": Decimal("5"),
            "valor_liquido_venda": Decimal("195"),
            "numero_cartao": "000990000******1234",
            "numero_parcela": "1",
            "numero_total_parcelas": "2",
            "nsu_host_parcela": "5000000124",
            "valor_bruto_parcela": Decimal("100"),
            "valor_desconto_parcela": Decimal("2.50"),
            "valor_liquido_parcela": Decimal("97.50"),
            "banco": "901",
            "agencia": "000042",
            "conta": "1234567",
            "codigo_autorizacao": "000000654321",
            "codigo_bandeira": "Visa",
            "codigo_produto": "Visa Crédito",
            "valor_tx_interchange_tarifa": Decimal("3.10"),
            "valor_tx_administracao": Decimal("1.90"),
            "valor_tx_interchange_parcela": Decimal("1.55"),
            "valor_tx_administracao_parcela": Decimal("0.95"),
            "valor_redutor_multi_fronteira": Decimal("0.01"),
            "valor_tx_antecipacao": Decimal("0.02"),
            "valor_liquido_antecipado": Decimal("0.03"),
            "tipo_transacao": "Normal",
            "codigo_pedido": order,
            "sigla_pais": "BRA",
            "data_vencimento_original": date(2025, 4, 8),
            "indicador_deb_balance": "",
            "indicador_reenvio": "R",
            "nsu_origem": "000123",
            "numero_operacao_recebivel": "OP-1",
            "sequencial_operacao_recebivel": "07",
            "tipo_operacao_recebivel": "G",
            "valor_operacao_recebivel": Decimal("0.04"),
        }
    ]


def test_parses_extrato_amounts(spark):
    expected_unsigned_and_signed = {
        "00000012345": ("123.45", "123.45"),
        "123": ("1.23", "1.23"),
        "12.5": ("12.50", "12.50"),
        "1.005": ("1.01", "1.01"),
        ".5": ("0.50", "0.50"),
        "-0000000123": (None, "-123.00"),
        "-1.005": (None, "-1.01"),
        "12": (None, None),
        "1,50": (None, None),
        "1e5": (None, None),
        "": (None, None),
    }
    details = [
        made_up.make_detail_line(valor_desconto=text, valor_tx_antecipacao=text)
        for text in expected_unsigned_and_signed
    ]
    parsed_df = extrato.details(
        made_up.files(spark, {"EXTRATO_1": made_up.make_extrato_file(*details)})
    )
    amounts_df = parsed_df.orderBy("line_no").selectExpr(
        "string(valor_desconto)", "string(valor_tx_antecipacao)"
    )
    assert list(map(tuple, amounts_df.collect())) == list(
        expected_unsigned_and_signed.values()
    )


def test_validate_schema_requires_all_fields_in_order(spark):
    parsed_df = extrato.details(made_up.files(spark, {}))
    extrato.validate_schema(parsed_df)
    assert len(parsed_df.columns) == 2 + 49
    with pytest.raises(ValueError, match="lack conta"):
        extrato.validate_schema(parsed_df.drop("conta"))
    with pytest.raises(ValueError, match="out of order"):
        extrato.validate_schema(parsed_df.select(*reversed(parsed_df.columns)))


def test_parses_tricard_headers(spark):
    header_codes = {"VENDA": "002", "FINANCEIRO": "030", "SALDO": "060"}
    contents = {
        f"TRICARD_{kind}.txt": made_up.encode_lines(made_up.make_tricard_header(code))
        for kind, code in header_codes.items()
    }
    contents["TRICARD_other_SALDO.txt"] = contents["TRICARD_VENDA.txt"]
    common_fields = (
        date(2025, 3, 11),
        "Extrato",
        "Mercado Três Irmãos",
        "00007 ",
        "000000042",
        "Diário",
    )
    assert collect_sorted_tuples(
        tricard.parse_headers(made_up.files(spark, contents))
    ) == [
        ("TRICARD_FINANCEIRO.txt", "FINANCEIRO", True, *common_fields, "V1.05"),
        ("TRICARD_SALDO.txt", "SALDO", True, *common_fields, None),
        ("TRICARD_VENDA.txt", "VENDA", True, *common_fields, "V1.05"),
        ("TRICARD_other_SALDO.txt", "SALDO", False, *[None] * 7),
    ]


def parse_tricard_columns(spark, kind: str, header_code: str, *records: str) -> dict:
    """Parse Tricard records and return each column's values as strings, in line order."""
    content = made_up.encode_lines(made_up.make_tricard_header(header_code), *records)
    parsed_df = tricard.parse_accepted_details(
        made_up.files(spark, {f"TRICARD_{kind}.txt": content}), kind
    )
    rows = collect_dicts(
        parsed_df.orderBy("line_no").drop("file_name", "line_no", "header_date")
    )
    return {
        name: [None if row[name] is None else str(row[name]) for row in rows]
        for name in rows[0]
    }


def test_parses_tricard_sales(spark):
    records = [
        made_up.make_single_sale_line(net="N/D"),
        made_up.make_instalment_sale_line(),
        made_up.make_credit_line(),
    ]
    assert parse_tricard_columns(spark, "VENDA", "002", *records) == {
        "tipo_registro": ["008", "012"],
        "numero_pv": ["000000042"] * 2,
        "numero_rv": ["000000001"] * 2,
        "data_venda": ["2025-03-10"] * 2,
        "numero_cv_nsu": ["000000000777", "000000000778"],
        "numero_cartao": ["990000******1234", "990000******5678"],
        "valor_bruto": ["100.00", "300.00"],
        "valor_gorjeta": ["0.50", "0.00"],
        "valor_desconto": ["2.00", "9.00"],
        "valor_liquido": ["0.00", "291.00"],
        "nr_autorizacao": ["654321", "654322"],
        "hora_transacao": ["101530", "111530"],
        "tipo_captura": ["2", "3"],
        "nr_terminal": ["TERM0001", "TERM0002"],
        "sigla_pais": ["BRA"] * 2,
        "numero_parcelas": ["1", "3"],
        "numero_referencia": ["REF 1", "REF 2"],
    }


def test_parses_tricard_movements(spark):
    records = [
        made_up.make_credit_line(),
        made_up.make_adjustment_line(amount=-150),
        made_up.make_early_payment_line(),
    ]
    assert parse_tricard_columns(spark, "FINANCEIRO", "030", *records) == {
        "tipo_registro": ["034", "035", "036"],
        "numero_pv": ["000000042"] * 3,
        "numero_documento": ["00000000031", "000000032", "00000000033"],
        "data_lancamento": ["2025-04-09", "2025-04-10", "2025-03-15"],
        "valor_lancamento": ["98.00", "-1.50", "94.00"],
        "indicador_cd": ["C", "D", "C"],
        "banco": ["901", None, "901"],
        "agencia": ["000042", None, "000042"],
        "conta_corrente": ["00001234567", None, "00001234567"],
        "numero_rv": ["000000001"] * 3,
        "data_transacao_original": ["2025-03-10"] * 3,
        "tipo_transacao": ["1", None, None],
        "valor_bruto_rv": ["100.00", None, "300.00"],
        "valor_taxa_desconto": ["2.00", None, "9.00"],
        "parcela_total": ["01/01", None, "01/03"],
        "status_credito": ["00", None, None],
        "pv_original": ["000000041"] * 3,
        "motivo_ajuste": [None, "Aluguel de máquina", None],
        "numero_cartao": [None, "990000******1234", None],
        "valor_credito_original": [None, None, "97.00"],
        "data_vencimento_original": [None, None, "2025-04-09"],
    }


def test_adjustment_field_is_null_unless_line_extends_past_it(spark):
    truncated_lines = [
        made_up.make_adjustment_line()[:108],
        made_up.make_adjustment_line()[:109],
    ]
    columns = parse_tricard_columns(spark, "FINANCEIRO", "030", *truncated_lines)
    assert columns["numero_rv"] == [None, "000000001"]


def test_parses_tricard_balances(spark):
    records = [made_up.balance(), made_up.balance(instalment="")]
    assert parse_tricard_columns(spark, "SALDO", "060", *records) == {
        "numero_oc": ["000000000000055"] * 2,
        "tipo_transacao": ["C"] * 2,
        "banco": ["901"] * 2,
        "agencia": ["000000042"] * 2,
        "conta_corrente": ["00001234567"] * 2,
        "data_vencimento": ["2025-04-09"] * 2,
        "numero_ec": ["000000011"] * 2,
        "valor_bruto": ["100.00"] * 2,
        "valor_desconto": ["3.00"] * 2,
        "valor_gorjeta": ["0.00"] * 2,
        "valor_liquido": ["97.00"] * 2,
        "numero_pv": ["000000042"] * 2,
        "numero_parcela": ["2", None],
    }
