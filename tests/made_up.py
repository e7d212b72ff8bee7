"""Test data builders for statements and table rows. All names, cards and accounts are synthetic.

Statement lines are built field by field, independently of the library's offsets, so an incorrect
offset in the parser cannot be masked by the same error in the test data.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrecon.schemas import INPUT_SCHEMAS, SCHEMAS

INPUT_TABLES = (*INPUT_SCHEMAS, "transacoes", "controle_arquivos", "loja", "produto")

RUN_AT = datetime(2025, 11, 1, 12)
PAST_TIMESTAMP = datetime(2024, 1, 2, 12)
STORE_ID = "011111111000111"

FORECAST = "Previsão"
SETTLED = "Liquidação Normal"
SETTLED_EARLY = "Liquidação Antecipada"

_DETAIL_DEFAULTS = {
    "codigo_registro": "CV",
    "identificacao_loja": STORE_ID,
    "nsu_host_transacao": "000000000123",
    "data_transacao": "20250310",
    "horario_transacao": "101530",
    "tipo_lancamento": "0",
    "data_lancamento": "20250409",
    "tipo_produto": "C",
    "meio_captura": "2",
    "valor_bruto_venda": "00000020000",
    "valor_desconto": "00000000500",
    "valor_liquido_venda": "00000019500",
    "numero_cartao": "990000******1234   ",
    "numero_parcela": "01",
    "numero_total_parcelas": "02",
    "nsu_host_parcela": "005000000124",
    "valor_bruto_parcela": "00000010000",
    "valor_desconto_parcela": "00000000250",
    "valor_liquido_parcela": "00000009750",
    "banco": "901",
    "agencia": "000042",
    "conta": "1234567    ",
    "codigo_autorizacao": "654321      ",
    "codigo_bandeira": "002",
    "codigo_produto": "001",
    "valor_tx_interchange_tarifa": "00000000310",
    "valor_tx_administracao": "00000000190",
    "valor_tx_interchange_parcela": "00000000155",
    "valor_tx_administracao_parcela": "00000000095",
    "valor_redutor_multi_fronteira": "00000000001",
    "valor_tx_antecipacao": "00000000002",
    "valor_liquido_antecipado": "00000000003",
    "tipo_transacao": "00",
    "codigo_pedido": "Pedido 7                      ",
    "sigla_pais": "BRA",
    "codigo_ec_venda": "000000011",
    "codigo_ec_pagamento": "000000022",
    "cnpj_ec_pagamento": "11111111000100",
    "data_vencimento_original": "20250408",
    "indicador_deb_balance": " ",
    "indicador_reenvio": "R",
    "nsu_origem": "123   ",
    "reservado_final": "xyz",
    "numero_operacao_recebivel": "OP-1                ",
    "sequencial_operacao_recebivel": "07",
    "tipo_operacao_recebivel": "G",
    "valor_operacao_recebivel": "00000000004",
    "nseq": "000002",
}

DETAIL_WIDTHS = {name: len(text) for name, text in _DETAIL_DEFAULTS.items()}


def make_detail_line(**overrides: str) -> str:
    """Build a fixed-width EXTRATO detail line with optional field overrides."""
    assert all(len(text) <= DETAIL_WIDTHS[name] for name, text in overrides.items())
    return "".join(
        text.ljust(DETAIL_WIDTHS[name])
        for name, text in (_DETAIL_DEFAULTS | overrides).items()
    )


def header(
    issued: str = "20250311", layout: str = "002.0a", recipient: str = "000074120"
) -> str:
    return (
        f"A0{layout}{issued}010203000009{'Cartões São João':30}0417{recipient}N000001"
    )


TRAILER = "A9000003000004"


def encode_lines(*lines: str, ending: str = "\n") -> bytes:
    return "".join(line + ending for line in lines).encode("latin-1")


def make_extrato_file(*detail_lines: str, issued: str = "20250311") -> bytes:
    return encode_lines(header(issued), *detail_lines, TRAILER)


def make_tricard_header(record_type: str, issued: str = "11032025") -> str:
    title_width = {"002": 30, "030": 34, "060": 40}[record_type]
    return (
        f"{record_type}{issued}Extrato {'':{title_width}}{'Mercado Três Irmãos':22}00007 000000042"
        f"{'Diário':15}{'V1.05':20}"
    )


def _format_cents(amount: int | str) -> str:
    return f"{amount:015d}" if isinstance(amount, int) else f"{amount:>15}"


def make_single_sale_line(
    batch: str = "000000001", sold: str = "10032025", net: int | str = 9800
) -> str:
    return (
        f"008000000042{batch:9}{sold}{'':8}{_format_cents(10000)}{_format_cents(50)}990000******1234{'':3}"
        f"000000000777{'REF 1':13}{_format_cents(200)}654321101530{'':64}2{_format_cents(net)}TERM0001BRA"
    )


def make_instalment_sale_line(
    batch: str = "000000001", payments: str = "03", net: int = 29100
) -> str:
    return (
        f"012000000042{batch:9}10032025{'':8}{_format_cents(30000)}{_format_cents(0)}990000******5678{'':3}"
        f"{payments:2}000000000778{'REF 2':13}{_format_cents(900)}654322111530{'':64}3{_format_cents(net)}"
        f"{'':30}TERM0002BRA"
    )


def make_credit_line(
    batch: str = "000000001", paid: str = "09042025", amount: int = 9800
) -> str:
    return (
        f"03400000004200000000031{paid}{_format_cents(amount)}C90100004200001234567{'':8}{batch:9}"
        f"10032025 1{_format_cents(10000)}{_format_cents(200)}01/0100000000041"
    )


def make_adjustment_line(
    batch: str = "000000001", debit_credit_flag: str = "D", amount: int = 150
) -> str:
    return (
        f"03500000004200000003210042025{_format_cents(amount)}{debit_credit_flag}  {'Aluguel de máquina':28}"
        f"990000******123410032025{batch:9}{'':29}000000041 "
    )


def make_early_payment_line(
    batch: str = "000000001", amount: int = 9400, original_amount: int = 9700
) -> str:
    return (
        f"0360000000420000000003315032025{_format_cents(amount)}C90100004200001234567{batch:9}10032025"
        f"{_format_cents(original_amount)}0904202501/03{_format_cents(30000)}{_format_cents(900)}000000041"
    )


def balance(due: str = "09042025", net: int = 9700, instalment: str = "02") -> str:
    return (
        f"062000000000000055C90100000004200001234567{due}000000011{'':31}{_format_cents(10000)}"
        f"{_format_cents(300)}{_format_cents(0)}{_format_cents(net)}000000042{instalment:2}"
    )


_id_counter = count(1)


def report(
    nsu: str = "1", parcela: str = "0", status: str = FORECAST, **overrides
) -> dict:
    """Build a `transacoes` row. Among otherwise identical rows, later calls produce newer ones."""
    sequence_no = next(_id_counter)
    amount_columns = [name for name in _DETAIL_DEFAULTS if name.startswith("valor_")]
    row = {
        **dict.fromkeys(amount_columns, 0),
        "id": f"report-{sequence_no:09d}",
        "file_id": "file-1",
        "file_name": "EXTRATO_1",
        "data_geracao": date(2025, 3, 11),
        "line_no": sequence_no,
        "created_at": datetime(2025, 3, 11, 12),
        "updated_at": datetime(2025, 3, 11, 12),
        "nsu_host_transacao": nsu,
        "numero_parcela": parcela,
        "numero_total_parcelas": "0",
        "nsu_host_parcela": "0",
        "tipo_lancamento": status,
        "data_transacao": datetime(2025, 3, 10),
        "horario_transacao": "101530",
        "data_lancamento": date(2025, 4, 9),
        "data_vencimento_original": date(2025, 4, 9),
        "identificacao_loja": STORE_ID,
        "codigo_bandeira": "Visa",
        "codigo_produto": "Visa Crédito",
        "tipo_produto": "C",
        "meio_captura": "Pos",
        "tipo_transacao": "Normal",
        "numero_cartao": "000990000******1234",
        "codigo_autorizacao": "000000654321",
        "sigla_pais": "BRA",
        "valor_bruto_venda": 100,
        "valor_desconto": 2,
        "valor_liquido_venda": 98,
    } | overrides
    return row | {name: Decimal(row[name]) for name in amount_columns}


def make_store_row(
    store_id: str = STORE_ID, tax_number: str = "11111111000100"
) -> dict:
    return {
        "id": f"store-{store_id}",
        "identificacao_loja": store_id,
        "codigo_ec_venda": "000000011",
        "codigo_ec_pagamento": "000000022",
        "cnpj_ec_pagamento": tax_number,
        "created_at": PAST_TIMESTAMP,
        "updated_at": PAST_TIMESTAMP,
    }


def make_product_row(label: str) -> dict:
    return {
        "id": f"product-{label}",
        "codigo_produto": label,
        "descricao": f"Cartão {label}",
        "created_at": PAST_TIMESTAMP,
        "updated_at": PAST_TIMESTAMP,
    }


def make_ledger_row(file_name: str, status: str = "SUCESSO") -> dict:
    return {
        "id": f"id-{file_name}",
        "nome_arquivo": file_name,
        "data_geracao": PAST_TIMESTAMP.date(),
        "data_processamento": PAST_TIMESTAMP,
        "status_processamento": status,
        "erro_processamento": "line one\nline two" if status == "ERRO" else None,
        "created_at": PAST_TIMESTAMP,
        "updated_at": PAST_TIMESTAMP,
    }


def bank_entry(
    day: date, amount: str | None, description: str | None = "Crédito Triangulo"
) -> dict:
    return {
        "id": next(_id_counter),
        "datalancamento": day and datetime(day.year, day.month, day.day, 23, 59),
        "valorlancamento": amount and Decimal(amount),
        "textodescricaohistorico": description,
    }


def make_override_row(
    nsu: str | None, parcela: str | None, day: date | None, amount: str | None
) -> dict:
    amount = amount and Decimal(amount)
    return {
        "nsu": nsu,
        "parcela": parcela,
        "data_antecipacao": day,
        "valor_antecipado": amount,
    }


def make_statement_file_rows(contents: dict[str, bytes]) -> list[dict]:
    """Build `statement_files` rows from a mapping of file names to contents."""
    return [
        {
            "file_name": name,
            "arrived_at": datetime(2025, 3, 11, 6),
            "raw_bytes": content,
        }
        for name, content in contents.items()
    ]


def make_file_listing_rows(*file_names: str, folder: str = "remote") -> list[dict]:
    """Build `file_listing` rows for the given file names."""
    return [{"file_path": f"{folder}/{name}", "folder": folder} for name in file_names]


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the given table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _get_arrow_schema(table)), SCHEMAS[table]
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _get_arrow_schema(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def files(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    """Create a `statement_files` DataFrame from a mapping of file names to contents."""
    return create_df(spark, "statement_files", make_statement_file_rows(contents))
