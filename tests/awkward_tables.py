"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, and the statements are corrupted on purpose. Values are sampled from
short lists of boundary cases, so ties and key collisions are common. The data is skewed: one
instalment holds a third of the reports.
"""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests import made_up
from tests.made_up import FORECAST, SETTLED, SETTLED_EARLY

STORES = [f"0{digit * 8}000111" for digit in "12345678"]
PRODUCTS = [
    "Visa Crédito",
    "Master Crédito",
    "Elo Crédito",
    "Elo Débito",
    "Outros",
    "visa crédito",
]
AMOUNTS = ["0", "0.01", "0.25", "10", "99.99", "100", "-5", "9999999999999.99"]
EXTRATO_NAMES = [
    f"EXTRATO_LOTE_0000{feed}_20250{2 + number % 3}11_{number:05d}"
    for feed in (1, 2)
    for number in range(1, 100)
    if number % 13 not in (4, 5)
]

FIELD_VALUES = [
    "",
    "0",
    "7",
    "12",
    "123",
    "1.5",
    ".5",
    "5.",
    ".",
    "-1",
    "+1.005",
    "1,5",
    "1 2",
    "é",
]
FIELD_VALUES += [
    "\t1",
    "1\xa0",
    "\x851",
    "\x1f",
    "²",
    "00000000",
    "20240229",
    "20250229",
    "19991231",
]

RATE_CARDS = [
    None,
    "",
    "{}",
    " {\n} ",
    "[]",
    "null",
    "{} junk",
    "{}] junk",
    '{},""',
    '"{}"',
    "{'Outros': {}}",
    '{"Outros": {}}',
    '{"Outros": null}',
    '{"Outros": "{}"}',
    '{"Outros": {"a_vista": {}}}',
    '{"Outros": {"a_vista": 2}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 2}}',
    '{"Outros": {"a_vista": {"mdr_percentual": "2"}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": true}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": null}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": [2]}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 2}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 2.0, "note": "a \\"quoted\\" {word}\\\\"}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 25e-1}, "parcelado": {"mdr_percentual": -0.5}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": "x", "mdr_percentual": 1.23455}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 1, "mdr_percentual": "x"}}}',
    '{"Outros": 3, "Outros": {"a_vista": 4, "a_vista": {"mdr_percentual": 1.00004}}}',
    '{"Outros": {"a_vista": {"mdr_percentual": 9}}, "Outros": {}}',
    '{"Visa Cr\\u00e9dito": {"parcelado": {"mdr_percentual": 1.9}}}',
    '{"": {"": {"mdr_percentual": 1}}}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    random = Random(seed)
    reports = _generate_reports(random)
    files = _generate_statement_files(random)
    file_names = [file["file_name"] for file in files]
    statuses = ["SUCESSO", "SUCESSO", "ERRO", "PROCESSANDO", "sucesso"]
    return made_up.write_tables(
        data_dir,
        transacoes=reports,
        statement_files=[file for file in files if random.random() < 0.95],
        file_listing=_generate_file_listing(random, file_names),
        controle_arquivos=[
            made_up.make_ledger_row(name, random.choice(statuses))
            for name in file_names[::2]
        ],
        extrato_juridica=_generate_bank_entries(random, reports),
        antecipacao_override=_generate_overrides(random),
        loja=[
            made_up.make_store_row(*store_fields)
            for store_fields in zip(
                STORES, ["11111111000100", "11111111000100", "", "", "1111111100010X"]
            )
        ],
        produto=[
            made_up.make_product_row(label)
            for label in [*PRODUCTS[:2], *PRODUCTS[3:5], "Unused"]
        ],
        rate_cards=[
            {"card_id": n, "taxas_json": text} for n, text in enumerate(RATE_CARDS)
        ],
        brand_scenarios=_generate_scenarios(random),
    )


def _generate_payment_date(random: Random) -> date:
    boundary = random.choice(
        [date(2024, 7, 1), date(2025, 4, 1), date(2025, 6, 1), date(2025, 6, 26)]
    )
    return boundary + timedelta(random.randint(-6, 6))


def _generate_reports(random: Random) -> list[dict]:
    choice = random.choice
    sale_dates = ["1999-12-31", "2024-06-29", "2024-06-30", "2024-11-30", "2024-12-01"]
    sale_dates += ["2024-12-31", "2025-01-01", "2025-03-10", "2025-08-01"]
    load_times = [
        "2023-12-05",
        "2024-01-31 23:59:59.999999",
        "2024-06-30 23:59:59",
        "2024-07-01",
    ]
    load_times += [
        "2025-03-31 23:59:59",
        "2025-04-01",
        "2025-06-30 23:00",
        "2025-07-01",
    ]
    rows = []
    for index in range(1800):
        file_name = choice(EXTRATO_NAMES[:24])
        key = (
            ("1", "1")
            if index % 3 == 0
            else (str(random.randint(2, 420)), choice(["1", "1", "01"]))
        )
        amount_columns = [
            "valor_liquido_venda",
            "valor_desconto",
            "valor_bruto_parcela",
        ]
        amount_columns += ["valor_desconto_parcela", "valor_liquido_parcela"]
        rows.append(
            made_up.report(
                *key,
                choice(
                    [FORECAST, FORECAST, SETTLED, SETTLED, SETTLED_EARLY, "Previsao"]
                ),
                **{column: choice(AMOUNTS) for column in amount_columns},
                valor_bruto_venda=choice(AMOUNTS + ["100"] * 8),
                valor_tx_antecipacao=choice(["0", "0.01", "3", "-1"]),
                valor_liquido_antecipado=choice(["0", "97", "250"]),
                id=f"{random.getrandbits(64):016x}",
                file_name=file_name,
                file_id=choice([f"id-{file_name}"] * 9 + ["stray"]),
                data_geracao=choice([date(2025, 3, 11), date(2025, 3, 12)]),
                line_no=choice([1, 2, 10]),
                created_at=datetime.fromisoformat(choice(load_times)),
                data_transacao=datetime.fromisoformat(choice(sale_dates)),
                horario_transacao=choice(
                    ["235900", "000100", "000101", "240000", "999999", "1015"]
                ),
                data_lancamento=_generate_payment_date(random),
                data_vencimento_original=_generate_payment_date(random),
                numero_total_parcelas=choice(
                    ["0", "0", "1", "", "01", "00", "2", "6", "7", "12", "13", "x"]
                ),
                identificacao_loja=choice(STORES + STORES[:1] * 8),
                codigo_produto=choice(PRODUCTS),
                codigo_bandeira=choice(["Visa", "Master", "Elo", "visa", ""]),
                tipo_produto=choice("CCCDVc"),
                numero_cartao=choice(
                    ["", "000", "000990000******1234", "000990000******1234"]
                ),
                indicador_reenvio=choice([None, "", "R", "r"]),
                banco=choice([None, "", "901"]),
                agencia=choice([None, "", "", "", "000042"]),
                conta=choice([None, "", str(random.randint(1, 60))]),
            )
        )
    return rows


def _generate_bank_entries(random: Random, reports: list[dict]) -> list[dict]:
    """Generate credits that match daily totals exactly, nearly or not at all, plus unrelated entries."""
    latest_reports = {}
    sort_columns = ("created_at", "data_geracao", "file_name", "line_no", "id")
    for row in sorted(
        reports, key=lambda row: [row[column] for column in sort_columns]
    ):
        latest_reports[row["nsu_host_transacao"], row["numero_parcela"]] = row
    deposits = defaultdict(Decimal)
    for row in latest_reports.values():
        is_single_payment = row["numero_total_parcelas"] in ("0", "1", "")
        if row["tipo_lancamento"] == SETTLED:
            amount = row[
                "valor_liquido_venda" if is_single_payment else "valor_liquido_parcela"
            ]
            deposits[row["data_lancamento"]] += amount

    entries = [
        made_up.bank_entry(None, "5"),
        made_up.bank_entry(date(2023, 1, 1), None),
    ]
    for day, amount in deposits.items():
        offset = random.choice(
            ["0", "0", "0.01", "-0.01", "0.02", "-0.02", "missing", "null"]
        )
        if offset == "null":
            entries.append(made_up.bank_entry(day, None))
        elif offset != "missing":
            tenth = (amount / 10).quantize(Decimal("0.01"))
            parts = [tenth] * 9 + [amount - 9 * tenth + Decimal(offset)]
            entries += [made_up.bank_entry(day, str(part)) for part in parts]
    for description in [None, "", "TRIANGULO", "Triângulo", "Triangulo Antecipação"]:
        entries.append(
            made_up.bank_entry(_generate_payment_date(random), "7", description)
        )
    return [
        *entries,
        made_up.bank_entry(date(2026, 1, 1), "7", "Triangulo antecipação"),
    ]


def _generate_overrides(random: Random) -> list[dict]:
    return [
        made_up.make_override_row(
            random.choice([None, "1", "999", *map(str, range(2, 90))]),
            random.choice([None, "1", "1", "1", "01"]),
            random.choice([None, date(2025, 3, 20), date(2025, 3, 21)]),
            random.choice([None, "-1", "90"]),
        )
        for _ in range(250)
    ]


def _generate_scenarios(random: Random) -> list[dict]:
    rate_texts = [
        None,
        "",
        "2",
        "-0.5",
        ".95",
        "1.",
        ".",
        "1.00005",
        "+1",
        "1e1",
        " 1",
        "1,5",
        "1\n",
    ]

    def generate_edit() -> dict | None:
        edit = {
            "bandeira": random.choice(["Visa", "Elo", "", None]),
            "category": random.choice(["Debit", "Sight", "Other", "debit", None]),
            "rate_text": random.choice(rate_texts),
        }
        return edit if random.random() < 0.95 else None

    edit_lists = [None, [], *([generate_edit() for _ in range(20)] for _ in range(6))]
    fees = [None, Decimal("99.90")]
    return [
        {"scenario_id": n, "monthly_fee": fees[n % 2], "edits": edits}
        for n, edits in enumerate(edit_lists)
    ]


def _generate_file_listing(random: Random, file_names: list[str]) -> list[dict]:
    locations = [
        ("remote", ""),
        ("remote", "drop/"),
        ("archive", "old/a b/"),
        ("other", "elsewhere/"),
    ]
    rows = [{"file_path": "old/EXTRATO/", "folder": "archive"}]
    for name in file_names:
        for folder, prefix in random.sample(locations, random.randint(1, 3)):
            size, modified_at = random.choice(
                [(None, None), (0, made_up.PAST_TIMESTAMP), (9, made_up.RUN_AT)]
            )
            location = {"file_path": prefix + name, "folder": folder}
            rows.append(location | {"size_bytes": size, "modified_at": modified_at})
    return rows


def _generate_extrato_lines(random: Random) -> list[str]:
    def generate_detail() -> str:
        fields = {
            "identificacao_loja": random.choice(STORES),
            "nsu_host_transacao": f"{random.randint(1, 450):012d}",
            "tipo_lancamento": random.choice("012"),
            "data_lancamento": f"{_generate_payment_date(random):%Y%m%d}",
            "numero_total_parcelas": random.choice(["", "1", " 2", "00"]),
            "codigo_produto": random.choice(["001", "5", " 3", "013"]),
            "codigo_bandeira": random.choice(["001", "  2", "07"]),
            "codigo_pedido": random.choice(["", "\xa0Nº 1\x85", "a\tb"]),
            "cnpj_ec_pagamento": random.choice(
                ["11111111000100"] * 8 + ["2" * 14, "X" * 14]
            ),
        }
        if random.random() < 0.3:
            field_name = random.choice(list(made_up.DETAIL_WIDTHS))
            width = made_up.DETAIL_WIDTHS[field_name]
            align = random.choice([str.ljust, str.rjust])
            fields[field_name] = align(random.choice(FIELD_VALUES), width)[:width]
        line = made_up.make_detail_line(**fields)
        return random.choice(
            [line] * 30 + [line + " ", line + "7", line[:200], "CV", "cv", "AJ", ""]
        )

    headers = [made_up.header("20250311"), made_up.header("20250312")] * 12
    headers += [
        made_up.header("20250230"),
        made_up.header(layout="002.0A"),
        "A0",
        generate_detail(),
    ]
    headers += [made_up.header(recipient="000074121")]
    trailers = [[made_up.TRAILER]] * 25 + [["A9"], [made_up.TRAILER, ""], []]
    details = [
        generate_detail() for _ in range(random.choice([0, 1, 2, 2, 3, 3, 4, 5]))
    ]
    return [random.choice(headers), *details, *details[:1], *random.choice(trailers)]


def _generate_tricard_lines(random: Random, header_code: str) -> list[str]:
    def generate_record() -> str:
        batch = random.choice(["000000001", "000000002", " 2", ""])
        day = random.choice(
            ["10042025"] * 12 + ["11042025", "29022024", "00000000", "1042025 "]
        )
        instalment_number = random.choice(["03"] * 8 + ["", " 4", "+2", "-1", "x1"])
        choices = [
            made_up.make_single_sale_line(
                batch, day, random.choice([9800, "-15", "+7", "", "1.5", "N/D"])
            ),
            made_up.make_instalment_sale_line(batch, instalment_number),
            made_up.make_credit_line(batch, day),
            made_up.make_adjustment_line(batch, random.choice("CD"))[
                : random.choice([75, 76, 99, 108, 109, 146, 147])
            ],
            made_up.make_early_payment_line(batch),
            made_up.balance(day, instalment=instalment_number),
            random.choice(
                ["", "0", "099 total", made_up.make_tricard_header(header_code)]
            ),
        ]
        return random.choice(choices)

    header = made_up.make_tricard_header(
        header_code, random.choice(["11032025", "11032025", "12032025", "99999999"])
    )
    return [
        random.choice([header] * 9 + [generate_record()]),
        *(generate_record() for _ in range(random.randint(0, 12))),
    ]


def _generate_statement_files(random: Random) -> list[dict]:
    lines_by_file = {name: _generate_extrato_lines(random) for name in EXTRATO_NAMES}
    header_codes = {"_VENDA.txt": "002", "_FINANCEIRO.txt": "030", "_SALDO.txt": "060"}
    for number in range(12):
        for suffix, code in header_codes.items():
            lines_by_file[f"TRICARD_{number}_20250311{suffix}"] = (
                _generate_tricard_lines(random, code)
            )
    for name in [
        "EXTRATO_TRICARD_VENDA.txt",
        "TRICARD_SALDO._VENDA.",
        "TRICARD_venda.txt",
    ]:
        lines_by_file[name] = _generate_tricard_lines(random, "002")
    lines_by_file |= {
        "EXTRATO_empty": [],
        "TRICARD_empty_SALDO.txt": [],
        "extrato.txt": ["", "a\x85b", ""],
    }

    contents = {}
    for name, lines in lines_by_file.items():
        line_ending = random.choice(["\n", "\r", "\r\n"])
        content = made_up.encode_lines(*lines, ending=line_ending)
        contents[name] = random.choice(
            [content, content.removesuffix(line_ending.encode())]
        )
    contents["EXTRATO_utf8"] = (
        made_up.make_extrato_file(made_up.make_detail_line()).decode("latin-1").encode()
    )
    for number in range(12):
        contents[f"EXTRATO_copy_{number}"] = contents[EXTRATO_NAMES[number % 5]]
    return [
        row | {"arrived_at": datetime(2025, random.randint(2, 3), 28, 23)}
        for row in made_up.make_statement_file_rows(contents)
    ]
