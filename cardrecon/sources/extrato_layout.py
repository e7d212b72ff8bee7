"""The EXTRATO file format: record layouts, code labels and field validation rules."""

from dataclasses import dataclass

from cardrecon.sources.fixed_width import Field, FieldFormat, build_layout

HEADER_CODE = "A0"
DETAIL_CODE = "CV"
TRAILER_CODE = "A9"

# Layouts of the three record types, with the field offsets used by the acquirer.
HEADER = build_layout(
    Field("codigo_registro", 0, 2, FieldFormat.RAW),
    Field("versao_layout", 2, 8, FieldFormat.RAW),
    Field("data_geracao", 8, 16, FieldFormat.RAW),
    Field("hora_geracao", 16, 22, FieldFormat.RAW),
    Field("id_movimento", 22, 28, FieldFormat.RAW),
    Field("nome_admin", 28, 58),
    Field("remetente", 58, 62, FieldFormat.RAW),
    Field("destinatario", 62, 71, FieldFormat.RAW),
    Field("tipo_processamento", 71, 72, FieldFormat.RAW),
    Field("nseq_registro", 72, 78, FieldFormat.RAW),
)

TRAILER = build_layout(
    Field("codigo_registro", 0, 2, FieldFormat.RAW),
    Field("total_registros", 2, 8, FieldFormat.RAW),
    Field("nseq_registro", 8, 14, FieldFormat.RAW),
)

DETAIL = build_layout(
    Field("codigo_registro", 0, 2),
    Field("identificacao_loja", 2, 17, FieldFormat.PADDED),
    Field("nsu_host_transacao", 17, 29),
    Field("data_transacao", 29, 37, FieldFormat.DATE),
    Field("horario_transacao", 37, 43),
    Field("tipo_lancamento", 43, 44),
    Field("data_lancamento", 44, 52, FieldFormat.DATE),
    Field("tipo_produto", 52, 53),
    Field("meio_captura", 53, 54),
    Field("valor_bruto_venda", 54, 65, FieldFormat.AMOUNT),
    Field("valor_desconto", 65, 76, FieldFormat.AMOUNT),
    Field("valor_liquido_venda", 76, 87, FieldFormat.AMOUNT),
    Field("numero_cartao", 87, 106, FieldFormat.PADDED),
    Field("numero_parcela", 106, 108, FieldFormat.PADDED),
    Field("numero_total_parcelas", 108, 110, FieldFormat.PADDED),
    Field("nsu_host_parcela", 110, 122, FieldFormat.PADDED),
    Field("valor_bruto_parcela", 122, 133, FieldFormat.AMOUNT),
    Field("valor_desconto_parcela", 133, 144, FieldFormat.AMOUNT),
    Field("valor_liquido_parcela", 144, 155, FieldFormat.AMOUNT),
    Field("banco", 155, 158),
    Field("agencia", 158, 164),
    Field("conta", 164, 175),
    Field("codigo_autorizacao", 175, 187, FieldFormat.PADDED),
    Field("codigo_bandeira", 187, 190, FieldFormat.PADDED),
    Field("codigo_produto", 190, 193, FieldFormat.PADDED),
    Field("valor_tx_interchange_tarifa", 193, 204, FieldFormat.AMOUNT),
    Field("valor_tx_administracao", 204, 215, FieldFormat.AMOUNT),
    Field("valor_tx_interchange_parcela", 215, 226, FieldFormat.AMOUNT),
    Field("valor_tx_administracao_parcela", 226, 237, FieldFormat.SIGNED_AMOUNT),
    Field("valor_redutor_multi_fronteira", 237, 248, FieldFormat.SIGNED_AMOUNT),
    Field("valor_tx_antecipacao", 248, 259, FieldFormat.SIGNED_AMOUNT),
    Field("valor_liquido_antecipado", 259, 270, FieldFormat.SIGNED_AMOUNT),
    Field("tipo_transacao", 270, 272),
    Field("codigo_pedido", 272, 302),
    Field("sigla_pais", 302, 305),
    Field("reservado", 305, 356),
    Field("codigo_ec_venda", 305, 314),
    Field("codigo_ec_pagamento", 314, 323),
    Field("cnpj_ec_pagamento", 323, 337),
    Field("data_vencimento_original", 337, 345, FieldFormat.DATE),
    Field("indicador_deb_balance", 345, 346),
    Field("indicador_reenvio", 346, 347),
    Field("nsu_origem", 347, 353),
    Field("reservado_final", 353, 356),
    Field("numero_operacao_recebivel", 356, 376),
    Field("sequencial_operacao_recebivel", 376, 378),
    Field("tipo_operacao_recebivel", 378, 379),
    Field("valor_operacao_recebivel", 379, 390, FieldFormat.AMOUNT),
    Field("nseq", 390, 397),
)

# Maps the acquirer's codes to their stored labels. Any other code fails validation.
LABELS = {
    "tipo_lancamento": {
        "0": "Previsão",
        "1": "Liquidação Normal",
        "2": "Liquidação Antecipada",
    },
    "meio_captura": {
        "1": "Manual",
        "2": "Pos",
        "3": "Pdv",
        "4": "Trn Off",
        "5": "Internet",
        "6": "URA",
        "8": "Indefinido",
        "9": "Outros",
    },
    "codigo_bandeira": {"001": "Master", "002": "Visa", "007": "Elo"},
    "codigo_produto": {
        "001": "Visa Crédito",
        "002": "Master Crédito",
        "003": "Visa Débito",
        "004": "Master Débito",
        "005": "Elo Crédito",
        "006": "Elo Débito",
        **{f"{code:03d}": "Outros" for code in range(7, 14)},
    },
    "tipo_transacao": {"00": "Normal"},
}

# Accepted amount formats.
CENTS_PATTERN = "[0-9]{3,}"
REAIS_PATTERN = r"[0-9]+\.[0-9]*|\.[0-9]+"
SIGNED_REAIS_PATTERN = f"[+-]?(?:{REAIS_PATTERN})|[+-][0-9]+"


@dataclass(frozen=True)
class FieldRule:
    """Validation patterns for a field.

    `allowed` matches the trimmed and padded value. `usual` is the fast-path pattern: it matches
    the whole untrimmed field in its most common format and never accepts more than `allowed`.
    """

    allowed: str
    usual: str


def _exact_rule(pattern: str) -> FieldRule:
    return FieldRule(pattern, pattern)


def _fixed_length_rule(length: int) -> FieldRule:
    return FieldRule(f".{{{length}}}", f"[!-~]{{{length}}}")


def _max_digits_rule(width: int) -> FieldRule:
    left_aligned = (
        f"[0-9]{{{count}}} {{{width - count}}}" for count in range(width, 0, -1)
    )
    right_aligned = (
        f" {{{width - count}}}[0-9]{{{count}}}" for count in range(1, width)
    )
    return FieldRule(f"[0-9]{{1,{width}}}", "|".join([*left_aligned, *right_aligned]))


def _known_code_rule(field: Field) -> FieldRule:
    codes = list(LABELS[field.name])
    unpadded = [code.lstrip("0") for code in codes if field.form is FieldFormat.PADDED]
    space_padded = [
        align(code, field.width)
        for code in unpadded
        for align in (str.ljust, str.rjust)
    ]
    return FieldRule("|".join(codes), "|".join(codes + space_padded))


def _letter_or_blank_rule(letters: str) -> FieldRule:
    return FieldRule(f"[{letters}]?", f"[{letters} ]")


# Matches every day except 29 February, which falls back to full date validation.
_FAST_PATH_DATE_PATTERN = (
    "[12][0-9]{3}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)"
)

_RULE_BY_FORM = {
    FieldFormat.DATE: FieldRule("[0-9]{8}", _FAST_PATH_DATE_PATTERN),
    FieldFormat.AMOUNT: FieldRule(f"{CENTS_PATTERN}|{REAIS_PATTERN}", "[0-9]{11}"),
    FieldFormat.SIGNED_AMOUNT: FieldRule(
        f"{CENTS_PATTERN}|{SIGNED_REAIS_PATTERN}", "[0-9]{11}"
    ),
}

_RULE_BY_NAME = {
    "identificacao_loja": FieldRule(".[0-9]{14}", "[0-9 ][0-9]{14}"),
    "nsu_host_transacao": _exact_rule("[0-9]{12}"),
    "horario_transacao": _exact_rule("[0-9]{6}"),
    "tipo_produto": _exact_rule("[CDV]"),
    "numero_parcela": FieldRule("[0-9]{2}", "[0-9 ]{2}"),
    "numero_total_parcelas": FieldRule("[0-9]{2}", "[0-9 ]{2}"),
    "nsu_host_parcela": FieldRule("[0-9]{12}", "[0-9]{12}| {12}"),
    "banco": _fixed_length_rule(3),
    "agencia": _fixed_length_rule(6),
    "conta": FieldRule(".{1,11}", "[!-~].{10}"),
    "sigla_pais": _exact_rule("BRA"),
    "codigo_ec_venda": _fixed_length_rule(9),
    "codigo_ec_pagamento": _fixed_length_rule(9),
    "cnpj_ec_pagamento": _fixed_length_rule(14),
    "indicador_deb_balance": _letter_or_blank_rule("D"),
    "indicador_reenvio": _letter_or_blank_rule("R"),
    "nsu_origem": _max_digits_rule(6),
    "sequencial_operacao_recebivel": _fixed_length_rule(2),
    "tipo_operacao_recebivel": _letter_or_blank_rule("CGPRAFEU"),
    "nseq": FieldRule(".{6}", r"[!-~]{6}(?: |\z)"),
    **{name: _known_code_rule(DETAIL[name]) for name in LABELS},
}

# Rules for all validated detail fields, in layout order. Dates must also be valid calendar dates.
RULES = {
    name: rule
    for name, field in DETAIL.items()
    if (rule := _RULE_BY_NAME.get(name) or _RULE_BY_FORM.get(field.form))
}


def fast_path_detail_pattern() -> str:
    """Build a whole-line regex that lets most lines skip per-field validation."""
    pattern, position = "(?s)^", 0
    for name, rule in RULES.items():
        if gap := DETAIL[name].start - position:
            pattern += f".{{{gap}}}"
        pattern += f"(?:{rule.usual})"
        position = DETAIL[name].end
    return pattern
