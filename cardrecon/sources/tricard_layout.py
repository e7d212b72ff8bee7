"""The TRICARD file format: the header and detail layouts of each kind of file."""

from dataclasses import dataclass

from cardrecon.sources.fixed_width import Field, FieldFormat, Layout, build_layout


@dataclass(frozen=True)
class FileKind:
    """Header layout, detail layouts by record code and required detail date for a kind of file."""

    header_code: str
    header: Layout
    details: dict[str, Layout]
    required_date: str

    @property
    def detail_forms(self) -> dict[str, FieldFormat]:
        """Field formats by field name, across all detail layouts."""
        fields = [
            field for layout in self.details.values() for field in layout.values()
        ]
        return {field.name: field.form for field in fields}


# Fixed-width layout of each record type, using the acquirer's field offsets.
_SALES_HEADER = build_layout(
    Field("data_emissao", 3, 11, FieldFormat.DATE),
    Field("literal", 11, 19),
    Field("nome_comercial", 49, 71),
    Field("seq_movimento", 71, 77, FieldFormat.RAW),
    Field("pv_grupo", 77, 86, FieldFormat.RAW),
    Field("tipo_processamento", 86, 101),
    Field("versao", 101, 121),
)

_FINANCIAL_HEADER_FIELDS = build_layout(
    Field("data_emissao", 3, 11, FieldFormat.DATE),
    Field("literal", 11, 19),
    Field("nome_comercial", 53, 75),
    Field("seq_movimento", 75, 81, FieldFormat.RAW),
    Field("pv_grupo", 81, 90, FieldFormat.RAW),
    Field("tipo_processamento", 90, 105),
    Field("versao", 105, 125),
)

_BALANCES_HEADER_FIELDS = build_layout(
    Field("data_emissao", 3, 11, FieldFormat.DATE),
    Field("literal", 11, 19),
    Field("nome_comercial", 59, 81),
    Field("seq_movimento", 81, 87, FieldFormat.RAW),
    Field("pv_grupo", 87, 96, FieldFormat.RAW),
    Field("tipo_processamento", 96, 111),
)

_SINGLE_PAYMENT_SALE_FIELDS = build_layout(
    Field("tipo_registro", 0, 3, FieldFormat.RAW),
    Field("numero_pv", 3, 12),
    Field("numero_rv", 12, 21),
    Field("data_venda", 21, 29, FieldFormat.DATE),
    Field("numero_cv_nsu", 86, 98),
    Field("numero_cartao", 67, 83),
    Field("valor_bruto", 37, 52, FieldFormat.SIGNED_AMOUNT),
    Field("valor_gorjeta", 52, 67, FieldFormat.SIGNED_AMOUNT),
    Field("valor_desconto", 111, 126, FieldFormat.SIGNED_AMOUNT),
    Field("valor_liquido", 203, 218, FieldFormat.SIGNED_AMOUNT),
    Field("nr_autorizacao", 126, 132),
    Field("hora_transacao", 132, 138),
    Field("tipo_captura", 202, 203),
    Field("nr_terminal", 218, 226),
    Field("sigla_pais", 226, 229),
    Field(
        "numero_parcelas", 0, 0, FieldFormat.COUNT
    ),  # not in the file; a blank count defaults to 1
    Field("numero_referencia", 98, 111),
)

_INSTALMENT_SALE_FIELDS = build_layout(
    Field("tipo_registro", 0, 3, FieldFormat.RAW),
    Field("numero_pv", 3, 12),
    Field("numero_rv", 12, 21),
    Field("data_venda", 21, 29, FieldFormat.DATE),
    Field("numero_cv_nsu", 88, 100),
    Field("numero_cartao", 67, 83),
    Field("valor_bruto", 37, 52, FieldFormat.SIGNED_AMOUNT),
    Field("valor_gorjeta", 52, 67, FieldFormat.SIGNED_AMOUNT),
    Field("valor_desconto", 113, 128, FieldFormat.SIGNED_AMOUNT),
    Field("valor_liquido", 205, 220, FieldFormat.SIGNED_AMOUNT),
    Field("nr_autorizacao", 128, 134),
    Field("hora_transacao", 134, 140),
    Field("tipo_captura", 204, 205),
    Field("nr_terminal", 250, 258),
    Field("sigla_pais", 258, 261),
    Field("numero_parcelas", 86, 88, FieldFormat.COUNT),
    Field("numero_referencia", 100, 113),
)

_CREDIT_FIELDS = build_layout(
    Field("tipo_registro", 0, 3, FieldFormat.RAW),
    Field("numero_pv", 3, 12),
    Field("numero_documento", 12, 23),
    Field("data_lancamento", 23, 31, FieldFormat.DATE),
    Field("valor_lancamento", 31, 46, FieldFormat.SIGNED_AMOUNT),
    Field("indicador_cd", 46, 47),
    Field("banco", 47, 50),
    Field("agencia", 50, 56),
    Field("conta_corrente", 56, 67),
    Field("numero_rv", 75, 84),
    Field("data_transacao_original", 84, 92, FieldFormat.DATE),
    Field("tipo_transacao", 93, 94),
    Field("valor_bruto_rv", 94, 109, FieldFormat.SIGNED_AMOUNT),
    Field("valor_taxa_desconto", 109, 124, FieldFormat.SIGNED_AMOUNT),
    Field("parcela_total", 124, 129),
    Field("status_credito", 129, 131),
    Field("pv_original", 131, 140),
)

_ADJUSTMENT_FIELDS = build_layout(
    Field("tipo_registro", 0, 3, FieldFormat.RAW),
    Field("numero_pv", 3, 12),
    Field("numero_documento", 12, 21),
    Field("data_lancamento", 21, 29, FieldFormat.DATE),
    Field("valor_lancamento", 29, 44, FieldFormat.SIGNED_AMOUNT),
    Field("indicador_cd", 44, 45),
    Field("motivo_ajuste", 47, 75, optional=True),
    Field("numero_cartao", 75, 91, optional=True),
    Field("data_transacao_original", 91, 99, FieldFormat.DATE, optional=True),
    Field("numero_rv", 99, 108, optional=True),
    Field("pv_original", 137, 146, optional=True),
)

_EARLY_PAYMENT_FIELDS = build_layout(
    Field("tipo_registro", 0, 3, FieldFormat.RAW),
    Field("numero_pv", 3, 12),
    Field("numero_documento", 12, 23),
    Field("data_lancamento", 23, 31, FieldFormat.DATE),
    Field("valor_lancamento", 31, 46, FieldFormat.SIGNED_AMOUNT),
    Field("indicador_cd", 46, 47),
    Field("banco", 47, 50),
    Field("agencia", 50, 56),
    Field("conta_corrente", 56, 67),
    Field("numero_rv", 67, 76),
    Field("data_transacao_original", 76, 84, FieldFormat.DATE),
    Field("valor_credito_original", 84, 99, FieldFormat.SIGNED_AMOUNT),
    Field("data_vencimento_original", 99, 107, FieldFormat.DATE),
    Field("parcela_total", 107, 112),
    Field("valor_bruto_rv", 112, 127, FieldFormat.SIGNED_AMOUNT),
    Field("valor_taxa_desconto", 127, 142, FieldFormat.SIGNED_AMOUNT),
    Field("pv_original", 142, 151),
)

_BALANCE_FIELDS = build_layout(
    Field("numero_oc", 3, 18),
    Field("tipo_transacao", 18, 19),
    Field("banco", 19, 22),
    Field("agencia", 22, 31),
    Field("conta_corrente", 31, 42),
    Field("data_vencimento", 42, 50, FieldFormat.DATE),
    Field("numero_ec", 50, 59),
    Field("valor_bruto", 90, 105, FieldFormat.SIGNED_AMOUNT),
    Field("valor_desconto", 105, 120, FieldFormat.SIGNED_AMOUNT),
    Field("valor_gorjeta", 120, 135, FieldFormat.SIGNED_AMOUNT),
    Field("valor_liquido", 135, 150, FieldFormat.SIGNED_AMOUNT),
    Field("numero_pv", 150, 159),
    Field("numero_parcela", 159, 161, FieldFormat.INTEGER),
)

SINGLE_PAYMENT_SALE = "008"
INSTALMENT_SALE = "012"
CREDIT = "034"
ADJUSTMENT = "035"
EARLY_PAYMENT = "036"
BALANCE = "062"

FILE_LAYOUTS = {
    "VENDA": FileKind(
        header_code="002",
        header=_SALES_HEADER,
        details={
            SINGLE_PAYMENT_SALE: _SINGLE_PAYMENT_SALE_FIELDS,
            INSTALMENT_SALE: _INSTALMENT_SALE_FIELDS,
        },
        required_date="data_venda",
    ),
    "FINANCEIRO": FileKind(
        header_code="030",
        header=_FINANCIAL_HEADER_FIELDS,
        details={
            CREDIT: _CREDIT_FIELDS,
            ADJUSTMENT: _ADJUSTMENT_FIELDS,
            EARLY_PAYMENT: _EARLY_PAYMENT_FIELDS,
        },
        required_date="data_lancamento",
    ),
    "SALDO": FileKind(
        header_code="060",
        header=_BALANCES_HEADER_FIELDS,
        details={BALANCE: _BALANCE_FIELDS},
        required_date="data_vencimento",
    ),
}

HEADER_FIELD_TYPES = {
    name: field.form
    for kind in FILE_LAYOUTS.values()
    for name, field in kind.header.items()
}
