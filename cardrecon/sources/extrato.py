"""Parse and validate EXTRATO statements: a header, one detail line per report, and a trailer."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.names import EXTRATO
from cardrecon.settings import StatementRules
from cardrecon.sources import extrato_layout as layout
from cardrecon.sources.extrato_layout import DETAIL, HEADER, LABELS, RULES, TRAILER
from cardrecon.sources.fixed_width import (
    Field,
    FieldFormat,
    case_when_sql,
    parse_lines,
    failed_checks_sql,
    line_errors_sql,
    from_cents_sql,
    matches_sql,
    parse_date_sql,
)
from cardrecon.sources.lines import (
    filter_by_family,
    decode_files,
    explode_and_repartition_lines,
)

FIRST_SALE_YEAR = 2000
STORE_VARIANT = ("codigo_ec_venda", "codigo_ec_pagamento", "cnpj_ec_pagamento")

_NON_FACT_FIELDS = (
    "codigo_registro",
    "reservado",
    *STORE_VARIANT,
    "reservado_final",
    "nseq",
)
FACT_FIELDS = tuple(name for name in DETAIL if name not in _NON_FACT_FIELDS)

_LINEAGE_COLUMNS = ("file_name", "line_no")
_NUMERIC_FIELDS = (
    "nsu_host_transacao",
    "numero_parcela",
    "numero_total_parcelas",
    "nsu_host_parcela",
)
_HEADER_LINE = (
    f"IF(startswith(get(lines, 0), '{layout.HEADER_CODE}'), get(lines, 0), NULL)"
)
_LAST_LINE = "get(lines, size(lines) - 1)"
_TRAILER_LINE = (
    f"IF(startswith({_LAST_LINE}, '{layout.TRAILER_CODE}'), {_LAST_LINE}, NULL)"
)


def parse_envelopes(
    files: DataFrame, rules: StatementRules = StatementRules()
) -> DataFrame:
    """Return each EXTRATO file's header and trailer fields with their validation result."""
    decoded = _with_envelope(decode_files(filter_by_family(files, EXTRATO)))
    return decoded.select(
        "file_name",
        *(F.expr(field.text("header")).alias(name) for name, field in HEADER.items()),
        F.expr(TRAILER["total_registros"].text("trailer")).alias("total_registros"),
        F.expr(TRAILER["nseq_registro"].text("trailer")).alias("trailer_nseq"),
        F.size("lines").cast("bigint").alias("line_count"),
        F.coalesce(_envelope_error(rules), F.lit("ok")).alias("verdict"),
    ).drop("codigo_registro")


def is_detail() -> Column:
    """Check whether an exploded line is a detail record. The first and last lines never are."""
    is_body_line = (F.col("line_no") > 0) & ~F.col("is_last")
    return is_body_line & F.col("line_text").startswith(layout.DETAIL_CODE)


def is_record() -> Column:
    """Check whether an exploded line is a header, trailer or detail record."""
    line = F.col("line_text")
    is_header = (F.col("line_no") == 0) & line.startswith(layout.HEADER_CODE)
    return (
        is_header
        | is_detail()
        | (F.col("is_last") & line.startswith(layout.TRAILER_CODE))
    )


def details(files: DataFrame) -> DataFrame:
    """Parse all detail records without validation. Amounts are decimals, or null if malformed."""
    return parse_lines(
        _get_detail_lines(files),
        {layout.DETAIL_CODE: DETAIL},
        _amount_or_text_sql,
        _LINEAGE_COLUMNS,
    )


def parse_reports(
    accepted_files: DataFrame, *extra_columns: str, fields: Sequence[str] = FACT_FIELDS
) -> DataFrame:
    """Parse accepted detail records for storage: cast types, map codes to labels, strip padding.

    `extra_columns` may include `header_date` and any column of `accepted_files`.
    """
    passthrough_columns = [*_LINEAGE_COLUMNS, *extra_columns]
    layouts = {layout.DETAIL_CODE: {name: DETAIL[name] for name in fields}}
    typed = parse_lines(
        _get_detail_lines(accepted_files, *extra_columns),
        layouts,
        _typed_value_sql,
        passthrough_columns,
    )
    return typed.selectExpr(
        *passthrough_columns,
        *(f"{_stored_value_sql(name)} AS {name}" for name in fields),
    )


def validate_schema(parsed: DataFrame) -> None:
    """Raise `ValueError` unless the DataFrame has every detail field, in layout order."""
    actual_fields = [name for name in parsed.columns if name in DETAIL]
    if actual_fields != list(DETAIL):
        missing = [name for name in DETAIL if name not in actual_fields]
        reason = (
            f"lack {', '.join(missing)}"
            if missing
            else "have their fields out of order"
        )
        raise ValueError(f"the parsed details {reason}")


def invalid_values(files: DataFrame) -> DataFrame:
    """Return one row per invalid field of each detail record, with the offending value."""
    slow_path_lines = _get_detail_lines(files).where(
        ~F.col("line_text").rlike(layout.fast_path_detail_pattern())
    )
    field_exprs = [f"{DETAIL[name].text('line_text')} AS {name}" for name in RULES]
    errors_sql = ", ".join(
        f"IF({_matches_rule_sql(name, name)}, NULL,"
        f" named_struct('field_name', '{name}', 'bad_value', {name}))"
        for name in RULES
    )
    return slow_path_lines.selectExpr("file_name", "line_no", *field_exprs).selectExpr(
        "file_name", "line_no", f"inline(array_compact(array({errors_sql})))"
    )


def with_validation_results(decoded: DataFrame, rules: StatementRules) -> DataFrame:
    """Add `extrato_findings`, the results of validating each EXTRATO file in isolation.

    `faults` lists the failing fields of each invalid detail record, and `stores` the distinct
    stores with their reported codes. Files of the other family are skipped and get null.
    """
    is_extrato = F.col("family") == EXTRATO
    detail_lines = F.expr(
        "filter(slice(lines, 2, greatest(size(lines) - 2, 0)),"
        f" line -> startswith(line, '{layout.DETAIL_CODE}'))"
    )
    checks = {
        name: _matches_rule_sql(name, DETAIL[name].text("line")) for name in RULES
    }
    slow_path_lines = f"filter(details, line -> line NOT RLIKE r'{layout.fast_path_detail_pattern()}')"
    field_errors = F.expr(line_errors_sql(slow_path_lines, failed_checks_sql(checks)))
    has_invalid_sale_year = F.expr(
        f"exists(details, line -> {DETAIL['data_transacao'].text('line')} < '{FIRST_SALE_YEAR}')"
    )
    content_error = (
        F.when(F.col("header_date").isNull(), "header_date")
        .when(F.size("details") == 0, "no_details")
        .when(F.size("faults") > 0, "fields")
        .when(has_invalid_sale_year, "sale_year")
    )
    results = F.struct(
        F.coalesce(_envelope_error(rules), content_error).alias("reason"),
        "header_date",
        F.size("details").alias("detail_count"),
        "faults",
        _distinct_stores().alias("stores"),
    )
    return (
        _with_envelope(decoded)
        .withColumn("details", F.when(is_extrato, detail_lines))
        .withColumn("faults", field_errors)
        .withColumn("extrato_findings", F.when(is_extrato, results))
        .drop("header", "trailer", "header_date", "details", "faults")
    )


def _with_envelope(decoded: DataFrame) -> DataFrame:
    envelopes = decoded.withColumns(
        {"header": F.expr(_HEADER_LINE), "trailer": F.expr(_TRAILER_LINE)}
    )
    return envelopes.withColumn(
        "header_date", F.expr(_parse_date_sql(HEADER["data_geracao"].text("header")))
    )


def _envelope_error(rules: StatementRules) -> Column:
    return (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.col("trailer").isNull(), "no_trailer")
        .when(
            F.expr(HEADER["versao_layout"].text("header")) != rules.layout_version,
            "layout",
        )
        .when(
            F.expr(HEADER["destinatario"].text("header")) != rules.recipient,
            "recipient",
        )
    )


def _distinct_stores() -> Column:
    # Spark deduplicates string arrays by hashing but struct arrays by pairwise comparison, so
    # deduplicate the contiguous codes as one string and split them into fields afterwards.
    store_field = DETAIL["identificacao_loja"]
    code_fields = [DETAIL[name] for name in STORE_VARIANT]
    all_codes = Field(
        "codes", code_fields[0].start, code_fields[-1].end, FieldFormat.RAW
    )
    dedup_key = f"concat({store_field.text('line')}, {all_codes.text('line')})"
    starts = accumulate(
        (field.width for field in (store_field, *code_fields)), initial=1
    )
    fields = ", ".join(
        f"substring(joined, {start}, {field.width}) AS {field.name}"
        for field, start in zip((store_field, *code_fields), starts)
    )
    distinct_keys = f"array_distinct(transform(details, line -> {dedup_key}))"
    return F.expr(f"transform({distinct_keys}, joined -> struct({fields}))")


def _get_detail_lines(files: DataFrame, *extra_columns: str) -> DataFrame:
    decoded = _with_envelope(decode_files(filter_by_family(files, EXTRATO)))
    return explode_and_repartition_lines(decoded, *extra_columns).where(is_detail())


def _parse_date_sql(text: str) -> str:
    return parse_date_sql(text, year_at=0, month_at=4, day_at=6)


def _matches_rule_sql(name: str, text: str) -> str:
    if DETAIL[name].form is FieldFormat.DATE:
        return f"{_parse_date_sql(text)} IS NOT NULL"
    return matches_sql(text, RULES[name].allowed)


def _amount_or_text_sql(text: str, form: FieldFormat) -> str:
    reais_pattern = {
        FieldFormat.AMOUNT: layout.REAIS_PATTERN,
        FieldFormat.SIGNED_AMOUNT: layout.SIGNED_REAIS_PATTERN,
    }.get(form)
    if reais_pattern is None:
        return text
    return (
        f"CASE WHEN {matches_sql(text, layout.CENTS_PATTERN)} THEN {from_cents_sql(text)}"
        f" WHEN {matches_sql(text, reais_pattern)} THEN CAST({text} AS decimal(15,2)) END"
    )


def _typed_value_sql(text: str, form: FieldFormat) -> str:
    return (
        _parse_date_sql(text)
        if form is FieldFormat.DATE
        else _amount_or_text_sql(text, form)
    )


def _stored_value_sql(name: str) -> str:
    if name in LABELS:
        return case_when_sql(
            name, {code: f"'{label}'" for code, label in LABELS[name].items()}
        )
    if name in _NUMERIC_FIELDS:
        return f"CAST(try_cast({name} AS bigint) AS string)"
    if name == "nsu_origem":
        return f"lpad({name}, {DETAIL[name].width}, '0')"
    if name == "data_transacao":
        return f"CAST({name} AS timestamp_ntz)"
    return name
