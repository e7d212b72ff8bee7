"""Parse TRICARD statements: sales, financial transactions and outstanding balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions import names
from cardrecon.sources.fixed_width import (
    FieldFormat,
    Layout,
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
from cardrecon.sources.tricard_layout import HEADER_FIELD_TYPES, FILE_LAYOUTS, FileKind

_INTEGER_PATTERN = "[+-]?[0-9]+"
_INTEGER_FORMATS = (FieldFormat.INTEGER, FieldFormat.COUNT)
_HEADER_CODE = case_when_sql(
    "kind", {name: f"'{kind.header_code}'" for name, kind in FILE_LAYOUTS.items()}
)
_HEADER_LINE = f"IF(startswith(get(lines, 0), {_HEADER_CODE}), get(lines, 0), NULL)"

# Fields whose invalid values cause a file to be rejected.
VALIDATED_FIELDS = [
    name
    for kind in FILE_LAYOUTS.values()
    for name, field_format in kind.detail_forms.items()
    if name == kind.required_date or field_format in _INTEGER_FORMATS
]


def parse_headers(files_df: DataFrame) -> DataFrame:
    """Parse each TRICARD file's header using the layout for the kind in its file name."""
    decoded_df = decode_files(filter_by_family(files_df, names.TRICARD)).withColumn(
        "header", F.expr(_HEADER_LINE)
    )
    return decoded_df.select(
        "file_name",
        "kind",
        F.col("header").isNotNull().alias("has_header"),
        *(_header_value(name).alias(name) for name in HEADER_FIELD_TYPES),
    )


def is_record() -> Column:
    """Return whether an exploded line is a header or detail record for its file's `kind`."""
    conditions_by_kind = {
        name: f"{_is_detail_sql('line_text', kind)}"
        f" OR (line_no = 0 AND startswith(line_text, '{kind.header_code}'))"
        for name, kind in FILE_LAYOUTS.items()
    }
    return F.coalesce(F.expr(case_when_sql("kind", conditions_by_kind)), F.lit(False))


def with_findings(decoded_df: DataFrame) -> DataFrame:
    """Add `tricard_findings`: rejection reason, header date, detail count and field errors."""
    details_sql_by_kind = {
        name: f"filter(lines, line -> {_is_detail_sql('line', kind)})"
        for name, kind in FILE_LAYOUTS.items()
    }
    failed_fields = {
        code: failed_checks_sql(_build_field_checks(layout, kind))
        for kind in FILE_LAYOUTS.values()
        for code, layout in kind.details.items()
    }
    errors_sql = line_errors_sql(
        "details", case_when_sql(_record_code_sql("line"), failed_fields)
    )
    validation_result = F.struct(
        F.when(F.col("kind").isNull(), "no_kind")
        .when(F.col("header").isNull(), "no_header")
        .when(F.size("faults") > 0, "fields")
        .alias("reason"),
        _header_value("data_emissao").alias("header_date"),
        F.size("details").alias("detail_count"),
        "faults",
    )
    return (
        decoded_df.withColumn("header", F.expr(_HEADER_LINE))
        .withColumn(
            "details",
            F.expr(f"coalesce({case_when_sql('kind', details_sql_by_kind)}, array())"),
        )
        .withColumn("faults", F.expr(errors_sql))
        .withColumn(
            "tricard_findings",
            F.when(F.col("family") == names.TRICARD, validation_result),
        )
        .drop("header", "details", "faults")
    )


def parse_accepted_details(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse detail records from valid files of one kind, adding each file's `header_date`.

    Validation and parsing run in a single pass over the files.
    """
    validated_df = with_findings(decode_files(_filter_by_kind(files_df, kind)))
    accepted_df = validated_df.select(
        "file_name",
        "tricard_findings.header_date",
        F.when(F.col("tricard_findings.reason").isNull(), F.col("lines")).alias(
            "lines"
        ),
    )
    return _parse_details(
        explode_and_repartition_lines(accepted_df, "header_date"),
        FILE_LAYOUTS[kind],
        "header_date",
    )


def details(accepted_df: DataFrame, kind: str, *passthrough_cols: str) -> DataFrame:
    """Parse detail records from previously validated files of one kind."""
    lines_df = explode_and_repartition_lines(
        decode_files(_filter_by_kind(accepted_df, kind)), *passthrough_cols
    )
    return _parse_details(lines_df, FILE_LAYOUTS[kind], *passthrough_cols)


def _filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    return files_df.where(names.kind(F.col("file_name")) == kind)


def _parse_details(
    lines_df: DataFrame, kind: FileKind, *passthrough_cols: str
) -> DataFrame:
    details_df = lines_df.where(_is_detail_sql("line_text", kind))
    return parse_lines(
        details_df,
        kind.details,
        _typed_value_sql,
        ["file_name", "line_no", *passthrough_cols],
    )


def _header_value(field_name: str) -> Column:
    field_sql_by_kind = {
        kind_name: kind.header[field_name].text("header")
        for kind_name, kind in FILE_LAYOUTS.items()
        if field_name in kind.header
    }
    return F.expr(
        _typed_value_sql(
            case_when_sql("kind", field_sql_by_kind), HEADER_FIELD_TYPES[field_name]
        )
    )


def _record_code_sql(line: str) -> str:
    return f"substring({line}, 1, 3)"


def _is_detail_sql(line: str, kind: FileKind) -> str:
    return f"{_record_code_sql(line)} IN ({', '.join(map(repr, kind.details))})"


def _build_field_checks(layout: Layout, kind: FileKind) -> dict[str, str]:
    date_text = layout[kind.required_date].text("line")
    checks = {
        kind.required_date: f"{_typed_value_sql(date_text, FieldFormat.DATE)} IS NOT NULL"
    }
    for name, field in layout.items():
        if field.form in _INTEGER_FORMATS:
            checks[name] = matches_sql(field.text("line"), f"|{_INTEGER_PATTERN}")
    return checks


def _typed_value_sql(text: str, form: FieldFormat) -> str:
    """Build SQL to parse a field. Invalid dates and integers become null, counts 1 and amounts 0."""
    is_invalid = f"NOT {matches_sql(text, _INTEGER_PATTERN)}"
    sql_by_format = {
        FieldFormat.DATE: parse_date_sql(text, year_at=4, month_at=2, day_at=0),
        FieldFormat.INTEGER: f"IF({is_invalid}, NULL, CAST({text} AS int))",
        FieldFormat.COUNT: f"IF({is_invalid}, 1, CAST({text} AS int))",
        FieldFormat.SIGNED_AMOUNT: from_cents_sql(f"IF({is_invalid}, '0', {text})"),
    }
    return sql_by_format.get(form, text)
