"""Parse fields from fixed-width lines.

Expressions are built as SQL strings because building them from thousands of `Column` calls
takes longer than parsing a day's statements.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latin-1 whitespace characters trimmed from field values.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


class FieldFormat(Enum):
    """The format of a field's value. All formats except RAW are trimmed."""

    RAW = auto()
    TEXT = auto()
    PADDED = auto()
    AMOUNT = auto()
    SIGNED_AMOUNT = auto()
    DATE = auto()
    INTEGER = auto()
    COUNT = auto()


@dataclass(frozen=True)
class Field:
    """A field spanning the zero-based character offsets `start` (inclusive) to `end` (exclusive).

    A short line yields a truncated or empty value. An `optional` field is null instead, unless
    the line extends past its end.
    """

    name: str
    start: int
    end: int
    form: FieldFormat = FieldFormat.TEXT
    optional: bool = False

    @property
    def width(self) -> int:
        """The field width in characters."""
        return self.end - self.start

    def text(self, line: str) -> str:
        """Return SQL that extracts this field, trimmed and padded according to its format."""
        substring_sql = f"substring({line}, {self.start + 1}, {self.width})"
        return _pad_sql(_trim_sql(substring_sql, self.form), self.form, self.width)


Layout = dict[str, Field]


def build_layout(*fields: Field) -> Layout:
    """Build a record layout: an ordered mapping of names to fields."""
    return {field.name: field for field in fields}


def parse_lines(
    lines: DataFrame,
    layouts: Mapping[str, Layout],
    convert: Callable[[str, FieldFormat], str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Parse lines into one column per field across all layouts, keeping `passthrough_columns`.

    Each `line_text` must start with the record code of one of the `layouts`. Fields missing from
    its layout are null. `convert` returns the SQL that converts text of a given format to a value.

    Fields that share a format are extracted in one loop over their offsets. One expression per
    field would compile into a single method too large for the JVM to optimize.
    """
    formats = {
        name: field.form
        for layout in layouts.values()
        for name, field in layout.items()
    }
    names_by_format = {
        form: [name for name in formats if formats[name] is form]
        for form in formats.values()
    }
    array_exprs = [
        f"transform(transform({_spans_sql(layouts, names)}, span -> {_span_text_sql(form)}),"
        f" text -> {convert('text', form)}) AS all_{form.name}"
        for form, names in names_by_format.items()
    ]
    field_exprs = [
        f"all_{form.name}[{names_by_format[form].index(name)}] AS {name}"
        for name, form in formats.items()
    ]
    return (
        _with_ascii_bytes(lines)
        .selectExpr(*passthrough_columns, *array_exprs)
        .selectExpr(*passthrough_columns, *field_exprs)
    )


def matches_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether the entire text matches the pattern."""
    return rf"{text} RLIKE r'(?s)^(?:{pattern})\z'"


def parse_date_sql(text: str, year_at: int, month_at: int, day_at: int) -> str:
    """Return SQL that parses an eight-digit date using these offsets, yielding null if invalid."""
    year = f"substring({text}, {year_at + 1}, 4)"
    month, day = (
        f"substring({text}, {offset + 1}, 2)" for offset in (month_at, day_at)
    )
    return (
        f"IF({matches_sql(text, '[0-9]{8}')} AND {year} != '0000',"
        f" try_cast(concat({year}, '-', {month}, '-', {day}) AS date), NULL)"
    )


def from_cents_sql(cents: str) -> str:
    """Return SQL that converts integer cents to a decimal amount in reais."""
    return f"CAST(CAST({cents} AS bigint) * 0.01 AS decimal(15,2))"


def case_when_sql(expr: str, cases: Mapping[str, str]) -> str:
    """Return SQL that maps the value of `expr` through `cases`, yielding null if none matches."""
    branches = " ".join(
        f"WHEN '{value}' THEN {result}" for value, result in cases.items()
    )
    return f"CASE {expr} {branches} END"


def failed_checks_sql(checks: Mapping[str, str]) -> str:
    """Return SQL for an array of the names of failed checks, in the order given."""
    name_exprs = ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in checks.items()
    )
    return f"array_compact(array({name_exprs}))"


def line_errors_sql(lines: str, failed_fields: str) -> str:
    """Return SQL that evaluates `failed_fields` per `line` of an array, dropping empty results."""
    return f"filter(transform({lines}, line -> {failed_fields}), failed -> size(failed) > 0)"


def _with_ascii_bytes(lines: DataFrame) -> DataFrame:
    """Add `plain_bytes`: the bytes of `line_text` if it is all printable ASCII, else null.

    Spark scans a string from the start to find a character offset, but finds a byte offset in
    constant time. For ASCII the offsets are equal, and slicing bytes is about five times faster.
    """
    line = F.col("line_text")
    return lines.withColumn(
        "plain_bytes", F.when(line.rlike(r"^[ -~]*\z"), line.cast("binary"))
    )


def _spans_sql(layouts: Mapping[str, Layout], names: Sequence[str]) -> str:
    """Return SQL for an array of each field's start and width, with null for absent fields."""

    def span_sql(field: Field | None) -> str:
        if field is None:
            return "NULL"
        span = f"named_struct('start', {field.start + 1}, 'width', {field.width})"
        return (
            f"IF(length(line_text) > {field.end}, {span}, NULL)"
            if field.optional
            else span
        )

    spans_by_code = {
        code: f"array({', '.join(span_sql(layout.get(name)) for name in names)})"
        for code, layout in layouts.items()
    }
    return case_when_sql(f"left(line_text, {len(next(iter(layouts)))})", spans_by_code)


def _span_text_sql(form: FieldFormat) -> str:
    ascii_sql = "CAST(substring(plain_bytes, span.start, span.width) AS string)"
    ascii_sql = ascii_sql if form is FieldFormat.RAW else f"trim({ascii_sql})"
    fallback_sql = _trim_sql("substring(line_text, span.start, span.width)", form)
    return _pad_sql(f"coalesce({ascii_sql}, {fallback_sql})", form, "span.width")


def _trim_sql(text: str, form: FieldFormat) -> str:
    return text if form is FieldFormat.RAW else f"btrim({text}, '{WHITE_SPACE}')"


def _pad_sql(text: str, form: FieldFormat, width: int | str) -> str:
    return f"lpad({text}, {width}, '0')" if form is FieldFormat.PADDED else text
