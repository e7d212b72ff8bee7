"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their intermediate columns, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "size",
    "digest",
    "lane",
    "count",
    "slice_no",
    "site",
    "a.`b",
]

_SYLLABLES = {
    "en": "th he in er an re ing ly wh sh".split(),
    "de": "sch ung keit ver pf ü ach ein tz ö".split(),
    "ru": "ст но то на ени ов ко ра ль пр".split(),
}


def generate_text(seed, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_df(spark, rows, schema: str = "doc_id bigint, text string"):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def create_documents_df(spark, texts):
    return create_df(spark, list(enumerate(texts)))


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(2, 60), "en", "b"),
    (2, generate_text(1, 60), None, None),
    (None, generate_text(3, 60, "de"), "de", "b"),
    (3, None, "en", "a"),
    (4, "", "en", "a"),
    (5, " \t\n", "de", "b"),
    (6, "😀 \x00   ß İ", "en", "é"),
    (7, generate_text(4, 60_000), "en", "a"),
    (None, None, None, None),
]
