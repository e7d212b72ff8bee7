import pytest
from pyspark.sql import functions as F

from cardrecon.llm import language_id, queries, web_pages
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_df,
    to_sorted_tuples,
    generate_text,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    # "taxi" is equally frequent in both languages, so it is ambiguous on its own.
    rows = [
        (0, generate_text(0, 9000, lang)[:40_000] + " taxi" * 500, lang, "a")
        for lang in ("en", "de")
    ]
    return language_id.fit(create_df(spark, rows, DOCUMENT_SCHEMA), F.col("lang"))


def test_classifies_held_out_documents_from_text_alone(sample_docs):
    trained_model = language_id.fit(sample_docs.where("doc_id < 500"), F.col("lang"))
    held_out_df = sample_docs.where("doc_id >= 500")
    predictions = collect_by_id(
        language_id.identify_languages(
            held_out_df, trained_model, F.lit(None), [F.col("source")]
        )
    )
    is_correct = [
        predictions[doc.doc_id].language == doc.lang for doc in held_out_df.collect()
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_markup_suffix_and_host_resolve_ambiguous_text(spark, model):
    def make_site_pages(
        host_template: str, lang: str, count: int
    ) -> list[tuple[str, str]]:
        return [
            (
                f"https://{host_template.format(n)}/{n}",
                f"<p>{generate_text(n, 30, lang)}</p>",
            )
            for n in range(count)
        ]

    cases = [
        ("https://new.de/", "<p>taxi</p>", "de"),
        ("https://new.com/", "<p>taxi</p>", "en"),
        ("https://de.big.com/", "<p>taxi</p>", "de"),
        (None, '<html lang="de-AT"><p>taxi</p>', "de"),
        (None, "<meta http-equiv=content-language content=EN><p>taxi</p>", "en"),
        ("https://a.de/", f'<html lang="de"><p>{generate_text(0, 60)}</p>', "en"),
        (
            "https://b.com/",
            f"<script>{generate_text(0, 900)}</script>{generate_text(0, 30, 'de')}",
            "de",
        ),
        ("https://c.de/", f'<html lang="de">{generate_text(0, 60, "ru")}', "und"),
        ("https://d.de/", '<html lang="de"><p>12 345</p>', "und"),
        (None, None, "und"),
    ]
    pages = [page[:2] for page in cases]
    pages += make_site_pages("s{}.de", "de", 60) + make_site_pages("s{}.com", "en", 90)
    pages += make_site_pages("de.big.com", "de", 30) + make_site_pages(
        "www.big.com", "en", 30
    )
    pages = create_df(spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA)
    predictions = collect_by_id(
        language_id.identify_page_languages(pages, model), "page_id"
    )
    assert [predictions[n].language for n in range(len(cases))] == [
        page[2] for page in cases
    ]


@pytest.mark.parametrize(
    "url, parts",
    [
        (
            "HTTP://u@A.Shop.co.uk:80/de/x?y",
            ("co.uk", "shop.co.uk", "a.shop.co.uk", "de"),
        ),
        ("https://example.de./top", ("de", "example.de", "example.de", None)),
        ("http://10.0.0.1/a/b", (None, None, "10.0.0.1", "a")),
        ("no address", (None, None, None, None)),
    ],
)
def test_parses_url_components(spark, url, parts):
    extractors = [web_pages.suffix, web_pages.domain, web_pages.host, web_pages.section]
    assert (
        tuple(
            spark.range(1)
            .select(*(extract(F.lit(url)) for extract in extractors))
            .first()
        )
        == parts
    )


def test_query_matches_nearly_all_declared_languages(spark, sample_dir):
    all_predictions = queries.languages(spark, sample_dir).collect()
    for table, id_column in {"documents": "doc_id", "pages": "page_id"}.items():
        predictions = [row for row in all_predictions if row[id_column] is not None]
        assert len(predictions) == queries.read_table(spark, sample_dir, table).count()
        assert sum(
            row.text_language == row.declared_language for row in predictions
        ) > 0.95 * len(predictions)


def test_filter_preserves_edge_case_rows_with_detected_language(odd_docs, model):
    predictions_df = language_id.identify_languages(
        odd_docs, model, F.col("lang"), [F.col("source")]
    )
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    expected = [row for row in odd_docs.collect() if len(row.text or "") > 100]
    filtered_df = language_id.filter_by_language(
        odd_docs, predictions_df, least_confidence=0.999999
    )
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(expected)
    assert [
        row.doc_id
        for row in language_id.filter_by_language(
            odd_docs, predictions_df, ["de"]
        ).collect()
    ] == [None]


def test_model_trained_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    empty_model = language_id.fit(no_docs, F.col("lang"))
    args = (empty_model, F.col("lang"), [F.col("source")])
    assert {
        row.language
        for row in language_id.identify_languages(odd_docs, *args).collect()
    } == {"und"}
    assert language_id.identify_languages(no_docs, *args).collect() == []
