"""Tests for PII detection. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrecon.llm import queries
from cardrecon.llm.pii import tagging
from cardrecon.llm.pii.augmentation import inject_synthetic_entities
from cardrecon.llm.pii.patterns import find_pattern_spans
from cardrecon.llm.pii.skip_chain import SkipChain
from cardrecon.llm.pii.token_graph import SKIP, TokenGraph
from tests.llm.made_up import (
    create_df,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def find_reference_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(value: str) -> bool:
        doubled = "".join(
            str(d * (1 + n % 2)) for n, d in enumerate(extract_digits(value)[::-1])
        )
        return sum(extract_digits(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_pii(spark, model, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(
        tagging.with_pii_spans(create_documents_df(spark, texts), model).collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.spans] for row in rows
    ]


@pytest.fixture(scope="module")
def model(sample_docs):
    return tagging.fit_unannotated(sample_docs.where("doc_id < 700"))


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (1", "a@b.c", "1.2", "0255.", "256", "4242", "0000 "])
    )
)
def test_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


def test_patterns_take_linear_time_on_long_runs():
    assert (
        find_pattern_spans(
            "7" * 300_000 + " " + "a" * 300_000 + "@ 1.1.1." + "9" * 9000
        )
        == []
    )


def test_message_passing_is_exact_on_acyclic_graph():
    graph = TokenGraph(["Ana Rey met Rey and REY Q7 or Réy"], [[]])
    assert sum(len(edges.later) for edges in graph.edges if edges.kind == SKIP) == 3
    for seed in range(10):
        rng = np.random.default_rng(seed)
        feature_ids = np.unique(graph.features)
        weights, pairwise_weights = rng.normal(
            0, 0.3, (len(feature_ids), 3)
        ), rng.normal(0, 1, (2, 3, 3))
        crf = SkipChain(feature_ids, weights, pairwise_weights)
        scores = weights[np.searchsorted(feature_ids, graph.features)].sum(axis=0)
        marginals = np.zeros_like(scores)
        nodes = np.arange(len(scores))
        for labels in map(np.array, itertools.product(range(3), repeat=len(scores))):
            edge_score = sum(
                pairwise_weights[k, labels[a], labels[b]].sum()
                for k, a, b in graph.edges
            )
            marginals[nodes, labels] += np.exp(scores[nodes, labels].sum() + edge_score)
        assert crf.labels(graph).tolist() == marginals.argmax(axis=1).tolist()


def test_single_cue_labels_distant_mentions_through_skip_edges(spark, model):
    filler = f" {generate_text(0, 300)} "
    texts = [
        filler.join(["we met Mrs. Quorvell", "Quorvell", "Quorvell", "today"]),
        filler.join(["we met Quorvell", "Quorvell", "and Dr. Quorvell", "today"]),
        filler.join(["we met Quorvell", "Quorvell", "Quorvell", "today"]),
        filler.join(["on +1 (202) 555-0143 or", "555-0143", "today"]),
        filler.join(["we met Mr. Quorvell", *["Quorvell"] * 99, "today"]),
    ]
    name = ("name", "Quorvell")
    phone = ("phone", "+1 (202) 555-0143")
    expected = [
        [name] * 3,
        [name] * 3,
        [],
        [phone, ("number", "555-0143")],
        [name] * 100,
    ]
    assert collect_detected_pii(spark, model, texts) == expected


@pytest.mark.parametrize("mentions, cued", [(1000, 999), (5000, 0), (5000, 4999)])
def test_single_cue_propagates_to_any_number_of_mentions(spark, model, mentions, cued):
    text = " ".join(
        f"{generate_text(n, 3)} {'Dr. ' * (n == cued)}Quorvell" for n in range(mentions)
    )
    detected = collect_detected_pii(spark, model, [text, text.replace("Dr. ", "")])
    assert detected == [[("name", "Quorvell")] * mentions, []]


def test_detects_lowercase_and_caseless_entities(spark, model):
    # The password and the names are synthetic test data.
    expected = {
        "password: correcthorse": [("secret", "correcthorse")],
        "my name is john smith": [("name", "john smith")],
        "we met Mrs. Quorvell and then quorvell left": [
            ("name", "Quorvell"),
            ("name", "quorvell"),
        ],
        "we met quorvell today": [],
        "我叫王伟。今天王伟很忙。": [("name", "王伟")] * 2,
        "اسمي خالد، رأيت خالد أمس": [("name", "خالد")] * 2,
        "שמי דניאל, ראיתי את דניאל היום": [("name", "דניאל")] * 2,
    }
    assert (
        dict(zip(expected, collect_detected_pii(spark, model, list(expected))))
        == expected
    )


def test_learns_lowercase_entities_from_annotated_spans(spark):
    names = [generate_text(seed, 1) for seed in range(120)]
    rows = [
        (f"our pal {name} left", [("name", 8, 8 + len(name))]) for name in names[:60]
    ]
    rows += [(f"our town {name} grew", None) for name in names[60:]]
    trained_model = tagging.fit(create_df(spark, rows, EXAMPLE_SCHEMA))
    assert collect_detected_pii(
        spark, trained_model, ["a pal zorbu in town kalix"]
    ) == [[("name", "zorbu")]]


def test_detects_held_out_entities(spark, model, sample_docs):
    held_out_docs = sample_docs.where(
        "doc_id >= 700 AND NOT text RLIKE '[0-9]'"
    ).collect()
    examples = [inject_synthetic_entities(doc.text) for doc in held_out_docs]
    rows = sorted(
        tagging.with_pii_spans(
            create_documents_df(spark, [t for t, _ in examples]), model
        ).collect()
    )
    ground_truth = {
        (n, offset)
        for n, (_, spans) in enumerate(examples)
        for _, start, end in spans
        for offset in range(start, end)
    }
    detected = {
        (row.doc_id, offset): kind
        for row in rows
        for kind, start, end in row.spans
        for offset in range(start, end)
    }
    model_predictions = {
        position for position, kind in detected.items() if kind in tagging.MODEL_KINDS
    }
    assert len(ground_truth & detected.keys()) > 0.9 * len(ground_truth)
    assert len(ground_truth & model_predictions) > 0.95 * len(model_predictions)


def test_learns_new_cues_from_annotated_examples(spark):
    names = [generate_text(seed, 1).title() for seed in range(120)]
    rows = [
        (f"our pal {name} left", [("name", 8, 8 + len(name))]) for name in names[:60]
    ]
    rows += [(f"our town {name} grew", None) for name in names[60:]] + [(None, [])]
    trained_model = tagging.fit(create_df(spark, rows, EXAMPLE_SCHEMA))
    assert collect_detected_pii(
        spark, trained_model, ["a pal Zorbu in town Kalix"]
    ) == [[("name", "Zorbu")]]


def test_query_keeps_all_pattern_matches_and_does_not_flag_clean_documents(
    spark, sample_dir, sample_docs
):
    texts = {doc.doc_id: doc.text for doc in sample_docs.collect()}
    results = queries.personal_data(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        matches = find_reference_matches(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
    assert not any(
        row.spans for row in results if not re.search("[0-9]", texts[row.doc_id])
    )
    assert all(
        "secret" in row.spans for row in results if 'token = "' in texts[row.doc_id]
    )


def test_redaction_covers_overlapping_spans(spark, model):
    docs_df = create_documents_df(
        spark, ["😀 to 10.0.0.1@mail.example, 4242 4242 4242 4242.", None]
    )
    redacted_df = tagging.with_pii_spans(docs_df, model).select(
        "doc_id", tagging.redact_spans()
    )
    assert sorted(redacted_df.collect()) == [(0, "😀 to [EMAIL], [CARD]."), (1, None)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    tagged_df = tagging.with_pii_spans(odd_docs.selectExpr("*", "1 AS spans"), model)
    assert to_sorted_tuples(tagged_df.collect()) == to_sorted_tuples(
        (*row, []) for row in odd_docs.collect()
    )
    assert (
        tagging.with_pii_spans(no_docs, tagging.fit_unannotated(no_docs)).collect()
        == []
    )
    empty_model = tagging.fit(create_df(no_docs.sparkSession, [], EXAMPLE_SCHEMA))
    assert collect_detected_pii(
        no_docs.sparkSession, empty_model, ["Mr. X, a@b.example"]
    ) == [[("email", "a@b.example")]]
