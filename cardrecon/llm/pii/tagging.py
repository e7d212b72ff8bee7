"""Document-level PII detection and redaction.

Patterns match email addresses, IP addresses, card numbers and phone numbers. A skip-chain CRF adds
context-dependent entities: names, other personal numbers and secrets. Mentions of a token share a
potential across the document, so a name introduced once is detected wherever it recurs. Rows are
processed within their partition, with no shuffle, by a model of a few hundred kilobytes.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.pii.augmentation import has_cue, inject_synthetic_entities
from cardrecon.llm.pii.patterns import Span, find_pattern_spans
from cardrecon.llm.pii.skip_chain import SkipChain, train
from cardrecon.llm.pii.token_graph import TokenGraph
from cardrecon.llm.rows import (
    batch_udf,
    bounded_sample,
    sanitise_text,
    with_struct_fields,
)

MODEL_KINDS = ("name", "number", "secret")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
# These matches are labelled as personal numbers so the model learns to tag their digits elsewhere.
_NUMBER_PATTERNS = ("card", "phone")


def fit(
    examples: DataFrame, sample_rows: int = 400, max_chars: int = 4000
) -> SkipChain:
    """Train on rows containing a `text` and its ground-truth `spans` for the `MODEL_KINDS`.

    Samples up to `sample_rows` examples of at most `max_chars` characters. Null `spans` are treated
    as empty. With no examples, the model adds nothing to the pattern matches.
    """
    short_examples = examples.select(sanitise_text().alias("text"), "spans").where(
        F.length("text") <= max_chars
    )
    sample = bounded_sample(short_examples, sample_rows).collect()
    return _train_on_examples(
        [(row.text, [Span(*span) for span in row.spans or []]) for row in sample]
    )


def fit_unannotated(
    docs: DataFrame, sample_rows: int = 400, max_chars: int = 2000
) -> SkipChain:
    """Train on synthetic entities injected into a corpus sample, bounded as in `fit`.

    The corpus provides examples of non-entity text. If it has too few short texts, the sample is
    padded to `sample_rows` with placeholder texts.
    """
    short_docs = docs.select(sanitise_text().alias("text")).where(
        F.length("text") <= max_chars
    )
    sample = bounded_sample(short_docs, sample_rows).collect()
    base_texts = [row.text for row in sample if not has_cue(row.text)]
    base_texts += [
        f"Note {number}. This is all." for number in range(len(base_texts), sample_rows)
    ]
    return _train_on_examples([inject_synthetic_entities(text) for text in base_texts])


def with_pii_spans(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Add or replace `spans`: each entity's `kind`, `start` and `end`, ordered by kind, then start.

    Pattern matches come first and are always kept; the model adds spans only outside them. Offsets
    are in code points. Null and empty texts have no spans, and identical texts get identical spans.
    """

    def tag_batch(texts: list[str]) -> Iterator[tuple[list[Span]]]:
        matches = [find_pattern_spans(text) for text in texts]
        graph = TokenGraph(texts, matches)
        for matched, predicted in zip(
            matches, graph.spans(model.labels(graph), MODEL_KINDS)
        ):
            yield (matched + predicted,)

    return with_struct_fields(
        docs, batch_udf(f"spans {_SPANS_SCHEMA}", tag_batch)(sanitise_text())
    )


def redact_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span with a placeholder for its kind, e.g. `[EMAIL]`. Null text stays null."""
    return batch_udf(
        "string", lambda texts, entities: map(_redact_text, texts, entities)
    )(text, spans)


def _train_on_examples(examples: list[tuple[str, list[Span]]]) -> SkipChain:
    matches = [find_pattern_spans(text) for text, _ in examples]
    true_spans = [
        [
            span._replace(kind="number")
            for span in matched
            if span.kind in _NUMBER_PATTERNS
        ]
        + spans
        for matched, (_, spans) in zip(matches, examples)
    ]
    graph = TokenGraph([text for text, _ in examples], matches)
    return train(graph, graph.labels(true_spans, MODEL_KINDS), 1 + len(MODEL_KINDS))


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
