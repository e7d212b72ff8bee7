"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | document) ∝ P(text | language) · P(declared tag | language) · P(language | site)

The first factor comes from a character trigram model. The other two are estimated from the input
corpus by aggregating text-based predictions per declared tag and per URL suffix, domain and host.
A long text can therefore override an incorrect tag, while a very short text relies on its tag and
site prior.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm import web_pages
from cardrecon.llm.characters import UPPER, code_points, char_kinds, to_lowercase
from cardrecon.llm.rows import batch_udf, pack_row, row_key, sanitise_text, unpack_rows
from cardrecon.llm.site_priors import with_site_priors
from cardrecon.storage.scratch import materialize_keys, materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
# Expected fraction of foreign trigrams (names, quotations, code) in any language.
_FOREIGN_SHARE = 0.1
# Prior on declared tag accuracy, and its weight as a pseudo-count of documents.
_TAG_TRUST, _TAG_STRENGTH = 0.9, 10.0


class LanguageModel(NamedTuple):
    """Log-likelihood ratios per trigram bucket and language, against a uniform baseline.

    The last language is `UNDETERMINED`, which has a uniform trigram distribution. The table uses
    256 KB per language, up to 64 MB in total.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return the text's log-likelihood score per language, or None if it has no letters."""
        trigrams = _trigram_buckets(text)
        scores = np.zeros(len(self.languages))
        for start in range(0, len(trigrams), _NUM_BUCKETS):
            ratios = self.log_ratios.take(
                trigrams[start : start + _NUM_BUCKETS], axis=0
            )
            scores += np.ones(len(ratios), np.float32) @ ratios
        # Correct for overcounting: each letter appears in three highly correlated trigrams.
        return scores / 3 if len(trigrams) else None


def fit(docs: DataFrame, language: Column) -> LanguageModel:
    """Fit a model from per-language trigram counts, ignoring rows without a language tag."""
    labelled = docs.select(
        _primary_tag(language).alias("language"), sanitise_text().alias("text")
    )
    labelled = labelled.where(F.col("language") != UNDETERMINED)
    language_rows = (
        labelled.select("language").distinct().limit(_MAX_LANGUAGES).collect()
    )
    if len(language_rows) == _MAX_LANGUAGES:
        raise ValueError(f"a model holds fewer than {_MAX_LANGUAGES} languages")
    languages = sorted(row.language for row in language_rows)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        counts_by_language = dict(zip(languages, counts))
        for batch in batches:
            for label, text in zip(*batch.to_pydict().values()):
                np.add.at(counts_by_language[label], _trigram_buckets(text), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "seen": counts.ravel()[nonzero_indices]}
        )

    partial_counts = labelled.mapInArrow(count_trigrams, "cell bigint, seen bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    trigram_counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
    trigram_counts.ravel()[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    trigram_counts[-1] = 1
    probabilities = trigram_counts / np.maximum(
        trigram_counts.sum(axis=1, keepdims=True), 1
    )
    log_ratios = np.log(
        (1 - _FOREIGN_SHARE) * probabilities * _NUM_BUCKETS + _FOREIGN_SHARE
    )
    return LanguageModel(
        [*languages, UNDETERMINED], np.ascontiguousarray(log_ratios.T, np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    declared_tag: Column,
    site_levels: Sequence[Column],
) -> DataFrame:
    """Predict the language of each document.

    Returns `row_key`, `doc_id`, `language` and `confidence`, plus the `text_language` and
    `declared_language` signals. `site_levels` lists one or more levels of the site hierarchy,
    broadest first. A null tag or level contributes no evidence. Text that is null, has no letters
    or matches no known language is labelled `und`. Ties go to the language that sorts first.
    Duplicate rows are preserved, and each contributes to the tag and site estimates.
    """
    num_classes = len(model.languages)
    score_udf = batch_udf(
        "array<double>", lambda texts: map(model.log_likelihoods, texts)
    )
    evidence = docs.select(
        row_key(docs),
        _primary_tag(declared_tag).alias("declared_language"),
        F.array(*(level.cast("string") for level in site_levels)).alias("site"),
        score_udf(sanitise_text()).alias("from_text"),
    )
    evidence = materialize(evidence, "language-evidence")
    tag = F.col("declared_language")
    modelled_tag = F.when(tag.isin(model.languages), tag).when(
        tag.isNotNull(), UNDETERMINED
    )
    evidence = _with_softmax(evidence, "from_text", "votes").withColumn(
        "tag", modelled_tag
    )

    fused = with_site_priors(evidence, num_classes, len(site_levels))
    fused = fused.join(
        F.broadcast(_tag_likelihoods(evidence, model.languages)), "tag", "left"
    )
    tag_scores = F.coalesce("from_tag", F.array_repeat(F.lit(0.0), num_classes))
    metadata_scores = F.zip_with(
        tag_scores, "prior", lambda score, prior: score + F.log(prior)
    )
    fused = fused.withColumn(
        "joint", F.zip_with("from_text", metadata_scores, lambda a, b: a + b)
    )

    def argmax_language(probability_col: str) -> Column:
        position = F.array_position(probability_col, F.array_max(probability_col)).cast(
            "int"
        )
        return F.coalesce(
            F.element_at(F.lit(model.languages), position), F.lit(UNDETERMINED)
        )

    return _with_softmax(fused, "joint", "posterior").select(
        "row_key",
        "row_key.doc_id",
        argmax_language("posterior").alias("language"),
        F.coalesce(F.round(F.array_max("posterior"), 6), F.lit(0.0)).alias(
            "confidence"
        ),
        argmax_language("votes").alias("text_language"),
        "declared_language",
    )


def identify_page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Run `identify_languages` on pages (`page_id`, `url`, `html`) using text, markup and URL."""
    url, html = F.col("url"), F.col("html")
    docs = pages.select(
        F.col("page_id").alias("doc_id"),
        "url",
        web_pages.declared_language(html).alias("declared"),
        web_pages.extract_text(html).alias("text"),
    )
    site_levels = [web_pages.suffix(url), web_pages.domain(url), web_pages.host(url)]
    predictions = identify_languages(docs, model, F.col("declared"), site_levels)
    return predictions.drop("row_key").withColumnRenamed("doc_id", "page_id")


def filter_by_language(
    docs: DataFrame,
    predictions: DataFrame,
    allowed_languages: Sequence[str] | None = None,
    least_confidence: float = 0.5,
) -> DataFrame:
    """Filter `docs` to `allowed_languages` with a confidence of at least `least_confidence`.

    By default, every language except `und` is allowed. Matching rows are returned unchanged.
    """
    language = F.col("language")
    is_allowed = (
        language != UNDETERMINED
        if allowed_languages is None
        else language.isin(*allowed_languages)
    )
    rejected = predictions.where(~is_allowed | (F.col("confidence") < least_confidence))
    rejected = materialize_keys(rejected.select("row_key"), "rejected-languages")
    return unpack_rows(
        docs.select(row_key(docs), pack_row()).join(rejected, "row_key", "left_anti")
    )


def _tag_likelihoods(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate log P(tag | language) for every language, returning one row per `tag`."""
    num_classes = len(languages)
    vote_sums = [
        F.sum(F.round(F.col("votes")[i] * 1e6).cast("bigint"))
        for i in range(num_classes)
    ]
    votes_by_tag = (
        evidence.where("tag IS NOT NULL AND votes IS NOT NULL")
        .groupBy("tag")
        .agg(*vote_sums)
    )
    tag_counts = _TAG_STRENGTH * (
        _TAG_TRUST * np.eye(num_classes) + (1 - _TAG_TRUST) / num_classes
    )
    for tag, *scaled_votes in votes_by_tag.collect():
        tag_counts[languages.index(tag)] += np.array(scaled_votes) / 1e6
    table = pa.table(
        {
            "tag": languages,
            "from_tag": list(np.log(tag_counts / tag_counts.sum(axis=0))),
        }
    )
    return evidence.sparkSession.createDataFrame(table)


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    exp_logits = F.transform(
        logits_col, lambda logit: F.exp(logit - F.array_max(logits_col))
    )
    df = df.withColumn(output_col, exp_logits)
    probabilities = F.aggregate(
        output_col,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(output_col, lambda x: x / total),
    )
    return df.withColumn(output_col, probabilities)


def _primary_tag(tag: Column) -> Column:
    """Extract the primary language subtag (`pt` from `pt-BR`), or null if the tag is invalid."""
    primary = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,8})(?:$|[-_])", 1)
    return F.nullif(primary, F.lit(""))


def _trigram_buckets(text: str) -> np.ndarray:
    """Hash the trigram centred on each letter to a bucket, treating all non-letters as equal."""
    points = code_points(f" {text} ")
    letters = to_lowercase(points) * (char_kinds(points) <= UPPER)
    hashes = letters[:-2] * np.uint32(0x9E3779B1)
    hashes += letters[1:-1] * np.uint32(0x85EBCA77)
    hashes += letters[2:] * np.uint32(0xC2B2AE3D)
    return hashes[letters[1:-1] != 0] >> (32 - _BUCKET_BITS)
