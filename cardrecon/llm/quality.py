"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps text statistics to a likelihood ratio of high to low quality. This is combined
with a prior for the document's host and path, estimated from the classifier's scores for the other
documents there and shrunk towards the corpus mean when there are few. A borderline text on a
low-quality site is therefore classified as low quality.
"""

import math
import operator
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm import web_pages
from cardrecon.llm.characters import DIGIT, SYMBOL, UPPER, code_points, char_kinds
from cardrecon.llm.rows import batch_udf, bounded_sample, row_key, sanitise_text
from cardrecon.llm.site_priors import with_site_priors
from cardrecon.storage.scratch import materialize

_NUM_FEATURES = 11
_KNOT_QUANTILES = (0.0, 0.1, 0.5, 0.9)
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 200


class QualityModel(NamedTuple):
    """A logistic regression on linear splines of the features, with breakpoints at `knots`."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    training_log_odds: float

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Return the spline basis: an intercept and a scaled hinge term per feature and knot."""
        hinge_terms = np.maximum(features - self.knots, 0) / self.scales
        return np.append(1.0, hinge_terms)

    def evidence(self, text: str) -> float | None:
        """Return the log-likelihood ratio of high to low quality, or None if there are no words."""
        features = text_statistics(text)
        if features is None:
            return None
        return float(self.basis(features) @ self.weights) - self.training_log_odds


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Fit the classifier on at most `sample_rows` of the `labels` (`doc_id`, `quality` 0 or 1).

    Skips null labels and texts without words. With no examples, the log-likelihood ratio is zero.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", "quality"
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(labelled, sample_rows)), "doc_id"
    )
    statistics_udf = batch_udf(
        "array<double>", lambda texts: map(text_statistics, texts)
    )
    # Deduplicate to one example per label, even if several rows share its `doc_id`.
    examples = (
        sample.select(
            "doc_id", "quality", statistics_udf(sanitise_text()).alias("statistics")
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
    )
    valid_rows = sorted(row for row in examples.collect() if row.statistics is not None)
    features = np.array([row.statistics for row in valid_rows]).reshape(
        -1, _NUM_FEATURES
    )
    return _fit_logistic_regression(
        features, np.array([row.quality > 0 for row in valid_rows], float)
    )


def score_documents(
    docs: DataFrame, model: QualityModel, site_cols: Sequence[Column]
) -> DataFrame:
    """Return `row_key`, `doc_id`, three quality probabilities and the `good` flag for each row.

    `text_score` uses only the text, `site_prior` uses only the other documents, and `quality`
    combines both. `site_cols` defines one or more levels of the site hierarchy, such as
    `web_pages.host` and `web_pages.section`; a null level contributes no evidence. A text that is
    null or has no words scores 0 and does not affect its site's prior. `good` is `quality >= 0.5`.
    Duplicate rows are preserved, and each contributes to the priors.
    """
    evidence_udf = batch_udf("double", lambda texts: map(model.evidence, texts))
    evidence = docs.select(
        row_key(docs),
        F.array(*(level.cast("string") for level in site_cols)).alias("site"),
        evidence_udf(sanitise_text()).alias("evidence"),
    )
    text_score = _sigmoid(F.col("evidence") + model.training_log_odds)
    class_probs = F.when(text_score.isNotNull(), F.array(text_score, 1 - text_score))
    scored_docs = materialize(evidence, "quality-evidence").withColumn(
        "votes", class_probs
    )
    prior = F.col("prior")
    quality = _sigmoid(F.col("evidence") + F.log(prior[0]) - F.log(prior[1]))

    def round_or_zero(probability: Column) -> Column:
        return F.coalesce(F.round(probability, 6), F.lit(0.0))

    return with_site_priors(scored_docs, 2, len(site_cols)).select(
        "row_key",
        "row_key.doc_id",
        round_or_zero(text_score).alias("text_score"),
        round_or_zero(prior[0]).alias("site_prior"),
        round_or_zero(quality).alias("quality"),
        (round_or_zero(quality) >= 0.5).alias("good"),
    )


def score_pages(pages: DataFrame, model: QualityModel) -> DataFrame:
    """Apply `score_documents` to pages (`page_id`, `url`, `html`) using their text, host and path.

    The path level is the first directory. Root-level pages use only the host prior, and pages with
    a null or malformed URL use the corpus prior. A page with null `html` or no text scores 0.
    """
    # Collapse whitespace left by stripped tags, which would inflate word length and line counts.
    collapsed = F.regexp_replace(
        web_pages.extract_text(F.col("html")), r"[^\S\n]+", " "
    )
    text = F.btrim(F.regexp_replace(collapsed, r" ?\n\s*", "\n"), F.lit(" \n"))
    docs = pages.select(F.col("page_id").alias("doc_id"), "url", text.alias("text"))
    site_cols = [web_pages.host(F.col("url")), web_pages.section(F.col("url"))]
    return (
        score_documents(docs, model, site_cols)
        .drop("row_key")
        .withColumnRenamed("doc_id", "page_id")
    )


def text_statistics(text: str) -> np.ndarray | None:
    """Compute language-agnostic length, repetition and noise features over the whole text."""
    words = text.split()
    if not words:
        return None
    lines = text.splitlines()
    kind_counts = np.bincount(char_kinds(code_points(text)), minlength=SYMBOL + 1)
    punctuation_count = text.count(".") + text.count(",")
    return np.array(
        [
            math.log(len(words)),
            math.log(len(text) / len(words)),
            math.log(len(words) / len(lines)),
            len(set(words)) / len(words),
            (len(set(zip(words, words[1:]))) + 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            sum(map(len, set(lines))) / sum(map(len, lines)),
            kind_counts[UPPER] / len(text),
            kind_counts[DIGIT] / len(text),
            (kind_counts[SYMBOL] - punctuation_count) / len(text),
            punctuation_count / len(text),
        ]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit an L2-regularised logistic regression using Newton's method with a capped step size."""
    observed = features if len(features) else np.zeros((1, _NUM_FEATURES))
    knots = np.quantile(observed, _KNOT_QUANTILES, axis=0)
    log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights = np.zeros(knots.size + 1)
    model = QualityModel(
        knots, np.maximum(observed.std(axis=0), 0.01), weights, log_odds
    )
    design = np.array([model.basis(row) for row in features]).reshape(-1, len(weights))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (labels - probs) - _L2_PENALTY * weights
        hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights = weights + step / max(step_norm, 1.0)
        if step_norm < 1e-8:
            return model._replace(weights=weights)
    raise ArithmeticError("the quality classifier did not converge")


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
