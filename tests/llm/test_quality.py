import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrecon.llm import quality, queries
from cardrecon.llm.site_priors import with_site_priors
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_df,
    create_documents_df,
    generate_text,
)

SITE_COLUMNS = "source", "lang"
VOTES_SCHEMA = "row_key int, site array<string>, votes array<double>"


def compute_priors(spark, votes: list[tuple[list, float | None]]) -> list[float]:
    rows = [
        (n, site, None if p is None else [p, 1 - p])
        for n, (site, p) in enumerate(votes)
    ]
    prior_rows = with_site_priors(
        create_df(spark, rows, VOTES_SCHEMA), 2, len(votes[0][0])
    ).collect()
    return [row.prior[0] for row in sorted(prior_rows)]


def test_predicts_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit(docs_df, labels_df.where("doc_id < 5000"), sample_rows=1500)
    scores = collect_by_id(
        quality.score_documents(docs_df, model, list(map(F.col, SITE_COLUMNS)))
    )
    for label in (0, 1):
        held_out = labels_df.where(f"doc_id >= 5000 AND quality = {label}").collect()
        assert sum(scores[row.doc_id].good == label for row in held_out) > 0.9 * len(
            held_out
        )


def test_priors_match_reference_shrinkage_estimates(spark):
    rng = random.Random(0)
    host_votes = [
        np.array([float(rng.random() < rate) for _ in range(rng.randint(1, 40))])
        for rate in [rng.betavariate(3, 2) for _ in range(30)]
    ]
    all_votes = np.concatenate(host_votes)
    sizes = np.array([len(votes) for votes in host_votes])
    within_var = sum(len(v) * v.var() for v in host_votes) / (
        sizes.sum() - len(host_votes)
    )
    between_sum_sq = sum(
        len(v) * (v.mean() - all_votes.mean()) ** 2 for v in host_votes
    )
    between_var = (between_sum_sq - (len(host_votes) - 1) * within_var) / (
        sizes.sum() - sizes @ sizes / sizes.sum()
    )
    prior_strength = within_var / between_var
    expected = [
        (
            votes.sum()
            - vote
            + prior_strength * (all_votes.sum() - vote + 0.5) / len(all_votes)
        )
        / (len(votes) - 1 + prior_strength)
        for votes in host_votes
        for vote in votes
    ]
    rows = [
        ([str(host)], vote) for host, votes in enumerate(host_votes) for vote in votes
    ]
    assert compute_priors(spark, rows) == pytest.approx(expected, abs=1e-3)


def test_sparse_sites_inherit_prior_and_large_sites_use_own_votes(spark):
    query_sites = [
        ["farm", "new"],
        ["mixed", "docs"],
        ["mixed", "ads"],
        ["tiny", "new"],
        [None, None],
    ]
    votes = [(site, None) for site in query_sites] + [(["tiny", "a"], 0.0)]
    for site, positives_per_20 in [
        ("farm a", 1),
        ("farm b", 1),
        ("mixed docs", 19),
        ("mixed ads", 2),
        ("fine a", 19),
    ]:
        votes += [(site.split(), float(n % 20 < positives_per_20)) for n in range(200)]
    farm, docs, ads, tiny, null_site = compute_priors(spark, votes)[: len(query_sites)]
    assert null_site == pytest.approx(0.42, abs=0.01)
    assert farm < 0.1 and ads < 0.15 < tiny < null_site < 0.9 < docs


def test_identical_pages_are_scored_by_host_and_path(spark):
    texts = [
        generate_text(n, 80) if n % 2 else " ".join(["BUY", str(n)] * 40)
        for n in range(120)
    ]
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(120)], "doc_id bigint, quality int"
    )
    model = quality.fit(create_documents_df(spark, texts), labels_df)

    # Synthetic URLs: the first and third sites contain spam, and the other two contain prose.
    sites = [
        "mixed.example/ads",
        "mixed.example/docs",
        "farm.example/a",
        "fine.example/a",
    ]
    pages = [
        (n, f"https://{sites[n % 4]}/{n}", f"<p>{text}</p>")
        for n, text in enumerate(texts)
    ]
    prose = generate_text("asked", 40)
    spam = " ".join(["BUY", "7"] * 20)
    html = f"<nav>Home</nav>\n\n  <p><b>{prose}</b></p>\n\t<p>{spam}</p>\n"
    query_sites = [*sites[:2], "farm.example/new", "fine.example/new"]
    pages += [
        (200 + n, f"https://{site}/x", html) for n, site in enumerate(query_sites)
    ]
    pages += [(300, None, html), (301, "no address", None), (302, None, "<br>")]
    pages = create_df(spark, pages, "page_id bigint, url string, html string")
    scores = collect_by_id(
        quality.score_pages(pages.withColumn("text", F.lit(0)), model), "page_id"
    )

    ads, docs, farm, fine, null_site = (scores[n] for n in (200, 201, 202, 203, 300))
    assert (
        max(ads.quality, farm.quality)
        < null_site.quality
        < min(docs.quality, fine.quality)
    )
    log_odds = model.evidence(f"{prose}\n{spam}") + model.training_log_odds
    assert (
        ads.text_score
        == fine.text_score
        == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-6)
    )
    assert scores[301].quality == scores[302].quality == 0
    assert quality.score_pages(pages.limit(0), model).collect() == []


def test_query_scores_all_documents_and_pages(spark, sample_dir, sample_docs):
    scores = queries.quality_scores(spark, sample_dir).collect()
    pages_df = queries.read_table(spark, sample_dir, "pages")
    for key, other_key, source_df in (
        ("doc_id", "page_id", sample_docs),
        ("page_id", "doc_id", pages_df),
    ):
        rows = [row for row in scores if row[other_key] is None]
        assert sorted(row[key] for row in rows) == sorted(
            collect_by_id(source_df.select(key), key)
        )
        assert all(0 < row.site_prior < 1 for row in rows) and any(
            row.good for row in rows
        )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_df(
        spark,
        [(1, 1), (1, 1), (3, 0), (6, 0), (7, None), (None, 1)],
        "doc_id int, quality int",
    )
    site_cols = list(map(F.col, SITE_COLUMNS))
    scores = quality.score_documents(
        odd_docs, quality.fit(odd_docs, labels_df), site_cols
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(row.good for row in scores if row.doc_id == 1)
    assert {(row.quality, row.good) for row in scores if row.doc_id in (3, 4, 5)} == {
        (0.0, False)
    }

    empty_model = quality.fit(no_docs, labels_df.limit(0))
    assert empty_model.evidence("any text") == 0
    assert quality.score_documents(no_docs, empty_model, site_cols).collect() == []
