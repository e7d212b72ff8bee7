import random
from fractions import Fraction

import pytest

from cardrecon.llm.near_duplicates.classes import (
    drop_near_duplicates,
    find_duplicate_clusters,
)
from cardrecon.llm.near_duplicates.crowds import cross_cluster_pairs
from cardrecon.llm.near_duplicates.links import components
from cardrecon.llm.near_duplicates.shingles import SimilarityConfig
from tests.llm.made_up import (
    create_df,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)


def cluster_brute_force(texts: list[str], threshold: Fraction) -> list[tuple]:
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets.append({hash(tuple(words[start : start + 5])) for start in starts})
    labels = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right) if labels[i] != labels[j] else 0
            if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", str(rng.random())])
    return " ".join(words)


def make_edge_case_corpus() -> list[str]:
    rng = random.Random(0)
    # A large group of edited copies on both sides of the threshold; many match only the original.
    variants = [
        apply_random_edits(generate_text("cloud", 150), n % 7, rng) for n in range(700)
    ]
    # Texts dominated by one shared quotation; a few also have a near duplicate.
    shared_prefix_texts = [
        generate_text("quotation", 90) + " " + generate_text(n, 8 + n % 40)
        for n in range(300)
    ]
    chain = [generate_text("chain", 200)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 3, rng))
    # Sets of 100, 85, 84, 80 and 79 shingles, and sets on both sides of a bitmap size boundary.
    subset_texts = [
        generate_text(f"nest {prefix_length}", num_words)
        for prefix_length in (89, 88, 84, 83)
        for num_words in (104, prefix_length)
    ]
    bitmap_boundary_texts = [
        generate_text("fold", num_words) for num_words in (250, 270)
    ]
    short_texts = ["a b", "A\tB", "a b c", "É", "é", "a\xa0b", "", " "]
    texts = (
        variants
        + shared_prefix_texts
        + [apply_random_edits(text, 1, rng) for text in shared_prefix_texts[::9]]
    )
    texts += chain + subset_texts + bitmap_boundary_texts + short_texts
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [Fraction(80, 100), Fraction(85, 100)])
def test_clusters_match_brute_force(spark, threshold):
    texts = make_edge_case_corpus()
    clusters_df = find_duplicate_clusters(
        create_documents_df(spark, texts).repartition(5), SimilarityConfig(threshold)
    )
    assert sorted(clusters_df.drop("row_key").collect()) == cluster_brute_force(
        texts, threshold
    )


def test_finds_connected_components_when_edges_span_many_tasks(spark):
    edges = [(n, n + 1) for n in range(90) if n % 30 != 29] + [
        (1000, n) for n in range(100, 140)
    ]
    assignments = components(
        create_df(spark, edges, "left bigint, right bigint"), links_per_task=25
    ).collect()
    groups = {
        frozenset(r.node for r in assignments if r.component == row.component)
        for row in assignments
    }
    chains = {frozenset(range(start, start + 30)) for start in (0, 30, 60)}
    assert groups == chains | {frozenset([1000, *range(100, 140)])}


def test_handles_edge_case_rows(odd_docs):
    clusters_df = find_duplicate_clusters(odd_docs).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    expected = [(1, 56, 1, True)] * 3 + [
        (2, 56, 1, False),
        (6, 1, 6, True),
        (7, 59_996, 7, True),
    ]
    expected += [
        (None, 56, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (3, 4, 5, None)),
    ]
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(expected)
    expected_deduplicated = {row for row in odd_docs.collect() if row.doc_id != 2}
    assert to_sorted_tuples(
        drop_near_duplicates(odd_docs).collect()
    ) == to_sorted_tuples(expected_deduplicated)


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_higher_threshold_requires_fewer_trees():
    assert (SimilarityConfig(0.8).trees, SimilarityConfig(0.85).trees) == (31, 22)
    with pytest.raises(ValueError):
        SimilarityConfig(0.2)


def test_frequent_shingle_yields_only_unique_cross_cluster_pairs(spark):
    cluster_ids = [5] * 600 + [9] * 300 + [1, 2, 7, 12]
    rows = [
        (node, cluster_id, 90 + node % 21, 88 + node % 9)
        for node, cluster_id in enumerate(cluster_ids)
    ]
    schema = "node bigint, component bigint, size bigint, largest_partner bigint"
    postings_df = create_df(spark, rows, schema).selectExpr(
        "*", "77L AS shingle", "5L AS majority"
    )
    pairs = cross_cluster_pairs(
        postings_df.where("component != majority"), postings_df
    ).collect()
    expected = [
        (node, other_node)
        for node, cluster_id, size, max_match_size in rows
        for other_node, other_cluster_id, other_size, other_max_match_size in rows[
            :node
        ]
        if cluster_id != other_cluster_id
        and size <= other_max_match_size
        and other_size <= max_match_size
    ]
    assert expected and sorted(map(tuple, pairs)) == expected
