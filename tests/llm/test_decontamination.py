import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrecon.llm.decontamination import OverlapLimits, decontaminate, with_overlap
from cardrecon.llm.suffix_automaton import SuffixAutomaton
from tests.llm.made_up import (
    collect_by_id,
    create_df,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=12)


def find_overlaps_brute_force(
    words: list, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    matched_positions, item_ids = set(), set()
    for item_id, item in items:
        width = min(window, len(item))
        ngrams = [item[start : start + width] for start in range(len(item) - width + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return matched_positions, sorted(item_ids)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(WORD_LIST_STRATEGY, max_size=5),
    st.lists(WORD_LIST_STRATEGY, max_size=4),
    st.integers(1, 6),
)
def test_suffix_automaton_matches_brute_force(items, parts, window):
    words = [word for part in [*parts, *items[:1]] for word in part]
    items = [(str(item_id), item) for item_id, item in enumerate(items)]
    result = SuffixAutomaton(items, window).hits(words)
    matched_positions = {
        position for start, end in result.ranges for position in range(start, end)
    }
    assert (matched_positions, result.items) == find_overlaps_brute_force(
        words, items, window
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlap_is_independent_of_automaton_block_size(spark, block_bytes):
    rng = random.Random(1)

    def make_text(length: int) -> str:
        return "".join(rng.choice("aAbé") + rng.choice(" ,_\n") for _ in range(length))

    def tokenize(text: str) -> list[str]:
        return re.findall("[abé]+", text.lower())

    items = [(item_id, make_text(rng.randint(4, 14))) for item_id in range(20)]
    texts = [make_text(rng.randint(0, 50)) for _ in range(80)] * 2
    limits = OverlapLimits(window=6, block_bytes=block_bytes)
    overlaps = collect_by_id(
        with_overlap(
            create_documents_df(spark, texts),
            create_df(spark, items, ITEM_SCHEMA),
            limits,
        )
    )
    for doc_id, doc_text in enumerate(texts):
        matched_positions, item_ids = find_overlaps_brute_force(
            tokenize(doc_text), [(str(n), tokenize(item)) for n, item in items], 6
        )
        assert (overlaps[doc_id].n_hit, overlaps[doc_id]["items"]) == (
            len(matched_positions),
            item_ids,
        )


def test_drops_documents_at_five_percent_overlap_and_removes_smaller_overlaps(spark):
    item_words = generate_text("item", 30, "de").split()
    excerpt = " ".join(item_words[3:16])
    texts = [
        f"😀 {generate_text(0, num_other_words - 1)} <{excerpt}>"
        for num_other_words in (247, 248)
    ]
    texts.append(" ".join(item_words[:12]))
    docs_df = create_documents_df(spark, texts).selectExpr("*", "-1 AS n_chars")
    items_df = create_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    overlaps = sorted(with_overlap(docs_df, items_df).collect())
    assert [
        (row.n_words, row.n_hit, row.longest_match, row.contaminated)
        for row in overlaps
    ] == [
        (260, 13, 13, True),
        (261, 13, 13, False),
        (12, 0, 0, False),
    ]
    assert [texts[1][start:end] for start, end in overlaps[1].spans] == [excerpt]
    expected_text = texts[1].replace(excerpt, "")
    cleaned_df = decontaminate(docs_df, items_df, length_column="n_chars")
    assert sorted(cleaned_df.collect()) == [
        (1, expected_text, len(expected_text)),
        (2, texts[2], -1),
    ]


def test_handles_edge_case_rows_and_items_and_empty_input(spark, odd_docs, no_docs):
    item_text = generate_text(1, 60)
    items = [
        (10, item_text),
        (10, item_text),
        (9, item_text),
        (None, generate_text(2, 60)),
        (3, None),
        (4, "?!"),
    ]
    items = create_df(spark, items, ITEM_SCHEMA)
    contaminated_df = (
        with_overlap(odd_docs, items).where("contaminated").select("doc_id", "items")
    )
    assert to_sorted_tuples(contaminated_df.collect()) == to_sorted_tuples(
        [(1, ["10", "9"])] * 2 + [(2, ["10", "9"]), (1, [])]
    )
    clean_rows = [row for row in odd_docs.collect() if row.doc_id not in (1, 2)]
    assert to_sorted_tuples(
        decontaminate(odd_docs, items).collect()
    ) == to_sorted_tuples(clean_rows)
    assert to_sorted_tuples(
        decontaminate(odd_docs, items.limit(0)).collect()
    ) == to_sorted_tuples(odd_docs.collect())
    assert with_overlap(no_docs, items).collect() == []
