from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardrecon.llm.winnowing import (
    GRAM_SIZE,
    fingerprint,
    jaccard_similarity,
    matching_positions,
    winnow,
    with_fingerprints,
)
from tests.llm.made_up import create_df, to_sorted_tuples, generate_text

TEXT_STRATEGY = st.text("abÉé😀 \n", max_size=60)


@settings(max_examples=500, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(1, 5), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, gram_size, window_size):
    positions = [
        position for position, character in enumerate(text) if not character.isspace()
    ]
    normalized = "".join(text.split()).lower()
    starts = range(max(len(normalized) - gram_size + 1, 1) if normalized else 0)
    hashes = [
        int(winnow(normalized[start : start + gram_size], gram_size, 1)[0][0])
        for start in starts
    ]
    windows = [
        starts[offset : offset + window_size]
        for offset in starts[: max(len(starts) - window_size + 1, 1)]
    ]
    selected = sorted(
        {min(window, key=lambda i: (hashes[i] % 2**64, -i)) for window in windows}
    )
    actual = [array.tolist() for array in winnow(text, gram_size, window_size)]
    assert actual == [[hashes[i] for i in selected], [positions[i] for i in selected]]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("abc", min_size=12, max_size=12),
    st.lists(TEXT_STRATEGY, min_size=4, max_size=4),
)
def test_shared_passage_at_guarantee_threshold_always_matches(passage, padding):
    left_hashes, right_hashes = (
        winnow(a + passage + b, 5, 8)[0] for a, b in (padding[:2], padding[2:])
    )
    assert set(left_hashes) & set(right_hashes)


def test_jaccard_similarity_and_matching_positions(spark):
    shared = generate_text(0, 400)
    pairs = [
        (shared + generate_text(1, 200), generate_text(2, 200) + shared),
        (shared, generate_text(3, 400)),
        (None, " "),
    ]
    pairs += [(shared, shared.upper().replace(" ", "\n\n")), ("short", None)]
    fingerprints_df = create_df(spark, pairs, "one string, other string").select(
        *(fingerprint(name).alias(name) for name in ("one", "other"))
    )
    cols = F.col("one"), F.col("other")
    rows = fingerprints_df.select(
        jaccard_similarity(*cols), matching_positions(*cols)
    ).collect()
    assert [round(similarity, 1) for similarity, _ in rows] == [0.5, 0.0, 1.0, 1.0, 0.0]
    left, right = pairs[0]
    assert rows[0][1] and all(
        left[a : a + GRAM_SIZE] == right[b : b + GRAM_SIZE] for a, b in rows[0][1]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = with_fingerprints(odd_docs.selectExpr("*", "0 AS fingerprint")).collect()
    assert to_sorted_tuples(row[:-1] for row in rows) == to_sorted_tuples(
        odd_docs.collect()
    )
    assert all(
        bool(row.fingerprint.hashes) == bool((row.text or "").strip()) for row in rows
    )
    assert (
        len(
            {
                tuple(row.fingerprint.hashes)
                for row in rows
                if row.text == generate_text(1, 60)
            }
        )
        == 1
    )
    assert with_fingerprints(no_docs).collect() == []
