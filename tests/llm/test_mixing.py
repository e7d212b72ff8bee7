import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardrecon.llm import queries
from cardrecon.llm.mixing import MixConfig, plan_mix, cyclic_weights, schedule_blocks
from tests.llm.made_up import EDGE_CASE_ROWS, collect_by_id, create_df, to_sorted_tuples

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_allocation(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (total - sum(capped.values())) * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_query_samples_exact_target_word_count_per_source(
    spark, sample_dir, sample_docs
):
    usage_by_id = collect_by_id(queries.source_mix(spark, sample_dir))
    docs = sample_docs.collect()
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        sizes[doc.source] += len(doc.text.encode().split())
        sampled_words[doc.source] += usage_by_id[doc.doc_id].taken
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = compute_expected_allocation(sizes, weights, 1.5 * sizes.total())
    for doc in docs:
        row = usage_by_id[doc.doc_id]
        assert (row.size, row.source_size) == (
            len(doc.text.encode().split()),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source], rel=1e-12)
        assert sampled_words[doc.source] == math.floor(row.target)
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_every_schedule_prefix_has_target_proportions(spark):
    blocks = {"a": 6001, "b": 2999, "c": 990, "d": 10, "e": 0}
    slots = schedule_blocks(
        create_df(spark, blocks.items(), "source string, blocks bigint"), 10_000
    ).collect()
    scheduled_counts = Counter()
    for index, row in enumerate(sorted(slots)):
        assert (row.slot, row.block) == (index, scheduled_counts[row.source])
        scheduled_counts[row.source] += 1
        assert all(
            abs(scheduled_counts[s] - (index + 1) * blocks[s] / 10_000) < 4
            for s in blocks
        )
    assert scheduled_counts == Counter(blocks)


def test_segments_fill_slots_and_are_deterministic(spark):
    rows = [(n, n * 13 % 90, "hot" if n % 2 else "abc"[n % 3]) for n in range(400)]
    docs_df = create_df(spark, rows, "doc_id bigint, size int, source string")
    weights_df = create_df(
        spark, [("hot", 1.0), ("a", 9.0), ("b", None), ("absent", 5.0)], WEIGHT_SCHEMA
    )
    config = MixConfig(volume=0.9, max_epochs=2.5, block_tokens=32)
    mix = plan_mix(docs_df, F.col("size"), weights_df, config)
    segments = mix.pieces.drop("member_no").collect()

    tokens_by_slot = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.slot_offset):
        assert segment.slot_offset == tokens_by_slot[segment.slot]
        assert segment.start + segment.tokens <= rows[segment.row_key.doc_id][1]
        tokens_by_slot[segment.slot] += segment.tokens
    assert sorted(tokens_by_slot) == list(range(len(tokens_by_slot)))
    assert sum(tokens != 32 for tokens in tokens_by_slot.values()) <= 2
    assert {segment.source for segment in segments} == {"hot", "a"}
    samples = {(segment.row_key.doc_id, segment.epoch) for segment in segments}
    assert to_sorted_tuples(mix.documents().collect()) == to_sorted_tuples(
        rows[doc_id] for doc_id, _ in samples
    )

    repartitioned_mix = plan_mix(
        docs_df.repartition(7), F.col("size"), weights_df, config
    )
    assert to_sorted_tuples(
        repartitioned_mix.pieces.drop("member_no").collect()
    ) == to_sorted_tuples(segments)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    weights = dict(cyclic_weights(odd_docs, (5, 2, 1)).collect())
    assert weights == {"a": 5, "b": 2, "é": 1, None: 5}
    mix = queries.standard_mix(odd_docs)
    usage = mix.usage().collect()
    assert len(usage) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    assert [tuple(row) for row in usage if row.doc_id == 2] == [(2, 60, 60, 120.0, 120)]
    assert set(mix.documents().collect()) == {
        r for r in odd_docs.collect() if (r.text or "").strip()
    }
    assert queries.standard_mix(no_docs).usage().collect() == []
