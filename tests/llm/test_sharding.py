import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardrecon.llm import queries
from cardrecon.llm.bin_packing import best_fit_decreasing, pack_evenly
from cardrecon.llm.sharding import assign_shards, with_shards, write_shards
from tests.llm.made_up import collect_by_id, create_df, to_sorted_tuples

SIZES_STRATEGY = st.lists(st.integers(0, 60), max_size=60)


def pack_bins_reference(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        free_space = [max(capacity - sum(bin_items), 0) for bin_items in bins]
        candidates = [
            (space, bin_no) for bin_no, space in enumerate(free_space) if space >= size
        ]
        if candidates:
            bins[min(candidates)[1]].append(size)
        else:
            bins.append([size])
    return bins


def contents(runs) -> list[list[int]]:
    bins = defaultdict(list)
    for run in runs:
        bins[run.bin_no] += [run.size] * run.count
    return [bins[bin_no] for bin_no in range(len(bins))]


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@settings(max_examples=500, deadline=None, database=None)
@given(SIZES_STRATEGY, st.integers(1, 100))
def test_best_fit_decreasing_matches_per_item_reference(sizes, capacity):
    assert contents(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == pack_bins_reference(sizes, capacity)


@settings(max_examples=500, deadline=None, database=None)
@given(SIZES_STRATEGY, st.integers(1, 8))
def test_pack_evenly_preserves_items_and_bounds_bin_size(sizes, num_bins):
    bins = contents(pack_evenly(Counter(sizes), num_bins))
    assert len(bins) <= num_bins and sorted(sum(bins, [])) == sorted(sizes)
    assert all(
        sum(bin_items) <= sum(sizes) / num_bins + max(sizes) + 1 for bin_items in bins
    )


def test_assign_shards_bin_packs_without_splitting_groups(spark):
    rows = [(n % 400 if n % 3 else None, n * 7 % 5, n) for n in range(3000)] + [
        (500, None, 0)
    ]
    items_df = create_df(spark, rows, "group int, size int, lot int")
    sharded_rows = assign_shards(
        items_df, F.col("size"), F.col("group"), capacity=97
    ).collect()
    group_sizes, shard_sizes = Counter(), Counter()
    for row in sharded_rows:
        group_sizes[row.group] += row.size or 0
        shard_sizes[row.shard] += row.size or 0
    expected = pack_bins_reference(list(group_sizes.values()), 97)
    assert [shard_sizes[shard] for shard in range(len(shard_sizes))] == list(
        map(sum, expected)
    )
    assert len({(row.group, row.shard) for row in sharded_rows}) == len(group_sizes)
    assert to_sorted_tuples(row[:3] for row in sharded_rows) == to_sorted_tuples(rows)
    assert_contiguous_slots(sharded_rows)


def test_query_produces_24_balanced_shards_deterministically(
    spark, sample_dir, sample_docs
):
    assignments = collect_by_id(queries.document_shards(spark, sample_dir))
    docs = sample_docs.collect()
    shard_sizes = Counter()
    for doc in docs:
        row = assignments[doc.doc_id]
        encoded = doc.text.encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 8, zlib.crc32(encoded))
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24))
    assert min(shard_sizes.values()) > 0.99 * max(shard_sizes.values())
    assert len({(d.text, assignments[d.doc_id].shard) for d in docs}) == len(
        {d.text for d in docs}
    )
    assert_contiguous_slots(assignments.values())
    assert collect_by_id(queries.document_shards(spark, sample_dir)) == assignments


def test_edge_case_rows_are_written_in_slot_order(odd_docs, no_docs, tmp_path):
    sharded_df = with_shards(odd_docs.selectExpr("*", "'old' AS shard"), shards=2)
    assert to_sorted_tuples(
        sharded_df.drop("shard", "slot").collect()
    ) == to_sorted_tuples(odd_docs.collect())
    write_shards(sharded_df, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ] == list(range(10))
    assert with_shards(no_docs, shards=3).collect() == []
    with pytest.raises(ValueError):
        with_shards(no_docs)
