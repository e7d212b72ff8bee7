"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented as a single range-partitioned sort.

Each tree takes its key from a different offset in the signature. Sorting the sets by that key
flattens the tree: a region is a contiguous range with a common prefix, and nearest neighbours,
those with the longest common prefix, are adjacent. A region starts at the root depth and is split
on one more min-hash while it has too many sets. A dense region therefore generates about one
candidate per set and can span any number of tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrecon.llm.characters import mix64
from cardrecon.llm.near_duplicates.shingles import ROOT_DEPTH
from cardrecon.storage.scratch import materialize

_MAX_REGION_SIZE = 8
# Number of levels below the root depth. Each uses one byte of a min-hash.
_BRANCH_LEVELS = 8
_ENTRIES_PER_CHUNK = 500_000


def search(nodes: DataFrame, num_trees: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (`left` > `right`) and the (`region`, `node`) rows of dense regions.

    `nodes` has a `node` id and a `signature` per set. Two sets that share a region at the root
    depth are either a candidate pair or both listed in that region's dense rows.
    """
    entries = nodes.select("node", "signature").mapInArrow(
        lambda batches: (_build_index_entries(batch, num_trees) for batch in batches),
        "region bigint, branch bigint, node bigint",
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    candidates = sorted_entries.mapInArrow(
        _generate_candidates, "left bigint, right bigint, region bigint"
    )
    candidates = materialize(candidates, "forest")
    pairs = candidates.where("region IS NULL").select("left", "right")
    return pairs, candidates.where("region IS NOT NULL").selectExpr(
        "region", "left AS node"
    )


def _build_index_entries(batch: pa.RecordBatch, num_trees: int) -> pa.RecordBatch:
    signature_bytes = b"".join(batch["signature"].to_pylist())
    hashes = np.frombuffer(signature_bytes, "<u2").reshape(-1, num_trees * ROOT_DEPTH)
    tree_ids = np.arange(num_trees)
    regions = hashes.view("<u8") ^ mix64(tree_ids.astype(np.uint64))
    branch_indices = (
        ROOT_DEPTH * (tree_ids[:, None] + 1) + np.arange(_BRANCH_LEVELS)
    ) % hashes.shape[1]
    branches = hashes.astype(np.uint8).take(branch_indices.ravel(), axis=1).view(">i8")
    return pa.record_batch(
        {
            "region": regions.view(np.int64).ravel(),
            "branch": branches.astype(np.int64).ravel(),
            "node": batch["node"].to_numpy().repeat(num_trees),
        }
    )


def _generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        region, branch, node = (column.to_numpy() for column in chunk.columns)
        first_idx, second_idx, is_dense = _find_neighbour_pairs(
            region, branch.view(np.uint64)
        )
        left = np.maximum(node[first_idx], node[second_idx])
        right = np.minimum(node[first_idx], node[second_idx])
        column_names = ["left", "right", "region"]
        yield pa.record_batch(
            [left, right, pa.nulls(len(first_idx), pa.int64())], column_names
        )
        null_right = pa.nulls(is_dense.sum(), pa.int64())
        yield pa.record_batch(
            [node[is_dense], null_right, region[is_dense]], column_names
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch)
        if num_entries >= _ENTRIES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield pa.Table.from_batches(buffer)


def _find_neighbour_pairs(
    region: np.ndarray, branch: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices of each candidate pair in a sorted chunk, and a mask of dense entries."""
    # Common prefix length of each entry and the next, in levels. The root region counts as one.
    branch_xor = branch[:-1] ^ branch[1:]
    equal_bytes = sum(branch_xor >> (8 * level) == 0 for level in range(_BRANCH_LEVELS))
    prefix_length = (region[:-1] == region[1:]) * (1 + equal_bytes)

    depth = np.ones(len(region), np.int8)
    for level in range(1, _BRANCH_LEVELS + 1):
        run_ids = np.append(0, np.cumsum(prefix_length < level))
        depth += np.bincount(run_ids)[run_ids] > _MAX_REGION_SIZE
    # The first and last regions may continue in another chunk, so their sizes are unknown.
    is_dense = (depth > 1) | (region == region[0]) | (region == region[-1])

    first_indices = [np.flatnonzero(prefix_length >= depth[:-1])]
    for gap in range(2, _MAX_REGION_SIZE):
        first_indices.append(
            np.flatnonzero((region[:-gap] == region[gap:]) & ~is_dense[gap:])
        )
    second_indices = [indices + gap for gap, indices in enumerate(first_indices, 1)]
    return np.concatenate(first_indices), np.concatenate(second_indices), is_dense
