"""Test warehouse transactions and scratch directory selection."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardrecon.session import run_concurrently
from cardrecon.storage import scratch
from cardrecon.storage.warehouse import StoredTable, Warehouse
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def numbers(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose `numbers` table holds IDs 0 to 39 in four part files."""
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    with warehouse.transaction() as txn:
        txn.create("numbers", "id bigint")
        txn.append("numbers", spark.range(0, 40, numPartitions=4))
    return warehouse


def read_sorted_ids(tables) -> list[int]:
    return sorted(row.id for row in tables.read("numbers").collect())


def test_failed_write_rolls_back_transaction(spark, numbers):
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"), numbers.transaction() as txn:
        txn.truncate("numbers")
        txn.overwrite("numbers", failing_df.toDF("id"))
    assert read_sorted_ids(Warehouse(spark, numbers.root)) == list(range(40))


def test_changes_are_isolated_until_commit(spark, numbers):
    with numbers.transaction() as txn:
        txn.overwrite("numbers", txn.read("numbers").where("id < 2"))
        assert read_sorted_ids(txn) == [0, 1]
        assert len(read_sorted_ids(numbers)) == 40
    assert read_sorted_ids(numbers) == [0, 1]
    assert len(read_sorted_ids(numbers.snapshot(version=1))) == 40


def test_write_conflict_rejects_later_commit(spark, numbers):
    with pytest.raises(FileExistsError), numbers.transaction() as stale_txn:
        stale_txn.truncate("numbers")
        with numbers.transaction() as concurrent_txn:
            concurrent_txn.append("numbers", spark.range(40, 41))
    assert read_sorted_ids(numbers) == list(range(41))


def test_snapshot_finds_latest_version_for_any_version_count(numbers):
    for version in range(2, 20):
        with numbers.transaction() as txn:
            txn.marks["version"] = version
        latest = numbers.snapshot()
        assert latest.version == latest.marks["version"] == version


def test_delete_rewrites_only_affected_part_and_retains_old_files(
    spark, numbers, tmp_path
):
    files_before = set(tmp_path.rglob("*"))
    with numbers.transaction() as txn:
        txn.delete("numbers", spark.range(3, 5))
    assert read_sorted_ids(numbers) == [0, 1, 2, *range(5, 40)]
    old_parts = set(numbers.snapshot(version=1).read("numbers").inputFiles())
    assert len(old_parts - set(numbers.read("numbers").inputFiles())) == 1
    assert spark.read.parquet(txn.tables["numbers"].folders[-1]).count() == 8
    assert files_before < set(tmp_path.rglob("*"))


def test_delete_prunes_partitions_and_preserves_labels(spark, numbers):
    with numbers.transaction() as txn:
        txn.append("numbers", spark.range(40, 70), F.expr("string(id div 10)"))
        deleted_df = txn.delete(
            "numbers", spark.range(35, 70, 10), lambda label: label != "6"
        )
    assert collect_sorted_tuples(deleted_df) == [(35,), (45,), (55,)]
    table = numbers.snapshot().tables["numbers"]
    partition_4 = table.only(
        [path for path, label in table.labels.items() if label == "4"]
    )
    assert collect_sorted_tuples(partition_4.read(spark)) == [
        (n,) for n in range(40, 50) if n != 45
    ]
    assert read_sorted_ids(numbers) == [n for n in range(70) if n not in (35, 45, 55)]


def test_delete_splits_stable_and_volatile_keys_without_data_loss(spark, numbers):
    with numbers.transaction() as txn:
        df = spark.sql("SELECT explode(array(1L, 2, 2, 3, 3, NULL)) AS id").coalesce(1)
        txn.overwrite("numbers", df, F.lit("old"))
        txn.delete(
            "numbers", spark.range(1, 2), lasting=df.where("id = 2 OR id IS NULL")
        )
    table = numbers.snapshot().tables["numbers"]
    rows_per_folder = [
        table.only([folder]).read(spark).sort("id").collect()
        for folder in table.folders
    ]
    assert rows_per_folder == [[(None,), (2,), (2,)], [(3,), (3,)]]
    assert list(table.labels.values()) == ["old", "old"]


def test_delete_scans_once_and_rereads_parts_only_for_splits_they_contain(
    spark, numbers, reads
):
    original_df = numbers.read("numbers")
    stable_keys_df = spark.range(40).where("id NOT IN (5, 35)")
    with numbers.transaction() as txn:
        txn.delete("numbers", spark.range(0, 30, 10), lasting=stable_keys_df)
    assert reads(original_df) == [3, 2, 2, 1]
    assert collect_sorted_tuples(
        spark.read.parquet(txn.tables["numbers"].folders[-1])
    ) == [(5,)]
    assert read_sorted_ids(numbers) == [n for n in range(40) if n not in (0, 10, 20)]


def test_delete_ignores_duplicate_null_and_missing_keys(spark, numbers):
    keys_df = spark.sql("SELECT explode(array(1L, 1, NULL, 99)) AS id")
    with numbers.transaction() as txn:
        assert collect_sorted_tuples(
            txn.delete("numbers", keys_df, lasting=keys_df.limit(0))
        ) == [(1,)]
        assert (
            collect_sorted_tuples(txn.delete("numbers", keys_df, lasting=keys_df)) == []
        )
        assert (
            collect_sorted_tuples(
                txn.delete("numbers", keys_df.limit(0), lasting=keys_df)
            )
            == []
        )
    assert read_sorted_ids(numbers) == [0, *range(2, 40)]


def test_reads_legacy_manifest_with_superseded_parts(numbers, tmp_path):
    manifest = json.loads(numbers.snapshot().to_json())
    del manifest["tables"]["numbers"]["labels"]
    first_part = min(numbers.read("numbers").inputFiles()).rpartition("/")[2]
    manifest["tables"]["numbers"]["superseded"] = [first_part]
    (tmp_path / "a warehouse" / "_versions" / "00000002.json").write_text(
        json.dumps(manifest)
    )
    assert read_sorted_ids(numbers) == list(range(10, 40))


def test_lookup_returns_rows_matching_keys(spark, numbers):
    snapshot = numbers.snapshot()
    assert collect_sorted_tuples(snapshot.lookup("numbers", spark.range(38, 50))) == [
        (38,),
        (39,),
    ]
    assert snapshot.lookup("numbers", spark.range(40, 50)).isEmpty()


def test_replace_keys_retains_replacement_rows(spark, numbers):
    for _ in range(2):
        with numbers.transaction() as txn:
            txn.replace_keys("numbers", spark.range(2, 50), spark.range(38, 42))
    assert read_sorted_ids(numbers) == [0, 1, 38, 39, 40, 41]


def test_existing_table_is_preserved_until_dropped(numbers):
    with numbers.transaction() as txn:
        txn.create("numbers", "id bigint")
        assert len(read_sorted_ids(txn)) == 40
        with pytest.raises(ValueError, match="has rows"):
            txn.adopt("numbers", StoredTable("id bigint", ["elsewhere"]))
        txn.drop("numbers")
        txn.create("numbers", "id bigint")
    assert read_sorted_ids(numbers) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_job_scope_cleans_up_only_its_own_scratch_tables(spark):
    def write_scratch_files() -> list[Path]:
        uris = scratch.materialize(spark.range(3), "numbers").inputFiles()
        return [Path(uri.removeprefix("file://")) for uri in uris]

    unscoped_files = write_scratch_files()
    with scratch.job_scope(spark):
        [scoped_files] = run_concurrently(spark, [write_scratch_files])
        assert all(map(Path.exists, scoped_files))
    assert not any(map(Path.exists, scoped_files))
    assert all(map(Path.exists, unscoped_files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
