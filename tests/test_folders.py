"""Tests for reading and writing statement files in folders."""

import pytest

from cardrecon.plans import daily_run, maintenance
from cardrecon.queries import quality, statements
from cardrecon.sources import deliveries, lines
from cardrecon.sources.folders import list_files, write_files
from tests import made_up
from tests.comparing import get_plan_nodes, collect_sorted_tuples


@pytest.fixture
def folders(tmp_path):
    contents = {
        "drop/EXTRATO_1": b"remote",
        "drop/EXTRATO_empty": b"",
        "drop/março 25/EXTRATO [2]+50%": b"a\xe7\r\nb",
        "archive/old/EXTRATO_1": b"archived",
        "archive/EXTRATO_3": b"unwanted",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    return str(tmp_path / "drop"), str(tmp_path / "archive")


def test_reads_folder_recursively_including_empty_files(spark, folders):
    files_df = deliveries.read_folder(spark, folders[0])
    assert collect_sorted_tuples(files_df, "file_name", "raw_bytes") == [
        ("EXTRATO [2]+50%", b"a\xe7\r\nb"),
        ("EXTRATO_1", b"remote"),
        ("EXTRATO_empty", b""),
    ]
    assert collect_sorted_tuples(lines.numbered_lines(files_df), "line_text") == [
        ("aç",),
        ("b",),
        ("remote",),
    ]


def test_listing_skips_directory_levels_without_files(spark, tmp_path):
    nested_dir = tmp_path / "_old" / ".kept"
    nested_dir.mkdir(parents=True)
    assert list_files(spark, str(tmp_path)).isEmpty()
    (nested_dir / "EXTRATO_1").write_bytes(b"")
    listing_df = list_files(spark, str(tmp_path))
    assert collect_sorted_tuples(listing_df, "file_path") == [
        (f"file:{nested_dir}/EXTRATO_1",)
    ]
    assert len(get_plan_nodes(listing_df, "Scan parquet")) == 1


def test_fetches_each_requested_file_once_preferring_archive(spark, folders):
    source = deliveries.FolderSource(spark, *folders)
    requested = dict.fromkeys(
        ["EXTRATO_1", "EXTRATO [2]+50%", "EXTRATO_empty", "EXTRATO_gone"], b""
    )
    fetched_df = source.fetch(made_up.files(spark, requested).select("file_name"))
    assert collect_sorted_tuples(fetched_df, "file_name", "raw_bytes") == [
        ("EXTRATO [2]+50%", b"a\xe7\r\nb"),
        ("EXTRATO_1", b"archived"),
        ("EXTRATO_empty", b""),
    ]


def test_reads_files_with_hidden_or_special_names(spark, tmp_path):
    paths = ["_x", ".x", "_dir/x", ".dir/deeper/EXTRATO_12:30.txt", "a=b/plain.gz"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    files_df = deliveries.read_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(files_df, "raw_bytes") == [
        (path.encode(),) for path in sorted(paths)
    ]
    with pytest.raises(OSError, match="nowhere"):
        deliveries.read_folder(spark, str(tmp_path / "nowhere"))


def test_missing_or_unreadable_file_does_not_fail_batch(spark, warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name in ("EXTRATO_12:30", "EXTRATO_gone", "EXTRATO_unreadable"):
        (drop_dir / name).write_bytes(
            made_up.make_extrato_file(made_up.make_detail_line())
        )
    source = deliveries.FolderSource(spark, str(drop_dir))
    (drop_dir / "EXTRATO_gone").unlink()
    (drop_dir / "EXTRATO_unreadable").unlink()
    (drop_dir / "EXTRATO_unreadable").mkdir()
    report = daily_run.load_pending_files(warehouse, source, made_up.RUN_AT)
    assert collect_sorted_tuples(report.files(), "file_name", "outcome") == [
        ("EXTRATO_12:30", "loaded"),
        ("EXTRATO_gone", "unavailable"),
        ("EXTRATO_unreadable", "unavailable"),
    ]


def test_fetches_from_archive_when_drop_folder_is_missing(
    spark, folders, tmp_path, caplog
):
    source = deliveries.FolderSource(spark, str(tmp_path / "nowhere"), folders[1])
    assert "nowhere" in caplog.text
    requested_df = made_up.files(spark, {"EXTRATO_1": b""}).select("file_name")
    assert collect_sorted_tuples(source.fetch(requested_df), "raw_bytes") == [
        (b"archived",)
    ]


def test_empty_request_fetches_no_files(spark, folders):
    source = deliveries.FolderSource(spark, *folders)
    assert source.fetch(made_up.files(spark, {}).select("file_name")).collect() == []


def test_folder_source_snapshot_can_be_queried(spark, folders, warehouse):
    with warehouse.transaction() as txn:
        maintenance.snapshot_source(txn, deliveries.FolderSource(spark, *folders))
    validation_df = quality.validate_files(spark, warehouse.root)
    assert collect_sorted_tuples(validation_df, "reason") == [("no_header",)] * 4
    inventory_df = statements.file_inventory(spark, warehouse.root)
    assert ("EXTRATO_1", 2, 8) in collect_sorted_tuples(
        inventory_df, "file_name", "copy_count", "max_size_bytes"
    )


def test_write_files_round_trips_and_rejects_overwrite_and_path_traversal(
    spark, tmp_path
):
    contents = {
        ".hidden": b"\xe7\r\n",
        "_empty": b"",
        "a 12:30 [50%].gz": b"not compressed",
    }
    folder = str(tmp_path / "_old" / ".kept")
    assert write_files(made_up.files(spark, contents), folder) == 3
    files_df = deliveries.read_folder(spark, folder)
    assert collect_sorted_tuples(files_df, "file_name", "raw_bytes") == sorted(
        contents.items()
    )
    with pytest.raises(FileExistsError):
        write_files(made_up.files(spark, contents), folder)
    with pytest.raises(Exception, match="not the name of a file"):
        write_files(made_up.files(spark, {"../outside": b""}), str(tmp_path / "other"))
    assert not (tmp_path / "outside").exists()


def test_files_sharded_across_subfolders_round_trip(spark, tmp_path):
    contents = {f"_file {i}": b"x" * i for i in range(40)}
    folder = tmp_path / "dealt out"
    assert write_files(made_up.files(spark, contents), str(folder), subfolders=3) == 40
    assert sorted(path.name for path in folder.iterdir()) == ["0", "1", "2"]
    files_df = deliveries.read_folder(spark, str(folder))
    assert dict(collect_sorted_tuples(files_df, "file_name", "raw_bytes")) == contents
    assert files_df.count() == 40
