"""Parquet-backed warehouse with versioned manifests that track each table's current folders.

Parquet has no updates, deletes or transactions, so every write goes to a new folder and a job
commits by publishing a small JSON manifest listing each table's folders. Until then, readers see
the previous snapshot, even if the job fails midway. Data files are immutable. Only one writer is
supported at a time, and it may vacuum its own folders once later versions supersede them.

A folder may have a partition label, such as the load date of its rows. Deletes can prune by label,
in which case the pruned folders are neither listed nor read.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrecon.session import run_concurrently
from cardrecon.storage.buckets import BucketSpec
from cardrecon.storage.files import Folder, ManagedFolder, StagedFolder, write_parquet
from cardrecon.storage.scratch import broadcast_if_small, materialize_with_metrics

PartitionPredicate = Callable[[str], bool]

DEFAULT_PARTITION = "none"


@dataclass
class StoredTable:
    """A table's Parquet folders and partition labels. Partly rewritten folders are listed by file."""

    schema: str
    folders: list[str] = field(default_factory=list)
    labels: dict[str, str] = field(default_factory=dict)
    buckets: BucketSpec | None = None

    @classmethod
    def from_json(cls, spark: SparkSession, described: dict[str, Any]) -> "StoredTable":
        """Build a table from its manifest entry. Legacy manifests list superseded files to exclude."""
        buckets = described["buckets"] and BucketSpec(**described["buckets"])
        table = cls(
            described["schema"],
            described["folders"],
            described.get("labels", {}),
            buckets,
        )
        if superseded := tuple(described.get("superseded", ())):
            table.folders = [
                p
                for p in _get_input_files(table.read(spark))
                if not p.endswith(superseded)
            ]
        return table

    def only(self, paths: list[str]) -> "StoredTable":
        """Return a table with the same schema, restricted to the given folders or part files."""
        return StoredTable(self.schema, paths)

    def where(self, partition_filter: PartitionPredicate | None) -> "StoredTable":
        """Prune folders whose label fails the filter. Unlabelled folders are never pruned."""
        pruned = {
            path
            for path, label in self.labels.items()
            if partition_filter and not partition_filter(label)
        }
        return self.only([path for path in self.folders if path not in pruned])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. With no folders, the optimizer sees an empty relation and drops joins."""
        if not self.folders:
            null_row = F.lit(None).cast(f"struct<{self.schema}>").alias("row")
            return spark.range(0).select(null_row).select("row.*").limit(0)
        if self.buckets and len(self.folders) == 1:
            return self.buckets.read(spark, self.schema, self.folders[0])
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) for folder in self.folders
        ]
        return spark.read.schema(self.schema).parquet(*escaped_paths)


class _Hits:
    """Result of a key lookup, built from key columns, `part` and `is_hit` (true or null).

    `keys` holds the matched keys, and `parts` lists the part files containing any of them.
    """

    def __init__(self, scanned_keys: DataFrame, purpose: str):
        self._searched, metrics = materialize_with_metrics(
            scanned_keys,
            purpose,
            parts=F.collect_set(F.when(F.col("is_hit"), F.col("part"))),
            keys=F.count("is_hit"),
        )
        self._uris = list(metrics["parts"] or [])
        keys = self._searched.where("is_hit").drop("part", "is_hit")
        self.keys = broadcast_if_small(keys, metrics["keys"])
        self.parts = sorted(map(_uri_to_path, self._uris))

    def others(self, lasting: DataFrame) -> "_Hits":
        """Return the unmatched keys recorded for the matched files, excluding those in `lasting`."""
        unmatched_keys = self._searched.where(
            F.col("is_hit").isNull() & F.col("part").isin(self._uris)
        )
        transient_keys = unmatched_keys.join(lasting, lasting.columns, "left_anti")
        return _Hits(transient_keys.withColumn("is_hit", F.lit(True)), "other-keys")


class Snapshot:
    """The warehouse tables at one version. `marks` holds job progress metadata."""

    def __init__(self, spark: SparkSession, version: int, note: dict[str, Any]):
        self.spark = spark
        self.version = version
        self.tables = {
            name: StoredTable.from_json(spark, table)
            for name, table in note["tables"].items()
        }
        self.marks: dict[str, Any] = note["marks"]

    def has_data(self, name: str) -> bool:
        """Return whether anything was written or registered since the table was last truncated."""
        return bool(self.tables[name].folders)

    def read(self, name: str) -> DataFrame:
        """Read a table. Later changes do not affect the returned DataFrame."""
        return self.tables[name].read(self.spark)

    def lookup(
        self,
        name: str,
        keys: DataFrame,
        partition_filter: PartitionPredicate | None = None,
    ) -> DataFrame:
        """Return the rows matching `keys`, read only from the part files that contain a match."""
        table = self.tables[name]
        matches = self._parts_holding(table.where(partition_filter), keys)
        parts, matched_keys = (
            (matches.parts, matches.keys) if matches else ([], keys.limit(0))
        )
        return (
            table.only(parts)
            .read(self.spark)
            .join(matched_keys, keys.columns, "left_semi")
        )

    def added_since(self, name: str, baseline: "Snapshot") -> DataFrame | None:
        """Return the rows appended since `baseline`, or None if the changes were not append-only."""
        current = self.tables[name]
        previous = baseline.tables[name]
        previous_count = len(previous.folders)
        if current.folders[:previous_count] != previous.folders:
            return None
        return current.only(current.folders[previous_count:]).read(self.spark)

    def exchanged_since(
        self, name: str, baseline: "Snapshot"
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows of the part files removed since `baseline`, and of those added.

        Return None if no files were removed, the removed files are no longer readable, or the two
        sets together exceed half the table's size, at which point diffing them saves nothing.
        """

        def read_paths(paths: set[str]) -> DataFrame:
            return self.tables[name].only(sorted(paths)).read(self.spark)

        current = set(self.tables[name].folders)
        previous = set(baseline.tables[name].folders)
        if previous <= current or not all(
            Folder(self.spark, path).exists() for path in previous - current
        ):
            return None
        old = set(_get_input_files(read_paths(previous - current)))
        new = set(_get_input_files(read_paths(current - previous)))
        removed = read_paths(old - new)
        added = read_paths(new - old)
        return (
            (removed, added)
            if _size(removed) + _size(added) <= _size(read_paths(current)) / 2
            else None
        )

    def to_json(self) -> str:
        """Serialize this snapshot as a JSON manifest."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"tables": tables, "marks": self.marks}, indent=1)

    def _parts_holding(
        self, table: StoredTable, keys: DataFrame, include_unmatched: bool = False
    ) -> _Hits | None:
        """Find the part files containing `keys`, or return None if there are no matches.

        Only key columns are scanned. With `include_unmatched`, the same scan also records the
        other keys in each part file.
        """
        if not table.folders:
            return None
        key_cols = keys.columns
        path_col = F.col("_metadata.file_path").alias("part")
        stored_keys = (
            table.only(table.folders)
            .read(self.spark)
            .select(*key_cols, path_col)
            .distinct()
        )
        if include_unmatched:
            scanned_keys = stored_keys.join(
                keys.withColumn("is_hit", F.lit(True)), key_cols, "left"
            )
        else:
            scanned_keys = stored_keys.join(keys, key_cols, "left_semi").withColumn(
                "is_hit", F.lit(True)
            )
        matches = _Hits(scanned_keys, "found-keys")
        return matches if matches.parts else None


class Transaction(Snapshot):
    """A set of changes committed atomically. Different tables may be modified concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        note: dict[str, Any],
        new_folder: Callable[[str, int], str],
    ):
        super().__init__(spark, version, note)
        self._new_folder = new_folder

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(" ".join(schema.split())))

    def adopt(self, name: str, source: StoredTable) -> None:
        """Register existing Parquet data in an empty table, without copying or modifying it."""
        if self.has_data(name):
            raise ValueError(f"{name} has rows already")
        self.tables[name] = replace(source, labels={})

    def drop(self, name: str) -> None:
        """Remove the table from the manifest if it exists."""
        self.tables.pop(name, None)

    def truncate(self, name: str) -> None:
        """Remove all rows from the table."""
        self.tables[name] = replace(self.tables[name], folders=[], labels={})

    def bucket(self, name: str, buckets: BucketSpec) -> None:
        """Enable bucketing and rewrite any existing rows. Useful for fully overwritten tables."""
        rows = self.read(name)
        had_data = self.has_data(name)
        self.tables[name].buckets = buckets
        if had_data:
            self.overwrite(name, buckets.align(rows))

    def append(
        self,
        name: str,
        rows: DataFrame | StagedFolder,
        label: Column | str | None = None,
    ) -> DataFrame:
        """Append rows, matching columns by name, and return a scan of only the appended rows.

        `label` is a constant partition label, or a column of path-safe values to partition by.
        A load from `Warehouse.staged` is already partitioned, and is moved rather than rewritten.
        """
        if isinstance(rows, StagedFolder):
            folder = self._new_folder(name, self.version + 1)
            rows.move_to(Folder(self.spark, folder))
            return self._add(name, self._labelled_in(folder))
        return self._add(name, self._write(name, rows, label))

    def overwrite(
        self, name: str, rows: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Replace the table's rows. `rows` may be derived from the table itself."""
        written_folders = self._write(name, rows, label)
        self.truncate(name)
        return self._add(name, written_folders)

    def delete(
        self,
        name: str,
        keys: DataFrame,
        partition_filter: PartitionPredicate | None = None,
        lasting: DataFrame | None = None,
    ) -> DataFrame:
        """Delete and return the rows matching `keys`, rewriting only the affected part files.

        Folders whose label fails `partition_filter` are pruned; unlabelled ones are always scanned.
        `lasting` holds the keys expected to be long-lived. Rows with other keys are rewritten to
        separate files, so that deleting them later does not rewrite the bulk of the table.
        """
        table, key_cols = self.tables[name], keys.columns
        matches = self._parts_holding(
            table.where(partition_filter), keys, lasting is not None
        )
        if not matches:
            return table.only([]).read(self.spark)
        labels = self._take_out(table, matches.parts)
        rows, label = self._rows_and_label(table, labels)
        retained_df, transient_outputs = (
            rows.join(matches.keys, key_cols, "left_anti"),
            [],
        )
        if lasting is not None and (transient := matches.others(lasting)).parts:
            retained_df = retained_df.join(transient.keys, key_cols, "left_anti")
            candidate_df, transient_label = self._rows_and_label(
                table, {p: labels[p] for p in transient.parts}
            )
            transient_outputs = [
                (
                    candidate_df.join(transient.keys, key_cols, "left_semi"),
                    transient_label,
                )
            ]
        writes = [
            partial(self._write, name, *output)
            for output in [(retained_df, label), *transient_outputs]
        ]
        for written_folders in run_concurrently(self.spark, writes):
            self._add(name, written_folders)
        original_df = table.only(matches.parts).read(self.spark)
        return original_df.join(matches.keys, key_cols, "left_semi").select(
            *original_df.columns
        )

    def replace_keys(
        self,
        name: str,
        keys: DataFrame,
        rows: DataFrame,
        label: str | None = None,
        partition_filter: PartitionPredicate | None = None,
        lasting: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the rows matching `keys` and append `rows`, running both writes concurrently."""
        tasks = [
            partial(self.delete, name, keys, partition_filter, lasting),
            partial(self._write, name, rows, label),
        ]
        return self._add(name, run_concurrently(self.spark, tasks)[1])

    def _write(
        self, name: str, rows: DataFrame, label: Column | str | None
    ) -> dict[str, str]:
        """Write the rows and return a mapping from each new folder to its partition label."""
        schema = StructType.fromDDL(self.tables[name].schema)
        buckets = self.tables[name].buckets
        folder = self._new_folder(name, self.version + 1)
        if buckets:
            buckets.write(rows.selectExpr(*schema.names).to(schema), folder)
            return {folder: DEFAULT_PARTITION}
        if not isinstance(label, Column):
            write_parquet(rows.selectExpr(*schema.names).to(schema), folder)
            return {folder: label or DEFAULT_PARTITION}
        labelled_df = rows.select(
            *schema.names, F.coalesce(label, F.lit(DEFAULT_PARTITION)).alias("label")
        )
        write_parquet(labelled_df.to(schema.add("label", "string")), folder, "label")
        return self._labelled_in(folder)

    def _labelled_in(self, folder: str) -> dict[str, str]:
        partitions = Folder(self.spark, folder).subfolders()
        return {
            f"{folder}/{partition}": partition.removeprefix("label=")
            for partition in partitions
        }

    def _add(self, name: str, written_folders: dict[str, str]) -> DataFrame:
        table = self.tables[name]
        table.folders += written_folders
        table.labels |= {
            path: label
            for path, label in written_folders.items()
            if label != DEFAULT_PARTITION
        }
        return table.only(list(written_folders)).read(self.spark)

    def _take_out(self, table: StoredTable, parts: list[str]) -> dict[str, str]:
        """Remove part files from the manifest and return their labels. Sibling files stay listed."""
        removed_files, labels = set(parts), {}
        affected_paths = {
            part[: match.start()]
            for part in parts
            for match in re.finditer("/|$", part)
        }
        for entry in [entry for entry in table.folders if entry in affected_paths]:
            label = table.labels.pop(entry, DEFAULT_PARTITION)
            entry_files = set(_get_input_files(table.only([entry]).read(self.spark)))
            labels |= dict.fromkeys(entry_files & removed_files, label)
            table.folders.remove(entry)
            table.folders += sorted(entry_files - removed_files)
            if label != DEFAULT_PARTITION:
                table.labels |= dict.fromkeys(entry_files - removed_files, label)
        if len(labels) != len(removed_files):
            raise ValueError(
                "a part file lies in none of the table's folders as they are listed"
            )
        return labels

    def _rows_and_label(
        self, table: StoredTable, labels: dict[str, str]
    ) -> tuple[DataFrame, Column | str]:
        """Return the rows of the given part files and the partition label to rewrite them with."""
        label, *other_labels = set(labels.values())
        if other_labels:
            return self._with_labels(table, labels), F.col("label")
        return table.only(sorted(labels)).read(self.spark), label

    def _with_labels(self, table: StoredTable, labels: dict[str, str]) -> DataFrame:
        """Read the given part files in a single scan, adding each file's `label` to its rows."""
        rows = table.only(list(labels)).read(self.spark)
        labels_by_uri = {
            _normalize_uri(uri): labels[_uri_to_path(uri)] for uri in rows.inputFiles()
        }
        entries = F.explode(
            F.from_json(F.lit(json.dumps(labels_by_uri)), "map<string, string>")
        )
        labels_df = self.spark.range(1).select(entries.alias("part", "label"))
        path_col = F.regexp_replace("_metadata.file_path", ":///", ":/").alias("part")
        return rows.select("*", path_col).join(
            broadcast_if_small(labels_df, len(labels)), "part", "left"
        )


class Warehouse:
    """Versioned tables under a root folder that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self._notes = Folder(spark, f"{self.root}/_versions")
        self._own_folders: dict[str, ManagedFolder] = {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest snapshot by default."""
        return Snapshot(self.spark, *self._note(version))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes if it exits normally, and discard them otherwise.

        Raises `FileExistsError` if another job has committed since the transaction began.
        """
        txn = Transaction(self.spark, *self._note(), self._new_folder)
        initial_manifest = txn.to_json()
        yield txn
        if txn.to_json() != initial_manifest:
            self._notes.publish(_manifest_file_name(txn.version + 1), txn.to_json())

    @contextmanager
    def staged(
        self, name: str, rows: DataFrame, load_id: Column, label: Column, *order: str
    ) -> Iterator[dict[str, StagedFolder]]:
        """Stage several loads of a table in one pass, so the caller can `append` each separately.

        `load_id` and `label` are columns of path-safe values, and each part file is sorted by
        `order`. A load is invisible to readers until appended; unused loads are deleted on exit.
        """
        table = self.snapshot().tables[name]
        if table.buckets:
            raise ValueError(f"{name} lies in buckets, which have no labels")
        schema = StructType.fromDDL(table.schema)
        label = F.coalesce(label, F.lit(DEFAULT_PARTITION))
        rows = rows.select(*schema.names, load_id.alias("load"), label.alias("label"))
        rows = rows.to(schema.add("load", "string").add("label", "string"))
        rows = rows.sortWithinPartitions("load", "label", *order)
        staging = ManagedFolder(self.spark, f"{self.root}/{name}", "staged")
        with staging as folder:
            write_parquet(rows, f"{folder}/loads", "load", "label")
            yield {
                partition.removeprefix("load="): StagedFolder(
                    self.spark, staging, f"loads/{partition}"
                )
                for partition in Folder(self.spark, f"{folder}/loads").subfolders()
            }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List warehouse-written folders not referenced by the last `keep_versions` versions.

        Excludes data registered with `adopt`, folders of a job that may still be running, and
        versions pinned by `marks`, such as the one a stream reads its known stores from.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        current = self.snapshot()
        retained_versions = {
            version
            for key, version in current.marks.items()
            if key.endswith("_version")
        }
        retained_versions.update(
            range(max(current.version - keep_versions + 1, 1), current.version)
        )
        referenced_folders = {
            "/".join(path.removeprefix(f"{self.root}/").split("/")[:2])
            for snapshot in (current, *map(self.snapshot, retained_versions))
            for table in snapshot.tables.values()
            for path in table.folders
        }
        return [
            f"{self.root}/{table}/{folder}"
            for table in current.tables
            for folder in Folder(self.spark, f"{self.root}/{table}").subfolders()
            if folder[:8].isdigit() and int(folder[:8]) <= current.version
            if f"{table}/{folder}" not in referenced_folders
        ]

    def free_unused(self, keep_versions: int = 1) -> list[str]:
        """Vacuum the `unused_folders` written by this instance and return their paths.

        Folders from earlier runs are never deleted. Set `keep_versions` to cover any reader lag.
        """
        unused_paths = set(self.unused_folders(keep_versions))
        paths_to_delete = [
            path for path in list(self._own_folders) if path in unused_paths
        ]
        for path in paths_to_delete:
            self._own_folders.pop(path).remove()
        return paths_to_delete

    def _new_folder(self, table: str, version: int) -> str:
        folder = ManagedFolder(self.spark, f"{self.root}/{table}", f"{version:08d}")
        self._own_folders[folder.absolute_path()] = folder
        return folder.absolute_path()

    def _note(self, version: int | None = None) -> tuple[int, dict[str, Any]]:
        version = self._latest_version() if version is None else version
        if version == 0:
            return 0, {"tables": {}, "marks": {}}
        return version, json.loads(self._notes.read(_manifest_file_name(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Gapless numbering avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not self._notes.has(_manifest_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _get_input_files(df: DataFrame) -> list[str]:
    return [_uri_to_path(uri) for uri in df.inputFiles()]


def _size(df: DataFrame) -> int:
    """Return the size in bytes of a scan's input files, taken from Spark's file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _normalize_uri(uri: str) -> str:
    """Normalize a URI without a host to one slash, since Spark emits both `:/` and `:///`."""
    return uri.replace(":///", ":/", 1)


def _uri_to_path(uri: str) -> str:
    """Convert a file URI to the path format used by `Folder.absolute_path`."""
    return unquote(_normalize_uri(uri))


def _manifest_file_name(version: int) -> str:
    return f"{version:08d}.json"
