"""File utilities for any file system that Spark is configured to access."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# A row containing a whole statement can be several megabytes. Parquet must then check its buffer
# size after every row and keep row groups small, since a reader may decompress a whole group at once.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

# Parquet dictionary encoding does a lookup for every value. With dozens of columns, small
# dictionaries are much faster to build and still fit every code, label and date.
_WIDE_ROW_OPTIONS = {"parquet.dictionary.page.size": 32 << 10}
_WIDE_ROW_COLUMN_THRESHOLD = 20


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write `rows` as Parquet to `folder`, which must not already exist."""
    options = _LARGE_ROW_OPTIONS if "raw_bytes" in rows.columns else {}
    if len(rows.columns) >= _WIDE_ROW_COLUMN_THRESHOLD:
        options = options | _WIDE_ROW_OPTIONS
    rows.write.options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )


class Folder:
    """Hadoop FileSystem wrapper for reading and writing small text files in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the folder's fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def create(self) -> str:
        """Create the folder and return its `absolute_path`."""
        self._file_system.mkdirs(self._path)
        return self.absolute_path()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in this folder."""
        return self._file_system.exists(self._inside(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of direct subfolders, or an empty list if this folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read(self, name: str) -> str:
        """Read the named file as text."""
        stream = self._file_system.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_path = self._inside(f".draft-{uuid.uuid4().hex}")
        target_path = self._inside(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _inside(self, name: str):
        return self._path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named folder. These are the only folders that the library deletes.

    As a context manager, it creates the folder and returns its path on entry, and deletes it on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "job"):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def __enter__(self) -> str:
        return self.create()

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class StagedFolder(Folder):
    """A fully written subfolder of a `ManagedFolder`, ready to be moved to its final location."""

    def __init__(self, spark: SparkSession, parent: ManagedFolder, name: str):
        super().__init__(spark, f"{parent.absolute_path()}/{name}")

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must be an unused path on the same file system."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self.absolute_path()} to {target.absolute_path()}"
            )
