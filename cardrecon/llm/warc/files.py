"""Read and write WARC files to exchange records with crawlers and replay tools."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm.warc.records import RECORD_END

_BLANK_LINE = RECORD_END.encode()
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20


def write_files(
    records_df: DataFrame, output_dir: str, compressed: bool = True
) -> None:
    """Write records (`head`, `payload`) to a new directory, one WARC file per partition."""
    # String columns can hold arbitrary bytes, and the text writer outputs them unchanged.
    serialised_df = records_df.select(
        F.concat("head", F.coalesce("payload", F.lit(b""))).cast("string")
    )
    compression = "gzip" if compressed else "none"
    serialised_df.dropna().write.text(
        output_dir, compression=compression, lineSep=RECORD_END
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at `path` into `file`, `head` and `payload` columns.

    Each task holds one file's raw bytes in memory (at most 2 GB) and parses its records in batches.
    A truncated or invalid WARC file fails the job with an error that names the file.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                try:
                    yield from _batch_records(
                        file_path.as_py(), _parse_records(content.as_py())
                    )
                except (ValueError, EOFError, OSError) as error:
                    raise ValueError(
                        f"{file_path} is no sound WARC file: {error}"
                    ) from error

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_batches, "file string, head binary, payload binary"
    )


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record is not as long as it says")
        http_header_end = (
            block.find(_BLANK_LINE) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = (
            http_header_end + len(_BLANK_LINE) if http_header_end >= 0 else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _batch_records(
    file_path: str, records: Iterator[tuple[bytes, bytes]]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for head, payload in records:
        rows.append({"file": file_path, "head": head, "payload": payload})
        batch_bytes += len(head) + len(payload)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
