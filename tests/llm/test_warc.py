import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardrecon.llm.queries import CAPTURED_AT, archived_pages
from cardrecon.llm.warc.archive import Archive
from cardrecon.llm.warc.files import read_files, write_files
from tests.llm.made_up import create_df, to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string"
RECORD_SCHEMA = "head binary, payload binary"
ALL_BYTES_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"


def record(
    warc_type: str, payload: bytes, extra_headers: str = "", http_headers: bytes = b""
) -> tuple[bytes, bytes]:
    content_type = "application/http" if http_headers else "application/octet-stream"
    header = (
        f"WARC/1.0\r\nwarc-type:  {warc_type}\r\n{extra_headers}Content-Type: {content_type}\r\n"
        f"Content-Length: {len(http_headers + payload)}\r\n\r\n"
    )
    return header.encode() + http_headers, payload


def make_digest_header(payload: bytes) -> str:
    return f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n"


# Synthetic records, including a non-UTF-8 header byte and an intentionally incorrect digest.
RECORDS = [
    record("warcinfo", b"software: none"),
    record(
        "response",
        ALL_BYTES_PAYLOAD,
        make_digest_header(ALL_BYTES_PAYLOAD),
        b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n",
    ),
    record("resource", ALL_BYTES_PAYLOAD, make_digest_header(b"something else")),
    record(
        "revisit",
        b"",
        make_digest_header(ALL_BYTES_PAYLOAD),
        b"HTTP/1.0 200 OK\r\n\r\n",
    ),
    record("revisit", b"", make_digest_header(b"kept elsewhere")),
    record("metadata", b""),
]


def test_pages_are_archived_as_response_and_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (9, "http://a.example/\r\nWARC-Type: forged", large_html, "clash"),
        (-4, None, large_html, None),
        (None, "http://a.example/none", large_html, None),
        (5, "http://b.example/1", small_html, None),
        (6, "http://b.example/2", small_html, None),
        (7, "http://b.example/3", None, None),
        (8, "http://c.example/", "long " * 500_000, None),
        (8, "http://c.example/", "long " * 500_000, None),
    ]
    create_df(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", -4) if page_id in (9, None) else ("response", None))
        for page_id, _, html, _ in pages
        for payload in [(html or "").encode()]
    ]
    assert to_sorted_tuples(
        archived_pages(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    originals = [head + payload + b"\r\n\r\n" for head, payload in RECORDS]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive = Archive(spark, str(tmp_path / "archive"), buckets=3)
    archive.add(read_files(spark, str(tmp_path / "in.warc.gz")))
    Archive(spark, str(tmp_path / "archive")).add(
        create_df(spark, RECORDS[1:2], RECORD_SCHEMA)
    )

    restored = archive.records().collect()
    assert sorted(row.record for row in restored) == sorted(originals + originals[1:2])
    assert archive.payloads().count() == 3
    results_by_head = {row.head: (row.content, row.digest_agrees) for row in restored}
    assert [results_by_head[head] for head, _ in RECORDS[1:]] == [
        (ALL_BYTES_PAYLOAD, True),
        (ALL_BYTES_PAYLOAD, False),
        (ALL_BYTES_PAYLOAD, True),
        (None, True),
        (b"", None),
    ]


@pytest.mark.parametrize("compressed", [False, True])
def test_export_round_trips_with_skewed_payloads(spark, tmp_path, compressed):
    pages = [
        (n, f"http://a.example/{n}", "ü" * 80 if n % 2 else str(n), None)
        for n in range(1200)
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add_pages(create_df(spark, pages, PAGE_SCHEMA), CAPTURED_AT)
    archive.add(create_df(spark, RECORDS, RECORD_SCHEMA))
    records_df = archive.records().select("head", "payload")
    write_files(records_df, str(tmp_path / "out"), compressed)
    restored = read_files(spark, str(tmp_path / "out")).drop("file").collect()
    assert len(restored) == len(pages) + len(RECORDS)
    assert to_sorted_tuples(restored) == to_sorted_tuples(records_df.collect())


def test_detects_corrupt_payloads_and_truncated_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), buckets=1)
    archive.add(create_df(spark, RECORDS[:1], RECORD_SCHEMA))
    (part_file,) = (tmp_path / "archive" / "payloads").glob("*.parquet")
    # Simulate corruption: different content under the same digest, and a truncated file.
    corrupt_table = pq.read_table(part_file).set_column(
        1, "content", pa.array([b"rotten"])
    )
    pq.write_table(corrupt_table, part_file.with_name(f"copy-{part_file.name}"))
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().select("head").collect()
    (tmp_path / "short.warc").write_bytes(b"".join(RECORDS[1])[:-5])
    with pytest.raises(Exception, match="short.warc is no sound WARC file"):
        read_files(spark, str(tmp_path / "short.warc")).collect()


def test_empty_archives_and_null_records(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    assert archive.records().count() == 0
    archive.add_pages(create_df(spark, [], PAGE_SCHEMA), CAPTURED_AT)
    assert archive.records().count() == 0
    archive.add(create_df(spark, [(None, None)], RECORD_SCHEMA))
    assert [row.record for row in archive.records().collect()] == [b"\r\n\r\n"]
