"""Build WARC records for web pages and extract their header fields."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.spread import salted_join
from cardrecon.storage.scratch import materialize

RECORD_END = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID = r"^<urn:page:(-?\d+):"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 digest in lowercase hex, used as its content address."""
    return F.sha2(payload, 256)


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, or null if absent. The HTTP header is ignored."""
    header = F.substring_index(
        F.make_valid_utf8(F.col("head").cast("string")), RECORD_END, 1
    )
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `build_page_heads`."""
    return F.regexp_extract(record_id, _PAGE_RECORD_ID, 1).try_cast("bigint")


def page_payload() -> Column:
    """Return the `html` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("html", F.lit("")).cast("binary")


def build_page_heads(
    pages_df: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build `head`, `digest` and `has_payload` for each page (`page_id`, `url`, `html`).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the lowest ID
    (nulls last) becomes a response record and the rest become revisits. Exact duplicate rows produce
    identical records. Null URLs become `about:blank`, and whitespace in URLs is percent-encoded.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    captures_df = pages_df.select(
        F.struct(
            F.isnull("page_id").alias("unnamed"), "page_id", uri.alias("uri")
        ).alias("page"),
        payload_digest(page_payload()).alias("digest"),
        F.octet_length(page_payload()).alias("bytes"),
    )
    captures_df = materialize(captures_df, "page-digests")
    originals_df = captures_df.groupBy("digest").agg(F.min("page").alias("original"))
    captures_df = salted_join(captures_df, originals_df, "digest", "page")

    page = F.col("page")
    original = F.col("original")
    payload_size = F.col("bytes")
    is_response = (payload_size < min_revisit_bytes) | (page == original)
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, warc_date),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": warc_date,
    }
    warc_fields = {
        "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": _record_id(page, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["uri"],
        **{name: F.when(~is_response, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_response, payload_size).otherwise(0),
    }
    head = F.concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return captures_df.select(
        head.alias("head"), "digest", is_response.alias("has_payload")
    )


def _record_id(page: Column, warc_date: str) -> Column:
    capture_hash = F.hex(F.xxhash64(page["uri"], "digest", F.lit(warc_date)))
    page_id = F.coalesce(page["page_id"].cast("string"), F.lit(""))
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(":"), capture_hash, F.lit(">"))


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as the start line, one line per non-null field and a final blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(RECORD_END))
