"""A content-addressed archive that deduplicates payloads by SHA-256 and stores headers separately.

`payloads` is bucketed by digest, so reconstructing records only shuffles the headers.
`heads` has one row per record. Payloads are written first, so an interrupted job never leaves a
header without its payload. Concurrent writers are not supported.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm.spread import (
    find_hot_keys,
    hot_key_condition,
    salted_join,
    shuffle_partitions,
)
from cardrecon.llm.warc.records import (
    RECORD_END,
    payload_digest,
    header_field,
    build_page_heads,
    page_payload,
)
from cardrecon.storage.buckets import BucketSpec
from cardrecon.storage.files import Folder

_HEADS_SCHEMA = "head binary, digest string, has_payload boolean"
_PAYLOADS_SCHEMA = "digest string, content binary"


class Archive:
    """An archive in `folder`. New archives use `buckets`, by default one per shuffle partition."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        root = Folder(spark, folder)
        if not root.has("buckets"):
            root.publish("buckets", str(buckets or shuffle_partitions(spark)))
        self._spark = spark
        self._root = root
        self._buckets = BucketSpec(int(root.read("buckets")), ["digest"])

    def add(self, records_df: DataFrame) -> None:
        """Append records (`head`, `payload`) of any type. Nulls become empty; duplicates are kept.

        A revisit record without a payload is keyed by its declared SHA-256, if that is hex-encoded.
        All other records are keyed by the digest computed from their payload.
        """
        records_df = records_df.select(
            *(F.coalesce(c, F.lit(b"")).alias(c) for c in ("head", "payload"))
        )
        declared_digest = _declared_digest()
        is_reference = (header_field("WARC-Type") == "revisit") & (
            F.octet_length("payload") == 0
        )
        has_payload = ~F.coalesce(
            is_reference & declared_digest.isNotNull(), F.lit(False)
        )
        digest = F.when(has_payload, payload_digest("payload")).otherwise(
            declared_digest
        )
        self._store(
            records_df.select(
                "head", digest.alias("digest"), has_payload.alias("has_payload")
            ),
            records_df.where(has_payload).select(F.col("payload").alias("content")),
        )

    def add_pages(self, pages_df: DataFrame, captured_at: datetime) -> None:
        """Append a response or revisit record for each page. See `build_page_heads`."""
        self._store(
            build_page_heads(pages_df, captured_at),
            pages_df.select(page_payload().alias("content")),
        )

    def records(self) -> DataFrame:
        """Return every `record` exactly as it was added, with its `head` and `payload`.

        `content` is the full payload, even for revisits, or null if the original was never added.
        `digest_agrees` indicates whether the SHA-256 declared in the header matches `digest`.
        Reading fails if a stored payload is missing or no longer matches its digest.
        """
        heads_df = self._heads()
        payloads_df = self.payloads()
        hot_keys_df = find_hot_keys(heads_df.groupBy("digest").count(), "digest")
        non_skewed_df = heads_df.join(
            hot_keys_df, hot_key_condition("digest"), "left_anti"
        ).join(payloads_df, "digest", "left")
        # Hot digests would skew their buckets, so replicate their payloads with a salted join.
        skewed_dfs = [
            df.join(hot_keys_df, hot_key_condition("digest"), "left_semi")
            for df in (heads_df, payloads_df)
        ]
        joined_df = non_skewed_df.unionByName(
            salted_join(*skewed_dfs, "digest", "head", "left", hot_keys_df)
        )

        content = F.col("content")
        has_payload = F.col("has_payload")
        is_valid = F.coalesce(payload_digest(content) == F.col("digest"), ~has_payload)
        error_message = F.concat(
            F.lit("archived payload is missing or damaged: "), "digest"
        )
        payload = F.when(has_payload, content).otherwise(F.lit(b""))
        return joined_df.where(F.assert_true(is_valid, error_message).isNull()).select(
            F.concat("head", payload, F.lit(RECORD_END.encode())).alias("record"),
            "head",
            payload.alias("payload"),
            "content",
            "digest",
            (_declared_digest() == F.col("digest")).alias("digest_agrees"),
        )

    def payloads(self) -> DataFrame:
        """Return each payload's `digest` and `content`. Filtering on one digest reads one bucket."""
        if not self._root.has("payloads"):
            return self._spark.createDataFrame([], _PAYLOADS_SCHEMA).limit(0)
        return self._buckets.read(self._spark, _PAYLOADS_SCHEMA, self._path("payloads"))

    def _heads(self) -> DataFrame:
        if not self._root.has("heads"):
            return self._spark.createDataFrame([], _HEADS_SCHEMA).limit(0)
        return self._spark.read.schema(_HEADS_SCHEMA).parquet(self._path("heads"))

    def _store(self, heads_df: DataFrame, contents_df: DataFrame) -> None:
        payloads_df = contents_df.select(
            payload_digest("content").alias("digest"), "content"
        )
        existing_digests_df = self.payloads().select("digest")
        new_payloads_df = payloads_df.dropDuplicates(["digest"]).join(
            existing_digests_df, "digest", "left_anti"
        )
        self._buckets.append(
            self._buckets.align(new_payloads_df),
            _PAYLOADS_SCHEMA,
            self._path("payloads"),
        )
        heads_df.write.mode("append").parquet(self._path("heads"))

    def _path(self, table: str) -> str:
        return f"{self._root.absolute_path()}/{table}"


def _declared_digest() -> Column:
    header_value = F.lower(header_field("WARC-Payload-Digest"))
    return F.nullif(
        F.regexp_extract(header_value, r"^sha-?256:([0-9a-f]{64})\s*$", 1), F.lit("")
    )
