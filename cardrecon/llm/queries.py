"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from datetime import datetime, timezone
from fractions import Fraction
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm import decontamination, language_id, mixing, quality, sharding
from cardrecon.llm.near_duplicates.classes import find_duplicate_clusters
from cardrecon.llm.near_duplicates.shingles import SimilarityConfig
from cardrecon.llm.pii import patterns, tagging
from cardrecon.llm.rows import sanitise_text
from cardrecon.llm.token_counts import with_token_counts
from cardrecon.llm.warc.archive import Archive
from cardrecon.llm.warc.records import header_field, extract_page_id
from cardrecon.sources.tables import table_path
from cardrecon.storage.scratch import new_scratch_path

CAPTURED_AT = datetime(2025, 11, 1, tzinfo=timezone.utc)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)
NUM_SHARDS = 24

# DuckDB reference queries for three of the results, written independently of the Spark code.
_SQL = files(__package__) / "sql"
ARCHIVED_PAGES_SQL = (_SQL / "archived_pages.sql").read_text(encoding="utf-8")
BENCHMARK_OVERLAP_SQL = (_SQL / "benchmark_overlap.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES_SQL = (_SQL / "near_duplicates.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(
    spark: SparkSession, data_dir: str, captured_at: datetime = CAPTURED_AT
) -> DataFrame:
    """Archive every page as a WARC record, read the records back and return their metadata."""
    archive = Archive(spark, new_scratch_path(spark, "web-archive"))
    archive.add_pages(read_table(spark, data_dir, "pages"), captured_at)
    return archive.records().select(
        extract_page_id(header_field("WARC-Record-ID")).alias("page_id"),
        F.octet_length("content").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        extract_page_id(header_field("WARC-Refers-To")).alias("refers_to"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the context length `limit`."""
    return with_token_counts(_read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        F.octet_length(sanitise_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (`doc_id`) and web page (`page_id`).

    The text model is trained on the documents' language tags. Pages also use their markup and URL
    as signals; documents use their language tag and source instead.
    """
    docs = _read_documents(spark, data_dir, "lang", "source")
    model = language_id.fit(docs, F.col("lang"))
    doc_langs = language_id.identify_languages(
        docs, model, F.col("lang"), [F.col("source")]
    ).drop("row_key")
    page_langs = language_id.identify_page_languages(
        read_table(spark, data_dir, "pages"), model
    )
    return doc_langs.unionByName(page_langs, allowMissingColumns=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document (`doc_id`) and web page (`page_id`).

    The classifier is trained on the document labels. Pages use priors for their host and path;
    documents use priors for their source and language instead.
    """
    docs = _read_documents(spark, data_dir, "source", "lang")
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    doc_scores = quality.score_documents(
        docs, model, [F.col("source"), F.col("lang")]
    ).drop("row_key")
    page_scores = quality.score_pages(read_table(spark, data_dir, "pages"), model)
    return doc_scores.unionByName(page_scores, allowMissingColumns=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.with_overlap(_read_documents(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    items = _read_documents(spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(sanitise_text().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        sharding.text_group_key().alias("group"),
    )
    assignments = sharding.assign_shards(
        items, F.col("size"), F.col("group"), shards=shards
    )
    # Bin packing does not guarantee where a row would be assigned if a shard were added.
    return assignments.drop("group").withColumn("grown_shard", F.lit(None).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of pattern matches, plus all spans."""
    docs = _read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return tagging.with_pii_spans(docs, tagging.fit_unannotated(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in patterns.PATTERN_KINDS
        ),
        F.sha2(serialise_spans(filter_spans(*patterns.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(85, 100)
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_duplicate_clusters(
        _read_documents(spark, data_dir), SimilarityConfig(threshold)
    ).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, with its source's target."""
    return standard_mix(_read_documents(spark, data_dir, "source")).usage()


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling through 5, 2, 1."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, mixing.word_count(), weights, MIX_CONFIG)


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
