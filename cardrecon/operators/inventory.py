"""Statement file inventory: available files, pending loads, sequence gaps and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions import names
from cardrecon.operators.ledger import (
    FAILED,
    LOADED,
    get_entries,
    deduplicate_by_file_name,
)
from cardrecon.operators.ordered_groups import (
    SKEW_THRESHOLD_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from cardrecon.sources.deliveries import ARCHIVED, REMOTE
from cardrecon.sources.lines import filter_by_family
from cardrecon.storage.scratch import materialize

PROCESS = "process"
OUT_OF_SYNC = "DESINCRONIZADO"

_SEQUENCED_NAME_PATTERN = r"^EXTRATO_LOTE_([0-9]{5})_[0-9]{8}_([0-9]{5})\z"


def filter_listing(listing: DataFrame) -> DataFrame:
    """Filter the listing to files in the drop folder or the archive, and add `file_name`."""
    files = listing.where(F.col("folder").isin(REMOTE, ARCHIVED))
    return files.withColumn("file_name", names.base_name("file_path")).where(
        "file_name != ''"
    )


def build_file_inventory(listing: DataFrame) -> DataFrame:
    """Return one row per listed file name, with its locations, copy count and statement type."""
    name = F.col("file_name")
    return (
        filter_listing(listing)
        .groupBy("file_name")
        .agg(
            F.bool_or(F.col("folder") == REMOTE).alias("is_remote"),
            F.bool_or(F.col("folder") == ARCHIVED).alias("is_archived"),
            F.count("*").alias("copy_count"),
            F.max("size_bytes").alias("max_size_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .withColumns({"family": names.file_family(name), "kind": names.kind(name)})
    )


def classify(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join the statement inventory to the ledger and assign each file a `decision` and `rule_no`.

    Rules 1 and 2 process unregistered files, 3 retries failures and 5 retries interrupted loads of
    files still in the drop folder. Rule 4 flags loaded files that are missing from the archive.
    """
    status = F.col("ledger_status")
    is_archived = F.col("is_archived")
    rule_no = (
        F.when(status.isNull(), F.when(is_archived, 2).otherwise(1))
        .when(status == FAILED, 3)
        .when(status == LOADED, F.when(is_archived, 0).otherwise(4))
        .when(F.col("is_remote"), 5)
        .otherwise(0)
    )
    decision = (
        F.when(rule_no == 0, "skip").when(rule_no == 4, OUT_OF_SYNC).otherwise(PROCESS)
    )
    registered = get_entries(deduplicate_by_file_name(ledger))
    statements = filter_by_family(build_file_inventory(listing)).join(
        registered, "file_name", "left"
    )
    return statements.withColumns({"rule_no": rule_no, "decision": decision})


def get_known_file_names(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every `file_name` in the listing or the ledger, including duplicates."""
    return (
        filter_listing(listing)
        .select("file_name")
        .union(get_entries(ledger).select("file_name"))
    )


def find_sequence_gaps(file_names: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers in each feed."""
    sequence_numbers = (
        file_names.where(F.col("file_name").rlike(_SEQUENCED_NAME_PATTERN))
        .select(
            F.regexp_extract("file_name", _SEQUENCED_NAME_PATTERN, 1).alias("feed"),
            F.regexp_extract("file_name", _SEQUENCED_NAME_PATTERN, 2)
            .cast("int")
            .alias("number"),
        )
        .distinct()
    )
    # Sequence numbers have five digits, so each window partition holds at most 100,000 rows.
    next_number = F.lead("number").over(Window.partitionBy("feed").orderBy("number"))
    gaps = sequence_numbers.select(
        "feed",
        (F.col("number") + 1).alias("first_missing"),
        (next_number - 1).alias("last_missing"),
        (next_number - F.col("number") - 1).alias("missing_count"),
    )
    return gaps.where("missing_count > 0")


def duplicate_files(
    files: DataFrame, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Find statements whose content already arrived under another name, shuffling only digests."""
    digests = filter_by_family(files).select(
        "file_name",
        "arrived_at",
        F.length("raw_bytes").cast("bigint").alias("size_bytes"),
        F.unhex(F.sha2("raw_bytes", 256)).alias("digest"),
    )
    digests = materialize(digests.where("size_bytes > 0"), "file-digests")

    def find_duplicates(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        duplicates = groups.with_neighbours(df, F.col("file_name")).where(
            "position > 1"
        )
        return duplicates.select(
            "file_name",
            F.col("first").alias("original_name"),
            "size_bytes",
            F.col("group_size").alias("copy_count"),
        )

    arrival_order = ["arrived_at", "file_name"]
    return apply_to_ordered_groups(
        digests, ["digest"], arrival_order, find_duplicates, heavy_rows=heavy_rows
    )
