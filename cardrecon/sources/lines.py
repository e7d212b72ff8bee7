"""Decode statement files and split them into lines.

Each file is one row with `file_name` and `raw_bytes`. Headers and trailers are positional and files
are accepted or rejected as a whole, so lines stay in an array until the file has been validated.
Work is parallelized by file; a load shuffles only the lines of unusually large files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions import names

LARGE_FILE_BYTES = 4 << 20
_LINES_PER_BLOCK = 500

# Matches a line and its optional terminator. The leading character range is only a fast path.
_LINE_PATTERN = r"(?!\z)([ -\xff]*[^\r\n]*)(?:\r\n?|\n)?"


def filter_by_family(files: DataFrame, *families: str) -> DataFrame:
    """Filter files to the given families, defaulting to all known families."""
    selected_families = families or (names.EXTRATO, names.TRICARD)
    return files.where(names.file_family(F.col("file_name")).isin(*selected_families))


def is_long() -> Column:
    """Check whether a file is large enough that parsing should be split across tasks."""
    return F.length("raw_bytes") > LARGE_FILE_BYTES


def decode_files(files: DataFrame) -> DataFrame:
    """Add each file's `family`, `kind` and `lines`.

    Each byte is one Latin-1 character, so accents never shift an offset. Lines end with CRLF, CR
    or LF, and a trailing terminator does not produce an extra empty line.
    """
    lines = F.regexp_extract_all(
        F.decode("raw_bytes", "ISO-8859-1"), F.lit(_LINE_PATTERN)
    )
    # Exploding a single-element array leaves the rows unchanged but stops the optimizer from
    # inlining the expensive split into every filter and expression that references `lines`.
    return files.select(
        "*",
        names.file_family(F.col("file_name")).alias("family"),
        names.kind(F.col("file_name")).alias("kind"),
        F.explode_outer(F.array(lines)).alias("lines"),
    )


def explode_lines(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per line: `file_name`, `line_no`, `is_last`, `line_text`, `extra_columns`."""
    passthrough_columns = ["file_name", *extra_columns, "line_count"]
    # Use an outer explode: an inner one makes the optimizer add a filter that recomputes `lines`.
    return (
        decoded.withColumn("line_count", F.size("lines"))
        .select(
            *passthrough_columns,
            F.posexplode_outer("lines").alias("line_no", "line_text")
        )
        .where(F.col("line_no").isNotNull())
        .withColumn("is_last", F.col("line_no") == F.col("line_count") - 1)
        .drop("line_count")
    )


def explode_and_repartition_lines(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply `explode_lines`, repartitioning the lines of large files in blocks across all cores.

    This needs one scan for large files and one for the rest, so it applies only to input stored
    partitioned by `is_long`, where partition pruning ensures each file is read only once.
    """
    if "is_long" not in decoded.columns:
        return explode_lines(decoded, *extra_columns)
    lines = explode_lines(decoded, "is_long", *extra_columns)
    num_partitions = decoded.sparkSession.sparkContext.defaultParallelism
    block_id = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    large_file_lines = lines.where("is_long").repartition(
        num_partitions, "file_name", block_id
    )
    return lines.where("NOT is_long").union(large_file_lines)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Return every line of every file, untrimmed and with zero-based line numbers."""
    return explode_lines(decode_files(files)).select(
        "file_name", "line_no", "is_last", "line_text"
    )
