"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is checkpointed to Parquet, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm import decontamination, language_id, sharding
from cardrecon.llm.near_duplicates.classes import drop_near_duplicates
from cardrecon.llm.queries import NUM_SHARDS, read_table, standard_mix
from cardrecon.storage.scratch import job_scope, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those with no text or letters.

    Candidate languages come from the documents' `lang` tags, and `source` is used as the host. If
    either is null, the remaining signals are used. Retained rows are unchanged.
    """
    model = language_id.fit(docs, F.col("lang"))
    predictions = language_id.identify_languages(
        docs, model, F.col("lang"), [F.col("source")]
    )
    return language_id.filter_by_language(docs, predictions)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster.

    Clusters are connected components at a five-word shingle similarity threshold of 0.8.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip matching passages from the rest.

    `n_chars` is recomputed for modified texts. All other rows, including null texts, are unchanged.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark_df, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mix.

    Upsampled copies keep their `doc_id`. A null source is treated as a separate source, and
    documents without words are dropped.
    """
    return standard_mix(docs).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, a `shard` and a `slot` in it, balancing shards by bytes."""
    return sharding.with_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sharded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_scratch_path(spark, name)
        with job_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
