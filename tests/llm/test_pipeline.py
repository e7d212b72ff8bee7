from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import DOCUMENT_SCHEMA, create_df, generate_text

BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir, odd_docs):
    texts_by_id = {
        100: "12345 67890",
        101: generate_text(201, 100) + " again",
        102: f"{generate_text(102, 100)} {BENCHMARK_TEXT}",
        103: f"{generate_text(103, 900)} {BENCHMARK_TEXT}",
    }
    texts_by_id |= {doc_id: generate_text(doc_id, 100) for doc_id in range(200, 260)}
    rows = [(doc_id, text, "en", "b") for doc_id, text in texts_by_id.items()]
    docs_df = odd_docs.unionByName(
        create_df(spark, rows, DOCUMENT_SCHEMA), allowMissingColumns=True
    )
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == odd_docs.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        rows = docs_df.collect()
        dropped_ids.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{3, 4, 5, 100}, {2, 201}, {102}, set(), set()]
    assert [row.text for row in rows if row.doc_id == 103] == [
        f"{generate_text(103, 900)} "
    ] * 2
    assert set(Counter(row.text for row in rows).values()) <= {1, 2}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_corpus_produces_no_shards(spark, data_dir, no_docs):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert sharded_df.columns == [*no_docs.columns, "shard", "slot"]
    assert sharded_df.collect() == []
