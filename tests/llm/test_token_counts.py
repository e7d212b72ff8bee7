import base64
import os
import random

import pytest
import sentencepiece
import tiktoken
import tokenizers

from cardrecon.llm import queries
from cardrecon.llm.token_counts import with_token_counts
from tests.llm.made_up import (
    collect_by_id,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TIKTOKEN_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_reference_token_counter(tokenizer_file: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    if tokenizer_file.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    if tokenizer_file.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        encoding = tiktoken.Encoding(
            tokenizer_file,
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: len(encoding.encode_ordinary(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_chunk_boundary_texts() -> list[str]:
    """Build texts with chunk boundaries in repeats, special tokens and multi-byte characters."""
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        " " * 40,
        "\n",
        "a" * 70,
        "=" * 33,
        "the",
        "'ll",
        "é",
        "😀",
        "①",
        "▁",
    ]
    fragments += ["<s>", "<|endoftext|>", "12345", "日本語", " word", "\x00", "\xa0"]
    mixed_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(60)]
    repetitive_texts = [
        "a" * 5001,
        " " * 3000,
        "ab" * 1500,
        "x" + "-" * 2000,
        "😀" * 700,
        "z" * 201,
    ]
    return [
        *mixed_texts,
        *repetitive_texts,
        generate_text(0, 2000),
        generate_text(1, 200) + "." * 900 + generate_text(2, 200),
    ]


@pytest.mark.parametrize(
    "file",
    [SENTENCEPIECE_FILE, "byte_bpe_50k.json", "word_bpe_49k.json", *TIKTOKEN_FILES],
)
def test_chunked_token_counts_match_full_text_counts(spark, file):
    texts = make_chunk_boundary_texts()
    count_tokens = make_reference_token_counter(file)
    rows_by_id = collect_by_id(
        with_token_counts(
            create_documents_df(spark, texts), file, chunk_chars=200, overlap_chars=40
        )
    )
    assert [rows_by_id[n].n_tokens for n in range(len(texts))] == list(
        map(count_tokens, texts)
    )


@pytest.mark.parametrize("file", [SENTENCEPIECE_FILE, TIKTOKEN_FILES[0]])
def test_ordinary_text_chunks_align_in_one_pass(spark, file):
    counts_df = with_token_counts(
        create_documents_df(spark, [generate_text(0, 5000)]), file, chunk_chars=1000
    )
    assert (
        len(
            {
                path.rsplit("/", 2)[1]
                for path in counts_df.inputFiles()
                if "totals" in path
            }
        )
        == 1
    )


def test_query_counts_tokens_for_all_documents(spark, sample_dir, sample_docs):
    count_tokens = make_reference_token_counter(SENTENCEPIECE_FILE)
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            count_tokens(doc.text),
            count_tokens(doc.text) > 4096,
        )
        for doc in sample_docs.collect()
    ]
    assert to_sorted_tuples(
        queries.token_counts(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    count_tokens = make_reference_token_counter(SENTENCEPIECE_FILE)
    result_df = with_token_counts(
        odd_docs.selectExpr("*", "'old' AS N_TOKENS"), SENTENCEPIECE_FILE
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (*r, count_tokens(r.text)) for r in odd_docs.collect()
    )
    assert with_token_counts(no_docs, SENTENCEPIECE_FILE).collect() == []
