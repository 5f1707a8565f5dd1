"""Tests that token counts match the tokenizer and that caching avoids re-encoding any text."""

import os
from pathlib import Path
from random import Random

import pytest
import sentencepiece
import tokenizers

from cardsift.llm.token_counts import Tokenizer, count_tokens
from tests.builders import get_file_mtimes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pieces_path(tokenizer_dir) -> Path:
    return tokenizer_dir / "piece_bpe_32k.model"


def expected_token_counts(model_path: Path, rows: list[tuple]) -> list[tuple]:
    processor = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model_path))
    return [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    ]


def test_each_distinct_text_is_encoded_once_regardless_of_doc_id(
    spark, pieces_path, tmp_path
):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS * 2, *["a copy"] * 30, prose(Random(0), 100_000)])
    )
    rows += [
        (-1, "a copy"),
        (-1, "a copy"),
        (-1, "same id"),
        (None, "no id"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows)).repartition(3)
    counts_df = count_tokens(docs, Tokenizer.from_file(pieces_path), str(tmp_path))
    assert_rows_equal(counts_df, expected_token_counts(pieces_path, rows))
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_subsequent_runs_append_only_cache_misses(
    spark, pieces_path, tmp_path, without_broadcasts
):
    tokenizer = Tokenizer.from_file(pieces_path)
    cache_dir = str(tmp_path)
    texts = [f"text number {i}" for i in range(10)]
    count_tokens(documents(spark, texts), tokenizer, cache_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = count_tokens(documents(spark, texts[::-1]), tokenizer, cache_dir)
    assert_rows_equal(
        rerun_df, expected_token_counts(pieces_path, list(enumerate(texts[::-1])))
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    texts += ["new", "new"]
    incremental_df = count_tokens(documents(spark, texts), tokenizer, cache_dir)
    assert_rows_equal(
        incremental_df, expected_token_counts(pieces_path, list(enumerate(texts)))
    )
    assert spark.read.parquet(cache_dir).count() == 11


def test_cache_is_keyed_by_tokenizer(spark, tokenizer_dir, pieces_path, tmp_path):
    text = "Disagreement on 1234567890 <|endoftext|>"
    path = tokenizer_dir / "byte_bpe_50k.json"
    docs = documents(spark, [text])
    count_tokens(docs, Tokenizer.from_file(pieces_path), str(tmp_path))
    expected_encoding = tokenizers.Tokenizer.from_file(str(path)).encode(
        text, add_special_tokens=False
    )
    counts_df = count_tokens(docs, Tokenizer.from_file(path), str(tmp_path))
    assert_rows_equal(counts_df, [(0, len(text), len(expected_encoding.ids))])


def test_empty_input_returns_no_counts(spark, pieces_path, tmp_path):
    tokenizer = Tokenizer.from_file(pieces_path)
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).isEmpty()
