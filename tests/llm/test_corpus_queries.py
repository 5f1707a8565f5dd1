"""Tests for the built-in corpus queries on sample data, edge cases and empty tables."""

import html
import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import pytest
import sentencepiece

from cardsift.llm import queries
from tests.builders import read_rows
from tests.compare import assert_rows_equal, records, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus

PER_DOCUMENT_QUERIES = [
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.document_token_counts,
    queries.shard_manifest,
    queries.near_duplicate_classes,
    queries.mixture_usage,
    queries.document_licenses,
]
LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = records(queries.quality_scores(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert mean(row["predicted"] == labels[row["doc_id"]] for row in eval_rows) > 0.93


def test_language_accuracy_on_held_out_documents(spark, sample_dir, docs):
    rows = records(queries.document_languages(spark, sample_dir).filter("held_out"))
    assert mean(row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in rows) > 0.98


@pytest.mark.parametrize("query", [queries.quality_scores, queries.document_languages])
def test_held_out_labels_do_not_affect_results(spark, query, tmp_path_factory):
    def run_query(held_out_lang: str, held_out_quality: int) -> list[tuple]:
        rows = [
            (n, f"some text {'ab'[n % 2] * n}", "xy"[n % 2], n % 2)
            for n in range(1, 60)
        ]
        rows = [
            (*r[:2], held_out_lang, held_out_quality) if is_held_out(r[0]) else r
            for r in rows
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[row[:3] for row in rows],
            labels=[row[::3] for row in rows],
        )
        return sorted(collect_tuples(query(spark, data_dir)))

    assert run_query("x", 0) == run_query("z", 1)


def test_nearest_vectors(spark, sample_dir):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_rows(sample_dir, "embeddings")
    }
    expected = brute_force.top_k_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_rows_equal(queries.nearest_vectors(spark, sample_dir), expected)


def test_page_texts_extracts_article_content(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = page_html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert_rows_equal(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )


def test_benchmark_overlap(spark, sample_dir, docs):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    contamination = brute_force.compute_contamination(
        [row["text"] for row in docs.values()], items
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, ids) in zip(docs, contamination)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, docs, tokenizer_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / queries.TOKENIZER_FILE)
    )
    counts = {
        doc_id: len(tokenizer.encode(row["text"])) for doc_id, row in docs.items()
    }
    expected = [
        (doc_id, len(docs[doc_id]["text"].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_dir), expected)


def test_shard_manifest(spark, sample_dir, docs):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    encoded_texts = {doc_id: row["text"].encode() for doc_id, row in docs.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows_equal(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = Counter(row["shard"] for row in records(manifest_df))
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_near_duplicate_classes(spark, sample_dir, docs):
    edges = brute_force.find_jaccard_pairs(
        {doc_id: row["text"] for doc_id, row in docs.items()}
    )
    components_df = queries.near_duplicate_classes(spark, sample_dir).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        components_df, brute_force.smallest_reachable(docs, edges).items()
    )


def test_document_licenses(spark, sample_dir, docs):
    expected = []
    for doc_id, row in docs.items():
        matches = {
            start: label
            for phrase, label in LICENSE_LABELS.items()
            for start in brute_force.find_phrase_positions(row["text"], phrase)
        }
        labels = ",".join(sorted(set(matches.values())))
        first = min(matches, default=None)
        last = max(matches, default=None)
        expected.append((doc_id, len(matches), first, last, labels))
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert_rows_equal(licenses_df.drop("n_words", "labels", "score"), expected)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, query, tmp_path, tokenizer_dir):
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n - 2, text, ["aa", None][n % 2])
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        labels=[(0, 1), (1, None), (2, 0)],
        benchmark=[(1, "x"), (None, None)],
    )
    ids = sorted(row["doc_id"] for row in records(query(spark, data_dir)))
    assert ids == list(range(-2, 2 * len(EDGE_CASE_TEXTS) - 2))


def test_nearest_vectors_excludes_invalid_embeddings(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [3e38],
        [1.0, 1.0],
    ]
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors))
    assert_rows_equal(
        queries.nearest_vectors(spark, data_dir), [(0, 1, 6, 128 * 256 - 256)]
    )
