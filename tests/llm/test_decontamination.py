"""Tests that decontamination matches benchmark passages exactly and leaves other data unchanged."""

from random import Random

import numpy as np
import pytest

from cardsift.llm import decontamination
from cardsift.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, "zero " + PASSAGE),
    (2, "Ünïcode short item"),
    (3, None),
    (4, "?!"),
    (None, "nameless"),
    (5, "item twelve"),
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(0)
    return [
        *EDGE_CASE_TEXTS,
        PASSAGE.upper().replace(" ", ",\n"),
        "one two three four five six seven eight nine",
        "ten eleven twelve",
        "one two three four five six seven eight nine TEN. Ünïcode-short-item twelve",
        "ünïcode short item",
        "nameless nameless, and nameless",
        f"{prose(rng, 500_000)} {PASSAGE}",
        *(prose(rng, 30) for _ in range(20)),
    ]


def assert_matches_brute_force(spark, texts: list, **kwargs) -> None:
    docs = with_conflicting_columns(documents(spark, texts))
    result_df = find_contamination(
        docs, table(spark, "benchmark", BENCHMARK_ITEMS), **kwargs
    )
    expected = brute_force.compute_contamination(texts, BENCHMARK_ITEMS)
    assert_rows_equal(
        result_df.drop("spans"), [(doc_id, *row) for doc_id, row in enumerate(expected)]
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 50], ids=["one part", "several parts"])
def test_contamination_matches_brute_force(spark, texts, part_bytes):
    assert_matches_brute_force(spark, texts, part_bytes=part_bytes)


def test_handles_ngram_hash_collisions(spark, texts, monkeypatch):
    def constant_window_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    assert_matches_brute_force(spark, texts)


def test_removes_contaminated_documents_or_spans_and_preserves_other_columns(spark):
    rows = [
        (1, f"é before: {PASSAGE}! é between nameless"),
        *[(2, "clean")] * 2,
        (None, None),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    contaminated_row, *clean_rows = collect_tuples(docs)
    assert_rows_equal(drop_contaminated(docs, benchmark_df), clean_rows)
    result_df = remove_contaminated_spans(docs, benchmark_df)
    assert_rows_equal(
        result_df, [(1, "é before: ! é between ", *contaminated_row[2:]), *clean_rows]
    )
    assert result_df.dtypes == docs.dtypes


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [PASSAGE]), table(spark, "benchmark", [])
    )
    assert_rows_equal(result_df, [(0, 12, 0, [], [])])
