"""Tests that the exact corpus queries match their reference SQL on sample data and edge cases."""

import math
from random import Random

import pytest

from cardsift.llm import queries, queries_sql
from tests.compare import assert_query_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, prose, write_corpus

SQL_BY_QUERY = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = Random(0)
    text, passage = prose(rng, 80), prose(rng, 14)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        text,
        text.upper(),
        replace_random_words(rng, text, 1),
        f"{text}, {passage}!",
    ]
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [math.inf], [3e38], [2.0]]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(texts, -2),
        benchmark=[
            (9, passage),
            (10, passage),
            (10, "Two three"),
            (None, "x"),
            (11, None),
            (12, "?"),
        ],
        embeddings=enumerate(vectors + [[1.0, 1.0]] * 60),
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query, sample_dir, odd_corpus):
    assert_query_matches_sql(spark, query, SQL_BY_QUERY[query], sample_dir, odd_corpus)
