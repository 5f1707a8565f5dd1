"""Tests that top-k vector search is exact while reading few full-precision vectors."""

import math

import numpy as np
import pytest

from cardsift.llm.vector_search import VectorApproximationFile
from tests.builders import make_df
from tests.compare import assert_rows_equal, records
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

INTEGERS = "vec_id long, embedding array<long>"
FLOATS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("bits", [1, 6])
def test_handles_ties_duplicates_and_mixed_dimensions_across_blocks(spark, bits):
    rng = np.random.default_rng(0)
    vectors = [*rng.integers(-3, 4, (150, 6)).tolist(), *[[3, 3, -3, 0, 1, 2]] * 80]
    vectors += [[0] * 6, [], [9], [1] * 9, [10**8, 1], [10**8, 2]]
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    vectors_df = with_conflicting_columns(
        make_df(spark, INTEGERS, vectors_by_id.items())
    )
    result_df = VectorApproximationFile(vectors_df, bits).search(
        vectors_df, 5, True, block_vectors=40, block_queries=100
    )
    assert_rows_equal(
        result_df.drop("n_read"),
        brute_force.top_k_neighbors(vectors_by_id, vectors_by_id, 5),
    )


def test_reads_few_full_precision_vectors(spark):
    vectors_by_id = dict(
        enumerate(np.random.default_rng(1).normal(size=(2000, 32)).tolist())
    )
    vectors_df = make_df(spark, FLOATS, vectors_by_id.items())
    result_df = VectorApproximationFile(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), 5, skip_own=True
    )
    assert_rows_equal(
        result_df.drop("n_read"),
        brute_force.top_k_neighbors(vectors_by_id, range(0, 2000, 100), 5),
    )
    assert all(5 <= row["n_read"] < 100 for row in records(result_df))


def test_avoids_reading_every_duplicate_vector(spark):
    random_vectors = np.random.default_rng(2).integers(-50, 50, (300, 8)).tolist()
    vectors_by_id = dict(
        enumerate([*random_vectors, *[[60] * 8] * 600, [60] * 7 + [61]])
    )
    vectors_df = make_df(spark, INTEGERS, vectors_by_id.items())
    result_df = VectorApproximationFile(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), 5, skip_own=True
    )
    assert_rows_equal(
        result_df.drop("n_read"),
        brute_force.top_k_neighbors(vectors_by_id, range(0, 901, 100), 5),
    )
    assert all(row["n_read"] < 60 for row in records(result_df))


def test_skip_own_excludes_all_duplicates_of_query_row(spark):
    vectors_df = make_df(
        spark, INTEGERS, [(1, [2])] * 20 + [(2, [2])] + [(3, [2])] * 20
    )
    result_df = VectorApproximationFile(vectors_df).search(
        vectors_df.filter("vec_id = 1"), 3, skip_own=True
    )
    assert_rows_equal(
        result_df.drop("n_read"), [(1, 1, 2, 4), (1, 2, 3, 4), (1, 3, 3, 4)]
    )


def test_ignores_invalid_rows_and_returns_each_duplicate(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf, 0.0],
        [1e200, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 2.0]),
        *[(11, [2.0, 0.5])] * 2,
    ]
    vectors_df = make_df(spark, FLOATS, rows)
    result_df = VectorApproximationFile(vectors_df).search(
        vectors_df, 5, skip_own=True, block_vectors=1
    )
    assert_rows_equal(
        result_df.drop("n_read"), [(10, 1, 11, 3.0), (10, 2, 11, 3.0), (11, 1, 10, 3.0)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1])], [(1, [])]], ids=["empty", "alone", "no axes"]
)
def test_returns_no_neighbors_without_other_rows(spark, rows):
    vectors_df = make_df(spark, INTEGERS, rows)
    assert (
        VectorApproximationFile(vectors_df)
        .search(vectors_df, 3, skip_own=True)
        .isEmpty()
    )
