"""Tests that the vectorized helpers match pure Python implementations on arbitrary input."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cardsift.llm.arrays import split_by_weight
from cardsift.llm.components import connected_components
from cardsift.llm.sequences import RANGE_CHUNK_SIZE, explode_range, permute_index
from cardsift.llm.words import (
    ALPHANUMERIC_BYTE_CLASSES,
    WHITESPACE_BYTE_CLASSES,
    split_words,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text() | st.text("aZ9 \t\n\x1c,É中"), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_tokenization(texts):
    reference_splitters = {
        WHITESPACE_BYTE_CLASSES: brute_force.spaced_words,
        ALPHANUMERIC_BYTE_CLASSES: brute_force.alphanumeric_words,
    }
    for byte_classes, reference_split in reference_splitters.items():
        words = split_words(
            pa.array(["skipped", *texts], pa.string())[1:], byte_classes
        )
        tokens = words.vocabulary.take(words.ids).to_pylist()
        for text, begin, end in zip(texts, words.bounds, words.bounds[1:]):
            assert [word.decode() for word in tokens[begin:end]] == reference_split(
                text
            )
            for word, byte_offset in zip(tokens[begin:end], words.starts[begin:end]):
                assert text.encode().lower().startswith(word, byte_offset)


@given(st.lists(st.integers(0, 30)))
@settings(deadline=None, database=None)
def test_split_by_weight_covers_all_items_within_limit(weights):
    parts = [weights[part] for part in split_by_weight(np.array(weights, int), 10)]
    assert sum(parts, []) == weights
    assert all(sum(part[1:]) <= 10 for part in parts)


def test_permute_index_is_bijective_for_every_size_and_varies_by_key(spark):
    sizes = [1, 2, 3, 64, 97, RANGE_CHUNK_SIZE + 5]
    indexes_df = explode_range(
        make_df(spark, "n long", [(n,) for n in [0, *sizes]]), col("n"), "index"
    )
    permuted_cols = [
        permute_index(col("index"), col("n"), lit(key)).alias(key) for key in "ab"
    ]
    rows = sorted(collect_tuples(indexes_df.select("n", "index", *permuted_cols)))
    assert len(rows) == sum(sizes)
    for size in sizes:
        _, indexes, permuted_a, permuted_b = zip(
            *(row for row in rows if row[0] == size)
        )
        assert (
            list(indexes)
            == sorted(permuted_a)
            == sorted(permuted_b)
            == list(range(size))
        )
    assert (
        permuted_a != permuted_b and abs(np.corrcoef(indexes, permuted_a)[0, 1]) < 0.1
    )


def test_connected_components_handles_long_chain_hub_and_self_loops(spark):
    chain = Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (300, 300),
    ]
    roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, "a long, b long", edges * 2))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
