"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from cardsift.llm import shingles
from cardsift.llm.jaccard import JaccardJoin, drop_near_duplicates
from cardsift.llm.prefix_filters import Tile
from tests.compare import assert_rows_equal, records, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Duplicates, a near-threshold cluster, a similarity chain, a shared passage and edge cases."""
    rng = Random(1)
    base_text = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 80)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text, base_text.upper(), base_text.replace(" ", "\n ")] * 8,
        *(replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(70)),
        *(f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(40)),
        *(prose(rng, rng.randint(1, 50)) for _ in range(40)),
        *(" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(50)),
        *chain,
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))


def expected_clusters(
    texts: dict, threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list:
    pairs = brute_force.find_jaccard_pairs(texts, threshold, width)
    roots = brute_force.smallest_reachable(texts, pairs)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    shingle_sets = {
        key: brute_force.word_ngrams(brute_force.spaced_words(texts[key]), width)
        for key in texts
    }
    return [(key, len(shingle_sets[key]), roots[key], degrees[key]) for key in texts]


def test_results_are_exact_when_groups_span_many_blocks(
    spark, texts, without_broadcasts
):
    join = JaccardJoin(with_conflicting_columns(documents(spark, texts)), block_sets=4)
    expected = expected_clusters(texts)
    assert_rows_equal(join.classes(), expected)
    assert_rows_equal(
        join.components(), [(doc_id, 1, root) for doc_id, _, root, _ in expected]
    )
    representatives = {row["representative"] for row in records(join.membership)}
    expected_pairs = brute_force.find_jaccard_pairs(
        {doc_id: texts[doc_id] for doc_id in representatives}
    )
    assert 0.75 in expected_pairs.values()
    assert_rows_equal(
        join.pairs(),
        [(*pair, similarity) for pair, similarity in expected_pairs.items()],
    )


@pytest.mark.parametrize("threshold, width", [(Fraction(3, 10), 2), (Fraction(1), 5)])
def test_custom_thresholds_and_shingle_widths(spark, texts, threshold, width):
    join = JaccardJoin(documents(spark, texts), float(threshold), width)
    assert_rows_equal(join.classes(), expected_clusters(texts, threshold, width))


@pytest.fixture
def shipped(spark, monkeypatch):
    """Return an accumulator that counts the shingle sets sent to tiles."""
    set_count = spark.sparkContext.accumulator(0)
    original_summary = Tile.summary

    def counting_summary(tile: Tile):
        set_count.add(len(tile.doc_ids))
        return original_summary(tile)

    monkeypatch.setattr(Tile, "summary", counting_summary)
    return set_count


def test_work_is_linear_for_near_duplicates_and_templated_documents(spark, shipped):
    rng = Random(4)
    base_text = prose(rng, 100)
    template = prose(rng, 84)
    corpus = [replace_random_words(rng, base_text, 1) for _ in range(400)]
    corpus += [f"{template} {prose(rng, 20)}" for _ in range(400)]
    components_df = JaccardJoin(documents(spark, corpus), block_sets=8).components()
    assert_rows_equal(
        components_df, [(doc_id, 1, doc_id * (doc_id >= 400)) for doc_id in range(800)]
    )
    assert 400 <= shipped.value <= 5 * 400


def test_edges_of_equivalent_documents_are_counted_via_one_representative(
    spark, shipped
):
    rng = Random(5)
    form, hub_text, template = (prose(rng, 84) for _ in range(3))
    similar_texts = [f"{form} serial{i % 200}" for i in range(250)]
    similar_texts += [f"issue{i} {form} page{i}" for i in range(50)]
    # These variants are too dissimilar to match each other, but all of group "a" match hub_text.
    dissimilar_texts = [
        passage + "".join(f" {group}{i}x{pos}" for pos in range(20))
        for group, passage in (("a", hub_text), ("b", template))
        for i in range(30)
    ]
    corpus = [
        *similar_texts,
        *dissimilar_texts,
        dissimilar_texts[-1],
        hub_text,
        replace_random_words(rng, form, 1),
    ]
    texts_by_id = dict(zip(rng.sample(range(1000), len(corpus)), corpus))
    join = JaccardJoin(documents(spark, texts_by_id), block_sets=8)
    assert_rows_equal(join.classes(), expected_clusters(texts_by_id))
    assert shipped.value <= 15


def test_very_long_texts_are_compared_without_truncation(spark):
    rng = Random(2)
    prefix = prose(rng, 200_000)
    suffix = prose(rng, 200_000)
    long_texts = {
        1: f"{prefix} {suffix}",
        2: f"{prefix} and {suffix}",
        3: f"{prefix} {suffix[::-1]}",
    }
    assert_rows_equal(
        JaccardJoin(documents(spark, long_texts)).classes(),
        expected_clusters(long_texts),
    )


def test_shared_shingles_are_counted_across_partitions_and_buckets(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(shingles, "BUCKET_POSTINGS", 50)
    monkeypatch.setattr(shingles, "MIN_BUCKETS", 2)
    shingle_sets = {
        key: brute_force.word_ngrams(brute_force.spaced_words(texts[key]), 5)
        for key in texts
    }
    doc_freq = Counter(
        shingle for ngrams in shingle_sets.values() for shingle in ngrams
    )
    shared_counts = {
        key: sum(doc_freq[shingle] > 1 for shingle in ngrams)
        for key, ngrams in shingle_sets.items()
    }
    result_df = shingles.count_shared_shingles(
        documents(spark, texts).repartition(5), 5, 0
    )
    assert_rows_equal(result_df, [entry for entry in shared_counts.items() if entry[1]])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = Random(3)
    base_text = prose(rng, 100)
    other_text = prose(rng, 30)
    rows = [
        (5, base_text),
        (5, base_text),
        (6, replace_random_words(rng, base_text, 1)),
        (7, base_text),
        (8, "short"),
    ]
    rows += [(8, other_text), (9, None), (10, None), (11, ""), (None, base_text)]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        (5, base_text),
        (8, other_text),
        (9, None),
        (10, None),
        (11, ""),
        (None, base_text),
    }
    assert Counter(row[:2] for row in collect_tuples(deduplicated_df)) == Counter(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()
