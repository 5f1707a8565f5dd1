"""Tests for the quality classifier's accuracy on unseen documents and probability calibration."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm.network import fit_mlp
from cardsift.llm.quality import fit_quality_model
from cardsift.llm.random_indexing import WordVectorConfig, compute_word_vectors
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)

WORD_SPACE = WordVectorConfig(n_rows=4096, dimensions=32)


def junk(random: Random, count: int) -> str:
    """Generate low-quality test text, deliberately corrupted in one of three ways."""
    clean_words = words(random, count)
    return random.choice(
        [
            "!! ".join(clean_words).upper(),
            " | ".join(clean_words),
            f"{clean_words[0]} " * count,
        ]
    )


def score_documents(docs, model) -> dict[int, float]:
    return dict(collect_tuples(docs.select("doc_id", model.score("text"))))


def test_classifies_unseen_documents_and_scores_edge_cases(spark):
    rng = Random(0)
    quality_flags = [doc_id % 4 != 0 for doc_id in range(600)]
    texts = [
        (prose if is_good else junk)(rng, rng.randint(30, 200))
        for is_good in quality_flags
    ]
    texts += [*EDGE_CASE_TEXTS, texts[1], prose(rng, 50) + " WORD!!" * 400_000]
    labels = [(doc_id, int(quality_flags[doc_id])) for doc_id in range(400)]
    labels += [(0, 0), (1, 0), (450, None), (451, 7), (None, 1), (9999, 0)]
    docs = with_conflicting_columns(
        table(spark, "documents", [*enumerate(texts), (3, texts[3])])
    )
    model = fit_quality_model(
        docs, table(spark, "labels", labels), WORD_SPACE, max_examples=300
    )

    scores = score_documents(docs, model)
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == quality_flags[doc_id]
                for doc_id in range(400, 600)
            ]
        )
        > 0.97
    )
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[600] == scores[601] and scores[len(texts) - 2] == scores[1]
    assert scores[len(texts) - 1] < 0.5


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    docs = documents(spark, ["the cat sleeps", "the dog sleeps", "we pay taxes"] * 5)
    vectors = compute_word_vectors(docs, WORD_SPACE)
    cat, dog, pay = vectors[WORD_SPACE.rows(pa.array(["cat dog pay"]))[0]]
    assert cat @ dog == pytest.approx(1) and cat @ pay < 0.6
    assert np.array_equal(
        vectors, compute_word_vectors(docs.repartition(4), WORD_SPACE)
    )


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 20))
    labels = (
        rng.random(12_000) < np.where(features[:, 0] * features[:, 1] > 0, 0.8, 0.2)
    ) * 1
    network = fit_mlp(features[:2000], labels[:2000])
    probabilities = network.probabilities(features[2000:])
    holdout_labels = labels[2000:]
    assert network.temperature > 1
    for mask in (probabilities < 0.4, probabilities > 0.6):
        assert (
            mask.sum() > 1000
            and abs(probabilities[mask].mean() - holdout_labels[mask].mean()) < 0.06
        )


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), table(spark, "labels", []), WORD_SPACE
    )
    assert score_documents(documents(spark, []), model) == {}
    assert score_documents(documents(spark, ["some text", None]), model) == {
        0: 0.5,
        1: 0.5,
    }
