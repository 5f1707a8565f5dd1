"""Tests for CRF forward-backward inference and document- and span-level language identification."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from cardsift.llm.crf import ForwardBackward
from cardsift.llm.language import LanguageModel, fit_language_model, filter_by_language
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(0)
    languages = ["aa"] * 150 + ["bb"] * 30 + ["cc"] * 30
    rows = [
        (doc_id, prose(rng, 60, lang), lang) for doc_id, lang in enumerate(languages)
    ]
    rows += [rows[0]] * 100 + [
        (None, prose(rng, 9), None),
        (1, None, "dd"),
        (2, "1 2", "dd"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    return fit_language_model(docs, max_examples=50)


def predict_languages(spark, model: LanguageModel, texts: list) -> list[dict]:
    predictions_df = documents(spark, texts).select("doc_id", model.identify("text"))
    return [prediction for _, prediction in sorted(collect_tuples(predictions_df))]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for rows in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(rows))]
        weights = np.exp([scores[rows, path].sum() for path in paths])
        weights *= np.exp(
            [sum(transitions[pair] for pair in pairwise(path)) for path in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    forward_backward = ForwardBackward(scores, lengths, transitions)
    assert np.allclose(forward_backward.marginals(), marginals)
    assert np.allclose(forward_backward.expected_transitions(), transition_counts)


def test_identifies_unseen_texts_case_insensitively(spark, model):
    rng, languages = Random(1), list(SYLLABLES) * 40
    texts = [prose(rng, rng.randint(2, 40), lang) for lang in languages]
    predictions = predict_languages(
        spark, model, texts + [text.title() for text in texts]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [prediction["lang"] for prediction in predictions] == languages * 2
    assert all(0.5 < prediction["score"] <= 1 for prediction in predictions)


def test_labels_language_spans_in_code_switched_text(spark, model):
    rng = Random(2)
    parts = [prose(rng, 10, "cc"), prose(rng, 30, "bb"), prose(rng, 10, "aa")]
    [prediction] = predict_languages(spark, model, [" 42, ".join(parts)])
    assert (prediction["lang"], prediction["score"]) == (
        "bb",
        pytest.approx(0.6, abs=0.02),
    )
    spans = [(span["lang"], span["n_words"]) for span in prediction["spans"]]
    assert spans == [("cc", 10), ("bb", 30), ("aa", 10)]
    assert prediction["spans"][1]["first_byte"] == len(parts[0].encode()) + 5
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_and_very_long_texts(spark, model):
    rng = Random(3)
    long_text = f"{prose(rng, 20_000, 'aa')} {prose(rng, 180_000, 'cc')}"
    texts = [*EDGE_CASE_TEXTS, "😀 — ½", "ka" * 10**5, long_text]
    *edge_case_preds, symbols_pred, single_word_pred, long_text_pred = (
        predict_languages(spark, model, texts)
    )
    assert (
        edge_case_preds[:4] + [symbols_pred]
        == [{"lang": "und", "score": 0.0, "spans": []}] * 5
    )
    assert all(
        prediction["lang"] in model.languages for prediction in edge_case_preds[4:]
    )
    assert single_word_pred["lang"] == "aa"
    assert (long_text_pred["lang"], long_text_pred["score"]) == (
        "cc",
        pytest.approx(0.9, abs=0.01),
    )


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    rng = Random(4)
    mixed_text = " ".join(prose(rng, 20, lang) for lang in SYLLABLES)
    rows = [
        *[(1, prose(rng, 20))] * 2,
        (None, prose(rng, 20, "bb")),
        (3, mixed_text),
        (4, None),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    assert_rows_equal(filter_by_language(docs, model), collect_tuples(docs)[:3])
    assert_rows_equal(
        filter_by_language(docs, model, ["bb"]), collect_tuples(docs)[2:3]
    )


def test_logs_languages_whose_texts_exceed_sample_size_limit(spark, caplog):
    rng = Random(5)
    rows = [(1, prose(rng, 20), "aa"), (2, prose(rng, 900, "bb"), "bb")]
    model = fit_language_model(table(spark, "documents", rows), max_sample_bytes=2000)
    assert model.languages == ("aa",)
    assert "1 of 2 languages are not learned" in caplog.text


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, model, ["words"]) == [
        {"lang": "und", "score": 0.0, "spans": []}
    ]
    assert (
        filter_by_language(documents(spark, ["words", "123", None]), model).count() == 1
    )
