"""Tests for trained models: out-of-time accuracy, saved artifacts and temporal data leakage."""

import math
from collections import Counter
from datetime import date, datetime
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark import SparkContext

from cardsift.concurrency import run_concurrently
from cardsift.models import experiments, focal
from cardsift.models.classifier import MODEL_KINDS, ModelSpec, FraudClassifier
from cardsift.models.focal import fit_focal
from cardsift.plans import features_sql, models
from cardsift.plans import sql_steps as sql
from cardsift.sources.tables import read_table
from tests.builders import make_df, read_rows, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    roc_auc,
    fetch_sql_rows,
    collect_tuples,
)

POINTS_SCHEMA = "x double, y double, label int"


def build_examples_sql(
    start_date: date, columns: str = "transaction_id, tx_datetime, tx_fraud"
) -> str:
    source_sql = f"({sql.repair_timestamps('train')}) WHERE tx_fraud IN (0, 1) AND tx_datetime >= '{start_date}'"
    return sql.with_ctes(f"SELECT {columns} FROM {source_sql}", **sql.TRAINING_CTES)


def compute_auc(
    rows: list[dict], score_col: str = "score", label_col: str = "tx_fraud"
) -> float:
    return roc_auc([row[score_col] for row in rows], [row[label_col] for row in rows])


def compute_amount_baseline_auc(start_date: date, data_dir: str) -> float:
    baseline_sql = build_examples_sql(
        start_date, f"coalesce({sql.valid_amount()}, 0), tx_fraud"
    )
    return roc_auc(*zip(*fetch_sql_rows(baseline_sql, data_dir)))


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def mean_focal_loss(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> float:
    fraud_prob = 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))
    true_class_prob = np.where(labels == 1, fraud_prob, 1 - fraud_prob)
    class_weight = np.where(labels == 1, 1 - labels.mean(), labels.mean())
    return float(
        np.mean(class_weight * (1 - true_class_prob) ** 2 * -np.log(true_class_prob))
    )


def generate_noisy_points(count: int) -> list[tuple]:
    rng = Random(0)
    labels = [int(rng.random() < 0.1) for _ in range(count)]
    return [(rng.gauss(2 * label, 1), rng.gauss(0, 1), label) for label in labels]


def test_focal_fit_minimizes_loss(spark, sample_dir):
    examples_sql = f"""
        SELECT ln(1 + tx_amount::DOUBLE), hour(tx_datetime) < 6, isodow(tx_datetime) > 5, tx_fraud
        FROM ({sql.DISTINCT_TRANSACTIONS})
        WHERE tx_fraud IN (0, 1) AND tx_datetime IS NOT NULL AND {sql.valid_amount()} > 0"""
    rows = np.array(fetch_sql_rows(examples_sql, sample_dir), dtype=float)
    loss_fn = partial(mean_focal_loss, features=rows[:, :-1], labels=rows[:, -1])
    [(n_rows, *weights, loss, _)] = collect_tuples(
        models.focal_loss_fit(spark, sample_dir)
    )
    assert n_rows == len(rows)
    assert loss == pytest.approx(loss_fn(np.array(weights)), rel=1e-9)
    perturbations = (
        np.random.default_rng(0).normal(size=(300, 4))
        * np.geomspace(1e-4, 0.3, 300)[:, None]
    )
    assert min(loss_fn(weights + delta) for delta in perturbations) > loss * (1 - 1e-7)


def test_focal_fit_handles_constant_feature_and_separable_classes(spark):
    points_df = make_df(
        spark, POINTS_SCHEMA, [(float(x), 1.0, int(x > 7)) for x in range(10)]
    )
    fit = fit_focal(points_df, ["x", "y"])
    assert fit.loss < 1e-9
    assert all(map(math.isfinite, fit.weights.values()))


def test_focal_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(focal, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_focal(make_df(spark, POINTS_SCHEMA, generate_noisy_points(100)), ["x", "y"])


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_classifier_balances_classes_and_round_trips_through_save_and_load(
    spark, tmp_path, kind
):
    points_df = make_df(spark, POINTS_SCHEMA, generate_noisy_points(600))
    classifier = FraudClassifier.fit(points_df, ["x", "y"], ModelSpec(kind))
    classifier.save(spark, str(tmp_path))
    scored_df = FraudClassifier.load(spark, str(tmp_path)).score(points_df)
    assert_rows_equal(scored_df, collect_tuples(classifier.score(points_df)))
    for label in (0, 1):
        predictions = [
            row["score"] >= 0.5 for row in records(scored_df) if row["label"] == label
        ]
        assert predictions.count(bool(label)) > 0.75 * len(predictions)


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_classifier_trained_on_single_class_returns_neutral_score(spark, kind):
    points_df = make_df(spark, POINTS_SCHEMA, [(1.0, 2.0, 0)])
    scored_df = FraudClassifier.fit(points_df, ["x", "y"], ModelSpec(kind)).score(
        points_df
    )
    assert_rows_equal(scored_df.select("score"), [(0.5,)])


def test_random_forest_is_independent_of_parallelism_and_partitioning(
    spark, tmp_path, monkeypatch
):
    points_df = make_df(spark, POINTS_SCHEMA, generate_noisy_points(300))
    scores = []
    for n_cores in (2, 50):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        forest_spec = ModelSpec("forest", {"numTrees": 3}, forest_tasks=3)
        classifier = FraudClassifier.fit(
            points_df.repartition(n_cores), ["x", "y"], forest_spec
        )
        scores.append(collect_tuples(classifier.score(points_df)))
    assert scores[0] == scores[1]
    classifier.save(spark, str(tmp_path))
    assert FraudClassifier.load(spark, str(tmp_path)).forest_tasks == 3


def test_baseline_classifier_outperforms_ranking_by_amount(spark, sample_dir):
    scored_df = models.classifier_train(spark, sample_dir)
    assert_matches_sql(
        scored_df.drop("score"), build_examples_sql(models.TEST_START), sample_dir
    )
    assert compute_auc(records(scored_df)) > compute_amount_baseline_auc(
        models.TEST_START, sample_dir
    )


def test_hyperparameter_search_selects_highest_average_precision(
    spark, sample_dir, tmp_path
):
    history_df = read_table(spark, sample_dir, "tx_history")
    rows = records(
        experiments.search_settings(history_df, models.TEST_START, str(tmp_path))
    )
    scores, labels = (
        np.array([row[name] for row in rows]) for name in ("scores", "tx_fraud")
    )
    avg_precisions = [
        average_precision(candidate_scores, labels) for candidate_scores in scores.T
    ]
    best_index = int(np.argmax(avg_precisions))
    assert {row["chosen_no"] for row in rows} == {best_index + 1}
    assert roc_auc(scores[:, best_index], labels) > compute_amount_baseline_auc(
        models.TEST_START, sample_dir
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics").select(
        "candidate_no", "pr_auc"
    )
    assert_rows_equal(metrics_df, enumerate(avg_precisions, start=1))
    assert FraudClassifier.load(spark, f"{tmp_path}/classifier").features


def test_tuned_threshold_is_lowest_within_fpr_limit(spark, sample_dir, tmp_path):
    history_df = read_table(spark, sample_dir, "tx_history")
    split_dates = models.TUNING_START, models.TEST_START
    rows = records(
        experiments.train_for_targets(history_df, *split_dates, str(tmp_path))
    )

    def compute_flag_rate(phase: str, label: int, threshold: float) -> float:
        subset = [
            row for row in rows if (row["phase"], row["tx_fraud"]) == (phase, label)
        ]
        return sum(row["score"] >= threshold for row in subset) / len(subset)

    [threshold] = {row["threshold"] for row in rows}
    next_lower_score = max(
        row["score"] for row in rows if row["phase"] == "tune" and not row["flagged"]
    )
    assert (
        compute_flag_rate("tune", 0, threshold)
        <= 0.05
        < compute_flag_rate("tune", 0, next_lower_score)
    )
    assert compute_flag_rate("test", 1, threshold) > 3 * compute_flag_rate(
        "test", 0, threshold
    )
    assert FraudClassifier.load(spark, f"{tmp_path}/classifier").threshold == threshold
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics").select("phase", "fpr")
    expected_fprs = [
        (phase, compute_flag_rate(phase, 0, threshold)) for phase in ("tune", "test")
    ]
    assert_rows_equal(metrics_df, expected_fprs)


def test_monthly_retraining_starts_from_frozen_model(spark, sample_dir):
    scored_df = models.rolling_retrain_backtest(spark, sample_dir)
    expected_sql = build_examples_sql(models.BACKTEST_START)
    assert_matches_sql(
        scored_df.drop("fresh_score", "frozen_score"), expected_sql, sample_dir
    )
    rows = records(scored_df)
    differing_rows = [row for row in rows if row["fresh_score"] != row["frozen_score"]]
    differing_months = {row["tx_datetime"].month for row in differing_rows}
    assert differing_months >= {8, 9, 10, 11, 12} and 7 not in differing_months
    assert compute_auc(rows, "fresh_score") > compute_amount_baseline_auc(
        models.BACKTEST_START, sample_dir
    )


def test_scenario_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    rows = records(models.scenario_classifier(spark, sample_dir))
    n_correct = sum(
        row["predicted_scenario"] == row["tx_fraud_scenario"] for row in rows
    )
    assert n_correct > max(Counter(row["tx_fraud_scenario"] for row in rows).values())


def test_retrained_model_is_evaluated_on_corrected_labels(spark, sample_dir):
    holdout_sql = f"""
        SELECT transaction_id, label, coalesce({sql.valid_amount()}, 0)
        FROM ({features_sql.CORRECTED_LABELS}) JOIN ({sql.DISTINCT_TRANSACTIONS}) USING (transaction_id)
        WHERE label IS NOT NULL AND tx_datetime >= '{models.NEW_MODEL_CUTOFF}'"""
    ids, labels, amounts = zip(*fetch_sql_rows(holdout_sql, sample_dir))
    scored_df = models.retrain_with_feedback(spark, sample_dir)
    assert_rows_equal(scored_df.select("transaction_id", "label"), zip(ids, labels))
    assert compute_auc(records(scored_df), "new_score", "label") > roc_auc(
        amounts, labels
    )


def test_retraining_does_not_leak_holdout_labels(spark, sample_dir, tmp_path):
    def relabel_holdout_row(row: dict) -> dict:
        is_holdout = (
            row["tx_datetime"] and row["tx_datetime"].date() >= models.NEW_MODEL_CUTOFF
        )
        return row | {"tx_fraud": 1} if is_holdout and row["tx_fraud"] == 0 else row

    def collect_scores(data_dir: str) -> list[tuple]:
        return sorted(
            collect_tuples(models.retrain_with_feedback(spark, data_dir).drop("label"))
        )

    modified_dir = write_tables(
        tmp_path,
        tx_online=map(relabel_holdout_row, read_rows(sample_dir, "tx_online")),
        feedback_reports=read_rows(sample_dir, "feedback_reports"),
    )
    results = run_concurrently(
        spark,
        partial(collect_scores, sample_dir),
        partial(collect_scores, modified_dir),
    )
    np.testing.assert_allclose(*results, rtol=1e-7)


def test_scores_do_not_depend_on_recent_labels_or_future_rows(
    spark, sample_dir, tmp_path
):
    def perturb_row(row: dict) -> dict:
        tx_datetime = row["tx_datetime"] or ""
        if "2023-10-01" <= tx_datetime < "2023-10-07":
            return row | {
                "tx_fraud": {"0": "1", "1": "0"}.get(row["tx_fraud"], row["tx_fraud"])
            }
        return (
            row | {"tx_amount": "1"}
            if tx_datetime.startswith(("2023-11", "2023-12"))
            else row
        )

    def collect_early_scores(data_dir: str) -> list[tuple]:
        rows = records(models.classifier_search(spark, data_dir))
        return sorted(
            row["scores"] for row in rows if row["tx_datetime"] < datetime(2023, 10, 7)
        )

    history_rows = read_rows(sample_dir, "tx_history")
    modified_dir = write_tables(tmp_path, tx_history=map(perturb_row, history_rows))
    original_scores, modified_scores = run_concurrently(
        spark,
        partial(collect_early_scores, sample_dir),
        partial(collect_early_scores, modified_dir),
    )
    assert len(original_scores) > 100
    np.testing.assert_allclose(modified_scores, original_scores, rtol=1e-7)


@pytest.mark.parametrize(
    "query",
    [
        models.focal_loss_fit,
        models.classifier_train,
        models.classifier_search,
        models.classifier_for_targets,
        models.rolling_retrain_backtest,
        models.scenario_classifier,
        models.retrain_with_feedback,
    ],
)
def test_training_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    run_query = partial(query, spark)
    edge_case_df, empty_df = run_concurrently(
        spark, partial(run_query, odd_dir), partial(run_query, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert empty_df.dropna().isEmpty()
    rows = records(edge_case_df)
    scores = [
        row[name]
        for row in rows
        for name in row
        if "score" in name or name == "focal_loss"
    ]
    scenarios = [
        row["predicted_scenario"] for row in rows if "predicted_scenario" in row
    ]
    assert scores or scenarios
    assert all(0 <= score <= 1 for score in np.ravel(scores))
    assert all(scenario > 0 for scenario in scenarios)
