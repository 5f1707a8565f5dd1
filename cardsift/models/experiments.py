"""Training runs on raw history, each evaluated on a holdout set of later transactions.

Each run writes its artifacts under ``path``: the imputation ``statistics``, the ``classifier``, the
holdout ``scores`` and their ``metrics``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from cardsift.concurrency import run_concurrently
from cardsift.functions import utc
from cardsift.functions.utc import is_before
from cardsift.models.classifier import BASELINE, ModelSpec, FraudClassifier
from cardsift.models.examples import (
    HISTORY_FEATURES,
    build_history_examples,
    list_months,
)
from cardsift.operators.decisions import target_report
from cardsift.operators.ranking import curve_areas, tune_threshold
from cardsift.sources.scratch import materialize, save_table, scratch_scope
from cardsift.sources.tables import create_local_table

SEARCH_SPACE = (
    BASELINE,
    ModelSpec("logistic", {"regParam": 0.05, "elasticNetParam": 0.5}),
    ModelSpec("focal", {"gamma": 2.0}),
    ModelSpec(
        "forest", {"numTrees": 20, "maxDepth": 6, "minInstancesPerNode": 20, "seed": 1}
    ),
)


def _select_holdout_scores(scored: DataFrame, *score_cols: str) -> DataFrame:
    return scored.select(
        "transaction_id", "tx_datetime", col("label").alias("tx_fraud"), *score_cols
    )


def _fit_before(
    examples: DataFrame, day: date, candidate: ModelSpec = BASELINE
) -> FraudClassifier:
    return FraudClassifier.fit(
        examples.filter(is_before(day)), HISTORY_FEATURES, candidate
    )


@scratch_scope()
def train_baseline(raw: DataFrame, test_from: date, path: str) -> DataFrame:
    """Train on the examples before ``test_from`` and score the rest with the saved model."""
    spark = raw.sparkSession
    examples = build_history_examples(raw, test_from, f"{path}/statistics")
    _fit_before(examples, test_from).save(spark, f"{path}/classifier")
    classifier = FraudClassifier.load(spark, f"{path}/classifier")
    scored = classifier.score(examples.filter(~is_before(test_from)))
    return save_table(_select_holdout_scores(scored, "score"), f"{path}/scores")


def _ranking_key(metrics: Row) -> tuple[float, float, int]:
    """Return a sort key (higher is better), rounding AUCs so summation order cannot break ties."""
    return (
        round(metrics.pr_auc or 0, 12),
        round(metrics.roc_auc or 0, 12),
        -metrics.candidate_no,
    )


@scratch_scope()
def search_settings(
    raw: DataFrame,
    test_from: date,
    path: str,
    candidates: Sequence[ModelSpec] = SEARCH_SPACE,
) -> DataFrame:
    """Train every candidate and save the best on the holdout set, by PR AUC and then ROC AUC.

    Returns each holdout example's ``scores`` in candidate order, and the 1-based ``chosen_no``.
    """
    spark = raw.sparkSession
    examples = build_history_examples(raw, test_from, f"{path}/statistics")
    fit_tasks = [
        partial(_fit_before, examples, test_from, candidate) for candidate in candidates
    ]
    classifiers = run_concurrently(spark, *fit_tasks)

    score_cols = [f"score_{index}" for index in range(len(candidates))]
    scored = examples.filter(~is_before(test_from))
    for classifier, score_col in zip(classifiers, score_cols):
        scored = classifier.score(scored, score_col)
    scored = _select_holdout_scores(
        scored.withColumn("scores", array(*score_cols)), "scores"
    )
    scored = save_table(scored, f"{path}/scores")

    exploded = scored.select(
        col("tx_fraud").alias("label"), posexplode("scores")
    ).select((col("pos") + 1).alias("candidate_no"), col("col").alias("score"), "label")
    settings_rows = [
        {
            "candidate_no": candidate_no,
            "kind": candidate.kind,
            "settings": json.dumps(candidate.settings),
        }
        for candidate_no, candidate in enumerate(candidates, start=1)
    ]
    settings = create_local_table(
        spark, settings_rows, "candidate_no int, kind string, settings string"
    )
    metrics = settings.join(
        curve_areas(exploded, ["candidate_no"]), "candidate_no", "left"
    )
    chosen_no = max(
        save_table(metrics, f"{path}/metrics").collect(), key=_ranking_key
    ).candidate_no
    classifiers[chosen_no - 1].save(spark, f"{path}/classifier")
    return scored.withColumn("chosen_no", lit(chosen_no))


@scratch_scope()
def train_for_targets(
    raw: DataFrame, tune_from: date, test_from: date, path: str
) -> DataFrame:
    """Train, tune the threshold to the false positive rate limit, and test, on successive periods.

    Returns the tuning and test examples with ``phase``, ``score``, ``threshold`` and ``flagged``.
    The saved metrics compare each phase against the business targets.
    """
    spark = raw.sparkSession
    examples = build_history_examples(raw, tune_from, f"{path}/statistics")
    classifier = _fit_before(examples, tune_from)
    scored = materialize(classifier.score(examples.filter(~is_before(tune_from))))
    threshold = tune_threshold(scored.filter(is_before(test_from)))
    decisions = scored.withColumns(
        {
            "phase": when(is_before(test_from), "tune").otherwise("test"),
            "threshold": lit(threshold).cast("double"),
            "flagged": coalesce(col("score") >= lit(threshold), lit(False)),
        }
    )
    result = _select_holdout_scores(decisions, "phase", "score", "threshold", "flagged")
    saved_scores, _, _ = run_concurrently(
        spark,
        lambda: save_table(result, f"{path}/scores"),
        lambda: save_table(target_report(decisions, ["phase"]), f"{path}/metrics"),
        lambda: replace(classifier, threshold=threshold).save(
            spark, f"{path}/classifier"
        ),
    )
    return saved_scores


@scratch_scope()
def rolling_backtest(raw: DataFrame, first_month: date, path: str) -> DataFrame:
    """Backtest monthly retraining from ``first_month`` onward against a model frozen on that date.

    ``fresh_score`` comes from a model trained on all data before the example's month, and
    ``frozen_score`` from the first of those models. The metrics compare the two by month.
    """
    examples = build_history_examples(raw, first_month, f"{path}/statistics")
    test_df = examples.filter(~is_before(first_month))
    months = sorted({first_month, *list_months(test_df)})
    fit_tasks = [partial(_fit_before, examples, month) for month in months]
    classifiers = run_concurrently(raw.sparkSession, *fit_tasks)

    tx_month = utc.month_label("tx_datetime")
    monthly_scores = [
        classifier.score(test_df.filter(tx_month == f"{month:%Y-%m}"), "fresh_score")
        for month, classifier in zip(months, classifiers)
    ]
    score_cols = ["fresh_score", "frozen_score"]
    scored = classifiers[0].score(
        reduce(DataFrame.unionByName, monthly_scores), "frozen_score"
    )
    scored = save_table(_select_holdout_scores(scored, *score_cols), f"{path}/scores")

    id_cols = [tx_month.alias("tx_month"), col("tx_fraud").alias("label")]
    unpivoted = scored.unpivot(id_cols, score_cols, "model", "score")
    save_table(curve_areas(unpivoted, ["tx_month", "model"]), f"{path}/metrics")
    return scored
