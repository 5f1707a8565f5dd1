"""Evaluate logged predictions against the bank's labels at each model's deployed threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardsift.functions import utc
from cardsift.functions.validity import is_valid_score, amount_or_null
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.targets import (
    FALSE_ALARM_PERCENT,
    MISSED_FRAUDS_PER_100,
    MONTHLY_LOSS_LIMIT,
)

UNKNOWN_SCENARIO = -1


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the predictions with a valid score and a non-null ``transaction_id``."""
    return prediction_log.filter(is_valid_score() & col("transaction_id").isNotNull())


def get_latest_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` for each model and transaction."""
    latest_score = max_by("score", struct("scored_at", "prediction_id")).alias("score")
    return (
        filter_valid_predictions(prediction_log)
        .groupBy("model_id", "transaction_id")
        .agg(latest_score)
    )


def get_labeled_scores(prediction_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest scores of bank-labelled transactions, with month, amount and scenario."""
    labeled = deduplicate_transactions(feed.filter(col("tx_fraud").isin(0, 1)))
    matched = get_latest_scores(prediction_log).join(labeled, "transaction_id")
    return matched.select(
        "model_id",
        "transaction_id",
        "score",
        col("tx_fraud").alias("label"),
        utc.month_label("tx_datetime").alias("tx_month"),
        "tx_amount",
        "tx_fraud_scenario",
    )


def with_fraud_flag(scored: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Keep the scores of registered models and set ``flagged`` at or above the model's threshold."""
    registered = scored.join(model_versions.select("model_id", "threshold"), "model_id")
    return registered.withColumn("flagged", col("score") >= col("threshold")).drop(
        "threshold"
    )


def _missed_amount() -> Column:
    is_missed = (col("label") == 1) & ~col("flagged")
    return coalesce(F.sum(when(is_missed, amount_or_null())), lit(0.0))


def target_report(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix per ``keys`` and check each of the three business targets.

    ``decisions`` must have ``label``, ``flagged`` and ``tx_amount`` columns.
    """
    is_fraud = col("label") == 1
    flagged = col("flagged")
    fp = count_if(~is_fraud & flagged)
    fn = count_if(is_fraud & ~flagged)
    counts = decisions.groupBy(*keys).agg(
        count_if(is_fraud & flagged).alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        count_if(~is_fraud & ~flagged).alias("tn"),
        coalesce(try_divide(fp, count_if(~is_fraud)), lit(0.0)).alias("fpr"),
        try_divide(fn * 100, count("*")).alias("missed_per_100"),
        _missed_amount().alias("missed_amount"),
    )
    return counts.withColumns(
        {
            "fpr_ok": col("fpr") < FALSE_ALARM_PERCENT / 100,
            "missed_ok": col("missed_per_100") <= MISSED_FRAUDS_PER_100,
            "loss_ok": col("missed_amount") <= MONTHLY_LOSS_LIMIT,
        }
    )


def scenario_recall(decisions: DataFrame) -> DataFrame:
    """Compute recall and the total amount of missed fraud for each model and fraud scenario."""
    scenario = coalesce("tx_fraud_scenario", lit(UNKNOWN_SCENARIO)).alias("scenario")
    frauds = decisions.filter(col("label") == 1).groupBy("model_id", scenario)
    return frauds.agg(
        count("*").alias("n_frauds"),
        count_if("flagged").alias("n_caught"),
        (count_if("flagged") / count("*")).alias("recall"),
        _missed_amount().alias("missed_amount"),
    )


def compare_model_pairs(decisions: DataFrame) -> DataFrame:
    """For each pair of models, count the shared transactions that only one of them flagged.

    Transactions are pre-aggregated by their combination of decisions, which has at most one entry
    per registered model. Pairs are then generated for those few combinations, not per transaction.
    """
    combination_counts = (
        decisions.groupBy("transaction_id", "label")
        .agg(sort_array(collect_list(struct("model_id", "flagged"))).alias("verdicts"))
        .groupBy("verdicts", "label")
        .count()
    )
    higher_id_models = F.filter(
        "verdicts", lambda other: other["model_id"] > col("a.model_id")
    )
    pairs = combination_counts.withColumn("a", explode("verdicts")).withColumn(
        "b", explode(higher_id_models)
    )

    def count_flagged_only_by(model: str, other_model: str, label: int) -> Column:
        condition = (
            col(f"{model}.flagged")
            & ~col(f"{other_model}.flagged")
            & (col("label") == label)
        )
        return F.sum(when(condition, col("count")).otherwise(0))

    pair_keys = [col("a.model_id").alias("model_a"), col("b.model_id").alias("model_b")]
    return pairs.groupBy(*pair_keys).agg(
        F.sum("count").alias("n_shared"),
        count_flagged_only_by("a", "b", label=1).alias("caught_only_a"),
        count_flagged_only_by("b", "a", label=1).alias("caught_only_b"),
        count_flagged_only_by("a", "b", label=0).alias("false_only_a"),
        count_flagged_only_by("b", "a", label=0).alias("false_only_b"),
    )


def with_logged_decision(
    prediction_log: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Add each prediction's ``log_date`` and the ``decision`` implied by its score."""
    decision = (
        when(~is_valid_score(), "failed")
        .when(col("threshold").isNull(), "unknown_model")
        .when(col("score") >= col("threshold"), "decline")
        .otherwise("approve")
    )
    predictions = prediction_log.join(
        model_versions.select("model_id", "threshold"), "model_id", "left"
    )
    log_date = utc.to_date("scored_at").alias("log_date")
    return predictions.select(
        *prediction_log.columns, log_date, decision.alias("decision")
    )
