"""Monitoring queries for business, model and service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import decisions, ranking, traffic
from cardsift.operators.fraud_reports import fraud_losses, label_balance
from cardsift.operators.prepare import repair_timestamps, prepare_training_rows
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table

# Approximate long-run fraud rate among labeled transactions.
BASELINE_FRAUD_RATE = 0.04

_MODEL_KEYS = ["model_id"]
_MODEL_MONTH_KEYS = ["model_id", "tx_month"]


def label_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the training rows by month."""
    return label_balance(
        repair_timestamps(
            prepare_training_rows(read_table(spark, data_dir, "tx_history"))
        )
    )


def fraud_loss_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical customer fraud losses by month and flag months over the loss limit."""
    train_df = repair_timestamps(
        prepare_training_rows(read_table(spark, data_dir, "tx_history"))
    )
    projected_df = train_df.select(
        "tx_datetime", "customer_id", "tx_amount", "tx_fraud"
    )
    return fraud_losses(materialize(projected_df))


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return decisions.get_labeled_scores(
        prediction_log, read_table(spark, data_dir, "tx_online")
    )


def _load_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    models = read_table(spark, data_dir, "model_versions")
    return decisions.with_fraud_flag(_load_labeled_scores(spark, data_dir), models)


def business_targets_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly false positives, false negatives and fraud losses per registered model."""
    return decisions.target_report(
        _load_flagged_scores(spark, data_dir), _MODEL_MONTH_KEYS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and shadow models on the transactions that both scored."""
    return decisions.compare_model_pairs(_load_flagged_scores(spark, data_dir))


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered model's recall by fraud scenario."""
    return decisions.scenario_recall(_load_flagged_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged model."""
    auc_df = ranking.curve_areas(_load_labeled_scores(spark, data_dir), _MODEL_KEYS)
    return auc_df.select("model_id", "n_fraud", "n_legit", "roc_auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact average precision and the fraud rate it depends on."""
    auc_df = ranking.curve_areas(_load_labeled_scores(spark, data_dir), _MODEL_KEYS)
    return auc_df.select("model_id", "fraud_share", "pr_auc")


def pr_auc_monthly_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's monthly average precision, reweighted to a fixed fraud rate."""
    labeled_scores = _load_labeled_scores(spark, data_dir)
    return ranking.rebalanced_pr_auc(
        labeled_scores, _MODEL_MONTH_KEYS, BASELINE_FRAUD_RATE
    )


def auc_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's monthly ROC AUC using quantile sketches."""
    return ranking.approximate_roc_auc(
        _load_labeled_scores(spark, data_dir), _MODEL_MONTH_KEYS
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged model's true and false positives at thresholds in steps of 1%."""
    return ranking.threshold_grid(_load_labeled_scores(spark, data_dir), _MODEL_KEYS)


def threshold_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged model's lowest threshold within the false positive rate limit."""
    return ranking.operating_points(_load_labeled_scores(spark, data_dir), _MODEL_KEYS)


def threshold_for_loss_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold within the loss limit, and its FPR, per model and month."""
    return ranking.loss_limit_points(
        _load_labeled_scores(spark, data_dir), _MODEL_MONTH_KEYS
    )


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's class-weighted focal loss."""
    return ranking.focal_losses(_load_labeled_scores(spark, data_dir), _MODEL_KEYS)


def peak_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's peak traffic with its planned capacity."""
    feed = read_table(spark, data_dir, "tx_online")
    return traffic.daily_peaks(feed, read_table(spark, data_dir, "holiday_dates"))


def scoring_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring latency quantiles per model and month."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return traffic.scoring_latency(
        prediction_log, read_table(spark, data_dir, "tx_online")
    )
