"""Model training and scoring. Default dates assume 2023 history and a 2024 online feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, weekday

from cardsift.functions import utc
from cardsift.functions.validity import is_valid_amount
from cardsift.jobs.recovery import recover_scores
from cardsift.jobs.scoring import score_batch
from cardsift.models import experiments
from cardsift.models.focal import fit_focal
from cardsift.models.retraining import retrain_and_compare
from cardsift.models.scenarios import predict_scenarios
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.scoring import is_night
from cardsift.plans.features import feature_store_snapshots
from cardsift.plans.inputs import save_history_statistics
from cardsift.sources.scratch import save_table, create_scratch_folder
from cardsift.sources.tables import create_local_table, read_table, table_path

BACKTEST_START = date(2023, 7, 1)
TUNING_START = date(2023, 8, 1)
TEST_START = date(2023, 10, 1)
OLD_MODEL_CUTOFF = date(2024, 7, 1)
NEW_MODEL_CUTOFF = date(2024, 9, 1)

_SATURDAY = 5
_COEFFICIENTS_SCHEMA = (
    "n_rows bigint, intercept double, w_log_amount double, w_night double, w_weekend double, "
    "focal_loss double, n_iterations int"
)


def score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score every row in the arrivals table and return the prediction log."""
    return score_batch(
        read_table(spark, data_dir, "tx_arrivals"),
        save_history_statistics(spark, data_dir),
        table_path(data_dir, "model_versions"),
        create_scratch_folder(spark),
        "arrivals",
    )


def unscored_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill transactions that have no valid score into a copy of the prediction log."""
    log_path = f"{create_scratch_folder(spark)}/prediction_log"
    save_table(read_table(spark, data_dir, "prediction_log"), log_path)
    return recover_scores(
        spark,
        table_path(data_dir, "tx_online"),
        log_path,
        save_history_statistics(spark, data_dir),
        table_path(data_dir, "model_versions"),
    )


def focal_loss_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a focal loss model on amount, night and weekend features and save its coefficients."""
    feed = read_table(spark, data_dir, "tx_online")
    is_valid = (
        col("tx_fraud").isin(0, 1) & col("tx_datetime").isNotNull() & is_valid_amount()
    )
    features = {
        "w_log_amount": log1p("tx_amount"),
        "w_night": is_night().cast("double"),
        "w_weekend": (weekday(utc.to_date("tx_datetime")) >= _SATURDAY).cast("double"),
    }
    train_df = deduplicate_transactions(feed.filter(is_valid)).withColumns(features)
    fit = fit_focal(train_df.withColumnRenamed("tx_fraud", "label"), list(features))
    metrics = {
        "n_rows": fit.n_rows,
        "focal_loss": fit.loss,
        "n_iterations": fit.n_steps,
    }
    coefficients = create_local_table(
        spark, [metrics | (fit.weights or {})], _COEFFICIENTS_SCHEMA
    )
    return save_table(coefficients, f"{create_scratch_folder(spark)}/coefficients")


def classifier_train(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START
) -> DataFrame:
    """Train the baseline classifier and score the test period (by default, the last quarter)."""
    history = read_table(spark, data_dir, "tx_history")
    return experiments.train_baseline(history, test_from, create_scratch_folder(spark))


def classifier_search(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START
) -> DataFrame:
    """Run a hyperparameter search and return each candidate's test scores, marking the best."""
    history = read_table(spark, data_dir, "tx_history")
    return experiments.search_settings(history, test_from, create_scratch_folder(spark))


def classifier_for_targets(
    spark: SparkSession,
    data_dir: str,
    tune_from: date = TUNING_START,
    test_from: date = TEST_START,
) -> DataFrame:
    """Return test-period fraud flags at a threshold tuned to the false positive rate limit."""
    history = read_table(spark, data_dir, "tx_history")
    return experiments.train_for_targets(
        history, tune_from, test_from, create_scratch_folder(spark)
    )


def rolling_retrain_backtest(
    spark: SparkSession, data_dir: str, first_month: date = BACKTEST_START
) -> DataFrame:
    """Score the history from ``first_month`` onward, with and without monthly retraining."""
    history = read_table(spark, data_dir, "tx_history")
    return experiments.rolling_backtest(
        history, first_month, create_scratch_folder(spark)
    )


def scenario_classifier(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START
) -> DataFrame:
    """Return the actual and predicted scenario for each fraud in the test period."""
    history = read_table(spark, data_dir, "tx_history")
    return predict_scenarios(history, test_from, create_scratch_folder(spark))


def retrain_with_feedback(
    spark: SparkSession,
    data_dir: str,
    old_cutoff: date = OLD_MODEL_CUTOFF,
    new_cutoff: date = NEW_MODEL_CUTOFF,
) -> DataFrame:
    """Score the latest transactions with the previous model and one retrained with feedback."""
    return retrain_and_compare(
        read_table(spark, data_dir, "tx_online"),
        read_table(spark, data_dir, "feedback_reports"),
        feature_store_snapshots(spark, data_dir),
        old_cutoff,
        new_cutoff,
        create_scratch_folder(spark),
    )
