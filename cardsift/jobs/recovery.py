"""The recovery job: score transactions left unscored by failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, current_timestamp, lit

from cardsift.functions.validity import is_valid_score
from cardsift.operators.ordered import spread_preceding_totals
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.scoring import LinearModel, with_features, with_score
from cardsift.operators.statistics import Statistics
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import SCHEMAS, read_feed, read_models

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


def find_unscored_transactions(feed: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Return the transactions with no score in [0, 1] from any model, with ``n_failed_calls``."""
    has_valid_score = coalesce(is_valid_score(), lit(False))
    scored_ids = (
        prediction_log.filter(has_valid_score).select("transaction_id").distinct()
    )
    failure_counts = (
        prediction_log.filter(~has_valid_score)
        .groupBy("transaction_id")
        .agg(count_distinct("prediction_id").alias("n_failed_calls"))
    )
    unscored = deduplicate_transactions(feed).join(
        scored_ids, "transaction_id", "left_anti"
    )
    return unscored.join(failure_counts, "transaction_id", "left").fillna(
        {"n_failed_calls": 0}
    )


def recover_scores(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    statistics_path: str,
    models_path: str,
) -> DataFrame:
    """Score the feed's unscored transactions with the latest linear model and append to the log.

    Returns their ``transaction_id``, ``n_failed_calls``, ``model_id``, ``score`` and ``flagged``.
    If there is no model, the last three are null and the log is unchanged. The log itself tracks
    progress, so an interrupted or repeated run never appends a transaction twice.
    """
    feed = read_feed(spark, feed_path)
    prediction_log = spark.read.schema(SCHEMAS["prediction_log"]).parquet(log_path)
    unscored = materialize(find_unscored_transactions(feed, prediction_log))
    features = with_features(unscored, Statistics.load(spark, statistics_path))
    scored = with_score(features, LinearModel.newest(read_models(spark, models_path)))
    recovered = materialize(
        scored.select(
            "transaction_id", "n_failed_calls", "model_id", "score", "flagged"
        )
    )

    predictions = recovered.filter(is_valid_score()).withColumn("one", lit(1))
    if n_predictions := predictions.count():
        first_id = _find_unused_id_start(prediction_log, n_predictions)
        predictions = spread_preceding_totals(
            predictions, ["one"], ["transaction_id"], {"nth": (F.sum, "one")}
        )
        metadata_cols = {
            "prediction_id": coalesce("nth", lit(0)) + first_id,
            "scored_at": current_timestamp(),
        }
        predictions.withColumns(metadata_cols).select(
            prediction_log.columns
        ).write.parquet(log_path, "append")
    return recovered


def _find_unused_id_start(prediction_log: DataFrame, count: int) -> int:
    """Return the first of ``count`` unused ids, preferring negatives as the service's ids increase."""
    min_id, max_id = prediction_log.agg(
        F.min("prediction_id"), F.max("prediction_id")
    ).first()
    for start_id in (min(min_id or 0, 0) - count, (max_id or 0) + 1):
        if _LOWEST_ID <= start_id <= _HIGHEST_ID - count:
            return start_id
    raise OverflowError(f"the prediction log has no {count} free ids at either end")
