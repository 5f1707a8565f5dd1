"""Throughput and latency metrics for the online service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    get,
    min_by,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from cardsift.functions import utc
from cardsift.operators.decisions import filter_valid_predictions
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.targets import HOLIDAY_EVE_CAPACITY, BASELINE_CAPACITY

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_LATENCY_SKETCH_ACCURACY = 10_000


def daily_peaks(feed_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Compute each day's peak transactions per second and the seconds above its planned capacity."""
    second = utc.floor_timestamp("received_at", 1).alias("second")
    per_second_df = deduplicate_transactions(feed_df).groupBy(second).count()
    count = col("count")
    daily_df = per_second_df.groupBy(utc.to_date("second").alias("load_date")).agg(
        F.sum(count).alias("n_tx"),
        F.max(count).alias("peak_tx"),
        min_by("second", struct(-count, "second")).alias("peak_second"),
        count_if(count > BASELINE_CAPACITY).alias("over_ordinary"),
        count_if(count > HOLIDAY_EVE_CAPACITY).alias("over_eve"),
    )
    is_holiday_eve = col("holiday_date").isNotNull()
    return daily_df.join(
        holidays_df, date_add("load_date", 1) == col("holiday_date"), "left"
    ).select(
        "load_date",
        "n_tx",
        "peak_tx",
        "peak_second",
        is_holiday_eve.alias("holiday_eve"),
        when(is_holiday_eve, HOLIDAY_EVE_CAPACITY)
        .otherwise(BASELINE_CAPACITY)
        .alias("capacity"),
        when(is_holiday_eve, col("over_eve"))
        .otherwise(col("over_ordinary"))
        .alias("n_seconds_over"),
    )


def scoring_latency(predictions_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute the latency from a transaction's arrival to its first valid score, by model and month.

    The count and maximum are exact; quantiles are observed values with a rank error within 0.01%.
    """
    first_scores_df = (
        filter_valid_predictions(predictions_df)
        .groupBy("model_id", "transaction_id")
        .agg(F.min("scored_at").alias("scored_at"))
    )
    latency_ms = (unix_micros("scored_at") - unix_micros("received_at")) / 1000
    levels = list(LATENCY_QUANTILES.values())
    monthly_df = (
        first_scores_df.join(deduplicate_transactions(feed_df), "transaction_id")
        .groupBy("model_id", utc.month_label("received_at").alias("received_month"))
        .agg(
            F.count("*").alias("n_scored"),
            percentile_approx(latency_ms, levels, _LATENCY_SKETCH_ACCURACY).alias(
                "quantiles"
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )
    quantile_cols = [
        get("quantiles", i).alias(name) for i, name in enumerate(LATENCY_QUANTILES)
    ]
    return monthly_df.select(
        "model_id", "received_month", "n_scored", *quantile_cols, "max_ms"
    )
