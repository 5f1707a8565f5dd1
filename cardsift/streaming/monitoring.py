"""Streaming jobs that monitor broker load and archive model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions import utc
from cardsift.operators.decisions import with_logged_decision
from cardsift.operators.messages import STATUS_OK, decode_requests
from cardsift.operators.prepare import repair_timestamps
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import SCHEMAS, read_models
from cardsift.streaming.runtime import StreamRun

LATE_AFTER_SECONDS = 60


class LoadMonitor:
    """Hourly peak rate and counts of total, malformed and late messages per broker partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "partition_no int, hour_start timestamp, n_messages bigint, peak_per_second bigint, "
            "n_broken bigint, n_late bigint",
            keys=["partition_no", "hour_start"],
        )

    def start(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Upsert the hourly metrics changed by each micro-batch of messages.

        A single aggregation counts per hour and per second. Counts increase monotonically, so
        merging rows by each column's maximum yields the hourly totals and the peak per-second rate.
        """
        decoded = repair_timestamps(
            decode_requests(runner.watermarked(messages, "appended_at"))
        )
        delay_micros = unix_micros("appended_at") - unix_micros("tx_datetime")
        grouping_levels = explode(array(lit(None), unix_seconds("appended_at")))
        updates = (
            decoded.withColumn("second", grouping_levels)
            .groupBy("partition_no", window("appended_at", "1 hour"), "second")
            .agg(
                count("*").alias("n_messages"),
                count("second").alias("peak_per_second"),
                count_if(col("status") != STATUS_OK).alias("n_broken"),
                count_if(delay_micros > LATE_AFTER_SECONDS * utc.SECOND_MICROS).alias(
                    "n_late"
                ),
            )
            .withColumn("hour_start", col("window.start"))
            .drop("window", "second")
        )
        return runner.start_upserting(updates, self._table)

    def read(self) -> DataFrame:
        """Return the metrics for every hour so far, including the current incomplete one."""
        return self._table.read()


class PredictionArchive:
    """Deduplicated predictions and their resulting decisions, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = PartitionedStore(spark, path, "log_date")

    def start(
        self, prediction_log: DataFrame, models_path: str, runner: StreamRun
    ) -> StreamingQuery:
        """Append logged predictions, applying the thresholds registered at processing time."""

        def archive_batch(batch_df: DataFrame, batch_name: str) -> None:
            models = read_models(batch_df.sparkSession, models_path)
            self._store.append(with_logged_decision(batch_df, models), batch_name)

        predictions = runner.without_copies(
            prediction_log, "prediction_id", "scored_at"
        )
        return runner.start_with_joins(predictions, archive_batch)

    def read(self) -> DataFrame:
        """Return all archived predictions."""
        return self._store.read(
            f"{SCHEMAS['prediction_log']}, log_date date, decision string"
        )
