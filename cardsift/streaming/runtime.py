"""Shared trigger, checkpoint and state handling for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import cached, materialize, scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

# State has one entry per transaction, so keep it on disk in RocksDB, off the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = Lock()


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle or state.

    Unlike batch deduplication, Spark's streaming deduplication does not pre-aggregate, so a retry
    storm would all go to one task. After this step, that task gets one row per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries with the settings shared by all jobs.

    Attributes:
        checkpoint_path: Location of offsets and state, on storage shared by all executors.
        interval: Trigger interval, such as ``"5 seconds"``. If unset, the job processes all
            available data and then stops.
        horizon: Watermark delay for late or duplicate rows, such as ``"14 days"``. Older state is
            evicted and later rows are dropped. If unset, late rows are kept and state is unbounded.
        state_partitions: Number of state store partitions, which cannot change after the first
            start. Defaults to ``spark.sql.shuffle.partitions``.
    """

    checkpoint_path: str
    interval: str | None = None
    horizon: str | None = None
    state_partitions: int | None = None

    def watermarked(self, stream: DataFrame, event_time: str) -> DataFrame:
        """Apply a watermark on ``event_time`` if ``horizon`` is set."""
        return (
            stream.withWatermark(event_time, self.horizon) if self.horizon else stream
        )

    def without_copies(self, stream: DataFrame, key: str, event_time: str) -> DataFrame:
        """Deduplicate ``stream`` on ``key`` and ``event_time``."""
        return self.watermarked(
            drop_local_duplicates(stream), event_time
        ).dropDuplicates([key, event_time])

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its name.

        The name is unique across queries and stable when a batch is replayed after a restart,
        which enables exactly-once writes. For a stateful stream, the handler must consume the
        whole batch even on a replay, or Spark will not commit the state.
        """
        spark = stream.sparkSession

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope():
                handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        with _stream_start_lock, _override_spark_conf(spark, self._settings(spark)):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_path
            )

    def start_upserting(
        self, aggregates: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the updated rows of a monotonically increasing streaming aggregation.

        The table keeps the maximum value, so replaying a micro-batch is idempotent.
        """

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            # The table samples keys before writing, so cache to avoid updating the state twice.
            with cached(batch_df):
                table.upsert(batch_df)

        return self.start(aggregates, upsert_batch, "update")

    def start_with_joins(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``start``, for a handler that joins the micro-batch or reads it more than once.

        The batch is materialized and read back in the caller's session. A stateful query's own
        session has adaptive query execution disabled, so it cannot split skewed join partitions.
        """
        spark = stream.sparkSession
        return self.start(
            stream,
            lambda batch_df, batch_name: handler(
                materialize(batch_df, spark), batch_name
            ),
        )

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark configuration overrides for this query."""
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, which a query copies when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
