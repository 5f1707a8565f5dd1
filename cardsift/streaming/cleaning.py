"""Streaming cleaning jobs for broker messages and files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions import utc
from cardsift.functions.validity import needs_no_imputation
from cardsift.jobs.monthly import clean_batch
from cardsift.operators.impute import impute_from_history
from cardsift.operators.messages import STATUS_OK, decode_requests
from cardsift.operators.prepare import repair_timestamps, with_month_partition
from cardsift.operators.statistics import Statistics
from cardsift.schema import UNLABELED_FIELDS
from cardsift.sources.raw_files import (
    DEFAULT_LAYOUT,
    RawLayout,
    warn_about_hidden_files,
    read_csv_stream,
)
from cardsift.sources.scratch import cached
from cardsift.sources.store import PartitionedStore
from cardsift.streaming.endpoints import Sink
from cardsift.streaming.runtime import StreamRun, drop_local_duplicates


def start_decoding(
    messages: DataFrame, decoded_sink: Sink, dead_letter_sink: Sink, runner: StreamRun
) -> StreamingQuery:
    """Write each message's status and typed fields, and dead-letter malformed messages in full."""
    is_malformed = col("status") != STATUS_OK

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            decoded_sink.write(
                batch_df.select("message_id", "status", *UNLABELED_FIELDS), batch_name
            )
            dead_letter_sink.write(
                batch_df.filter(is_malformed).select(*messages.columns, "status"),
                batch_name,
            )

    malformed_payload = when(is_malformed, col("payload"))
    return runner.start(
        decode_requests(messages).withColumn("payload", malformed_payload), write_batch
    )


def deduplicate_requests(messages: DataFrame, runner: StreamRun) -> DataFrame:
    """Return the seven typed fields of each well-formed request, deduplicated on all seven."""
    fields = list(UNLABELED_FIELDS)
    requests = decode_requests(messages).filter(col("status") == STATUS_OK)
    if not runner.horizon:
        return drop_local_duplicates(requests.select(*fields)).dropDuplicates()
    # Truncate to seconds so that the rows of a retry storm become exact duplicates.
    timestamped = drop_local_duplicates(
        requests.select(*fields, utc.floor_timestamp("appended_at", 1).alias("second"))
    )
    return (
        runner.watermarked(timestamped, "second")
        .dropDuplicatesWithinWatermark(fields)
        .select(*fields)
    )


def start_request_cleaning(
    messages: DataFrame, statistics_path: str, sink: Sink, runner: StreamRun
) -> StreamingQuery:
    """Decode and deduplicate requests, repair timestamps and impute from the saved statistics.

    Each micro-batch reloads the statistics for the customers it needs, so a new training run takes
    effect without a restart.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        history = Statistics.load_for(
            batch_df.filter(~needs_no_imputation()), statistics_path
        )
        sink.write(
            with_month_partition(impute_from_history(batch_df, history)), batch_name
        )

    return runner.start_with_joins(
        repair_timestamps(deduplicate_requests(messages, runner)), write_batch
    )


def start_file_cleaning(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    statistics_path: str,
    runner: StreamRun,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Clean each CSV delivery moved into ``landing_path`` exactly once, whether dated or not.

    Each delivery is imputed from its own statistics, falling back to the saved ones, so the result
    does not depend on how deliveries are batched. Do not limit the files per trigger if deliveries
    are folders of part files, as one could be split across micro-batches. Spark cannot read hidden
    files; they are listed in a warning at startup and on every micro-batch.
    """

    def write_batch(raw_df: DataFrame, batch_name: str) -> None:
        warn_about_hidden_files(spark, landing_path)
        history = Statistics.load(raw_df.sparkSession, statistics_path)
        cleaned_df = clean_batch(raw_df, history, by=["source_file"])
        PartitionedStore(raw_df.sparkSession, output_path).append(
            cleaned_df, batch_name
        )

    return runner.start(read_csv_stream(spark, landing_path, layout), write_batch)
