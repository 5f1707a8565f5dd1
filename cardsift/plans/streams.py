"""Queries that run a streaming job over the currently available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift.functions import utc
from cardsift.jobs.feature_store import FeatureStore
from cardsift.models.releases import ReleaseLoop
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.statistics import Statistics
from cardsift.plans.inputs import EXAMPLE_SALT, save_history_statistics
from cardsift.schema import CLEANED_UNLABELED_SCHEMA
from cardsift.sources.scratch import materialize, save_table, create_scratch_folder
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import read_table, table_path
from cardsift.streaming.cleaning import start_decoding, start_request_cleaning
from cardsift.streaming.endpoints import StoreSink, TableSink, read_table_stream
from cardsift.streaming.features import CustomerProfiles, CustomerVelocity
from cardsift.streaming.feedback import ReportedLosses, start_feedback_matching
from cardsift.streaming.monitoring import LoadMonitor, PredictionArchive
from cardsift.streaming.retraining import start_retraining
from cardsift.streaming.runtime import StreamRun
from cardsift.streaming.scoring import ScoringService


def _create_run(spark: SparkSession) -> StreamRun:
    """Create a runner with one state partition per core, unless shuffle partitions are set."""
    is_configured = spark.conf.get("spark.sql.shuffle.partitions", None) is not None
    num_partitions = None if is_configured else spark.sparkContext.defaultParallelism
    return StreamRun(create_scratch_folder(spark), state_partitions=num_partitions)


def _create_sink(spark: SparkSession) -> TableSink:
    return TableSink(create_scratch_folder(spark))


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker message's status and typed fields; invalid ones are also dead-lettered."""
    messages_df = read_table_stream(spark, data_dir, "broker_messages")
    decoded_sink = _create_sink(spark)
    dead_letter_sink = _create_sink(spark)
    start_decoding(
        messages_df, decoded_sink, dead_letter_sink, _create_run(spark)
    ).awaitTermination()
    return decoded_sink.read(spark)


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried requests, repair them and impute from the training statistics."""
    messages_df = read_table_stream(spark, data_dir, "broker_messages")
    statistics_path = save_history_statistics(spark, data_dir)
    sink = StoreSink(create_scratch_folder(spark))
    start_request_cleaning(
        messages_df, statistics_path, sink, _create_run(spark)
    ).awaitTermination()
    return PartitionedStore(spark, sink.path).read(CLEANED_UNLABELED_SCHEMA)


def stream_score_requests(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Return the scoring response for every broker message."""
    service = ScoringService(
        table_path(data_dir, "model_versions"),
        features=_create_sink(spark),
        prediction_log=_create_sink(spark),
        responses=(response_sink := _create_sink(spark)),
    )
    messages_df = read_table_stream(spark, data_dir, "broker_messages")
    statistics_path = save_history_statistics(spark, data_dir)
    service.start(
        messages_df, statistics_path, salt, _create_run(spark)
    ).awaitTermination()
    return response_sink.read(spark)


def stream_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current statistics from the feature store."""
    profiles = CustomerProfiles(spark, create_scratch_folder(spark))
    profiles.start(
        read_table_stream(spark, data_dir, "tx_online"), _create_run(spark)
    ).awaitTermination()
    return profiles.read()


def stream_customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a customer made multiple transactions."""
    velocity = CustomerVelocity(spark, create_scratch_folder(spark))
    velocity.start(
        read_table_stream(spark, data_dir, "tx_online"), _create_run(spark)
    ).awaitTermination()
    return velocity.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load and counts of invalid and late messages per broker partition."""
    monitor = LoadMonitor(spark, create_scratch_folder(spark))
    messages_df = read_table_stream(spark, data_dir, "broker_messages")
    monitor.start(messages_df, _create_run(spark)).awaitTermination()
    return monitor.read()


def stream_prediction_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the prediction log and return it with the decision for each prediction."""
    archive = PredictionArchive(spark, create_scratch_folder(spark))
    predictions_df = read_table_stream(spark, data_dir, "prediction_log")
    archive.start(
        predictions_df, table_path(data_dir, "model_versions"), _create_run(spark)
    ).awaitTermination()
    return archive.read()


def stream_feedback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feedback reports to transactions and return the labeled examples."""
    transactions_df = read_table_stream(spark, data_dir, "tx_online")
    reports_df = read_table_stream(spark, data_dir, "feedback_reports")
    examples_sink = _create_sink(spark)
    start_feedback_matching(
        transactions_df, reports_df, examples_sink, _create_run(spark)
    ).awaitTermination()
    return examples_sink.read(spark)


def stream_reported_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer-reported fraud losses, net of withdrawn claims."""
    losses = ReportedLosses(spark, create_scratch_folder(spark))
    reports_df = read_table_stream(spark, data_dir, "feedback_reports")
    losses.start(
        reports_df, table_path(data_dir, "tx_online"), _create_run(spark)
    ).awaitTermination()
    return losses.read()


def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly retraining against a copy of the model registry and return the evaluation log.

    Fallback statistics for new customers come from the first month of transactions, which is
    never used for evaluation.
    """
    work_dir = create_scratch_folder(spark)
    save_table(read_table(spark, data_dir, "model_versions"), f"{work_dir}/models")
    transactions_df = read_table(spark, data_dir, "tx_online")
    first_month_end = transactions_df.agg(
        utc.month_start(F.min("received_at"), months_ahead=1)
    ).scalar()
    first_month_df = deduplicate_transactions(
        transactions_df.filter(col("received_at") < first_month_end)
    )
    Statistics.build(materialize(first_month_df), f"{work_dir}/statistics")
    feature_store = FeatureStore(spark, f"{work_dir}/features")
    pipeline = ReleaseLoop(
        spark,
        f"{work_dir}/models",
        f"{work_dir}/statistics",
        feature_store,
        f"{work_dir}/trials",
    )
    reports_df = read_table_stream(spark, data_dir, "feedback_reports")
    start_retraining(
        reports_df, data_dir, f"{work_dir}/reports", pipeline, _create_run(spark)
    ).awaitTermination()
    return pipeline.journal()
