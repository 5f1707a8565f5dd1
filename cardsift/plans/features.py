"""Features, labels and training sets from the online feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.feature_store import publish_snapshots, publish_training_set
from cardsift.jobs.labels import LabelStore
from cardsift.operators.features import (
    customer_activity,
    customer_sequence,
    terminal_risk,
)
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.tables import read_table


def customer_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's rolling 1, 7 and 30-day customer counts and mean amounts."""
    return customer_activity(read_table(spark, data_dir, "tx_online"))


def customer_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features comparing each transaction with the customer's previous transactions."""
    return customer_sequence(read_table(spark, data_dir, "tx_online"))


def terminal_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's terminal fraud rate using only labels available at the time."""
    return terminal_risk(read_table(spark, data_dir, "tx_online"))


def feature_store_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly snapshots of each customer's statistics."""
    feed = read_table(spark, data_dir, "tx_online")
    return publish_snapshots(feed, f"{create_scratch_folder(spark)}/snapshots")


def training_set_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join corrected labels to the feature snapshots valid at each transaction's arrival time."""
    return publish_training_set(
        read_table(spark, data_dir, "tx_online"),
        read_table(spark, data_dir, "feedback_reports"),
        feature_store_snapshots(spark, data_dir),
        f"{create_scratch_folder(spark)}/training_set",
    )


def label_feedback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer feedback into the feed's label store and return the updated labels."""
    label_store = LabelStore(spark, create_scratch_folder(spark))
    label_store.add_transactions(read_table(spark, data_dir, "tx_online"))
    label_store.add_reports(read_table(spark, data_dir, "feedback_reports"))
    return label_store.read()
