"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.training import save_training_statistics
from cardsift.operators.statistics import Statistics
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.tables import read_table

# Public salt for example runs only. Production tokens require a secret salt.
EXAMPLE_SALT = "example-salt"


def read_all_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw history and arrivals tables."""
    history = read_table(spark, data_dir, "tx_history")
    return history.unionByName(read_table(spark, data_dir, "tx_arrivals"))


def save_history_statistics(spark: SparkSession, data_dir: str) -> str:
    """Compute and save training statistics from the history table, and return the output path."""
    path = create_scratch_folder(spark)
    save_training_statistics(read_table(spark, data_dir, "tx_history"), path)
    return path


def build_history_statistics(spark: SparkSession, data_dir: str) -> Statistics:
    """Compute, save and reload the training statistics for the history table."""
    return Statistics.load(spark, save_history_statistics(spark, data_dir))
