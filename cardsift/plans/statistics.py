"""Imputation statistics: exact, approximate and incrementally maintained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.concurrency import run_concurrently
from cardsift.jobs.running_statistics import AmountSummaries, CustomerAggregates
from cardsift.jobs.training import prepare_statistics_input
from cardsift.operators.fill_quality import statistics_drift
from cardsift.operators.prepare import cast_fields, prepare_training_rows
from cardsift.operators.skew import Transform
from cardsift.operators.statistics import (
    SUMMARIZED_FIELDS,
    customer_statistics,
    global_statistics,
    global_summary,
    approximate_customer_amounts,
)
from cardsift.sources.scratch import (
    materialize,
    save_table,
    create_scratch_folder,
    scratch_scope,
)
from cardsift.sources.tables import read_table


def _compute_and_save_statistics(
    spark: SparkSession, data_dir: str, statistics: Transform
) -> DataFrame:
    path = f"{create_scratch_folder(spark)}/statistics"
    with scratch_scope():
        input_df = prepare_statistics_input(read_table(spark, data_dir, "tx_history"))
        return save_table(statistics(input_df), path)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each customer's mean amount, exact median and most frequent terminal."""
    return _compute_and_save_statistics(spark, data_dir, customer_statistics)


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the overall most frequent terminal, mean amount and exact median."""
    return _compute_and_save_statistics(spark, data_dir, global_statistics)


def customer_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact count, exact mean and approximate median of valid amounts."""
    return approximate_customer_amounts(
        prepare_training_rows(read_table(spark, data_dir, "tx_history"))
    )


def global_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global statistics with an approximate median, which needs no intermediate table."""
    return global_summary(
        prepare_training_rows(read_table(spark, data_dir, "tx_history")), exact=False
    )


def customer_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer statistics after merging the arrivals into the history month by month."""
    aggregates = CustomerAggregates(spark, create_scratch_folder(spark))
    aggregates.merge(
        prepare_training_rows(read_table(spark, data_dir, "tx_history")), "history"
    )
    aggregates.merge_by_file_month(read_table(spark, data_dir, "tx_arrivals"))
    return aggregates.read()


def running_median_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running global mean and median per file month, using only saved summaries."""
    summaries = AmountSummaries(spark, create_scratch_folder(spark))
    summaries.save(read_table(spark, data_dir, "tx_history"), "history")
    summaries.save(read_table(spark, data_dir, "tx_arrivals"), "arrivals")
    return summaries.running_statistics()


def customer_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's training statistics with those computed from the arrivals."""
    history_df = read_table(spark, data_dir, "tx_history")
    arrivals_df = cast_fields(read_table(spark, data_dir, "tx_arrivals")).select(
        *SUMMARIZED_FIELDS
    )
    old_stats_df, new_stats_df = run_concurrently(
        spark,
        lambda: customer_statistics(prepare_statistics_input(history_df)),
        lambda: customer_statistics(materialize(arrivals_df)),
    )
    return statistics_drift(old_stats_df, new_stats_df)
