"""Queries for individual data cleaning steps and end-to-end cleaning pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.concurrency import run_concurrently
from cardsift.functions.casts import parse_field
from cardsift.jobs.backfill import find_late_months, rebuild_months
from cardsift.jobs.latest_versions import LatestVersionStore
from cardsift.jobs.rules import STRICT_RULES
from cardsift.jobs.training import clean_history
from cardsift.operators.impute import HISTORY_FIRST, Batch
from cardsift.operators.prepare import (
    RAW_TIME_PARTS,
    cast_fields,
    prepare_training_rows,
    with_month_partition,
    with_time_parts,
)
from cardsift.plans.inputs import build_history_statistics
from cardsift.schema import LABEL_FIELDS
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import read_table


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the history to its declared types. Invalid values become null; no rows are dropped."""
    return cast_fields(read_table(spark, data_dir, "tx_history"))


def train_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history for training and drop rows missing a timestamp, customer or labels."""
    return prepare_training_rows(read_table(spark, data_dir, "tx_history"))


def _select_with_raw_datetime(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return with_time_parts(read_table(spark, data_dir, "tx_history")).select(
        parse_field("transaction_id").alias("transaction_id"),
        col("tx_datetime").alias("raw_datetime"),
        *(column.alias(name) for name, column in columns.items()),
    )


def repair_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's raw and repaired timestamps, and the derived month partition."""
    repaired_ts = RAW_TIME_PARTS.single_carry()
    return with_month_partition(
        _select_with_raw_datetime(spark, data_dir, tx_datetime=repaired_ts)
    )


def repair_datetime_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair history timestamps with a full carry, flagging those a single carry cannot recover."""
    repaired_ts = RAW_TIME_PARTS.full_carry()
    is_recovered = repaired_ts.isNotNull() & RAW_TIME_PARTS.single_carry().isNull()
    return _select_with_raw_datetime(
        spark, data_dir, tx_datetime=repaired_ts, recovered=is_recovered
    )


def clean_train_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training store from the arrivals, with their label columns dropped."""
    unlabeled_df = read_table(spark, data_dir, "tx_arrivals").drop(*LABEL_FIELDS)
    work_dir = create_scratch_folder(spark)
    return clean_history(unlabeled_df, f"{work_dir}/cleaned", f"{work_dir}/statistics")


def clean_train_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training store with all parseable timestamps recovered and no placeholder terminals."""
    work_dir = create_scratch_folder(spark)
    return clean_history(
        read_table(spark, data_dir, "tx_history"),
        f"{work_dir}/cleaned",
        f"{work_dir}/statistics",
        rules=STRICT_RULES,
        quarantine_path=f"{work_dir}/quarantine",
    )


def late_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the training store's month partitions affected by late-arriving files."""
    history_df = read_table(spark, data_dir, "tx_history")
    arrivals_df = read_table(spark, data_dir, "tx_arrivals")
    work_dir = create_scratch_folder(spark)
    store = PartitionedStore(spark, f"{work_dir}/cleaned")
    stats_path = f"{work_dir}/statistics"
    late_months, _ = run_concurrently(
        spark,
        lambda: find_late_months(history_df, arrivals_df),
        lambda: clean_history(history_df, store.path, stats_path),
    )
    return rebuild_months(
        late_months, history_df, arrivals_df, store, stats_path, f"{work_dir}/set_aside"
    )


def impute_history_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the arrivals from history first, since their own file has little data per customer."""
    batch, history_stats = run_concurrently(
        spark,
        lambda: Batch.prepare(
            read_table(spark, data_dir, "tx_arrivals"), by=["source_file"]
        ),
        lambda: build_history_statistics(spark, data_dir),
    )
    return batch.filled(history_stats, HISTORY_FIRST)


def dedup_by_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert history and arrivals by transaction ID, keeping the latest delivery of each."""
    work_dir = create_scratch_folder(spark)
    store = LatestVersionStore(
        spark, f"{work_dir}/transactions", f"{work_dir}/without_id"
    )
    store.merge(read_table(spark, data_dir, "tx_history"), "history")
    store.merge(read_table(spark, data_dir, "tx_arrivals"), "arrivals")
    return store.read()
