"""Data quality reports for raw files and imputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.concurrency import run_concurrently
from cardsift.operators import quality
from cardsift.operators.discovery import find_unprocessed_files
from cardsift.operators.fill_quality import audit_imputation, backtest_imputation
from cardsift.operators.impute import Batch
from cardsift.operators.prepare import cast_fields
from cardsift.plans.inputs import read_all_raw_rows, build_history_statistics
from cardsift.sources.scratch import materialize, save_table, create_scratch_folder
from cardsift.sources.tables import read_table


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine history rows that training drops or that have invalid timestamps, with reasons."""
    rejected_df = quality.get_rejected_rows(read_table(spark, data_dir, "tx_history"))
    return save_table(rejected_df, f"{create_scratch_folder(spark)}/quarantine")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each training file's rows by cleaning outcome."""
    return quality.cleaning_funnel(read_table(spark, data_dir, "tx_history"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad values per file and column to detect feed issues before imputation masks them."""
    return quality.column_profile(read_all_raw_rows(spark, data_dir))


def datetime_repair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by timestamp repair outcome."""
    return quality.datetime_profile(read_all_raw_rows(spark, data_dir))


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs that still have multiple versions after deduplication."""
    return quality.find_id_conflicts(read_table(spark, data_dir, "tx_history"))


def time_counter_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows whose elapsed-time counters do not match their repaired timestamp."""
    return quality.find_counter_mismatches(read_table(spark, data_dir, "tx_history"))


def file_month_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month partitions that each raw file writes to."""
    return quality.month_spillover(read_all_raw_rows(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation sources the next monthly run would use for terminal IDs and amounts."""
    pending_files = find_unprocessed_files(read_table(spark, data_dir, "store_objects"))
    arrivals = read_table(spark, data_dir, "tx_arrivals")

    def prepare_next_batch() -> Batch:
        join_condition = col("source_file") == col("object_key")
        return Batch.prepare(
            arrivals.join(materialize(pending_files), join_condition, "left_semi")
        )

    batch, history_stats = run_concurrently(
        spark, prepare_next_batch, lambda: build_history_statistics(spark, data_dir)
    )
    return audit_imputation(batch, history_stats)


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training statistics' imputation error against known values in the arrivals."""
    arrivals = cast_fields(read_table(spark, data_dir, "tx_arrivals"))
    return backtest_imputation(arrivals, build_history_statistics(spark, data_dir))
