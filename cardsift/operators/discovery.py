"""Compare raw files with cleaned output using an object store listing.

A listing has ``object_key``, ``size_bytes`` and ``modified_at`` columns. Raw files are stored under
the ``raw/`` prefix and cleaned output under ``cleaned/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substr,
    when,
)

from cardsift.functions.filenames import file_month, partition_month
from cardsift.functions.utc import UNKNOWN_MONTH
from cardsift.operators.prepare import with_pushdown_barrier

RAW_PREFIX = "raw/"
CLEANED_PREFIX = "cleaned/"


def _with_file_month(files_df: DataFrame, month: Column) -> DataFrame:
    return with_pushdown_barrier(files_df, "file_month", month).dropna(
        subset=["file_month"]
    )


def filter_raw_files(listing_df: DataFrame) -> DataFrame:
    """Return the raw files whose name contains a month, adding it as ``file_month``."""
    raw_df = listing_df.filter(col("object_key").startswith(RAW_PREFIX))
    return _with_file_month(raw_df, file_month("object_key"))


def filter_cleaned_files(listing_df: DataFrame) -> DataFrame:
    """Return data files in month partitions with ``file_month``, skipping marker and temp files."""
    cleaned_df = listing_df.filter(col("object_key").startswith(CLEANED_PREFIX))
    return _with_file_month(
        cleaned_df, partition_month(substr("object_key", lit(len(CLEANED_PREFIX) + 1)))
    )


def find_unprocessed_files(listing_df: DataFrame) -> DataFrame:
    """Return ``object_key`` and ``file_month`` for raw files whose month has no cleaned file."""
    cleaned_months_df = filter_cleaned_files(listing_df).select("file_month").distinct()
    unprocessed_df = filter_raw_files(listing_df).join(
        cleaned_months_df, "file_month", "left_anti"
    )
    return unprocessed_df.select("object_key", "file_month")


def month_coverage(listing_df: DataFrame) -> DataFrame:
    """Return raw and cleaned file counts, sizes in bytes and processing status per month.

    ``status`` is ``new`` if there are no cleaned files, ``orphan`` if there are no raw files,
    ``stale`` if a raw file was modified after the latest cleaned file, and ``done`` otherwise.
    """
    is_raw = col("object_key").startswith(RAW_PREFIX)
    agg_exprs = []
    for layer, is_in_layer in (("raw", is_raw), ("cleaned", ~is_raw)):
        agg_exprs += [
            count_if(is_in_layer).alias(f"n_{layer}"),
            F.sum(when(is_in_layer, col("size_bytes")).otherwise(0)).alias(
                f"{layer}_bytes"
            ),
            F.max(when(is_in_layer, col("modified_at"))).alias(f"{layer}_at"),
        ]
    status = (
        when(col("n_cleaned") == 0, "new")
        .when(col("n_raw") == 0, "orphan")
        .when(col("raw_at") > col("cleaned_at"), "stale")
        .otherwise("done")
    )
    files_df = filter_raw_files(listing_df).unionByName(
        filter_cleaned_files(listing_df)
    )
    monthly_df = files_df.groupBy("file_month").agg(*agg_exprs)
    return monthly_df.withColumn("status", status).drop("raw_at", "cleaned_at")


def partition_summary(cleaned_df: DataFrame) -> DataFrame:
    """Return row count, distinct ID count and time range per partition, for load reconciliation."""
    partition = coalesce("month_year", lit(UNKNOWN_MONTH)).alias("month_year")
    return cleaned_df.groupBy(partition).agg(
        count("*").alias("n_rows"),
        count_distinct("transaction_id").alias("n_ids"),
        F.min("tx_datetime").alias("first_time"),
        F.max("tx_datetime").alias("last_time"),
    )
