"""File discovery and validation queries that run before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.discovery import month_coverage, find_unprocessed_files
from cardsift.operators.uploads import check_headers
from cardsift.sources.tables import read_table


def new_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files whose month has no cleaned output yet."""
    return find_unprocessed_files(read_table(spark, data_dir, "store_objects"))


def store_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw and cleaned files by month and flag stale output."""
    return month_coverage(read_table(spark, data_dir, "store_objects"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the expected schema."""
    return check_headers(read_table(spark, data_dir, "upload_lines")).drop("header")
