"""Spark session configuration. The jobs run in any session; these settings only tune performance."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on customer ID rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default, this type has row-group statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operator slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache holds, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "cardsift") -> SparkSession.Builder:
    """Return a builder with ``RECOMMENDED_SETTINGS``. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
