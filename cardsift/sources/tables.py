"""Schemas and readers for the service tables, stored as ``<data_dir>/<name>.parquet``.

Explicit schemas avoid scanning Parquet footers for schema inference, and ensure that the tables'
timezone-naive timestamps are read as UTC instants.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType, TimestampType

from cardsift.schema import RAW_SCHEMA, TYPED_SCHEMA, as_struct, with_fields

SCHEMAS: dict[str, StructType | str] = {
    "tx_history": with_fields(RAW_SCHEMA, source_file=StringType()),
    "tx_arrivals": with_fields(RAW_SCHEMA, source_file=StringType()),
    "tx_online": with_fields(
        TYPED_SCHEMA, tx_datetime=TimestampType(), received_at=TimestampType()
    ),
    "upload_lines": "file_path string, line_no bigint, line_text string",
    "store_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "broker_messages": "message_id bigint, partition_no int, appended_at timestamp, payload string",
    "prediction_log": (
        "prediction_id bigint, transaction_id bigint, model_id bigint, scored_at timestamp, "
        "score double"
    ),
    "feedback_reports": (
        "feedback_id bigint, transaction_id bigint, reported_at timestamp, verdict string, "
        "remark string"
    ),
    "model_versions": (
        "model_id bigint, model_name string, released_at timestamp, threshold double, weights "
        "struct<intercept double, log_amount double, log_ratio double, night double, away double>"
    ),
    "holiday_dates": "holiday_date date, holiday_name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a service table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a service table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the online transaction feed at ``path``."""
    return spark.read.schema(SCHEMAS["tx_online"]).parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the model versions currently registered at ``path``."""
    return spark.read.schema(SCHEMAS["model_versions"]).parquet(path)


def create_local_table(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    schema = as_struct(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
