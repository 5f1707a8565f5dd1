"""Transaction schemas for each pipeline stage, from raw text to the cleaned store."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a raw file, in file order. The timestamp stays a string until it is repaired.
FIELD_TYPES: dict[str, DataType] = {
    "transaction_id": LongType(),
    "tx_datetime": StringType(),
    "customer_id": LongType(),
    "terminal_id": LongType(),
    "tx_amount": FloatType(),
    "tx_time_seconds": IntegerType(),
    "tx_time_days": IntegerType(),
    "tx_fraud": IntegerType(),
    "tx_fraud_scenario": IntegerType(),
}
FIELDS = tuple(FIELD_TYPES)
LABEL_FIELDS = ("tx_fraud", "tx_fraud_scenario")
UNLABELED_FIELDS = tuple(name for name in FIELDS if name not in LABEL_FIELDS)


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, accepting a DDL string as Spark's readers do."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_fields(schema: StructType, **field_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields retyped, or appended if they are new."""
    merged = {field.name: field.dataType for field in schema} | field_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build an all-string schema, so that one malformed value never drops a row on read."""
    return StructType([StructField(name, StringType()) for name in names])


RAW_SCHEMA = text_schema(*FIELDS)
TYPED_SCHEMA = with_fields(RAW_SCHEMA, **FIELD_TYPES)
CLEANED_SCHEMA = with_fields(
    TYPED_SCHEMA, tx_datetime=TimestampType(), month_year=StringType()
)
CLEANED_UNLABELED_SCHEMA = StructType(
    [field for field in CLEANED_SCHEMA if field.name not in LABEL_FIELDS]
)
CLEANED_WITH_SOURCE_SCHEMA = with_fields(CLEANED_SCHEMA, source_file=StringType())
