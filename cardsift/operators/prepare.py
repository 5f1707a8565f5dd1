"""Prepare raw string rows: casting, deduplication, training filters and timestamp repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct

from cardsift.functions import utc
from cardsift.functions.casts import parse_field
from cardsift.functions.datetimes import RawTimestamp, split_datetime
from cardsift.schema import FIELDS, LABEL_FIELDS

# Training drops rows with a null in any of these columns. Columns absent from the feed are ignored.
REQUIRED_FOR_TRAINING = ("tx_datetime", "customer_id", *LABEL_FIELDS)

_TIME_PARTS_COLUMN = "time_parts"
RAW_TIME_PARTS = RawTimestamp(_TIME_PARTS_COLUMN)


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier so it is not recomputed.

    When Spark pushes a filter below a projection, it inlines the column's full expression at every
    reference. It does not inline across a generator, so the value is wrapped in a single-element
    array and exploded.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast transaction fields to their schema types. Bad values become null; rows are kept."""
    present_fields = [name for name in FIELDS if name in raw_df.columns]
    return raw_df.withColumns({name: parse_field(name) for name in present_fields})


def prepare_training_rows(raw_df: DataFrame) -> DataFrame:
    """Cast and deduplicate rows, dropping those with a null timestamp, customer ID or label.

    Deduplication runs after casting and before timestamp repair: ``5.0`` and ``5.00`` are the same
    amount, but two string representations of the same instant remain distinct. Labels are not
    required if the feed has no label columns.
    """
    present_fields = [name for name in FIELDS if name in raw_df.columns]
    required_fields = [name for name in REQUIRED_FOR_TRAINING if name in present_fields]
    typed_df = with_pushdown_barrier(
        cast_fields(raw_df), "typed", struct(*present_fields)
    ).select("typed.*")
    return typed_df.dropna(subset=required_fields).distinct()


def with_time_parts(df: DataFrame) -> DataFrame:
    """Add the column read by ``RAW_TIME_PARTS``, so the timestamp string is split only once."""
    return df.withColumn(_TIME_PARTS_COLUMN, split_datetime("tx_datetime"))


def repair_timestamps(
    df: DataFrame, full_carry: bool = False, into: str = "tx_datetime"
) -> DataFrame:
    """Parse the ``tx_datetime`` string into a UTC timestamp, or null if it cannot be repaired.

    The result overwrites ``tx_datetime`` unless ``into`` names a different output column.
    """
    timestamp = (
        RAW_TIME_PARTS.full_carry() if full_carry else RAW_TIME_PARTS.single_carry()
    )
    return with_pushdown_barrier(with_time_parts(df), into, timestamp).drop(
        _TIME_PARTS_COLUMN
    )


def with_month_partition(df: DataFrame) -> DataFrame:
    """Add ``month_year``, the partition column of the cleaned store."""
    return df.withColumn("month_year", utc.month_partition("tx_datetime"))


def deduplicate_transactions(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the online feed by ``transaction_id``. Redelivered rows are exact duplicates."""
    return feed_df.dropDuplicates(["transaction_id"])
