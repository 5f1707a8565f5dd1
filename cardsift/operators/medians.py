"""Exact medians for groups that are too large for a single task.

Amounts are counted in narrow logarithmic buckets (the ``band`` column). The bucket counts identify
the bucket containing the median, and the per-amount counts in that bucket give the exact value.
Positive floats span fewer than 71,000 buckets of fewer than 46,000 values each, which bounds what
each step collects per group, regardless of row count.

All functions use the lower median: the amount at position ``ceil(n / 2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    shiftright,
    sort_array,
    struct,
    when,
)

from cardsift.functions.validity import is_valid_amount, amount_or_null

_BUCKETS_PER_DOUBLING = 256
# Sentinel that sorts below the bucket of every positive float.
_INVALID_BUCKET = -(1 << 20)


def median_position(count: Column) -> Column:
    """Return the 1-based position of the lower median among ``count`` sorted values."""
    return shiftright(count + 1, 1)


def _amount_bucket(amount: Column) -> Column:
    return floor(log2(amount) * _BUCKETS_PER_DOUBLING)


def with_amount_bucket(df: DataFrame) -> DataFrame:
    """Add the amount's bucket as ``band``. Invalid amounts get a sentinel, so it is never null."""
    return df.withColumn(
        "band", coalesce(_amount_bucket(amount_or_null()), lit(_INVALID_BUCKET))
    )


def _bucket_valid_amounts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucket = _amount_bucket(col("tx_amount"))
    return df.filter(is_valid_amount()).select(*keys, "tx_amount", bucket.alias("band"))


def _find_value_at_position(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, position: Column
) -> DataFrame:
    """Return each group's value at ``position`` and the relative position among rows of that value.

    ``counts_df`` has one ``count`` per group and value; ``position`` is an aggregate over them.
    """

    def advance(acc: Column, entry: Column) -> Column:
        remaining = acc["position"] - acc["count"]
        next_acc = struct(
            entry[value_col].alias(value_col),
            remaining.alias("position"),
            entry["count"].alias("count"),
        )
        return when(remaining > 0, next_acc).otherwise(acc)

    initial_acc = struct(
        lit(None).cast(counts_df.schema[value_col].dataType).alias(value_col),
        "position",
        lit(0).cast("long").alias("count"),
    )
    histogram = sort_array(collect_list(struct(value_col, "count")))
    return (
        counts_df.groupBy(*keys)
        .agg(histogram.alias("tallies"), position.alias("position"))
        .select(*keys, aggregate("tallies", initial_acc, advance).alias("found"))
        .select(*keys, f"found.{value_col}", "found.position")
    )


def medians_from_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's median of a low-cardinality ``value_col`` from a ``count`` per value."""
    return _find_value_at_position(
        counts_df, keys, value_col, median_position(F.sum("count"))
    )


def _median_in_bucket(amount_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    medians_df = _find_value_at_position(
        amount_counts_df, keys, "tx_amount", F.max("position")
    )
    return medians_df.select(*keys, col("tx_amount").alias("median_amount"))


def median_amounts(
    df: DataFrame,
    keys: Sequence[str],
    bucket_counts_df: DataFrame | None = None,
    amount_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``median_amount`` of the valid amounts per group, or globally if ``keys`` is empty.

    Each precomputed input saves one scan of ``df``. ``bucket_counts_df`` holds each group's
    ``count`` of valid amounts per ``band``; ``amount_counts_df`` holds it per ``band`` and
    ``tx_amount``, and is only used when ``keys`` is not empty.
    """
    amounts_df = _bucket_valid_amounts(df, keys)
    if bucket_counts_df is None:
        bucket_counts_df = amounts_df.groupBy(*keys, "band").count()
    median_buckets_df = medians_from_counts(bucket_counts_df, keys, "band")
    if keys:
        if amount_counts_df is None:
            amount_counts_df = amounts_df.groupBy(*keys, "band", "tx_amount").count()
        counts_df = amount_counts_df.join(median_buckets_df, [*keys, "band"])
    else:
        # A global aggregate has exactly one row, so broadcast it to filter before the shuffle.
        counts_df = (
            amounts_df.join(broadcast(median_buckets_df), "band")
            .groupBy("position", "tx_amount")
            .count()
        )
    return _median_in_bucket(counts_df, keys)


def cumulative_median_amounts(df: DataFrame, key: str, period_col: str) -> DataFrame:
    """Compute ``median_amount`` per key and period, including all of the key's earlier periods.

    Only bucket counts are replicated into later periods, never the input rows.
    """
    periods_df = df.groupBy(key).agg(collect_set(period_col).alias("periods"))
    amount_counts_df = (
        _bucket_valid_amounts(df, [key, period_col])
        .groupBy(key, col(period_col).alias("since"), "band", "tx_amount")
        .count()
    )
    total_count = F.sum("count").alias("count")
    is_in_window = col("since") <= col(period_col)
    bucket_counts_df = (
        amount_counts_df.groupBy(key, "since", "band")
        .agg(total_count)
        .join(periods_df, key)
        .withColumn(period_col, explode("periods"))
        .filter(is_in_window)
        .groupBy(key, period_col, "band")
        .agg(total_count)
    )
    median_bucket_counts_df = (
        amount_counts_df.join(
            medians_from_counts(bucket_counts_df, [key, period_col], "band"),
            [key, "band"],
        )
        .filter(is_in_window)
        .groupBy(key, period_col, "position", "tx_amount")
        .agg(total_count)
    )
    return _median_in_bucket(median_bucket_counts_df, [key, period_col])
