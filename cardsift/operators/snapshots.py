"""Monthly snapshots of customer statistics (SCD Type 2), and point-in-time joins against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lead,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardsift.functions import utc
from cardsift.functions.validity import amount_or_null, terminal_or_null
from cardsift.operators.medians import cumulative_median_amounts, median_position
from cardsift.operators.skew import HEAVY_ROWS, apply_by_group_size
from cardsift.operators.statistics import (
    most_frequent_terminal,
    partial_aggregates,
    terminal_rank_key,
)
from cardsift.sources.scratch import materialize

FEATURES = ("n_tx", "average_amount", "median_amount", "usual_terminal")

_SNAPSHOT_KEYS = ["customer_id", "valid_from"]


def _monthly_window(*keys: str) -> WindowSpec:
    """Return a window over monthly aggregates: at most one row per month, regardless of volume."""
    return Window.partitionBy(*keys).orderBy("valid_from")


def _running_statistics(df: DataFrame) -> DataFrame:
    """Compute all cumulative statistics except the median from monthly partial aggregates.

    Visit counts never decrease, so the running maximum rank key gives the most frequent terminal.
    """
    visits = F.sum("n_rows").over(_monthly_window("customer_id", "terminal_id"))
    monthly_df = (
        df.groupBy(*_SNAPSHOT_KEYS, "terminal_id")
        .agg(*partial_aggregates())
        .withColumn("standing", terminal_rank_key(col("terminal_id"), visits))
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_amounts", "amount_sum")
            ),
            F.max("standing").alias("standing"),
        )
    )
    window = _monthly_window("customer_id")
    running_avg = try_divide(
        F.sum("amount_sum").over(window), F.sum("n_amounts").over(window)
    )
    return monthly_df.select(
        *_SNAPSHOT_KEYS,
        lead("valid_from").over(window).alias("valid_to"),
        F.sum("n_rows").over(window).alias("n_tx"),
        running_avg.alias("average_amount"),
        most_frequent_terminal(F.max("standing").over(window)).alias("usual_terminal"),
    )


def _cumulative_medians_small_groups(df: DataFrame) -> DataFrame:
    """Compute cumulative medians for low-volume customers, using one sorted array per customer."""
    amount_entry = when(col("tx_amount").isNotNull(), struct("tx_amount", "valid_from"))
    amounts_to_date = F.filter(
        "amounts", lambda entry: entry["valid_from"] <= col("valid_from")
    )
    median_entry = get("covered", median_position(array_size("covered")) - 1)
    return (
        df.groupBy("customer_id")
        .agg(
            sort_array(collect_list(amount_entry)).alias("amounts"),
            collect_set("valid_from").alias("versions"),
        )
        .withColumn("valid_from", explode("versions"))
        .withColumn("covered", amounts_to_date)
        .select(*_SNAPSHOT_KEYS, median_entry["tx_amount"].alias("median_amount"))
    )


def customer_snapshots(feed: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Build a snapshot of each customer's statistics for every month with a received transaction.

    A snapshot covers everything received before its ``valid_from``, the start of the following
    month, and is valid until ``valid_to``, which is null for the latest. Redeliveries count once.
    """

    def build_small_groups(df: DataFrame) -> DataFrame:
        df = df.repartition("customer_id").distinct()
        return _running_statistics(df).join(
            _cumulative_medians_small_groups(df), _SNAPSHOT_KEYS, "left"
        )

    def build_large_groups(df: DataFrame) -> DataFrame:
        df = materialize(df.distinct())
        medians_df = cumulative_median_amounts(df, *_SNAPSHOT_KEYS)
        return _running_statistics(df).join(medians_df, _SNAPSHOT_KEYS, "left")

    tx_df = feed.filter(col("customer_id").isNotNull()).select(
        "transaction_id",
        "customer_id",
        utc.month_start("received_at", months_ahead=1).alias("valid_from"),
        terminal_or_null().alias("terminal_id"),
        amount_or_null().alias("tx_amount"),
    )
    snapshots_df = apply_by_group_size(
        tx_df, ["customer_id"], build_small_groups, build_large_groups, heavy_rows
    )
    return snapshots_df.select(*_SNAPSHOT_KEYS, "valid_to", *FEATURES)


def with_snapshot(
    df: DataFrame, snapshots_df: DataFrame, time_col: str = "received_at"
) -> DataFrame:
    """Add ``valid_from`` and the features of the customer's snapshot as of ``time_col``.

    A customer has at most one snapshot per month, so this is an equi-join with a cheap range check.
    ``snapshots_df`` should be the stored table, so that AQE can split a skewed customer's partition.
    """
    as_of = col(time_col)
    join_condition = (
        (col("customer_id") == col("version_customer"))
        & (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (as_of < col("valid_to")))
    )
    lookup_df = snapshots_df.withColumnRenamed("customer_id", "version_customer")
    return df.join(lookup_df, join_condition, "left").select(
        *df.columns, "valid_from", *FEATURES
    )
