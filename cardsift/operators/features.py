"""Per-transaction features computed from customer and terminal history.

Functions that read the online feed accept redelivered duplicates and return one row per
transaction. Non-skewed keys are shuffled once for both deduplication and the window functions. Hot
keys, such as a corporate account or a busy terminal, are distributed across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from cardsift.functions import utc
from cardsift.functions.validity import (
    is_valid_amount,
    is_valid_terminal,
    label_or_null,
    amount_or_null,
)
from cardsift.operators.ordered import (
    ScanFunction,
    preceding_totals,
    spread_preceding_totals,
)
from cardsift.operators.skew import HEAVY_ROWS, Transform, apply_by_group_size
from cardsift.operators.trailing import MAX_FRAME_ROWS, Span, TrailingSums

ACTIVITY_DAYS = (1, 7, 30)
RISK_DAYS = (7, 30)
# Days after a transaction until its label is assumed to be available.
LABEL_DELAY_DAYS = 7

_CUSTOMER_ACTIVITY_SUMS = TrailingSums(
    key="customer_id",
    values=["n", "n_valid", "spend"],
    spans={f"{days}d": Span(days) for days in ACTIVITY_DAYS},
)
_TERMINAL_RISK_SUMS = TrailingSums(
    key="terminal_id",
    values=["labeled", "frauds"],
    spans={
        f"{days}d": Span(LABEL_DELAY_DAYS + days, LABEL_DELAY_DAYS)
        for days in RISK_DAYS
    },
)
_SEQUENCE_ORDER = ["tx_datetime", "transaction_id"]


def _compute_keyed_features(
    feed: DataFrame,
    key: str,
    has_key: Column,
    default_transform: Transform,
    skew_transform: Transform,
    heavy_rows: int,
) -> DataFrame:
    """Deduplicate and compute features per key. Rows without a key or timestamp get nulls."""
    has_key_and_time = has_key & col("tx_datetime").isNotNull()
    features_df = apply_by_group_size(
        feed.filter(has_key_and_time),
        [key],
        lambda rows: default_transform(rows.repartition(key).distinct()),
        lambda rows: skew_transform(rows.distinct()),
        heavy_rows,
    )
    incomplete_df = feed.filter(~has_key_and_time).select("transaction_id").distinct()
    return features_df.unionByName(incomplete_df, allowMissingColumns=True)


def customer_activity(feed: DataFrame, heavy_rows: int = MAX_FRAME_ROWS) -> DataFrame:
    """Compute the customer's transaction count and mean valid amount over the last 1, 7, 30 days.

    Each window includes the current transaction and all others with the same timestamp.
    """
    inputs_df = feed.select(
        "transaction_id",
        "customer_id",
        "tx_datetime",
        lit(1).alias("n"),
        is_valid_amount().cast("int").alias("n_valid"),
        amount_or_null().alias("spend"),
    )
    has_customer = col("customer_id").isNotNull()
    sums_df = _compute_keyed_features(
        inputs_df,
        "customer_id",
        has_customer,
        _CUSTOMER_ACTIVITY_SUMS.framed,
        _CUSTOMER_ACTIVITY_SUMS.spread,
        heavy_rows,
    )
    spans = _CUSTOMER_ACTIVITY_SUMS.spans
    return sums_df.select(
        "transaction_id",
        *(f"n_{span}" for span in spans),
        *(
            try_divide(f"spend_{span}", f"n_valid_{span}").alias(f"mean_{span}")
            for span in spans
        ),
    )


def terminal_risk(feed: DataFrame, heavy_rows: int = MAX_FRAME_ROWS) -> DataFrame:
    """Compute the terminal's labeled transaction count and fraud rate over 7 and 30 days.

    The windows end ``LABEL_DELAY_DAYS`` before the transaction to prevent label leakage: newer
    labels would not have been available at scoring time.
    """
    inputs_df = feed.select(
        "transaction_id",
        "terminal_id",
        "tx_datetime",
        label_or_null().isNotNull().cast("int").alias("labeled"),
        label_or_null().alias("frauds"),
    )
    sums_df = _compute_keyed_features(
        inputs_df,
        "terminal_id",
        is_valid_terminal(),
        _TERMINAL_RISK_SUMS.framed,
        _TERMINAL_RISK_SUMS.spread,
        heavy_rows,
    )
    default_count = when(col("terminal_id").isNotNull(), 0)
    count_cols = {
        f"n_{span}": coalesce(f"labeled_{span}", default_count)
        for span in _TERMINAL_RISK_SUMS.spans
    }
    risk_cols = {
        f"risk_{span}": try_divide(f"frauds_{span}", f"labeled_{span}")
        for span in _TERMINAL_RISK_SUMS.spans
    }
    return sums_df.withColumns(count_cols | risk_cols).select(
        "transaction_id", *count_cols, *risk_cols
    )


def daily_terminal_counts(rows: DataFrame) -> DataFrame:
    """Compute rolling counts (``frauds_30d``, ``labeled_30d``, ...) per terminal and ``day``.

    This is the daily-refresh version of ``terminal_risk``: windows cover whole days and end
    ``LABEL_DELAY_DAYS`` before the day starts. Each terminal has one row per day with transactions,
    so busy terminals do not skew the window.
    """
    valid_df = rows.filter(is_valid_terminal() & col("tx_datetime").isNotNull())
    daily_df = valid_df.groupBy(
        "terminal_id", utc.epoch_day("tx_datetime").alias("day")
    ).agg(
        count(label_or_null()).alias("labeled"), F.sum(label_or_null()).alias("frauds")
    )
    terminal_window = Window.partitionBy("terminal_id").orderBy("day")
    rolling_sums = {
        f"{value_col}_{span}": F.sum(value_col).over(
            terminal_window.rangeBetween(-start_days, -end_days - 1)
        )
        for value_col in _TERMINAL_RISK_SUMS.values
        for span, (start_days, end_days) in _TERMINAL_RISK_SUMS.spans.items()
    }
    return daily_df.withColumns(rolling_sums).drop(*_TERMINAL_RISK_SUMS.values)


def _with_customer_history(rows: DataFrame, scan: ScanFunction) -> DataFrame:
    aggregates = {
        "previous_time": (F.max, "tx_datetime"),
        "earlier_spend": (F.sum, "spend"),
        "earlier_valid": (F.sum, "n_valid"),
    }
    return scan(rows, ["customer_id"], _SEQUENCE_ORDER, aggregates)


def _sequence_features_windowed(rows: DataFrame) -> DataFrame:
    visit_window = Window.partitionBy("customer_id", "terminal_id").orderBy(
        *_SEQUENCE_ORDER
    )
    history_df = _with_customer_history(rows, preceding_totals)
    return history_df.withColumn("is_first_visit", row_number().over(visit_window) == 1)


def _sequence_features_skewed(rows: DataFrame) -> DataFrame:
    first_visits_df = (
        rows.groupBy("customer_id", "terminal_id")
        .agg(F.min(struct(*_SEQUENCE_ORDER)).alias("first"))
        .select("first.transaction_id", lit(True).alias("is_first_visit"))
    )
    history_df = _with_customer_history(rows, spread_preceding_totals)
    return history_df.join(first_visits_df, "transaction_id", "left").fillna(
        {"is_first_visit": False}
    )


def customer_sequence(feed: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Compare each transaction with all the customer's earlier ones, ordered by timestamp and ID.

    ``gap_seconds`` is the time since the previous transaction, ``amount_ratio`` is the amount
    divided by the mean of earlier valid amounts, and ``new_terminal`` flags the customer's first
    use of a terminal.
    """
    inputs_df = feed.select(
        "transaction_id",
        "customer_id",
        "terminal_id",
        "tx_datetime",
        is_valid_amount().cast("int").alias("n_valid"),
        amount_or_null().alias("spend"),
    )
    has_customer = col("customer_id").isNotNull()
    history_df = _compute_keyed_features(
        inputs_df,
        "customer_id",
        has_customer,
        _sequence_features_windowed,
        _sequence_features_skewed,
        heavy_rows,
    )
    gap_micros = unix_micros("tx_datetime") - unix_micros("previous_time")
    return history_df.select(
        "transaction_id",
        (gap_micros / utc.SECOND_MICROS).alias("gap_seconds"),
        try_divide("spend", try_divide("earlier_spend", "earlier_valid")).alias(
            "amount_ratio"
        ),
        when(is_valid_terminal(), col("is_first_visit")).alias("new_terminal"),
    )
