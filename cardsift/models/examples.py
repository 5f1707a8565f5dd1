"""Build labelled examples with model features from raw history or the online feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct, trunc, when

from cardsift.concurrency import run_concurrently
from cardsift.functions import utc
from cardsift.functions.utc import is_before
from cardsift.functions.validity import is_valid_amount
from cardsift.operators import scoring
from cardsift.operators.features import RISK_DAYS, daily_terminal_counts
from cardsift.operators.impute import candidate_struct, global_lookup
from cardsift.operators.prepare import (
    deduplicate_transactions,
    repair_timestamps,
    prepare_training_rows,
)
from cardsift.operators.snapshots import with_snapshot
from cardsift.operators.statistics import Statistics
from cardsift.sources.scratch import materialize

TERMINAL_FEATURES = tuple(f"terminal_risk_{days}d" for days in RISK_DAYS)
HISTORY_FEATURES = (*scoring.FEATURES, "amount_filled", *TERMINAL_FEATURES)
ONLINE_FEATURES = (*scoring.FEATURES, "amount_filled", "new_customer")

# Pseudo-count of legitimate transactions per terminal, so a single fraud does not give a rate of 1.
_RISK_SMOOTHING = 2


def list_months(df: DataFrame, time_col: str = "tx_datetime") -> list[date]:
    """Return the first day of each distinct month in ``time_col``, in ascending order."""
    months = (
        df.select(trunc(utc.to_date(time_col), "month").alias("month"))
        .dropna()
        .distinct()
    )
    return sorted(row.month for row in months.collect())


def with_terminal_features(
    df: DataFrame, label_cutoff: date | None = None
) -> DataFrame:
    """Add ``TERMINAL_FEATURES``, computed from the labels of rows at least a week older.

    If ``label_cutoff`` is set, labels from that date onward are masked. ``df`` is read twice, so it
    should be a table scan.
    """
    labeled = df
    if label_cutoff:
        labeled = df.withColumn(
            "tx_fraud", when(is_before(label_cutoff), col("tx_fraud"))
        )
    terminal_counts = materialize(daily_terminal_counts(labeled))
    risk_cols = [
        (col(f"frauds_{days}d") / (col(f"labeled_{days}d") + _RISK_SMOOTHING)).alias(
            name
        )
        for name, days in zip(TERMINAL_FEATURES, RISK_DAYS)
    ]
    return (
        df.withColumn("day", utc.epoch_day("tx_datetime"))
        .join(terminal_counts, ["terminal_id", "day"], "left")
        .select(*df.columns, *risk_cols)
        .fillna(0.0, list(TERMINAL_FEATURES))
    )


def build_history_examples(
    raw: DataFrame, train_cutoff: date, statistics_path: str
) -> DataFrame:
    """Return materialized training rows with a timestamp, a ``label`` and ``HISTORY_FEATURES``.

    Invalid values are imputed from statistics computed only on examples before ``train_cutoff`` and
    saved to ``statistics_path``. Terminal risk uses only labels at least a week older than the row.
    As a result, no future information leaks into the features of examples after the cutoff.
    """
    labeled = repair_timestamps(
        prepare_training_rows(raw).filter(col("tx_fraud").isin(0, 1))
    )
    timestamped = labeled.dropna(subset=["tx_datetime"])
    transactions = materialize(timestamped.drop("tx_time_seconds", "tx_time_days"))
    statistics, with_risks = run_concurrently(
        raw.sparkSession,
        lambda: Statistics.build(
            transactions.filter(is_before(train_cutoff)), statistics_path
        ),
        lambda: with_terminal_features(transactions),
    )
    enriched = with_risks.withColumns(
        {"label": col("tx_fraud"), "amount_filled": (~is_valid_amount()).cast("double")}
    )
    base_cols = [
        "transaction_id",
        "tx_datetime",
        "tx_amount",
        "tx_fraud_scenario",
        "label",
    ]
    examples = scoring.with_features(enriched, statistics).select(
        *base_cols, *HISTORY_FEATURES
    )
    return materialize(examples.fillna(0.0, list(HISTORY_FEATURES)))


def build_online_examples(
    feed: DataFrame, snapshots: DataFrame, global_stats: DataFrame
) -> DataFrame:
    """Return each timestamped transaction with its ``ONLINE_FEATURES``, leaving labels unresolved.

    Customer statistics come from a point-in-time join with the feature store, as of the earlier of
    the transaction time and the time it was received. Missing statistics fall back to
    ``global_stats``, as they do in the scorers.
    """
    transactions = deduplicate_transactions(feed.dropna(subset=["tx_datetime"]))
    with_known_at = transactions.withColumn(
        "known_at", least("tx_datetime", "received_at")
    )
    enriched = with_snapshot(with_known_at, snapshots, "known_at").withColumns(
        {
            "amount_filled": (~is_valid_amount()).cast("double"),
            "new_customer": col("valid_from").isNull().cast("double"),
            "own": struct("terminal_id", "tx_amount"),
            "history_customer": candidate_struct("history_customer", "usual_terminal"),
        }
    )
    examples = scoring.features_from_candidates(
        global_lookup(global_stats).attach(enriched)
    ).select(
        "transaction_id",
        "tx_datetime",
        "received_at",
        "own.*",
        "tx_fraud",
        *ONLINE_FEATURES,
    )
    return examples.fillna(0.0, list(ONLINE_FEATURES))
