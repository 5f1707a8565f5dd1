"""Streaming jobs that turn customer reports into labeled examples and running loss totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_interval,
    pmod,
    rint,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions import utc
from cardsift.functions.validity import amount_or_null
from cardsift.operators.feedback import (
    VERDICT_TYPE,
    filter_labeled_reports,
    verdict_struct,
)
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import materialize
from cardsift.streaming.endpoints import Sink, read_parquet_stream
from cardsift.streaming.runtime import StreamRun, drop_local_duplicates
from cardsift.targets import MONTHLY_LOSS_LIMIT

REPORT_PERIOD_DAYS = 30

_EXAMPLE_FIELDS = ("customer_id", "tx_amount", "tx_fraud")
# Each transaction's reports are grouped by hour and salted into this many buckets.
_REPORT_SALT_BUCKETS = 256
_REPORT_GROUP_KEYS = ["transaction_id", "report_hour", "salt"]
# The 24 bits of a float32 significand, plus one guard bit.
_AMOUNT_BITS = 25


def start_feedback_matching(
    feed: DataFrame, reports: DataFrame, examples_sink: Sink, runner: StreamRun
) -> StreamingQuery:
    """Join each labeled report to its transaction, if reported within 30 days of its receipt.

    This is a salted stream-stream join, and either side may arrive first. Each transaction is
    replicated once per report group that references it, then joined to the reports on the group
    keys. This spreads a hot transaction's reports across many tasks without replicating every
    transaction to all salt buckets.
    """
    labeled_reports = filter_labeled_reports(reports)
    salted_reports = labeled_reports.withColumns(
        {
            "report_hour": utc.floor_timestamp("reported_at", utc.HOUR_SECONDS),
            "salt": pmod(F.hash("feedback_id"), lit(_REPORT_SALT_BUCKETS)),
        }
    )
    report_groups = runner.watermarked(
        drop_local_duplicates(salted_reports.select(_REPORT_GROUP_KEYS)), "report_hour"
    )
    transactions = feed.select("transaction_id", "received_at", *_EXAMPLE_FIELDS)
    replicated_transactions = _join_transactions_to_report_groups(
        runner.without_copies(transactions, "transaction_id", "received_at"),
        report_groups.dropDuplicates(),
    )
    received_at = col("transaction.received_at")
    matches = (
        runner.without_copies(salted_reports, "feedback_id", "report_hour")
        .join(replicated_transactions, _REPORT_GROUP_KEYS)
        .filter(
            col("reported_at").between(received_at, _report_period_end(received_at))
        )
        .select(
            *labeled_reports.columns,
            *(f"transaction.{name}" for name in _EXAMPLE_FIELDS),
        )
    )
    return runner.start(matches, examples_sink.write)


def _report_period_end(received_at: Column) -> Column:
    return received_at + make_interval(hours=lit(REPORT_PERIOD_DAYS * 24))


def _join_transactions_to_report_groups(
    transactions: DataFrame, report_groups: DataFrame
) -> DataFrame:
    """Join each report group to its ``transaction`` if its hour overlaps the reporting period."""
    received_at = col("received_at")
    min_report_hour = received_at - make_interval(hours=lit(1))
    return (
        report_groups.join(transactions, "transaction_id")
        .filter(
            col("report_hour").between(min_report_hour, _report_period_end(received_at))
        )
        .select(
            *_REPORT_GROUP_KEYS,
            struct(received_at, *_EXAMPLE_FIELDS).alias("transaction"),
        )
    )


class ReportedLosses:
    """Monthly count and total amount of customers' active fraud claims.

    A claims table keyed by transaction merges the month and amount from the feed with the current
    verdict from the reports, in either arrival order. Each micro-batch looks up only its own
    transactions in that table and applies the resulting deltas to the totals.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._claims = KeyedTable(
            spark,
            f"{path}/claims",
            f"transaction_id bigint, tx_month string, tx_amount float, verdict {VERDICT_TYPE}, "
            "was_claimed boolean",
            keys=["transaction_id"],
        )
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            "tx_month string, exponent bigint, n_frauds bigint, n_withdrawn bigint, units bigint",
            keys=["tx_month", "exponent"],
            summed=["n_frauds", "n_withdrawn", "units"],
        )

    def start(
        self, reports: DataFrame, feed_path: str, runner: StreamRun
    ) -> StreamingQuery:
        """Update the totals from the report stream and the transaction feed at ``feed_path``.

        A report is counted as soon as its transaction has arrived. Duplicate reports, duplicate
        transactions and replayed micro-batches have no effect.
        """
        transactions = read_parquet_stream(self._spark, feed_path, "tx_online").select(
            "transaction_id",
            utc.month_label("tx_datetime").alias("tx_month"),
            amount_or_null().alias("tx_amount"),
        )
        verdicts = filter_labeled_reports(reports).select(
            "transaction_id",
            verdict_struct().alias("verdict"),
            (col("label") == 1).alias("was_claimed"),
        )
        return runner.start(
            transactions.unionByName(verdicts, allowMissingColumns=True), self._apply
        )

    def read(self, limit: float = MONTHLY_LOSS_LIMIT) -> DataFrame:
        """Return ``n_frauds``, ``n_withdrawn``, ``loss`` and ``over_limit`` per reported month."""
        by_month = self._totals.read().groupBy("tx_month")
        totals = by_month.agg(
            F.sum("n_frauds").alias("n_frauds"),
            F.sum("n_withdrawn").alias("n_withdrawn"),
            F.sum(col("units") * F.pow(2.0, "exponent")).alias("loss"),
        )
        return totals.withColumn("over_limit", col("loss") > limit)

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        updates = materialize(self._claims.merge(batch_df), self._spark)
        before = materialize(
            self._claims.read(matching=updates.select("transaction_id"))
        )
        after = self._claims.merge(before.unionByName(updates))
        # Upsert the totals first: once the claims are updated, a replay cannot recompute the deltas.
        self._totals.upsert(
            _compute_loss_deltas(after, 1).unionByName(
                _compute_loss_deltas(before, -1)
            ),
            batch_name,
        )
        self._claims.upsert(updates, batch_name)


def _compute_loss_deltas(claims: DataFrame, sign: int) -> DataFrame:
    """Return each matched claim's contribution to its monthly totals, multiplied by ``sign``.

    Claims without a month or a verdict are skipped. Amounts are encoded as integer ``units`` of a
    power of two, so sums are exact and withdrawing a claim leaves no floating-point error.
    """
    is_active = col("verdict.label") == 1
    amount = coalesce(when(is_active, col("tx_amount").cast("double")), lit(0.0))
    exponent = coalesce(floor(log2(amount)) - _AMOUNT_BITS, lit(0))
    return claims.dropna(subset=["tx_month", "verdict"]).select(
        "tx_month",
        exponent.alias("exponent"),
        (sign * is_active.cast("long")).alias("n_frauds"),
        (sign * (~is_active & col("was_claimed")).cast("long")).alias("n_withdrawn"),
        (sign * rint(amount / F.pow(2.0, exponent)).cast("long")).alias("units"),
    )
