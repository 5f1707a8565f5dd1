"""Label table that combines the bank's labels with customer feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cardsift.functions.validity import label_or_null
from cardsift.operators.feedback import (
    VERDICT_TYPE,
    filter_labeled_reports,
    get_latest_verdicts,
)
from cardsift.sources.keyed_table import KeyedTable


class LabelStore:
    """Labels keyed by transaction ID.

    Transactions and reports can be added in any order, and adding them is idempotent. Reports are
    upserted by ID before being counted, so a report redelivered in a later batch is counted once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._reports = KeyedTable(
            spark,
            f"{path}/reports",
            "feedback_id bigint, transaction_id bigint, reported_at timestamp, label int",
            keys=["transaction_id", "feedback_id"],
        )
        self._labels = KeyedTable(
            spark,
            f"{path}/labels",
            "transaction_id bigint, is_known boolean, bank_label int, n_reports bigint, "
            f"verdict {VERDICT_TYPE}",
            keys=["transaction_id"],
        )

    def add_transactions(self, feed_df: DataFrame) -> None:
        """Upsert the bank's label for each transaction in the online feed."""
        self._labels.upsert(
            feed_df.select(
                "transaction_id",
                lit(True).alias("is_known"),
                label_or_null().alias("bank_label"),
            )
        )

    def add_reports(self, reports_df: DataFrame) -> None:
        """Upsert customer reports and update the labels of only the affected transactions."""
        labeled_reports_df = filter_labeled_reports(reports_df)
        self._reports.upsert(labeled_reports_df)
        affected_reports_df = self._reports.read(
            matching=labeled_reports_df.select("transaction_id")
        )
        self._labels.upsert(get_latest_verdicts(affected_reports_df))

    def read(self) -> DataFrame:
        """Return ``label``, ``label_source``, ``n_reports`` and ``overturned`` per known transaction."""
        bank_label = col("bank_label")
        customer_label = col("verdict.label")
        label_source = when(customer_label.isNotNull(), "feedback").when(
            bank_label.isNotNull(), "bank"
        )
        known_df = self._labels.read().filter("is_known")
        return known_df.select(
            "transaction_id",
            coalesce(customer_label, bank_label).alias("label"),
            label_source.otherwise("none").alias("label_source"),
            coalesce("n_reports", lit(0)).alias("n_reports"),
            coalesce(customer_label != bank_label, lit(False)).alias("overturned"),
        )
