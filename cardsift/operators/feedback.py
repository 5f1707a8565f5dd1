"""Correct the bank's fraud labels using customer feedback reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from cardsift.functions.validity import label_or_null, verdict_to_label

# Field order matters: max() selects the latest report, with ties broken by feedback_id.
VERDICT_TYPE = "struct<reported_at timestamp, feedback_id bigint, label int>"


def filter_labeled_reports(reports_df: DataFrame) -> DataFrame:
    """Return reports with a transaction ID and a fraud or legitimate verdict, as ``label``."""
    labeled_df = reports_df.select(
        "feedback_id",
        "transaction_id",
        "reported_at",
        verdict_to_label().alias("label"),
    )
    return labeled_df.dropna(subset=["transaction_id", "label"])


def verdict_struct() -> Column:
    """Build a ``VERDICT_TYPE`` struct from a labeled report."""
    return struct("reported_at", "feedback_id", "label")


def get_latest_verdicts(labeled_reports_df: DataFrame) -> DataFrame:
    """Return the report count and latest ``verdict`` for each transaction."""
    return labeled_reports_df.groupBy("transaction_id").agg(
        count("*").alias("n_reports"), F.max(verdict_struct()).alias("verdict")
    )


def with_corrected_label(
    transactions_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Add ``label``: the customer's latest verdict, falling back to the bank's label, then null."""
    verdicts_df = get_latest_verdicts(filter_labeled_reports(reports_df))
    label = coalesce("verdict.label", label_or_null()).alias("label")
    joined_df = transactions_df.join(verdicts_df, "transaction_id", "left")
    return joined_df.select(*transactions_df.columns, label)
