"""Versioned customer features and point-in-time correct training sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit

from cardsift.functions import utc
from cardsift.operators.feedback import with_corrected_label
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.snapshots import FEATURES, customer_snapshots, with_snapshot
from cardsift.sources.scratch import materialize, save_table, scratch_scope
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import read_feed

_SNAPSHOT_SCHEMA = (
    "customer_id bigint, valid_from timestamp, n_tx bigint, average_amount double, "
    "median_amount float, usual_terminal bigint"
)


class FeatureStore:
    """Persistent, append-only store of ``customer_snapshots``, partitioned by month.

    Each partition is written exactly once. ``valid_to`` is derived on read from the customer's next
    snapshot, so adding a month never rewrites existing data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = PartitionedStore(spark, path, "month")

    @scratch_scope()
    def add_month(self, feed: DataFrame, month: date) -> None:
        """Append a snapshot for each customer in ``feed`` with a transaction received in ``month``.

        Exact medians require reading those customers' earlier transactions too. Call this only after
        the month has ended, because a stored month is never recomputed. Rerunning completes an
        interrupted load.
        """
        first_day = month.replace(day=1)
        load_name = first_day.isoformat()[:7]
        if self._store.has_load(load_name):
            self._store.finish_load(load_name)
            return
        history_df = feed.filter(utc.is_before(utc.next_month(month), "received_at"))
        active_customers_df = history_df.filter(
            ~utc.is_before(first_day, "received_at")
        ).select("customer_id")
        # Assign all their transactions to this month so that only this month's snapshot is produced.
        active_tx_df = history_df.join(
            materialize(active_customers_df.distinct()), "customer_id", "left_semi"
        ).withColumn(
            "received_at", utc.start_of_day(lit(first_day.isoformat()).cast("date"))
        )
        snapshots_df = customer_snapshots(active_tx_df).drop("valid_to")
        self._store.append(snapshots_df.withColumn("month", lit(load_name)), load_name)

    def read(self) -> DataFrame:
        """Return all snapshots, with the same columns as ``customer_snapshots``."""
        customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
        valid_to = lead("valid_from").over(customer_window).alias("valid_to")
        snapshots_df = self._store.read(_SNAPSHOT_SCHEMA)
        return snapshots_df.select("customer_id", "valid_from", valid_to, *FEATURES)


def refresh_feature_store(
    spark: SparkSession, feed_path: str, path: str, month: date
) -> None:
    """Add ``month`` of the online feed at ``feed_path`` to the feature store at ``path``."""
    FeatureStore(spark, path).add_month(read_feed(spark, feed_path), month)


@scratch_scope()
def publish_snapshots(feed: DataFrame, path: str) -> DataFrame:
    """Write monthly snapshots of every customer's statistics and return the saved table."""
    return save_table(customer_snapshots(feed), path)


def publish_training_set(
    feed: DataFrame, reports_df: DataFrame, snapshots_df: DataFrame, path: str
) -> DataFrame:
    """Write each labeled transaction with its features as of the time it was received.

    Labels include customer corrections. To prevent data leakage, features exclude the transaction
    itself and anything received later, matching what the model would have seen at serving time.
    """
    transactions_df = with_corrected_label(deduplicate_transactions(feed), reports_df)
    training_df = with_snapshot(
        transactions_df.filter(col("label").isNotNull()), snapshots_df
    )
    columns = [
        "transaction_id",
        "received_at",
        "tx_amount",
        "label",
        "valid_from",
        *FEATURES,
    ]
    return save_table(training_df.select(*columns), path)
