"""Customer statistics seeded from history and updated incrementally from live requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, rint

from cardsift.concurrency import run_concurrently
from cardsift.functions.validity import is_valid_amount, is_valid_terminal
from cardsift.operators.medians import medians_from_counts
from cardsift.operators.statistics import (
    GLOBAL_SCHEMA,
    Statistics,
    global_statistics,
    most_frequent_terminal,
    terminal_rank_key,
)
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import materialize, save_table

# Resolution of the log-scale amount histogram. It bounds the median's relative error at 0.55%.
BUCKETS_PER_DOUBLING = 64


class LiveStatistics:
    """Per-customer transaction counts by terminal and by amount bucket.

    Unlike medians, counts are additive, and the number of buckets per customer is bounded
    regardless of transaction volume. The global fallback statistics come from the history only.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._global_path = f"{path}/global_stats"
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "customer_id bigint, terminal_id bigint, amount_level int, count bigint",
            keys=["customer_id", "terminal_id", "amount_level"],
            summed=["count"],
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize from typed historical rows, which should be a plain scan. Idempotent."""
        run_concurrently(
            self._spark,
            lambda: self.learn(history, "history"),
            lambda: save_table(global_statistics(history), self._global_path),
        )

    def learn(self, df: DataFrame, batch_name: str) -> None:
        """Count the valid terminals and amounts of typed rows. Idempotent per batch name."""
        keyed_df = df.filter(col("customer_id").isNotNull())
        bucket = (
            rint(log2("tx_amount") * BUCKETS_PER_DOUBLING)
            .cast("int")
            .alias("amount_level")
        )
        terminal_counts = (
            keyed_df.filter(is_valid_terminal())
            .groupBy("customer_id", "terminal_id")
            .count()
        )
        bucket_counts = (
            keyed_df.filter(is_valid_amount()).groupBy("customer_id", bucket).count()
        )
        self._counts.upsert(
            terminal_counts.unionByName(bucket_counts, allowMissingColumns=True),
            batch_name,
        )

    def has_learned(self, batch_name: str) -> bool:
        """Return whether the named batch has already been counted."""
        return self._counts.has_batch(batch_name)

    def statistics_for(self, df: DataFrame) -> Statistics:
        """Return the current median amount and most frequent terminal of each customer in ``df``."""
        counts = materialize(self._counts.read(matching=df.select("customer_id")))
        rank_key = terminal_rank_key(col("terminal_id"), col("count"))
        terminals = counts.groupBy("customer_id").agg(
            most_frequent_terminal(F.max(rank_key)).alias("terminal_id")
        )
        bucket_counts = counts.filter(col("amount_level").isNotNull())
        median = F.pow(2.0, col("amount_level") / BUCKETS_PER_DOUBLING).cast("float")
        medians = medians_from_counts(
            bucket_counts, ["customer_id"], "amount_level"
        ).select("customer_id", median.alias("median_amount"))
        global_stats = self._spark.read.schema(GLOBAL_SCHEMA).parquet(self._global_path)
        return Statistics(
            materialize(terminals.join(medians, "customer_id", "left")), global_stats
        )
