"""Feature tables updated incrementally from the online feed.

State is a few counters per key, pre-aggregated before each shuffle, so hot customer keys do not
cause skew. The counters increase monotonically, which makes every upsert idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions import utc
from cardsift.functions.validity import (
    is_valid_terminal,
    amount_or_null,
    terminal_or_null,
)
from cardsift.operators.statistics import most_frequent_terminal, terminal_rank_key
from cardsift.sources.keyed_table import KeyedTable
from cardsift.streaming.runtime import StreamRun, drop_local_duplicates

WINDOW_SECONDS = utc.HOUR_SECONDS
SLIDE_SECONDS = WINDOW_SECONDS // 2
MIN_PURCHASES_PER_WINDOW = 2

_PURCHASE_COLUMNS = (
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
)


class CustomerProfiles:
    """Per-customer transaction count, mean amount, most frequent terminal and last transaction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "customer_id bigint, totals struct<n_tx bigint, average_amount double>, "
            "latest struct<tx_datetime timestamp, transaction_id bigint>, "
            "best_standing struct<visits bigint, reversed_id bigint>",
            keys=["customer_id"],
        )

    def start(self, feed: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Upsert the profiles changed by each micro-batch of the online feed.

        A single aggregation covers two grouping levels: customer, and customer and terminal. The
        table merges rows by taking each column's maximum, which selects the customer-level totals
        and the highest rank key of any terminal.
        """
        terminal = col("terminal_id")
        customer_level = array(lit(None).cast("long"))
        grouping_levels = explode(
            array_union(customer_level, array(terminal_or_null()))
        )
        latest = when(
            col("tx_datetime").isNotNull(), struct("tx_datetime", "transaction_id")
        )
        totals = struct(
            count("*").alias("n_tx"), avg(amount_or_null()).alias("average_amount")
        )
        valid_df = feed.select(*_PURCHASE_COLUMNS, "received_at").filter(
            col("customer_id").isNotNull()
        )
        updates = (
            runner.without_copies(valid_df, "transaction_id", "received_at")
            .withColumn("terminal_id", grouping_levels)
            .groupBy("customer_id", "terminal_id")
            .agg(
                when(terminal.isNull(), totals).alias("totals"),
                F.max(latest).alias("latest"),
                terminal_rank_key(terminal, count("*")).alias("best_standing"),
            )
            .drop("terminal_id")
        )
        return runner.start_upserting(updates, self._table)

    def read(self) -> DataFrame:
        """Return the current profile of each customer."""
        return self._table.read().select(
            "customer_id",
            "totals.*",
            most_frequent_terminal(col("best_standing")).alias("usual_terminal"),
            col("latest.tx_datetime").alias("last_time"),
            col("latest.transaction_id").alias("last_transaction_id"),
        )


class CustomerVelocity:
    """Sliding one-hour windows in which a customer made at least two purchases."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "customer_id bigint, window_start timestamp, n_tx bigint, n_terminals bigint, "
            "total_amount double",
            keys=["customer_id", "window_start"],
        )

    def start(self, feed: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Upsert a window whenever it changes, so bursts are visible before the window closes.

        Distinct terminals are counted by deduplicating visits per window. This stores one state
        entry per terminal, rather than a per-window set that could grow without bound.
        """
        valid_df = feed.select(*_PURCHASE_COLUMNS).dropna(
            subset=["customer_id", "tx_datetime"]
        )
        window = F.window(
            "tx_datetime", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        purchases = runner.without_copies(
            valid_df, "transaction_id", "tx_datetime"
        ).select(
            "customer_id", window, "transaction_id", amount_or_null().alias("tx_amount")
        )
        # Visits within one slide interval fall in the same windows, so they can be deduplicated.
        slide_start = utc.floor_timestamp("tx_datetime", SLIDE_SECONDS).alias(
            "tx_datetime"
        )
        visits = valid_df.filter(is_valid_terminal()).select(
            "customer_id", slide_start, "terminal_id"
        )
        distinct_visits = (
            runner.watermarked(drop_local_duplicates(visits), "tx_datetime")
            .select("customer_id", window, "terminal_id")
            .dropDuplicates()
        )
        bursts = (
            purchases.unionByName(distinct_visits, allowMissingColumns=True)
            .groupBy("customer_id", "window")
            .agg(
                count("transaction_id").alias("n_tx"),
                count("terminal_id").alias("n_terminals"),
                coalesce(F.sum("tx_amount"), lit(0.0)).alias("total_amount"),
            )
            .filter(col("n_tx") >= MIN_PURCHASES_PER_WINDOW)
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        return runner.start_upserting(bursts, self._table)

    def read(self) -> DataFrame:
        """Return the current aggregates for each customer and window."""
        return self._table.read()
