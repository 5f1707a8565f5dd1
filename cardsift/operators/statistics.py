"""Statistics for imputing invalid values: most frequent terminal, mean amount and median amount."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    lit,
    percentile_approx,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from cardsift.concurrency import run_concurrently
from cardsift.functions.validity import is_valid_amount, amount_or_null
from cardsift.operators.medians import (
    median_amounts,
    median_position,
    with_amount_bucket,
)
from cardsift.operators.skew import HEAVY_ROWS, apply_by_group_size
from cardsift.sources.filesystem import Folder
from cardsift.sources.lookups import (
    SMALL_TABLE_BYTES,
    filter_by_keys,
    save_lookup_table,
)
from cardsift.sources.scratch import materialize, save_table

SUMMARIZED_FIELDS = ("customer_id", "terminal_id", "tx_amount")
CUSTOMER_SCHEMA = (
    "customer_id bigint, average_amount double, median_amount float, terminal_id bigint"
)
GLOBAL_SCHEMA = "most_freq_terminal bigint, average_amount double, median_amount float"

# Minimum number of visits for a terminal to count as a customer's mode.
MIN_MODE_VISITS = 2
# The relative rank error of an approximate median is at most 1 / accuracy.
CUSTOMER_SKETCH_ACCURACY = 20_000
GLOBAL_SKETCH_ACCURACY = 1_000


def terminal_rank_key(terminal: Column, visits: Column) -> Column:
    """Build a sort key whose maximum is the most visited terminal; the smallest ID breaks ties."""
    # Bitwise NOT reverses the ID order and, unlike negation, cannot overflow.
    rank_key = struct(
        visits.alias("visits"), bitwise_not(terminal).alias("reversed_id")
    )
    return when(terminal.isNotNull(), rank_key)


def most_frequent_terminal(
    max_rank_key: Column, min_visits: int = MIN_MODE_VISITS
) -> Column:
    """Extract the terminal ID from the maximum ``terminal_rank_key``; null below ``min_visits``."""
    terminal = bitwise_not(max_rank_key["reversed_id"])
    return when(max_rank_key["visits"] >= min_visits, terminal)


def partial_aggregates() -> list[Column]:
    """Return the additive aggregates from which a group's mean and mode are derived."""
    amount = amount_or_null()
    return [
        F.count("*").alias("n_rows"),
        F.count(amount).alias("n_amounts"),
        F.sum(amount).alias("amount_sum"),
    ]


def final_aggregates() -> list[Column]:
    """Return the aggregates that merge a group's per-``terminal_id`` partials into its summary."""
    return [
        F.sum("n_rows").alias("n_rows"),
        coalesce(F.sum("n_amounts"), lit(0)).alias("n_amounts"),
        try_divide(F.sum("amount_sum"), F.sum("n_amounts")).alias("average_amount"),
        F.max(terminal_rank_key(col("terminal_id"), col("n_rows"))).alias(
            "best_standing"
        ),
    ]


def _summarize(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    median = F.max("median_amount").alias("median_amount")
    return partials_df.groupBy(*keys).agg(*final_aggregates(), median).drop("n_rows")


def _summarize_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize small groups. Both aggregations reuse the window's shuffle."""
    window = Window.partitionBy(*keys).orderBy(col("tx_amount").asc_nulls_last())
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = row_number().over(window) == median_position(
        F.count("tx_amount").over(full_frame)
    )
    partials_df = (
        rows.withColumn("tx_amount", amount_or_null())
        .withColumn("median_amount", when(is_median, col("tx_amount")))
        .groupBy(*keys, "terminal_id")
        .agg(*partial_aggregates(), F.max("median_amount").alias("median_amount"))
    )
    return _summarize(partials_df, keys)


def _group_partials_and_medians(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute partials and medians, counting rows by terminal and separately by amount in one scan.

    The partials and the medians read those counts unfiltered, so they share one shuffle.
    """
    fields = ("terminal_id", "tx_amount")
    stacked = stack(lit(2), "terminal_id", lit(None), lit(None), amount_or_null())
    counts_df = (
        rows.select(*keys, stacked.alias(*fields)).groupBy(*keys, *fields).count()
    )
    amount, count = col("tx_amount"), col("count")
    n_amounts = when(amount.isNotNull(), count).otherwise(0)
    partials_df = counts_df.withColumns(
        {
            "n_rows": count,
            "n_amounts": n_amounts,
            "amount_sum": amount.cast("double") * count,
        }
    )
    amount_counts_df = with_amount_bucket(
        counts_df.select(*keys, amount, n_amounts.alias("count"))
    )
    bucket_counts_df = amount_counts_df.groupBy(*keys, "band").agg(
        F.sum(count).alias("count")
    )
    return partials_df, median_amounts(rows, keys, bucket_counts_df, amount_counts_df)


def _global_partials_and_median(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate by terminal and by bucket in one scan, then rescan for the median bucket's amounts."""
    grouped = with_amount_bucket(rows).groupingSets(
        [["terminal_id"], ["band"]], "terminal_id", "band"
    )
    partials_df = materialize(grouped.agg(*partial_aggregates()))
    is_bucket = col("band").isNotNull()
    bucket_counts_df = partials_df.filter(is_bucket).select(
        "band", col("n_amounts").alias("count")
    )
    return partials_df.filter(~is_bucket), median_amounts(rows, [], bucket_counts_df)


def _summarize_large_groups(
    rows: DataFrame, keys: Sequence[str], sketch_accuracy: int | None = None
) -> DataFrame:
    """Summarize groups of any size, using counts that are pre-aggregated on the map side."""
    if sketch_accuracy is not None:
        approx_median = percentile_approx(amount_or_null(), 0.5, sketch_accuracy)
        medians_df = rows.groupBy(*keys).agg(approx_median.alias("median_amount"))
        partials_df = rows.groupBy(*keys, "terminal_id").agg(*partial_aggregates())
    elif keys:
        partials_df, medians_df = _group_partials_and_medians(rows, keys)
    else:
        partials_df, medians_df = _global_partials_and_median(rows)
    return _summarize(
        partials_df.unionByName(medians_df, allowMissingColumns=True), keys
    )


def customer_summaries(
    rows: DataFrame,
    by: Sequence[str] = (),
    *,
    exact: bool = True,
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Compute ``n_amounts``, ``average_amount``, ``median_amount`` and ``terminal_id`` per customer.

    Only valid amounts are used. The terminal is the most frequent one, placeholders included,
    if it occurs at least twice. With ``by``, customers are summarized separately in each group.
    """
    keys = [*by, "customer_id"]
    tx_df = rows.select(*by, *SUMMARIZED_FIELDS).filter(col("customer_id").isNotNull())
    if exact:
        summarize_small = partial(_summarize_small_groups, keys=keys)
        summarize_large = partial(_summarize_large_groups, keys=keys)
        summary_df = apply_by_group_size(
            tx_df, keys, summarize_small, summarize_large, heavy_rows
        )
    else:
        summary_df = _summarize_large_groups(tx_df, keys, CUSTOMER_SKETCH_ACCURACY)
    top_terminal = most_frequent_terminal(col("best_standing")).alias("terminal_id")
    return summary_df.select(
        *keys, "n_amounts", "average_amount", "median_amount", top_terminal
    )


def approximate_customer_amounts(rows: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate median of each customer's valid amounts in one pass.

    The sketch has a bounded size for any customer, and is exact below 10,000 amounts.
    """
    valid_df = rows.filter(col("customer_id").isNotNull() & is_valid_amount())
    return valid_df.groupBy("customer_id").agg(
        F.count("*").alias("n_amounts"),
        avg("tx_amount").alias("average_amount"),
        percentile_approx("tx_amount", 0.5, CUSTOMER_SKETCH_ACCURACY).alias(
            "median_amount"
        ),
    )


def global_summary(
    rows: DataFrame, by: Sequence[str] = (), *, exact: bool = True
) -> DataFrame:
    """Compute global ``most_freq_terminal``, ``n_amounts``, ``average_amount`` and ``median_amount``.

    Returns one row per ``by`` group. Without ``by``, returns exactly one row, even for empty input.
    """
    summary_df = _summarize_large_groups(
        rows, by, None if exact else GLOBAL_SKETCH_ACCURACY
    )
    top_terminal = most_frequent_terminal(col("best_standing"), min_visits=1).alias(
        "most_freq_terminal"
    )
    return summary_df.select(
        *by, top_terminal, "n_amounts", "average_amount", "median_amount"
    )


def customer_statistics(rows: DataFrame, *, exact: bool = True) -> DataFrame:
    """Build the per-customer table to save, keeping customers with a median amount or a terminal."""
    summary_df = customer_summaries(rows, exact=exact).drop("n_amounts")
    return summary_df.dropna("all", subset=["median_amount", "terminal_id"])


def global_statistics(rows: DataFrame, *, exact: bool = True) -> DataFrame:
    """Build the single-row table of global statistics to save."""
    return global_summary(rows, exact=exact).drop("n_amounts")


@dataclass(frozen=True)
class Statistics:
    """Per-customer and global statistics, saved by a training run for imputation in later runs."""

    customers: DataFrame
    overall: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, path: str, *, exact: bool = True) -> Statistics:
        """Compute the statistics of typed ``rows``, save them to ``path`` and read them back.

        ``rows`` is read several times, so it should be a plain table scan.
        """

        def save_customer_stats() -> DataFrame:
            # Materialize first: a sorted write reads its input twice, once to sample range bounds.
            customers_df = materialize(customer_statistics(rows, exact=exact))
            return save_lookup_table(
                customers_df, ["customer_id"], f"{path}/customer_stats"
            )

        customers_df, global_df = run_concurrently(
            rows.sparkSession,
            save_customer_stats,
            lambda: save_table(
                global_statistics(rows, exact=exact), f"{path}/global_stats"
            ),
        )
        return cls(customers_df, global_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Statistics:
        """Load the statistics that ``build`` saved to ``path``."""
        return cls(
            spark.read.schema(CUSTOMER_SCHEMA).parquet(f"{path}/customer_stats"),
            spark.read.schema(GLOBAL_SCHEMA).parquet(f"{path}/global_stats"),
        )

    @classmethod
    def load_for(cls, rows: DataFrame, path: str) -> Statistics:
        """Like ``load``, but filter a large customer table to the customers in ``rows``."""
        stats = cls.load(rows.sparkSession, path)
        if Folder(rows.sparkSession, path).size("customer_stats") <= SMALL_TABLE_BYTES:
            return stats
        customers_df = filter_by_keys(stats.customers, rows.select("customer_id"))
        return cls(materialize(customers_df), stats.overall)
