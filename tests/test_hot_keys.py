"""Test that the skew-handling code paths for hot keys return the same rows as the default paths."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    spark_partition_id,
)

from cardsift.jobs.training import prepare_statistics_input
from cardsift.operators import skew
from cardsift.operators.features import (
    customer_activity,
    customer_sequence,
    terminal_risk,
)
from cardsift.operators.ordered import spread_preceding_totals
from cardsift.operators.snapshots import customer_snapshots
from cardsift.operators.statistics import customer_summaries
from cardsift.operators.trailing import Span, TrailingSums
from cardsift.plans import features_sql, monitoring, monitoring_sql
from cardsift.sources.tables import read_table
from cardsift.streaming.runtime import drop_local_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal, collect_tuples


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("max_listed", [1000, 1], ids=["listed", "joined"])
def test_rows_are_routed_by_group_size(spark, monkeypatch, max_listed):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", max_listed)
    key = expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END").alias("key")
    routed_df = skew.apply_by_group_size(
        spark.range(30_000).select(key),
        ["key"],
        light=lambda df: df.withColumn("route", lit("light")),
        heavy=lambda df: df.withColumn("route", lit("heavy")),
        heavy_rows=1000,
    )
    counts_df = routed_df.groupBy("route").agg(count("*"), count_distinct("key"))
    assert_rows_equal(counts_df, [("light", 10_000, 10_000), ("heavy", 20_000, 1)])


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(1000).withColumn("key", col("id") % 3 == 0)
    totals_df = spread_preceding_totals(df, ["key"], ["id"], {"before": (F.sum, "id")})
    preceding_ids = {
        n: [m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)] for n in range(1000)
    }
    expected = [(n, sum(ids) if ids else None) for n, ids in preceding_ids.items()]
    assert_rows_equal(totals_df.select("id", "before"), expected)


def test_single_group_is_partitioned_evenly(spark):
    df = spark.range(8000).withColumn("key", lit(0))
    totals_df = spread_preceding_totals(df, ["key"], ["id"], {"before": (F.sum, "id")})
    partition_sizes = collect_tuples(
        totals_df.groupBy(spark_partition_id()).agg(count("before"))
    )
    assert len(partition_sizes) == 8
    assert max(n_rows for _, n_rows in partition_sizes) < 1500


def test_local_deduplication_reduces_duplicates_and_preserves_unique_rows(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS number", "float('nan') AS amount"
    )
    counts_df = drop_local_duplicates(df).agg(
        count_distinct("number"), count_if(isnull("number"))
    )
    [(n_unique, n_duplicates)] = collect_tuples(counts_df)
    assert n_unique == 20_000
    assert 1 <= n_duplicates <= 4


def test_customer_summaries_with_hot_keys(spark, odd_dir):
    df = prepare_statistics_input(read_table(spark, odd_dir, "tx_history"))
    assert_rows_equal(
        customer_summaries(df, heavy_rows=2), collect_tuples(customer_summaries(df))
    )


SQL_BY_FEATURE_QUERY = {
    customer_activity: features_sql.CUSTOMER_ACTIVITY,
    customer_sequence: features_sql.CUSTOMER_SEQUENCE,
    terminal_risk: features_sql.TERMINAL_RISK,
    customer_snapshots: features_sql.CUSTOMER_SNAPSHOTS,
}


@pytest.mark.parametrize("operator", SQL_BY_FEATURE_QUERY)
def test_features_with_hot_keys(spark, odd_dir, operator):
    features_df = operator(read_table(spark, odd_dir, "tx_online"), heavy_rows=10)
    assert_matches_sql(features_df, SQL_BY_FEATURE_QUERY[operator], odd_dir)


def test_trailing_sums_when_single_day_exceeds_row_threshold(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "tx_online").dropna(
        subset=["customer_id", "tx_datetime"]
    )
    sums = TrailingSums(
        "customer_id", ["tx_fraud"], {"day": Span(1), "earlier": Span(30, 7)}
    )
    assert_rows_equal(
        sums.spread(feed_df, day_rows=5), collect_tuples(sums.framed(feed_df))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(monitoring.roc_auc, monitoring_sql.ROC_AUC, id="roc"),
        pytest.param(monitoring.pr_auc, monitoring_sql.PR_AUC, id="precision"),
        pytest.param(
            monitoring.threshold_for_targets,
            monitoring_sql.OPERATING_POINTS,
            id="limit",
        ),
    ],
)
def test_ranking_metrics_across_partitions(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
