"""Tests for the scan counts of statistics queries and their shared aggregations on edge cases."""

import math

import pytest
from pyspark.sql.functions import udf

from cardsift.operators import statistics
from cardsift.operators.statistics import Statistics, customer_summaries, global_summary
from cardsift.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.metering import metered

N_ROWS = 30_000
PURCHASES_SCHEMA = "customer_id bigint, terminal_id bigint, tx_amount float"
EDGE_CASE_PURCHASES = [
    *[(1, 5, 1.0), (1, 5, 1.0), (1, 3, 4.0), (1, 3, 10.0), (1, None, 0.0)],
    *[(2, None, 4.0), (2, None, math.nan), (2, None, math.inf), (2, 9, None)],
    *[(3, -1, -5.0), (3, -1, None)],
    *[(None, 2, 4.0), (None, 2, 4.0)],
]


@pytest.fixture(scope="module")
def purchases(spark):
    """Return skewed purchases in which one customer accounts for a third of the rows."""
    df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS customer_id",
        "id % 7 AS terminal_id",
        "float(id % 50) AS tx_amount",
    )
    return materialize(df)


def test_customer_summaries_scan_input_three_times_with_hot_key(spark, purchases):
    with metered(spark) as metrics:
        customer_summaries(purchases, heavy_rows=1000).collect()
    assert metrics["Scan parquet"] == 3 * N_ROWS


def test_global_summary_scans_input_twice(spark, purchases):
    with metered(spark) as metrics:
        global_summary(purchases).collect()
    assert metrics["Scan parquet"] // N_ROWS == 2


def test_build_computes_each_customer_once(spark, purchases, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(customer_id):
        call_count.add(1)
        return customer_id

    stats_df = statistics.customer_statistics(purchases)
    stats_df = stats_df.withColumn("customer_id", count_calls("customer_id"))
    monkeypatch.setattr(statistics, "customer_statistics", lambda df, exact: stats_df)
    assert (
        Statistics.build(purchases, str(tmp_path)).customers.count()
        == call_count.value
        == 101
    )


def test_customer_summaries_handle_hot_keys_with_duplicates_nulls_and_invalid_amounts(
    spark,
):
    summaries_df = customer_summaries(
        make_df(spark, PURCHASES_SCHEMA, EDGE_CASE_PURCHASES), heavy_rows=1
    )
    assert_rows_equal(
        summaries_df,
        [(1, 4, 4.0, 1.0, 3), (2, 1, 4.0, 4.0, None), (3, 0, None, None, -1)],
    )


def test_global_summary_handles_edge_cases_null_keys_and_empty_input(spark):
    df = make_df(spark, PURCHASES_SCHEMA, EDGE_CASE_PURCHASES)
    assert_rows_equal(global_summary(df), [(-1, 7, 4.0, 4.0)])
    non_null_groups = [(1, 3, 4, 4.0, 1.0), (2, 9, 1, 4.0, 4.0), (3, -1, 0, None, None)]
    assert_rows_equal(
        global_summary(df, ["customer_id"]), [*non_null_groups, (None, 2, 2, 4.0, None)]
    )
    assert_rows_equal(global_summary(df.limit(0)), [(None, 0, None, None)])
    assert_rows_equal(global_summary(df.limit(0), ["customer_id"]), [])
