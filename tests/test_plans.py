"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from cardsift.operators.impute import impute_from_history
from cardsift.operators.statistics import Statistics, customer_statistics
from cardsift.plans import cleaning, features, files, monitoring, quality, statistics
from cardsift.sources.scratch import materialize

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a query and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.collect()
        df.explain(mode)
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return explain


@pytest.fixture
def purchases(spark) -> DataFrame:
    """Return skewed purchases: a third belong to one customer, half have an invalid terminal."""
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 417, id % 5000) AS customer_id",
        "if(id % 2 = 0, -1, id % 7) AS terminal_id",
        "float(hash(id)) AS tx_amount",
    )
    return materialize(df)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (cleaning.cast_columns, 0),
        (cleaning.repair_datetime, 0),
        (quality.time_counter_mismatches, 0),
        (cleaning.train_filter, 1),
        (files.store_month_coverage, 1),
        (quality.datetime_repair_profile, 1),
        (features.customer_sequence_features, 2),
    ],
)
def test_shuffle_count(spark, sample_dir, final_plan, query, expected):
    assert count_shuffles(final_plan(query(spark, sample_dir))) == expected


@pytest.mark.parametrize(
    "query",
    [
        cleaning.repair_datetime_full,
        quality.time_counter_mismatches,
        monitoring.label_balance_monthly,
    ],
)
def test_timestamp_string_is_split_once(spark, sample_dir, final_plan, query):
    optimized_plan = final_plan(query(spark, sample_dir), "cost").split(
        "== Physical Plan =="
    )[0]
    assert optimized_plan.count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [cleaning.train_filter, quality.cleaning_funnel, quality.column_quality_profile],
)
def test_parsing_codegen_stays_within_jit_limit(spark, sample_dir, final_plan, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", final_plan(query(spark, sample_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, final_plan):
    plan = final_plan(monitoring.focal_loss(spark, sample_dir))
    assert "ReadSchema: struct<transaction_id:bigint,tx_fraud:int>" in plan
    assert "In(tx_fraud, [0,1])" in plan
    assert "LessThanOrEqual(score,1.0)" in plan


def test_approximate_global_statistics_scan_history_once(spark, sample_dir, final_plan):
    assert (
        final_plan(statistics.global_stats_approx(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_customer_statistics_use_one_shuffle_without_skew(purchases, final_plan):
    assert (
        count_shuffles(
            final_plan(customer_statistics(purchases.filter("customer_id != 417")))
        )
        == 1
    )


def test_small_statistics_are_broadcast(purchases, final_plan, tmp_path):
    plan = final_plan(
        impute_from_history(purchases, Statistics.build(purchases, str(tmp_path)))
    )
    assert "BroadcastHashJoin" in plan
    assert count_shuffles(plan) == 0


def test_large_statistics_use_skew_join(purchases, final_plan, configure, tmp_path):
    history_stats = Statistics.build(purchases, str(tmp_path))
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    plan = final_plan(impute_from_history(purchases, history_stats))
    assert "SortMergeJoin(skew=true)" in plan
    assert "Broadcast" not in plan
