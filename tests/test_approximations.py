"""Test that sketch-based approximations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from random import Random
from statistics import fmean

import pytest

from cardsift.plans import monitoring, statistics
from cardsift.plans import sql_steps as sql
from cardsift.plans.monitoring_sql import LABELED_SCORES
from tests.builders import make_online_row, raw_row, write_tables
from tests.compare import records, roc_auc, fetch_sql_rows

SORTED_AMOUNTS_SQL = (
    f"coalesce(list_sort(list(tx_amount) FILTER ({sql.valid_amount()} > 0)), [])"
)


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write tables with groups large enough to trigger sketch compression."""
    rng, ids = Random(0), range(40_000)
    history = [
        raw_row(
            n, tx_amount=rng.lognormvariate(n % 3, 2), source_file=f"2023-{n % 3 + 1}"
        )
        for n in ids
    ]
    received_at = datetime(2024, 4, 2)
    online = [
        make_online_row(n, tx_fraud=int(n % 9 == 0), received_at=received_at)
        for n in ids
    ]
    predictions = [
        {
            "prediction_id": n,
            "transaction_id": n,
            "model_id": 1,
            "scored_at": received_at + timedelta(seconds=rng.expovariate(1)),
            "score": 0.5 + rng.gauss(n % 9 == 0, 1) / 1e9,
        }
        for n in ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        tx_history=history,
        tx_arrivals=[
            raw_row(tx_amount=None, source_file=month)
            for month in ("2022-12", "2023-4")
        ],
        tx_online=online,
        prediction_log=predictions,
    )


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    value: float | None, sorted_values: list, quantile: float, error: float
) -> None:
    if not sorted_values:
        assert value is None
        return
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} was never observed"
    tolerance = error * len(sorted_values)
    assert (
        min_rank - tolerance
        <= math.ceil(quantile * len(sorted_values))
        <= max_rank + tolerance
    )


def assert_summary_matches(row: dict, amounts: list, error: float) -> None:
    assert row["n_amounts"] == len(amounts)
    assert row["average_amount"] == (
        pytest.approx(fmean(amounts), rel=1e-9) if amounts else None
    )
    assert_within_rank_error(row["median_amount"], amounts, 0.5, error)


def test_customer_medians(spark, data_dir):
    query = f"SELECT customer_id, {SORTED_AMOUNTS_SQL} AS a FROM train GROUP BY 1 HAVING len(a) > 0"
    amounts = dict(fetch_sql_rows(sql.with_ctes(query, **sql.TRAINING_CTES), data_dir))
    for row in records(statistics.customer_median_approx(spark, data_dir)):
        assert_summary_matches(row, amounts.pop(row["customer_id"]), error=0.0001)
    assert not amounts


def test_global_median(spark, data_dir):
    query = f"SELECT (SELECT most_freq_terminal FROM history_global), {SORTED_AMOUNTS_SQL} FROM train"
    [(terminal, amounts)] = fetch_sql_rows(
        sql.with_ctes(query, **sql.HISTORY_CTES), data_dir
    )
    [row] = records(statistics.global_stats_approx(spark, data_dir))
    assert row["most_freq_terminal"] == terminal
    assert_summary_matches(row, amounts, error=0.001)


def test_running_median(spark, data_dir):
    query = f"""
        SELECT {sql.file_month()} AS m, {SORTED_AMOUNTS_SQL} FROM ({sql.cast_fields(sql.ALL_RAW_ROWS)})
        WHERE m IS NOT NULL GROUP BY m ORDER BY m"""
    result_df = statistics.running_median_merge(spark, data_dir)
    rows_by_month = {row["file_month"]: row for row in records(result_df)}
    cumulative = []
    for month, amounts in fetch_sql_rows(query, data_dir):
        cumulative = sorted(cumulative + amounts)
        assert_summary_matches(
            rows_by_month.pop(month),
            cumulative,
            error=0.0011 + 1 / max(len(cumulative), 1),
        )
    assert not rows_by_month


def test_monthly_roc_auc(spark, data_dir):
    query = f"""
        SELECT (model_id, {sql.month_label()}), list((score, tx_fraud))
        FROM ({LABELED_SCORES}) GROUP BY 1"""
    groups = dict(fetch_sql_rows(query, data_dir))
    for row in records(monitoring.auc_monthly_approx(spark, data_dir)):
        scores, labels = zip(*groups.pop((row["model_id"], row["tx_month"])))
        assert (row["n_fraud"], row["n_legit"]) == (labels.count(1), labels.count(0))
        assert row["roc_auc"] == pytest.approx(roc_auc(scores, labels), abs=0.0025)
    assert not groups


def test_latency_quantiles(spark, data_dir):
    query = f"""
        SELECT (model_id, {sql.month_label("received_at")}), list_sort(list(delay))
        FROM (
            SELECT model_id, transaction_id, received_at,
                (epoch_us(min(scored_at)) - epoch_us(received_at)) / 1000 AS delay
            FROM prediction_log JOIN ({sql.DISTINCT_TRANSACTIONS}) USING (transaction_id)
            WHERE {sql.IS_VALID_SCORE} GROUP BY 1, 2, 3
        )
        GROUP BY 1"""
    groups = dict(fetch_sql_rows(query, data_dir))
    for row in records(monitoring.scoring_latency_quantiles(spark, data_dir)):
        latencies = groups.pop((row["model_id"], row["received_month"]))
        assert (row["n_scored"], row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_ms"], latencies, percentile / 100, error=0.0001
            )
    assert not groups
