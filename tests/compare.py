"""Order-insensitive result comparison, with DuckDB as the reference engine."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cardsift.concurrency import run_concurrently
from cardsift.sources.scratch import scratch_scope

Query = Callable[[SparkSession, str], DataFrame]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to timezone-naive UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to timezone-naive UTC."""
    return [tuple(row.values()) for row in records(df)]


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating float error from summation order."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql`` on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {types}"
        assert_rows_equal(df, expected.fetchall())


def assert_query_matches_sql(
    spark: SparkSession, query: Query, sql: str, *data_dirs: str
) -> None:
    """Assert that ``query`` matches ``sql`` on each data directory, checking them concurrently."""

    def check(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with scratch_scope():
        run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Return the fraction of (fraud, legitimate) pairs ranked correctly, counting ties as half."""
    fraud_scores = [score for score, label in zip(scores, labels) if label == 1]
    legit_scores = sorted(score for score, label in zip(scores, labels) if label == 0)
    if not fraud_scores or not legit_scores:
        return None
    u_statistic = (
        sum(
            bisect_left(legit_scores, score) + bisect_right(legit_scores, score)
            for score in fraud_scores
        )
        / 2
    )
    return u_statistic / (len(fraud_scores) * len(legit_scores))
