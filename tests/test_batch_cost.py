"""Test that small micro-batches avoid full scans and shuffles of large lookup tables."""

from collections import Counter
from datetime import datetime

import pytest

from cardsift.operators.statistics import GLOBAL_SCHEMA
from cardsift.sources import lookups
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.lookups import save_lookup_table
from cardsift.streaming.cleaning import start_request_cleaning
from cardsift.streaming.endpoints import TableSink, read_file_stream
from cardsift.streaming.feedback import ReportedLosses
from cardsift.streaming.runtime import StreamRun
from cardsift.streaming.scoring import ScoringService
from tests.builders import make_df, make_message, write_parquet
from tests.compare import assert_rows_equal
from tests.metering import metered

N_ROWS = 400_000
KEYS = range(7, N_ROWS, N_ROWS // 25)


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Lower the broadcast threshold so that the lookup tables are not auto-broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "32k")


def assert_low_io_cost(metrics: Counter) -> None:
    assert 0 < metrics["Scan parquet"] < N_ROWS / 10
    assert metrics["Exchange"] < 20 * len(KEYS)


def test_keyed_table_upsert_and_lookup_cost(spark, tmp_path, monkeypatch):
    totals = KeyedTable(
        spark, str(tmp_path), "id bigint, total bigint", ["id"], ["total"]
    )
    totals.upsert(spark.range(N_ROWS).selectExpr("id", "1L AS total"), "all")
    keys_df = make_df(spark, "id bigint", zip(KEYS))
    with metered(spark) as metrics:
        totals.upsert(keys_df.selectExpr("id", "1L AS total"), "few")
        assert_rows_equal(totals.read(matching=keys_df), [(key, 2) for key in KEYS])
    assert_low_io_cost(metrics)

    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 3)
    with metered(spark) as metrics:
        assert_rows_equal(totals.read(matching=keys_df), [(key, 2) for key in KEYS])
    assert metrics["Exchange"] < 20 * len(KEYS)


def test_customer_statistics_lookup_cost(spark, tmp_path):
    statistics_path = f"{tmp_path}/statistics"
    customers_df = spark.range(N_ROWS).selectExpr(
        "id AS customer_id", "id + 1 AS terminal_id"
    )
    save_lookup_table(
        customers_df, ["customer_id"], f"{statistics_path}/customer_stats"
    )
    make_df(spark, GLOBAL_SCHEMA, [(0, 1.0, 1.0)]).write.parquet(
        f"{statistics_path}/global_stats"
    )
    write_parquet(tmp_path / "models" / "none.parquet", "model_versions", [])
    requests = [make_message(key, customer_id=key) for key in KEYS]
    write_parquet(tmp_path / "broker" / "0.parquet", "broker_messages", requests)

    messages_df = read_file_stream(spark, f"{tmp_path}/broker", "broker_messages")
    cleaned_sink, *scoring_sinks = (
        TableSink(f"{tmp_path}/sink{index}") for index in range(4)
    )
    with metered(spark) as metrics:
        runner = StreamRun(f"{tmp_path}/cleaning", state_partitions=1)
        start_request_cleaning(
            messages_df, statistics_path, cleaned_sink, runner
        ).awaitTermination()
    assert_low_io_cost(metrics)
    assert_rows_equal(
        cleaned_sink.read(spark).select("terminal_id"), [(key + 1,) for key in KEYS]
    )

    service = ScoringService(f"{tmp_path}/models", *scoring_sinks)
    runner = StreamRun(f"{tmp_path}/scoring")
    with metered(spark) as metrics:
        # Dummy salt for testing only.
        service.start(
            messages_df, statistics_path, "test salt", runner
        ).awaitTermination()
    assert_low_io_cost(metrics)


def test_reported_losses_feed_lookup_cost(spark, tmp_path):
    feed_df = spark.range(N_ROWS).selectExpr(
        "id AS transaction_id", "float(2) AS tx_amount"
    )
    feed_df.write.parquet(f"{tmp_path}/feed")
    (tmp_path / "reports").mkdir()
    losses = ReportedLosses(spark, f"{tmp_path}/losses")
    runner = StreamRun(f"{tmp_path}/checkpoint")
    reports_df = read_file_stream(spark, f"{tmp_path}/reports", "feedback_reports")
    losses.start(reports_df, f"{tmp_path}/feed", runner).awaitTermination()

    base_report = {"reported_at": datetime(2024, 4, 3), "verdict": "fraud"}
    fraud_reports = [
        base_report | {"feedback_id": key, "transaction_id": key} for key in KEYS
    ]
    write_parquet(tmp_path / "reports" / "0.parquet", "feedback_reports", fraud_reports)
    with metered(spark) as metrics:
        losses.start(reports_df, f"{tmp_path}/feed", runner).awaitTermination()
    assert_low_io_cost(metrics)
    assert_rows_equal(
        losses.read(), [("unknown", len(KEYS), 0, 2.0 * len(KEYS), False)]
    )
