"""Test the jobs that keep the feature store and prediction log in sync with the online feed."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from cardsift.jobs.feature_store import FeatureStore
from cardsift.jobs.recovery import recover_scores
from cardsift.operators.snapshots import customer_snapshots
from cardsift.operators.statistics import Statistics
from cardsift.sources.filesystem import Folder
from tests.builders import get_file_mtimes, make_online_row, table, write_parquet
from tests.compare import assert_rows_equal, collect_tuples


def test_feature_store_add_month_is_idempotent_and_incremental(
    spark, tmp_path, monkeypatch
):
    customer_months = [(1, 4), (1, 4), (2, 4), (None, 4), (2, 5), (3, 5), (1, 6)]
    rows = [
        make_online_row(
            n,
            customer_id=customer,
            tx_amount=n + 1.0,
            tx_datetime=datetime(2024, month, 9),
        )
        for n, (customer, month) in enumerate(customer_months)
    ]
    feed_df = table(spark, "tx_online", rows * 2)
    store = FeatureStore(spark, str(tmp_path))
    store.add_month(feed_df, date(2024, 4, 1))
    april_mtimes = get_file_mtimes(tmp_path)

    def fail_move(*args: object) -> None:
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_move)
        store.add_month(feed_df, date(2024, 5, 1))
    for month, latest_month in ((5, 5), (4, 5), (6, 6)):
        store.add_month(feed_df, date(2024, month, 1))
        cumulative_df = feed_df.filter(
            col("received_at") < datetime(2024, latest_month + 1, 1, tzinfo=UTC)
        )
        assert_rows_equal(
            store.read(), collect_tuples(customer_snapshots(cumulative_df))
        )
    assert april_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_recovery_backfills_prediction_log_once_model_exists(spark, tmp_path):
    feed_rows = [make_online_row(transaction_id) for transaction_id in (1, 2, 3, 3)]
    predictions = [
        (-1, 1, 0.2),
        (0, 1, None),
        (1, 2, -1.0),
        (1, 2, -1.0),
        (2, 2, float("nan")),
    ]
    predictions = [
        dict(zip(["prediction_id", "transaction_id", "score"], row))
        for row in predictions
    ]
    write_parquet(tmp_path / "feed" / "0.parquet", "tx_online", feed_rows)
    write_parquet(tmp_path / "log" / "0.parquet", "prediction_log", predictions)
    write_parquet(tmp_path / "models" / "0.parquet", "model_versions", [])
    paths = [f"{tmp_path}/{name}" for name in ("feed", "log", "statistics", "models")]
    Statistics.build(table(spark, "tx_online", feed_rows), paths[2])
    log_mtimes = get_file_mtimes(paths[1])

    assert_rows_equal(
        recover_scores(spark, *paths),
        [(2, 2, None, None, None), (3, 0, None, None, None)],
    )
    assert get_file_mtimes(paths[1]) == log_mtimes
    model = {"model_id": 1, "threshold": 0.5, "weights": {"intercept": 0.0}}
    write_parquet(tmp_path / "models" / "1.parquet", "model_versions", [model])
    assert_rows_equal(
        recover_scores(spark, *paths), [(2, 2, 1, 0.5, True), (3, 0, 1, 0.5, True)]
    )
    assert recover_scores(spark, *paths).isEmpty()
    recovered_df = spark.read.parquet(paths[1]).filter("model_id = 1")
    assert_rows_equal(
        recovered_df.select("prediction_id", "transaction_id"), [(-3, 2), (-2, 3)]
    )
    assert log_mtimes.items() <= get_file_mtimes(paths[1]).items()
