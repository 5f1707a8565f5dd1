"""Check that retraining evaluates against the current live model, using the serving features."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from cardsift.concurrency import run_concurrently
from cardsift.jobs.feature_store import FeatureStore
from cardsift.models.examples import build_online_examples
from cardsift.models.releases import ReleaseLoop, should_promote
from cardsift.operators.scoring import FEATURES, with_features
from cardsift.operators.snapshots import customer_snapshots
from cardsift.operators.statistics import Statistics
from cardsift.plans import streams
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.tables import read_models
from cardsift.streaming.endpoints import read_file_stream
from cardsift.streaming.retraining import start_retraining
from cardsift.streaming.runtime import StreamRun
from tests.builders import make_online_row, table, write_parquet, write_tables
from tests.compare import assert_rows_equal, records, collect_tuples

ALWAYS_NEGATIVE_MODEL = {"model_id": 4, "model_name": "remote", "threshold": 0.5}
PREDICTIONS = [
    {"transaction_id": tx_id, "model_id": 4, "score": 0.1} for tx_id in range(400)
]
OUTCOME_COLUMNS = [
    "trial_month",
    "live_model_id",
    "logged_model_id",
    "released_model_id",
]


def purchase(number: int) -> dict:
    """Build a transaction row, with 100 rows per month starting in April.

    All frauds have large amounts, as do a few legitimate daytime purchases.
    """
    is_fraud = number % 10 == 0
    tx_time = datetime(
        2024, 4 + number // 100, 9, 3 if is_fraud and number >= 100 else 12
    )
    amount = 9000.0 if is_fraud or number % 50 == 1 else 20.0
    overrides = {"tx_datetime": tx_time, "tx_amount": amount, "tx_fraud": int(is_fraud)}
    return make_online_row(number, customer_id=None, **overrides)


@pytest.fixture(scope="module")
def statistics_path(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("statistics"))
    Statistics.build(
        table(spark, "tx_online", [make_online_row(1), make_online_row(2)]), path
    )
    return path


def make_release_loop(
    spark, root: Path, statistics_path: str, *models: dict
) -> ReleaseLoop:
    write_parquet(root / "models" / "first.parquet", "model_versions", models)
    feature_store = FeatureStore(spark, f"{root}/features")
    return ReleaseLoop(
        spark, f"{root}/models", statistics_path, feature_store, f"{root}/trials"
    )


@pytest.mark.parametrize(
    ("changes", "wins"),
    [
        ({}, False),
        ({"missed_amount": 50.0}, True),
        ({"missed_amount": 50.0, "fpr_ok": False}, False),
        ({"missed_amount": 150.0, "missed_ok": True}, True),
        ({"missed_amount": 50.0, "tp": 1, "fn": 1}, False),
    ],
    ids=[
        "equal",
        "loses less",
        "too many alarms",
        "meets another target",
        "too few frauds",
    ],
)
def test_promotion_criteria(changes, wins):
    champion = Row(
        tp=20, fn=20, fpr_ok=True, missed_ok=False, loss_ok=True, missed_amount=100.0
    )
    assert should_promote(Row(**champion.asDict() | changes), champion) == wins


def test_challenger_is_promoted_once_across_three_batches_and_a_crash(
    spark, tmp_path, statistics_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, tx_online=map(purchase, range(400)), prediction_log=PREDICTIONS
    )
    pipeline = make_release_loop(
        spark, tmp_path, statistics_path, ALWAYS_NEGATIVE_MODEL
    )

    def process_report(day: datetime) -> None:
        report = {"feedback_id": day.toordinal(), "reported_at": day}
        write_parquet(
            tmp_path / "inbox" / f"{day:%j}.parquet", "feedback_reports", [report]
        )
        reports = read_file_stream(spark, f"{tmp_path}/inbox", "feedback_reports")
        runner = StreamRun(f"{tmp_path}/checkpoint")
        start_retraining(
            reports, data_dir, f"{tmp_path}/reports", pipeline, runner
        ).awaitTermination()

    def failing_upsert(*args: object) -> None:
        raise RuntimeError("stopped between release and journal")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        process_report(datetime(2024, 6, 1))
    process_report(datetime(2024, 6, 30))
    assert_rows_equal(
        pipeline.journal().select(OUTCOME_COLUMNS), [(date(2024, 5, 1), 4, 4, 5)]
    )
    process_report(datetime(2024, 7, 31))

    metrics = [
        "n_train",
        "n_trial",
        "live_fpr",
        "live_missed_amount",
        "logged_missed_amount",
    ]
    expected = [
        (date(2024, 5, 1), 4, 4, 5, 100, 100, 0.0, 90_000.0, 90_000.0),
        (date(2024, 6, 1), 5, 4, None, 200, 100, 2 / 90, 0.0, 90_000.0),
    ]
    assert_rows_equal(pipeline.journal().select(OUTCOME_COLUMNS + metrics), expected)
    assert_rows_equal(
        read_models(spark, f"{tmp_path}/models").select("model_id"), zip([4, 5])
    )


def test_manually_registered_model_is_used_as_champion(
    spark, tmp_path, statistics_path
):
    perfect_model = {
        "model_id": 6,
        "model_name": "by hand",
        "threshold": 0.6,
        "weights": {"night": 9.0},
    }
    pipeline = make_release_loop(
        spark, tmp_path, statistics_path, ALWAYS_NEGATIVE_MODEL, perfect_model
    )
    pipeline.catch_up(
        table(spark, "tx_online", map(purchase, range(400))),
        table(spark, "feedback_reports", []),
        table(spark, "prediction_log", PREDICTIONS),
        date(2024, 6, 1),
    )
    assert_rows_equal(
        pipeline.journal().select(OUTCOME_COLUMNS), [(date(2024, 5, 1), 6, 4, None)]
    )


def test_training_and_serving_features_match_for_existing_and_new_customers(
    spark, statistics_path
):
    cases = [
        {},
        {"tx_amount": 80.0, "terminal_id": 6},
        {"tx_amount": None, "terminal_id": -1},
    ]
    rows = [
        make_online_row(
            10 * customer + i,
            customer_id=customer,
            tx_datetime=datetime(2024, 5, 2),
            **overrides,
        )
        for customer in (1, 2)
        for i, overrides in enumerate(cases)
    ]
    online_df = table(spark, "tx_online", rows)
    history_stats = Statistics.load(spark, statistics_path)
    snapshots_df = customer_snapshots(
        table(spark, "tx_online", [make_online_row(1), make_online_row(2)])
    )
    serving_rows = collect_tuples(
        with_features(online_df, history_stats).select("transaction_id", *FEATURES)
    )
    serving_rows = [
        (tx_id, *(value or 0.0 for value in values)) for tx_id, *values in serving_rows
    ]
    training_df = build_online_examples(online_df, snapshots_df, history_stats.overall)
    assert_rows_equal(training_df.select("transaction_id", *FEATURES), serving_rows)
    assert training_df.filter("new_customer = 1 AND log_ratio > 2").count() == 1


def test_retraining_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir):
    retrain = partial(streams.continuous_retraining, spark)
    edge_case_df, empty_df = run_concurrently(
        spark, partial(retrain, odd_dir), partial(retrain, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes and empty_df.isEmpty()
    rates = [
        value
        for row in records(edge_case_df)
        for name, value in row.items()
        if name.endswith("fpr")
    ]
    rates = [rate for rate in rates if rate is not None]
    assert rates and all(0 <= rate <= 1 for rate in rates)
