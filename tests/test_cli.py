"""End-to-end CLI tests, from training through serving."""

from datetime import datetime

import pytest

from cardsift.cli import main, get_named_queries
from cardsift.jobs.labels import LabelStore
from cardsift.models.classifier import FraudClassifier
from cardsift.schema import FIELDS
from tests.builders import (
    make_message,
    make_online_row,
    raw_row,
    write_csv,
    write_parquet,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with ``~`` expanded to ``tmp_path``."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_batch_commands_end_to_end(spark, run, tmp_path):
    (tmp_path / "site").write_text(
        f"--store={tmp_path}/store\n--statistics={tmp_path}/statistics"
    )
    path_args = "@~/site"
    write_csv(tmp_path / "raw" / "2023-01.csv", [raw_row(1)])
    run(f"train --raw ~/raw {path_args} --approximate")
    write_csv(tmp_path / "raw" / "2023-02.csv", [raw_row(2, tx_amount=0)])
    run(f"monthly --raw ~/raw {path_args} --check-headers")
    write_csv(
        tmp_path / "raw" / "2023-01_late.csv", [raw_row(1), raw_row(3, tx_amount=0)]
    )
    run(f"backfill --raw ~/raw {path_args} --quarantine ~/set_aside")
    write_csv(tmp_path / "uploads" / "a.csv", [raw_row(4, tx_amount=0)])
    run(f"uploads --raw ~/uploads {path_args} --quarantine ~/refused")
    write_csv(tmp_path / "landing" / "a.csv", [raw_row(5, tx_amount=0)])
    run(f"watch --raw ~/landing {path_args} --checkpoint ~/checkpoint")

    stored_df = spark.read.parquet(f"{tmp_path}/store").select(
        "transaction_id", "tx_amount"
    )
    assert_rows_equal(
        stored_df, [(transaction_id, 10.0) for transaction_id in range(1, 6)]
    )


def test_scoring_commands(spark, run, tmp_path):
    write_csv(tmp_path / "raw" / "2023-01.csv", [raw_row(1)])
    run("train --raw ~/raw --store ~/store --statistics ~/statistics")
    model = {"model_id": 1, "threshold": 0.5, "weights": {"intercept": 0.0}}
    write_parquet(tmp_path / "models" / "1.parquet", "model_versions", [model])
    write_parquet(
        tmp_path / "broker" / "1.parquet",
        "broker_messages",
        [make_message(1, customer_id=1)],
    )
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("test salt\n")

    run(
        "score --raw ~/raw --statistics ~/statistics --models ~/models --log ~/scored --batch one"
    )
    stream_args = "--source ~/broker --statistics ~/statistics"
    run(f"clean-requests {stream_args} --sink ~/cleaned --checkpoint ~/cleaning")
    run(
        f"answer-requests {stream_args} --sink ~/answers --checkpoint ~/answering "
        "--models ~/models --features ~/features --log ~/log --salt-file ~/salt"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/scored").select("score", "flagged"),
        [(0.5, True)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/cleaned").select("terminal_id"), [(5,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/answers").select("decision"), [("decline",)]
    )


def test_model_and_privacy_commands_persist_outputs(spark, run, tmp_path):
    history = [
        raw_row(n, tx_fraud=n % 2, tx_datetime=f"2023-0{n}-01") for n in range(1, 7)
    ]
    write_csv(tmp_path / "raw" / "2023-01.csv", history)
    report = {
        "feedback_id": 1,
        "transaction_id": 1,
        "reported_at": datetime(2024, 6, 1),
    }
    write_tables(
        tmp_path,
        tx_online=[
            make_online_row(1),
            make_online_row(2, tx_datetime=datetime(2024, 5, 2)),
        ],
        feedback_reports=[report | {"verdict": "fraud"}],
        prediction_log=[],
    )
    model = {"model_id": 1, "threshold": 0.5, "weights": {"intercept": 0.0}}
    write_parquet(tmp_path / "models" / "1.parquet", "model_versions", [model])
    write_parquet(tmp_path / "log" / "0.parquet", "prediction_log", [])
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("test salt")
    feed_args = "--feed ~/tx_online.parquet"
    serving_args = "--statistics ~/statistics --models ~/models"
    publish_args = "--output ~/public --salt-file ~/salt"

    run("train --raw ~/raw --store ~/store --statistics ~/statistics")
    run("fit --raw ~/raw --output ~/fit --test-from 2023-05-01")
    run("feedback --tables ~ --labels ~/labels")
    run(f"refresh-features {feed_args} --feature-store ~/versions --month 2024-04")
    run(
        f"retrain --tables ~ {serving_args} --feature-store ~/versions --output ~/loop --checkpoint ~/c"
    )
    run(f"recover {feed_args} {serving_args} --log ~/log")
    run(f"pseudonymize {feed_args} {publish_args}")
    run(f"anonymize-store --store ~/store --statistics ~/statistics {publish_args}")

    assert FraudClassifier.load(spark, f"{tmp_path}/fit/classifier").weights
    labels_df = LabelStore(spark, f"{tmp_path}/labels").read()
    assert_rows_equal(labels_df.select("transaction_id", "label"), [(1, 1), (2, 0)])
    expected_counts = {"versions": 2, "loop/journal/0*": 1, "log": 2, "public/feed": 2}
    for path, row_count in (expected_counts | {"public/transactions": 6}).items():
        assert spark.read.parquet(f"{tmp_path}/{path}").count() == row_count


def test_check_headers_fails_job_on_reordered_columns(run, tmp_path):
    write_csv(tmp_path / "raw" / "2023-01.csv", [raw_row(1)], FIELDS[::-1])
    with pytest.raises(Exception, match="header does not conform"):
        run(
            "train --raw ~/raw --store ~/store --statistics ~/statistics --check-headers"
        )
    assert not (tmp_path / "store").exists()


def test_queries_run_by_name(spark, run, odd_dir, tmp_path):
    run(f"query csv_header_check --tables {odd_dir} --output ~/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 8
    assert all(query.__doc__ for query in get_named_queries().values())
