"""Check that each stream matches its reference SQL regardless of batching and restarts.

The edge-case tables arrive in two shuffled halves, so duplicates and related rows fall into
different micro-batches.
"""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsift.jobs.live_statistics import LiveStatistics
from cardsift.jobs.training import prepare_statistics_input
from cardsift.plans import streams_sql
from cardsift.plans.inputs import EXAMPLE_SALT, save_history_statistics
from cardsift.schema import CLEANED_UNLABELED_SCHEMA, CLEANED_WITH_SOURCE_SCHEMA
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import table_path
from cardsift.streaming.cleaning import (
    start_decoding,
    start_file_cleaning,
    start_request_cleaning,
)
from cardsift.streaming.endpoints import (
    KafkaSink,
    StoreSink,
    TableSink,
    read_file_stream,
    messages_from_records,
    create_sink,
)
from cardsift.streaming.features import CustomerProfiles, CustomerVelocity
from cardsift.streaming.feedback import ReportedLosses, start_feedback_matching
from cardsift.streaming.monitoring import LoadMonitor, PredictionArchive
from cardsift.streaming.runtime import StreamRun
from cardsift.streaming.scoring import ScoringService
from tests.builders import (
    make_df,
    make_message,
    make_online_row,
    raw_row,
    read_rows,
    table,
    write_csv,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_rows_equal, records, collect_tuples


class CrashingStreamRunner(StreamRun):
    """Runner that fails after writing a micro-batch but before Spark commits it, forcing a replay."""

    def start(self, stream, handler, output_mode="append"):
        def handle_and_crash(batch_df: DataFrame, batch_name: str) -> None:
            handler(batch_df, batch_name)
            raise RuntimeError("stopped on purpose")

        return super().start(stream, handle_and_crash, output_mode)


class FileStreamSource:
    """Streaming test source with one directory per table, populated one Parquet file at a time."""

    def __init__(self, spark: SparkSession, root: Path, data_dir: str) -> None:
        self._spark = spark
        self._root = root
        self._data_dir = data_dir
        self._tables: list[str] = []
        self.checkpoint = f"{root}/checkpoint"

    def stream(self, table_name: str) -> DataFrame:
        self._tables.append(table_name)
        (self._root / table_name).mkdir()
        return read_file_stream(self._spark, f"{self._root}/{table_name}", table_name)

    def deliver(self, table_name: str, rows: list[dict]) -> None:
        table_dir = self._root / table_name
        write_parquet(
            table_dir / f"{len(os.listdir(table_dir))}.parquet", table_name, rows
        )

    def run_through_stops(
        self,
        start_query: Callable[[StreamRun], StreamingQuery],
        horizon: str | None = None,
    ) -> None:
        """Crash after the first half of the data, then restart to replay it and process the rest."""
        options = {"horizon": horizon, "state_partitions": 2}
        self._deliver_half(0)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query(
                CrashingStreamRunner(self.checkpoint, **options)
            ).awaitTermination()
        self._deliver_half(1)
        start_query(StreamRun(self.checkpoint, **options)).awaitTermination()

    def _deliver_half(self, half: int) -> None:
        for table_name in self._tables:
            self.deliver(table_name, read_rows(self._data_dir, table_name)[half::2])


@pytest.fixture
def inbox(spark, tmp_path, odd_dir) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, odd_dir)


@pytest.fixture(scope="module")
def statistics_path(spark, odd_dir) -> str:
    return save_history_statistics(spark, odd_dir)


@pytest.fixture
def sink(tmp_path) -> Callable[[str], TableSink]:
    return lambda name: TableSink(f"{tmp_path}/{name}")


parametrize_horizon = pytest.mark.parametrize("horizon", [None, "400 days"])


def test_decoding_routes_malformed_messages_to_dead_letter_sink(
    spark, inbox, sink, odd_dir
):
    messages = inbox.stream("broker_messages")
    sinks = sink("decoded"), sink("dead")
    inbox.run_through_stops(lambda runner: start_decoding(messages, *sinks, runner))
    decoded_df = sink("decoded").read(spark)
    assert_matches_sql(decoded_df, streams_sql.DECODED_MESSAGES, odd_dir)
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_rows(odd_dir, "broker_messages")
    }
    malformed_ids = [
        row["message_id"] for row in records(decoded_df) if row["status"] != "ok"
    ]
    dead_letters_df = sink("dead").read(spark).select("message_id", "payload")
    assert_rows_equal(
        dead_letters_df,
        [(message_id, payloads[message_id]) for message_id in malformed_ids],
    )


@parametrize_horizon
def test_request_cleaning(spark, inbox, statistics_path, odd_dir, tmp_path, horizon):
    messages = inbox.stream("broker_messages")
    store_sink = StoreSink(f"{tmp_path}/store")
    inbox.run_through_stops(
        lambda runner: start_request_cleaning(
            messages, statistics_path, store_sink, runner
        ),
        horizon,
    )
    cleaned_df = PartitionedStore(spark, store_sink.path).read(CLEANED_UNLABELED_SCHEMA)
    assert_matches_sql(cleaned_df, streams_sql.CLEANED_REQUESTS, odd_dir)


def test_scoring_writes_responses_and_omits_customer_id_from_logs(
    spark, inbox, sink, statistics_path, odd_dir
):
    messages = inbox.stream("broker_messages")
    models_path = table_path(odd_dir, "model_versions")
    service = ScoringService(
        models_path, sink("features"), sink("log"), sink("responses")
    )
    inbox.run_through_stops(
        lambda runner: service.start(messages, statistics_path, EXAMPLE_SALT, runner)
    )
    responses_df = sink("responses").read(spark)
    assert_matches_sql(responses_df, streams_sql.RESPONSES, odd_dir)
    for sink_name in ("features", "log"):
        output_df = sink(sink_name).read(spark)
        assert output_df.count() == responses_df.filter("decision != 'error'").count()
        assert "customer_id" not in output_df.columns


@parametrize_horizon
@pytest.mark.parametrize(
    ("job_class", "source", "sql"),
    [
        pytest.param(
            CustomerProfiles, "tx_online", streams_sql.CUSTOMER_PROFILES, id="profiles"
        ),
        pytest.param(
            LoadMonitor, "broker_messages", streams_sql.HOURLY_LOAD, id="load"
        ),
    ],
)
def test_running_aggregates(
    spark, inbox, odd_dir, tmp_path, job_class, source, sql, horizon
):
    job = job_class(spark, f"{tmp_path}/table")
    stream = inbox.stream(source)
    inbox.run_through_stops(lambda runner: job.start(stream, runner), horizon)
    assert_matches_sql(job.read(), sql, odd_dir)


def test_velocity_counts_late_transactions_without_watermark(
    spark, inbox, odd_dir, tmp_path
):
    velocity = CustomerVelocity(spark, f"{tmp_path}/table")
    transactions = inbox.stream("tx_online")
    inbox.run_through_stops(lambda runner: velocity.start(transactions, runner))
    assert_matches_sql(velocity.read(), streams_sql.CUSTOMER_VELOCITY, odd_dir)


def test_velocity_drops_only_rows_older_than_watermark(spark, inbox, tmp_path):
    velocity = CustomerVelocity(spark, f"{tmp_path}/table")
    transactions = inbox.stream("tx_online")
    for day_by_id in ({1: 1, 2: 9, 3: 10}, {4: 1, 5: 9}):
        rows = [
            make_online_row(tx_id, tx_datetime=datetime(2024, 4, day, 12))
            for tx_id, day in day_by_id.items()
        ]
        inbox.deliver("tx_online", rows)
        velocity.start(
            transactions, StreamRun(inbox.checkpoint, horizon="3 days")
        ).awaitTermination()
    window_starts = [datetime(2024, 4, 9, 11, 30), datetime(2024, 4, 9, 12)]
    assert_rows_equal(
        velocity.read(), [(1, start, 2, 1, 20.0) for start in window_starts]
    )


def test_stream_config_applies_without_changing_session_config(spark, inbox, tmp_path):
    profiles = CustomerProfiles(spark, f"{tmp_path}/table")
    transactions = inbox.stream("tx_online")
    inbox.deliver("tx_online", [make_online_row(1)])
    original_conf = spark.conf.getAll
    query = profiles.start(
        transactions, StreamRun(inbox.checkpoint, state_partitions=3)
    )
    query.awaitTermination()
    assert spark.conf.getAll == original_conf
    for state in query.lastProgress.stateOperators:
        assert state.numShufflePartitions == 3
        assert any(metric.startswith("rocksdb") for metric in state.customMetrics)


def test_stream_inherits_session_shuffle_partitions(inbox, configure):
    configure("spark.sql.shuffle.partitions", 37)
    transactions = inbox.stream("tx_online")
    partition_counts = []
    inbox.deliver("tx_online", [make_online_row(1)])

    def record_shuffle_partitions(batch_df: DataFrame, batch_name: str) -> None:
        partition_counts.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    StreamRun(inbox.checkpoint).start(
        transactions, record_shuffle_partitions
    ).awaitTermination()
    assert partition_counts == ["37"]


def test_prediction_archive(spark, inbox, odd_dir, tmp_path):
    archive = PredictionArchive(spark, f"{tmp_path}/archive")
    predictions = inbox.stream("prediction_log")
    models_path = table_path(odd_dir, "model_versions")
    inbox.run_through_stops(
        lambda runner: archive.start(predictions, models_path, runner)
    )
    assert_matches_sql(archive.read(), streams_sql.ARCHIVED_PREDICTIONS, odd_dir)
    assert (tmp_path / "archive" / "log_date=2024-04-01").is_dir()


@parametrize_horizon
def test_feedback_join_is_independent_of_arrival_order(
    spark, inbox, sink, odd_dir, horizon
):
    transactions = inbox.stream("tx_online")
    reports = inbox.stream("feedback_reports")
    inbox.run_through_stops(
        lambda runner: start_feedback_matching(
            transactions, reports, sink("examples"), runner
        ),
        horizon,
    )
    assert_matches_sql(
        sink("examples").read(spark), streams_sql.MATCHED_REPORTS, odd_dir
    )


def test_feedback_join_retains_state_for_reporting_period_then_evicts_it(
    spark, inbox, sink
):
    transactions = inbox.stream("tx_online")
    reports = inbox.stream("feedback_reports")
    runner = StreamRun(
        inbox.checkpoint, "50 milliseconds", horizon="1 day", state_partitions=1
    )
    query = start_feedback_matching(transactions, reports, sink("examples"), runner)
    try:
        for day in (0, 28, 30, 100):
            event_time = datetime(2024, 4, 1, 12, 30) + timedelta(days=day)
            report = {
                "transaction_id": 0,
                "reported_at": event_time,
                "verdict": "fraud",
            }
            inbox.deliver("tx_online", [make_online_row(day, tx_datetime=event_time)])
            inbox.deliver("feedback_reports", [report | {"feedback_id": day}])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        sink("examples").read(spark).select("feedback_id"), zip([0, 28, 30])
    )
    states_by_batch = [progress.stateOperators for progress in query.recentProgress]
    assert all(
        any(state.numRowsRemoved for state in operator)
        for operator in zip(*states_by_batch)
    )


def test_reported_losses(spark, inbox, odd_dir, tmp_path):
    losses = ReportedLosses(spark, f"{tmp_path}/losses")
    reports = inbox.stream("feedback_reports")
    transactions_path = table_path(odd_dir, "tx_online")
    inbox.run_through_stops(
        lambda runner: losses.start(reports, transactions_path, runner)
    )
    assert_matches_sql(losses.read(), streams_sql.REPORTED_LOSSES, odd_dir)


def test_early_report_is_counted_after_its_transaction_arrives(spark, inbox, tmp_path):
    def make_report(feedback_id: int, transaction_id: int, verdict: str) -> dict:
        base_fields = {"feedback_id": feedback_id, "reported_at": datetime(2024, 4, 3)}
        return base_fields | {"transaction_id": transaction_id, "verdict": verdict}

    losses = ReportedLosses(spark, f"{tmp_path}/losses")
    reports = inbox.stream("feedback_reports")
    (tmp_path / "tx_online").mkdir()

    def ingest_and_get_totals(table_name: str, *rows: dict) -> list[tuple]:
        inbox.deliver(table_name, rows)
        runner = StreamRun(inbox.checkpoint)
        losses.start(reports, f"{tmp_path}/tx_online", runner).awaitTermination()
        return collect_tuples(losses.read())

    assert (
        ingest_and_get_totals(
            "feedback_reports", make_report(1, 1, "fraud"), make_report(2, 2, "fraud")
        )
        == []
    )
    late_rows = make_online_row(1, tx_amount=0.25), make_online_row(
        2, tx_amount=2.0**100
    )
    assert ingest_and_get_totals("tx_online", *late_rows) == [
        ("2024-04", 2, 0, 2.0**100, True)
    ]
    retraction = make_report(3, 2, "legit")
    assert ingest_and_get_totals("feedback_reports", retraction) == [
        ("2024-04", 1, 1, 0.25, False)
    ]


def test_each_landing_file_is_cleaned_independently_and_exactly_once(
    spark, statistics_path, tmp_path
):
    def write_landing_file(name: str, amount: int) -> Path:
        path = tmp_path / "landing" / name
        write_csv(path, [raw_row(1, tx_amount=amount), raw_row(2, tx_amount=None)])
        return path

    def run_cleaning(runner: StreamRun) -> None:
        paths = f"{tmp_path}/landing", f"{tmp_path}/store", statistics_path
        start_file_cleaning(spark, *paths, runner).awaitTermination()

    write_landing_file("2024-01.csv", 1)
    write_landing_file("no month.csv", 2)
    write_landing_file("bank/part-00001.csv", 4)
    write_landing_file("bank/part-00002.csv", 5)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_cleaning(CrashingStreamRunner(f"{tmp_path}/checkpoint"))
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(write_landing_file("2019-12.csv", 3), (old_mtime, old_mtime))
    run_cleaning(StreamRun(f"{tmp_path}/checkpoint"))

    stored_df = PartitionedStore(spark, f"{tmp_path}/store").read(
        CLEANED_WITH_SOURCE_SCHEMA
    )
    expected = [("2024-01.csv", 1.0), ("no month.csv", 2.0), ("2019-12.csv", 3.0)]
    expected += [("bank/part-00001.csv", 4.0), ("bank/part-00002.csv", 5.0)]
    assert_rows_equal(stored_df.select("source_file", "tx_amount"), expected * 2)


def test_scoring_with_live_statistics_picks_up_new_statistics_and_models(
    spark, inbox, sink, tmp_path
):
    def register_model(model_id: int) -> None:
        model = {"model_id": model_id, "threshold": 0.9, "weights": {"log_ratio": 1.0}}
        write_parquet(
            tmp_path / "models" / f"{model_id}.parquet", "model_versions", [model]
        )

    def make_request(message_id: int, transaction_id: int, amount: int) -> dict:
        return make_message(
            message_id, transaction_id=transaction_id, customer_id=1, tx_amount=amount
        )

    live_stats = LiveStatistics(spark, f"{tmp_path}/live")
    live_stats.seed(
        prepare_statistics_input(table(spark, "tx_history", [raw_row(tx_amount=1)]))
    )
    service = ScoringService(
        f"{tmp_path}/models", sink("features"), sink("log"), sink("responses")
    )
    register_model(1)
    runner = StreamRun(inbox.checkpoint, interval="50 milliseconds")
    query = service.start_learning(
        inbox.stream("broker_messages"), live_stats, EXAMPLE_SALT, runner
    )
    try:
        high_amount_requests = [make_request(i, i, 64) for i in range(3)]
        retried_requests = [make_request(i, 3, 1) for i in range(3, 9)]
        inbox.deliver("broker_messages", high_amount_requests + retried_requests)
        query.processAllAvailable()
        register_model(2)
        inbox.deliver("broker_messages", [make_request(9, 9, 64)])
        query.processAllAvailable()
    finally:
        query.stop()

    responses_df = sink("responses").read(spark)
    assert responses_df.count() == 10
    first_and_last_df = responses_df.filter("message_id IN (0, 9)").select(
        "model_id", "score", "decision"
    )
    assert_rows_equal(first_and_last_df, [(1, 64 / 65, "decline"), (2, 0.5, "approve")])


def test_kafka_record_conversion_and_sink_uri_parsing(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    partition_offsets = [(0, 0), (0, 1), (1, 0)]
    incoming_df = make_df(
        spark,
        schema,
        [(*position, datetime(2024, 10, 1), b"{}") for position in partition_offsets],
    )
    messages_df = messages_from_records(incoming_df)
    assert messages_df.dtypes == table(spark, "broker_messages", []).dtypes
    assert messages_df.select("message_id").distinct().count() == 3

    kafka_sink = create_sink(
        "kafka://one.example:9092,two.example:9092/answers", key="id"
    )
    assert kafka_sink == KafkaSink("one.example:9092,two.example:9092", "answers", "id")
    outgoing_df = kafka_sink.records(
        make_df(spark, "id int, decision string", [(7, "approve")])
    )
    assert_rows_equal(outgoing_df, [("7", '{"id":7,"decision":"approve"}')])
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        create_sink("kafka://one.example", key="id")
