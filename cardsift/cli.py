"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.backfill import run_backfill
from cardsift.jobs.feature_store import FeatureStore, refresh_feature_store
from cardsift.jobs.labels import LabelStore
from cardsift.jobs.late_files import run_late_files
from cardsift.jobs.monthly import run_monthly
from cardsift.jobs.privacy import AnonymizedStore, publish_pseudonymized
from cardsift.jobs.recovery import recover_scores
from cardsift.jobs.rules import STANDARD_RULES, STRICT_RULES
from cardsift.jobs.scoring import score_batch
from cardsift.jobs.training import run_training
from cardsift.jobs.uploads import run_uploads
from cardsift.models.experiments import search_settings, train_baseline
from cardsift.models.releases import ReleaseLoop
from cardsift.plans import (
    cleaning,
    features,
    files,
    models,
    monitoring,
    privacy,
    quality,
    statistics,
    streams,
)
from cardsift.session import session_builder
from cardsift.sources.raw_files import RawLayout, read_csv, warn_about_hidden_files
from cardsift.sources.tables import read_feed, read_table
from cardsift.streaming.cleaning import start_file_cleaning, start_request_cleaning
from cardsift.streaming.endpoints import (
    StoreSink,
    TableSink,
    read_message_stream,
    create_sink,
    read_table_stream,
)
from cardsift.streaming.retraining import start_retraining
from cardsift.streaming.runtime import StreamRun
from cardsift.streaming.scoring import ScoringService

Command = Callable[[SparkSession, Namespace], None]

_PLAN_MODULES = (
    cleaning,
    statistics,
    files,
    quality,
    privacy,
    features,
    models,
    monitoring,
    streams,
)
_PATH_ARGUMENTS = {
    "raw": "folder of CSV files",
    "store": "the cleaned store",
    "statistics": "folder of the saved fill statistics",
    "quarantine": "folder for rows that are set aside",
    "models": "the table of model versions",
    "log": "the prediction log",
    "features": "table for the features of each request",
    "source": "folder of broker messages, or kafka://SERVERS/TOPIC",
    "sink": "folder, or kafka://SERVERS/TOPIC",
    "checkpoint": "folder for the stream's offsets and state",
    "tables": "folder of the service's Parquet tables",
    "feed": "the table of the online feed",
    "labels": "the label table",
    "feature-store": "the monthly versions of customer statistics",
    "output": "folder that keeps what the command makes",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``cardsift.plans``, keyed by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_raw_layout(args: Namespace) -> RawLayout:
    options = {"enforceSchema": not args.check_headers, "multiLine": args.multiline}
    return RawLayout(options, args.part_folders)


def _read_raw_data(spark: SparkSession, args: Namespace) -> DataFrame:
    warn_about_hidden_files(spark, args.raw)
    return read_csv(spark, args.raw, layout=_build_raw_layout(args))


def _read_salt(args: Namespace) -> str:
    return args.salt_file.read_text().strip()


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _train(spark: SparkSession, args: Namespace) -> None:
    """Clean all raw files into a new store and save the statistics."""
    rules = STRICT_RULES if args.strict else STANDARD_RULES
    run_training(
        spark,
        args.raw,
        args.store,
        args.statistics,
        rules=replace(
            rules, exact_medians=not args.approximate, labeled=not args.unlabeled
        ),
        quarantine_path=args.quarantine,
        layout=_build_raw_layout(args),
    )


def _monthly(spark: SparkSession, args: Namespace) -> None:
    """Add the raw files of months not yet cleaned to the store."""
    run_monthly(
        spark, args.raw, args.store, args.statistics, layout=_build_raw_layout(args)
    )
    if args.include_late:
        run_late_files(
            spark, args.raw, args.store, args.statistics, _build_raw_layout(args)
        )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge late and resent files into the months that are already cleaned."""
    run_backfill(
        spark,
        args.raw,
        args.store,
        args.statistics,
        args.quarantine,
        _build_raw_layout(args),
    )


def _uploads(spark: SparkSession, args: Namespace) -> None:
    """Validate new uploaded files line by line and add them to the store."""
    run_uploads(spark, args.raw, args.store, args.statistics, args.quarantine)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Clean and score raw files with the newest linear model."""
    score_batch(
        _read_raw_data(spark, args), args.statistics, args.models, args.log, args.batch
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Score the transactions that never got a usable score, and complete the log."""
    recover_scores(spark, args.feed, args.log, args.statistics, args.models)


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Train a fraud classifier on raw history, and save it with its scores on later data."""
    train = search_settings if args.search else train_baseline
    train(_read_raw_data(spark, args), args.test_from, args.output)


def _feedback(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed's labels and customers' verdicts into the label table."""
    label_store = LabelStore(spark, args.labels)
    label_store.add_transactions(read_table(spark, args.tables, "tx_online"))
    label_store.add_reports(read_table(spark, args.tables, "feedback_reports"))


def _refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Add one month of the feed to the feature store."""
    refresh_feature_store(spark, args.feed, args.feature_store, args.month)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Try a retrained model after each month, and release it if it beats the live one."""
    feature_store = FeatureStore(spark, args.feature_store)
    pipeline = ReleaseLoop(
        spark, args.models, args.statistics, feature_store, args.output
    )
    reports = read_table_stream(spark, args.tables, "feedback_reports")
    runner = StreamRun(args.checkpoint, args.interval)
    start_retraining(
        reports, args.tables, f"{args.output}/reports", pipeline, runner
    ).awaitTermination()


def _pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed with salted tokens in place of its ids."""
    publish_pseudonymized(
        read_feed(spark, args.feed), f"{args.output}/feed", _read_salt(args)
    )


def _anonymize_store(spark: SparkSession, args: Namespace) -> None:
    """Bring the copy of the store and its statistics that holds no plain id up to date."""
    AnonymizedStore(spark, args.output).update(
        args.store, args.statistics, _read_salt(args)
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Clean each file that lands in the raw folder, as a stream."""
    runner = StreamRun(args.checkpoint, args.interval)
    paths = args.raw, args.store, args.statistics
    start_file_cleaning(
        spark, *paths, runner, _build_raw_layout(args)
    ).awaitTermination()


def _clean_requests(spark: SparkSession, args: Namespace) -> None:
    """Clean the stream of scoring requests."""
    messages = read_message_stream(spark, args.source)
    sink = create_sink(args.sink, key="transaction_id", folder_sink=StoreSink)
    runner = StreamRun(args.checkpoint, args.interval, args.horizon)
    start_request_cleaning(messages, args.statistics, sink, runner).awaitTermination()


def _answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Score and answer the stream of scoring requests."""
    response_sink = create_sink(args.sink, key="message_id")
    service = ScoringService(
        args.models, TableSink(args.features), TableSink(args.log), response_sink
    )
    messages = read_message_stream(spark, args.source)
    runner = StreamRun(args.checkpoint, args.interval)
    service.start(
        messages, args.statistics, _read_salt(args), runner
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of the service's tables."""
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``args.run`` to its handler."""
    parser = ArgumentParser(
        "cardsift",
        description="Clean and score card transactions on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    csv_options = ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--check-headers", action="store_true", help="fail on an undeclared header"
    )
    csv_options.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )
    csv_options.add_argument(
        "--part-folders",
        action="store_true",
        help="a folder of part-NNNNN files is one delivery",
    )
    salt_options = ArgumentParser(add_help=False)
    salt_options.add_argument(
        "--salt-file", required=True, type=Path, help="holds the secret salt"
    )
    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 seconds'"
    )

    def add_command(
        name: str, handler: Command, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENTS[path_arg]
            )
        return subparser

    train = add_command("train", _train, "raw store statistics", csv_options)
    train.add_argument(
        "--strict", action="store_true", help="carry fully, never fill with -1"
    )
    train.add_argument(
        "--approximate", action="store_true", help="take medians from sketches"
    )
    train.add_argument(
        "--unlabeled", action="store_true", help="the files have no label columns"
    )
    train.add_argument("--quarantine", help="move rows with unrepairable times here")

    monthly = add_command("monthly", _monthly, "raw store statistics", csv_options)
    monthly.add_argument(
        "--include-late", action="store_true", help="add late files' new rows too"
    )

    add_command("backfill", _backfill, "raw store statistics quarantine", csv_options)
    add_command("uploads", _uploads, "raw store statistics quarantine")
    add_command(
        "watch", _watch, "raw store statistics checkpoint", csv_options, stream_options
    )

    score = add_command("score", _score, "raw statistics models log", csv_options)
    score.add_argument(
        "--batch", required=True, help="the name of these rows in the log"
    )

    clean = add_command(
        "clean-requests",
        _clean_requests,
        "source sink statistics checkpoint",
        stream_options,
    )
    clean.add_argument("--horizon", help="forget requests after e.g. '14 days'")

    path_args = "source sink statistics models features log checkpoint"
    add_command(
        "answer-requests", _answer_requests, path_args, stream_options, salt_options
    )
    add_command("recover", _recover, "feed log statistics models")

    fit = add_command("fit", _fit, "raw output", csv_options)
    fit.add_argument(
        "--test-from", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    fit.add_argument(
        "--search", action="store_true", help="keep the best of several candidates"
    )

    add_command("feedback", _feedback, "tables labels")
    refresh = add_command("refresh-features", _refresh_features, "feed feature-store")
    refresh.add_argument("--month", required=True, type=_month, help="as YYYY-MM")
    add_command(
        "retrain",
        _retrain,
        "tables models statistics feature-store output checkpoint",
        stream_options,
    )
    add_command("pseudonymize", _pseudonymize, "feed output", salt_options)
    add_command(
        "anonymize-store", _anonymize_store, "store statistics output", salt_options
    )

    query = add_command("query", _query, "tables")
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or session_builder().getOrCreate(), args)
