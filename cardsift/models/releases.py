"""Automated monthly retraining: train a challenger, evaluate it and release it if it is better.

A challenger is a linear model fitted with focal loss on the features that the scoring streams
compute. Releasing it adds it to the model registry, from which those streams load it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lit, trunc, when

from cardsift.concurrency import run_concurrently
from cardsift.functions import utc
from cardsift.jobs.feature_store import FeatureStore
from cardsift.models.examples import list_months, build_online_examples
from cardsift.models.focal import fit_focal
from cardsift.models.retraining import get_labeled_examples_as_of
from cardsift.operators.decisions import (
    get_latest_scores,
    target_report,
    with_fraud_flag,
)
from cardsift.operators.ranking import tune_threshold
from cardsift.operators.scoring import FEATURES, LinearModel, linear_score, with_score
from cardsift.operators.statistics import Statistics
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.lookups import filter_by_keys
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import SCHEMAS, create_local_table, read_models
from cardsift.targets import FALSE_ALARM_PERCENT

log = logging.getLogger(__name__)

# Tune slightly below the false positive rate limit so that it is still met the following month.
TUNED_FALSE_ALARM_PERCENT = 0.8 * FALSE_ALARM_PERCENT
# Minimum number of frauds in a month for a meaningful comparison of two models.
MIN_EVALUATION_FRAUDS = 10
# Train on a full year to capture seasonality.
TRAINING_MONTHS = 12
RELEASE_PREFIX = "retrained-"

_METRIC_NAMES = ("fpr", "missed_per_100", "missed_amount")
_JOURNAL_SCHEMA = (
    "trial_month date, n_train bigint, n_trial bigint, live_model_id bigint, live_fpr double, "
    "live_missed_per_100 double, live_missed_amount double, challenger_fpr double, "
    "challenger_missed_per_100 double, challenger_missed_amount double, released_model_id bigint, "
    "logged_model_id bigint, logged_fpr double, logged_missed_per_100 double, "
    "logged_missed_amount double"
)
_EXAMPLE_SCHEMA = (
    "transaction_id bigint, tx_datetime timestamp, tx_amount float, tx_fraud int, "
    f"{', '.join(f'{name} double' for name in FEATURES)}, month date"
)


@dataclass(frozen=True)
class _ChallengerEvaluation:
    """A challenger trained on the months before ``month``, and that month's labelled examples.

    ``logged_id`` is the model that scored the most of those examples in the prediction log.
    ``logged`` holds the examples it scored, with its decisions in ``flagged``.
    """

    month: date
    n_train: int
    challenger: LinearModel | None
    trial: DataFrame
    logged_id: int | None
    logged: DataFrame


def _ranking_key(report: Row) -> tuple[bool, int, float]:
    """Return a sort key (higher is better): FPR limit met, other targets met, then lowest loss."""
    return report.fpr_ok, report.missed_ok + report.loss_ok, -report.missed_amount


def should_promote(challenger: Row, live: Row) -> bool:
    """Return whether the challenger should replace the live model, given ``target_report`` rows."""
    has_enough_frauds = challenger.tp + challenger.fn >= MIN_EVALUATION_FRAUDS
    return has_enough_frauds and _ranking_key(challenger) > _ranking_key(live)


class ReleaseLoop:
    """Runs each monthly evaluation once, storing the journal and monthly examples under ``path``.

    The live model is the one that the scorers use and a release would replace:
    ``LinearModel.newest``, regardless of who registered it. If there is none yet, it is the remote
    model that scored the most transactions that month. Examples fall back to the global statistics
    at ``statistics_path``, which should match those used by the scorers.
    """

    def __init__(
        self,
        spark: SparkSession,
        models_path: str,
        statistics_path: str,
        features: FeatureStore,
        path: str,
        training_months: int = TRAINING_MONTHS,
    ) -> None:
        self._spark = spark
        self._models_path = models_path
        self._statistics_path = statistics_path
        self._features = features
        self._training_months = training_months
        self._examples = PartitionedStore(spark, f"{path}/examples", "month")
        self._journal = KeyedTable(
            spark, f"{path}/journal", _JOURNAL_SCHEMA, ["trial_month"]
        )

    def journal(self) -> DataFrame:
        """Return monthly metrics for the live, challenger and logged models, and any release."""
        return self._journal.read()

    @scratch_scope()
    def catch_up(
        self,
        feed: DataFrame,
        reports: DataFrame,
        prediction_log: DataFrame,
        today: date,
    ) -> None:
        """Evaluate every pending month that has ended by ``today`` and has earlier data to train on.

        Each evaluation uses only data received and reported by the end of its month. Challengers
        are trained concurrently but evaluated in order, because a release changes the live model.
        """
        self._store_examples(
            feed.filter(utc.is_before(today.replace(day=1), "received_at"))
        )
        completed_months = {row.trial_month for row in self.journal().collect()}
        pending_months = [
            month
            for month in self._stored_months()[1:]
            if month not in completed_months
        ]
        prepare_tasks = [
            partial(self._prepare, reports, prediction_log, month)
            for month in pending_months
        ]
        for evaluation in run_concurrently(self._spark, *prepare_tasks):
            entry = self._hold_trial(evaluation)
            log.info("trial of %s: %s", evaluation.month, entry)
            self._journal.upsert(
                create_local_table(self._spark, [entry], _JOURNAL_SCHEMA)
            )

    def _stored_months(self) -> list[date]:
        return [date.fromisoformat(month) for month in self._examples.partitions()]

    def _store_examples(self, feed: DataFrame) -> None:
        """Incrementally load months after the last stored one into the feature and example stores."""
        self._examples.finish_loads()
        new_rows = feed
        if stored_months := self._stored_months():
            new_rows = feed.filter(
                ~utc.is_before(utc.next_month(stored_months[-1]), "received_at")
            )
        if not (months := list_months(new_rows, "received_at")):
            return
        run_concurrently(
            self._spark,
            *(
                partial(self._features.add_month, feed, month_start)
                for month_start in months
            ),
        )
        global_stats = Statistics.load(self._spark, self._statistics_path).overall
        examples = build_online_examples(
            new_rows, materialize(self._features.read()), global_stats
        )
        month = trunc(utc.to_date("received_at"), "month")
        self._examples.append(
            examples.withColumn("month", month), f"through-{months[-1]}"
        )

    def _prepare(
        self, reports: DataFrame, prediction_log: DataFrame, month: date
    ) -> _ChallengerEvaluation:
        start_month = add_months(lit(month), -self._training_months)
        examples = self._examples.read(_EXAMPLE_SCHEMA).filter(
            col("month").between(start_month, month)
        )
        labeled = materialize(
            get_labeled_examples_as_of(examples, reports, utc.next_month(month))
        )
        is_eval_month = col("month") == month
        train_df = labeled.filter(~is_eval_month)
        eval_df = labeled.filter(is_eval_month)
        fit = fit_focal(train_df, FEATURES)
        challenger = None
        if fit.weights:
            scored = train_df.withColumn("score", linear_score(fit.weights))
            threshold = tune_threshold(scored, TUNED_FALSE_ALARM_PERCENT)
            if threshold is not None:
                challenger = LinearModel(
                    model_id=0, threshold=threshold, weights=fit.weights
                )

        scores = get_latest_scores(
            filter_by_keys(prediction_log, eval_df.select("transaction_id"))
        )
        logged = materialize(
            with_fraud_flag(eval_df.join(scores, "transaction_id"), self._models())
        )
        most_used_model = (
            logged.groupBy("model_id")
            .count()
            .orderBy(desc("count"), "model_id")
            .first()
        )
        logged_id = most_used_model.model_id if most_used_model else None
        logged = logged.filter(col("model_id") == lit(logged_id))
        return _ChallengerEvaluation(
            month, fit.n_rows, challenger, eval_df, logged_id, logged
        )

    def _hold_trial(self, evaluation: _ChallengerEvaluation) -> dict[str, object]:
        entry: dict[str, object] = {
            "trial_month": evaluation.month,
            "n_train": evaluation.n_train,
        }
        model_name = f"{RELEASE_PREFIX}{evaluation.month:%Y-%m}"
        # Exclude this challenger, which an interrupted run may already have registered.
        live = LinearModel.newest(
            self._models().filter(~col("model_name").eqNullSafe(model_name))
        )
        live_id = live.model_id if live else evaluation.logged_id
        if evaluation.challenger is None or live_id is None:
            return entry

        live_decisions = (
            with_score(evaluation.trial, live) if live else evaluation.logged
        )
        decisions_by_role = {
            "live": live_decisions,
            "challenger": with_score(live_decisions, evaluation.challenger),
            "logged": evaluation.logged,
        }
        decisions = (
            df.select("label", "tx_amount", "flagged", lit(role).alias("role"))
            for role, df in decisions_by_role.items()
        )
        report_df = target_report(reduce(DataFrame.unionByName, decisions), ["role"])
        reports = {row.role: row for row in report_df.collect()}
        entry |= {"live_model_id": live_id, "logged_model_id": evaluation.logged_id}
        for role, report in reports.items():
            entry |= {f"{role}_{metric}": report[metric] for metric in _METRIC_NAMES}
        if reports:
            entry["n_trial"] = sum(
                reports["live"][count_col] for count_col in ("tp", "fp", "fn", "tn")
            )
            if should_promote(reports["challenger"], reports["live"]):
                entry["released_model_id"] = self._release(evaluation, model_name)
        return entry

    def _models(self) -> DataFrame:
        return read_models(self._spark, self._models_path)

    def _release(self, evaluation: _ChallengerEvaluation, model_name: str) -> int:
        """Register the challenger under the next model id, unless an interrupted run already did."""
        matching_id = when(col("model_name") == model_name, col("model_id"))
        max_id, existing_id = (
            self._models().agg(F.max("model_id"), F.max(matching_id)).first()
        )
        if existing_id is not None:
            return existing_id
        version = {
            "model_id": max_id + 1,
            "model_name": model_name,
            "released_at": datetime.combine(
                utc.next_month(evaluation.month), time(tzinfo=UTC)
            ),
            "threshold": evaluation.challenger.threshold,
            "weights": evaluation.challenger.weights,
        }
        version_df = create_local_table(
            self._spark, [version], SCHEMAS["model_versions"]
        )
        version_df.write.mode("append").parquet(self._models_path)
        return max_id + 1
