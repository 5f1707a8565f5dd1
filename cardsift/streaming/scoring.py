"""Real-time scoring: decode, clean and score requests, log predictions and write responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from cardsift.concurrency import run_concurrently
from cardsift.functions.privacy import secret_column, tokenize_id
from cardsift.jobs.live_statistics import LiveStatistics
from cardsift.operators.messages import STATUS_OK, decode_requests
from cardsift.operators.prepare import repair_timestamps
from cardsift.operators.scoring import FEATURES, LinearModel, with_features, with_score
from cardsift.operators.statistics import Statistics
from cardsift.sources.scratch import cached
from cardsift.sources.tables import read_models
from cardsift.streaming.cleaning import deduplicate_requests
from cardsift.streaming.endpoints import Sink
from cardsift.streaming.runtime import StreamRun

_REQUEST_ID_COLUMNS = ("message_id", "transaction_id", "customer_token")


def score_requests(
    decoded_df: DataFrame, statistics: Statistics, model: LinearModel | None, salt: str
) -> DataFrame:
    """Return features, score and ``decision`` per decoded message, with the customer id tokenized.

    The decision is ``error`` for malformed messages, and for all messages if there is no model.
    """
    scored_df = with_score(
        with_features(repair_timestamps(decoded_df), statistics), model
    )
    is_ok = col("status") == STATUS_OK
    flagged = when(is_ok, col("flagged"))
    customer_token = tokenize_id(
        "customer_id", "customer", secret_column(decoded_df.sparkSession, salt)
    )
    return scored_df.select(
        "message_id",
        "transaction_id",
        customer_token.alias("customer_token"),
        "status",
        *FEATURES,
        *(when(is_ok, col(name)).alias(name) for name in ("model_id", "score")),
        when(flagged, "decline")
        .when(~flagged, "approve")
        .otherwise("error")
        .alias("decision"),
    )


@dataclass(frozen=True)
class ScoringService:
    """Runs the scoring streams against a model registry and three output sinks.

    The registry at ``models_path`` is read for every micro-batch, so a newly released model is
    picked up without a restart. No output contains a plaintext customer id.
    """

    models_path: str
    features: Sink
    prediction_log: Sink
    responses: Sink

    def start(
        self, messages: DataFrame, statistics_path: str, salt: str, runner: StreamRun
    ) -> StreamingQuery:
        """Score every message, including retries, using the saved training statistics."""

        def process_batch(decoded_df: DataFrame, batch_id: str) -> None:
            with cached(decoded_df):
                self._serve(
                    decoded_df,
                    Statistics.load_for(decoded_df, statistics_path),
                    salt,
                    batch_id,
                )

        return runner.start(decode_requests(messages).drop("payload"), process_batch)

    def start_learning(
        self,
        messages: DataFrame,
        live_stats: LiveStatistics,
        salt: str,
        runner: StreamRun,
    ) -> StreamingQuery:
        """Score every message using ``live_stats``, which the same stream updates incrementally.

        Each batch is scored before the update, so a request never leaks into its own features.
        Retries get a response each time but are deduplicated before updating the statistics.
        """
        requests_df = decode_requests(messages).drop("payload", "appended_at")
        combined_df = requests_df.unionByName(
            deduplicate_requests(messages, runner), allowMissingColumns=True
        )
        is_message = col("message_id").isNotNull()

        def score_and_update_stats(batch_df: DataFrame, batch_id: str) -> None:
            if not live_stats.has_learned(batch_id):
                decoded_df = batch_df.filter(is_message)
                self._serve(
                    decoded_df, live_stats.statistics_for(decoded_df), salt, batch_id
                )
                live_stats.learn(batch_df.filter(~is_message), batch_id)

        return runner.start_with_joins(combined_df, score_and_update_stats)

    def _serve(
        self, decoded_df: DataFrame, statistics: Statistics, salt: str, batch_id: str
    ) -> None:
        spark = decoded_df.sparkSession
        model = LinearModel.newest(read_models(spark, self.models_path))
        with cached(score_requests(decoded_df, statistics, model, salt)) as scored_df:
            valid_df = scored_df.filter(col("status") == STATUS_OK)
            predictions_df = valid_df.select(
                col("message_id").alias("prediction_id"),
                "transaction_id",
                "customer_token",
                "model_id",
                current_timestamp().alias("scored_at"),
                "score",
            )
            responses_df = scored_df.select(
                *_REQUEST_ID_COLUMNS, "model_id", "score", "decision"
            )
            # Write responses first: they are latency-sensitive, and the write materializes the cache.
            self.responses.write(responses_df, batch_id)
            run_concurrently(
                spark,
                lambda: self.features.write(
                    valid_df.select(*_REQUEST_ID_COLUMNS, *FEATURES), batch_id
                ),
                lambda: self.prediction_log.write(predictions_df, batch_id),
            )
