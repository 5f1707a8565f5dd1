"""Batch scoring of newly landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsift.operators.prepare import cast_fields, repair_timestamps
from cardsift.operators.scoring import LinearModel, with_features, with_score
from cardsift.operators.statistics import Statistics
from cardsift.sources.filesystem import validate_name
from cardsift.sources.scratch import save_table
from cardsift.sources.tables import read_models

_LOGGED_COLUMNS = ("transaction_id", "tx_datetime", "terminal_id", "tx_amount")


def score_batch(
    raw: DataFrame,
    statistics_path: str,
    models_path: str,
    log_path: str,
    batch_name: str,
) -> DataFrame:
    """Clean and score every raw row with the latest linear model, and return the logged rows.

    The log is partitioned by batch name, so rescoring a batch overwrites only its partition.
    """
    statistics = Statistics.load(raw.sparkSession, statistics_path)
    features = with_features(repair_timestamps(cast_fields(raw)), statistics)
    scored = with_score(
        features, LinearModel.newest(read_models(raw.sparkSession, models_path))
    )
    predictions = scored.select(*_LOGGED_COLUMNS, "model_id", "score", "flagged")
    return save_table(predictions, f"{log_path}/batch={validate_name(batch_name)}")
