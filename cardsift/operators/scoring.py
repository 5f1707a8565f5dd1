"""Transaction scoring with the stored linear model, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, exp, expr, lit, log, log1p

from cardsift.functions import utc
from cardsift.functions.validity import is_valid_terminal
from cardsift.operators.impute import (
    HISTORY_ONLY,
    imputed_columns,
    history_lookups,
    with_candidates,
)
from cardsift.operators.statistics import Statistics

FEATURES = ("log_amount", "log_ratio", "night", "away")
NIGHT_END_HOUR = 6


def is_night(timestamp: Column | str = "tx_datetime") -> Column:
    """Return whether the time of day is before 06:00 UTC."""
    return utc.hour_of_day(timestamp) < NIGHT_END_HOUR


def features_from_candidates(df: DataFrame) -> DataFrame:
    """Impute values from ``history_customer`` and ``history_global``, then add ``FEATURES``.

    Used for both training and serving. A feature is null when its inputs are missing.
    """
    typical_amount = coalesce("history_customer.tx_amount", "history_global.tx_amount")
    usual_terminal = "history_customer.terminal_id"
    is_unusual = is_valid_terminal(usual_terminal) & (
        col(usual_terminal) != col("terminal_id")
    )
    return df.withColumns(imputed_columns(HISTORY_ONLY)).withColumns(
        {
            "log_amount": log1p("tx_amount"),
            "log_ratio": log(col("tx_amount") / typical_amount),
            "night": is_night().cast("double"),
            "away": is_unusual.cast("double"),
        }
    )


def with_features(df: DataFrame, history_stats: Statistics) -> DataFrame:
    """Impute repaired rows from the saved statistics and add ``FEATURES``, using a single join."""
    features_df = features_from_candidates(
        with_candidates(df, history_lookups(history_stats))
    )
    return features_df.select(*df.columns, *FEATURES)


def linear_margin(weights: Mapping[str, float | None]) -> Column:
    """Return ``intercept`` plus the weighted sum of the named columns. Null terms count as 0."""
    terms = [
        f"coalesce({1 if name == 'intercept' else name} * double('{weight}'), 0)"
        for name, weight in sorted(weights.items())
        if weight is not None
    ]
    return expr(" + ".join(terms) or "0D")


def linear_score(weights: Mapping[str, float | None]) -> Column:
    """Apply the logistic function to ``linear_margin``."""
    return 1 / (1 + exp(-linear_margin(weights)))


@dataclass(frozen=True)
class LinearModel:
    """A registered model that is evaluated inside Spark instead of being called remotely."""

    model_id: int
    threshold: float
    weights: Mapping[str, float | None]

    @classmethod
    def newest(cls, versions_df: DataFrame) -> LinearModel | None:
        """Return the model with the highest ID among those with weights, or None if there is none."""
        row = (
            versions_df.filter(col("weights").isNotNull())
            .orderBy(desc("model_id"))
            .first()
        )
        return cls(row.model_id, row.threshold, row.weights.asDict()) if row else None


def with_score(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``model_id``, ``score`` and ``flagged`` to feature rows; all are null without a model."""
    if model is None:
        model_id = score = threshold = lit(None)
    else:
        model_id = lit(model.model_id)
        threshold = lit(model.threshold)
        score = linear_score(model.weights)
    scored_df = df.withColumns(
        {"model_id": model_id.cast("long"), "score": score.cast("double")}
    )
    return scored_df.withColumn("flagged", col("score") >= threshold)
