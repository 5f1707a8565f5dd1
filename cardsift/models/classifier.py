"""Class-weighted fraud classifier using logistic regression, focal loss or a random forest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, when, xxhash64

from cardsift.models.focal import fit_focal
from cardsift.operators.scoring import linear_score
from cardsift.sources.scratch import cached, save_table
from cardsift.sources.tables import create_local_table

MODEL_KINDS = ("logistic", "focal", "forest")
# Partition count for random forest training; suits up to a few hundred million examples.
FOREST_TASKS = 32

_MODEL_CARD_SCHEMA = "features array<string>, weights map<string, double>, threshold double, forest_tasks int"


@dataclass(frozen=True)
class ModelSpec:
    """One of ``MODEL_KINDS`` with its hyperparameters: Spark ML params or the focal ``gamma``.

    Random forest training data is split into ``forest_tasks`` partitions. Like a seed, this count
    affects the fitted trees, so it is never derived from the cluster or the data.
    """

    kind: str
    settings: Mapping[str, object] = field(default_factory=dict)
    forest_tasks: int = FOREST_TASKS

    def __post_init__(self) -> None:
        if self.kind not in MODEL_KINDS:
            raise ValueError(
                f"unknown kind of model {self.kind!r}; choose from {MODEL_KINDS}"
            )


BASELINE = ModelSpec("logistic", {"regParam": 0.001})


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML expects."""
    return df.withColumn("features", array_to_vector(array(*features)))


def repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition into ``n_partitions`` and sort each partition by a hash of the row contents.

    Random forest sampling depends on row position, so without this the trees would change with the
    input file layout or when a failed task is retried.
    """
    row_hash = xxhash64(*df.columns)
    return df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


@dataclass(frozen=True)
class FraudClassifier:
    """A fitted model with its feature columns and, once tuned, its decision threshold.

    A linear model is stored as ``weights`` and scored with a native column expression. If the
    training data has only one class, there are no weights and every score is 0.5.
    """

    features: Sequence[str]
    weights: Mapping[str, float] = field(default_factory=dict)
    forest: RandomForestClassificationModel | None = None
    forest_tasks: int | None = None
    threshold: float | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], spec: ModelSpec = BASELINE
    ) -> FraudClassifier:
        """Train on rows with a ``label``, weighting each class by the other class's frequency."""
        if spec.kind == "focal":
            return cls(
                features, fit_focal(examples, features, **spec.settings).weights or {}
            )
        fraud_rate = examples.agg(avg("label")).first()[0]
        if fraud_rate in (None, 0, 1):
            return cls(features)

        def to_weighted_examples(df: DataFrame) -> DataFrame:
            weight = when(col("label") == 1, 1 - fraud_rate).otherwise(fraud_rate)
            return with_feature_vector(df, features).select(
                "features", "label", weight.alias("weight")
            )

        if spec.kind == "forest":
            estimator = RandomForestClassifier(
                weightCol="weight", **{"seed": 0, **spec.settings}
            )
            with cached(
                to_weighted_examples(
                    repartition_deterministically(examples, spec.forest_tasks)
                )
            ) as train_df:
                forest_model = estimator.fit(train_df)
            return cls(features, forest=forest_model, forest_tasks=spec.forest_tasks)
        model = LogisticRegression(weightCol="weight", **spec.settings).fit(
            to_weighted_examples(examples)
        )
        coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(features, {"intercept": model.intercept, **coefficients})

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud score between 0 and 1 as ``output_col``."""
        if self.forest is None:
            return df.withColumn(output_col, linear_score(self.weights))
        predictions = self.forest.transform(with_feature_vector(df, self.features))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, overwriting any existing one."""
        if self.forest is not None:
            self.forest.write().overwrite().save(f"{path}/forest")
        model_card = {
            "features": list(self.features),
            "weights": list(self.weights.items()),
            "threshold": self.threshold,
            "forest_tasks": self.forest_tasks,
        }
        save_table(
            create_local_table(spark, [model_card], _MODEL_CARD_SCHEMA), f"{path}/card"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudClassifier:
        """Load a classifier that ``save`` wrote to ``path``."""
        model_card = (
            spark.read.schema(_MODEL_CARD_SCHEMA).parquet(f"{path}/card").first()
        )
        forest = None
        if model_card.forest_tasks:
            forest = RandomForestClassificationModel.load(f"{path}/forest")
        return cls(
            model_card.features,
            model_card.weights,
            forest,
            model_card.forest_tasks,
            model_card.threshold,
        )
