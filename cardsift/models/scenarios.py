"""Multiclass classification of confirmed frauds by scenario."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsift.functions.utc import is_before
from cardsift.models.classifier import (
    FOREST_TASKS,
    repartition_deterministically,
    with_feature_vector,
)
from cardsift.models.examples import HISTORY_FEATURES, build_history_examples
from cardsift.sources.scratch import cached, save_table, scratch_scope
from cardsift.sources.tables import create_local_table


def fit_scenario_model(frauds: DataFrame) -> PipelineModel:
    """Fit a random forest that predicts ``scenario_name`` from the scenarios seen in ``frauds``."""
    indexer = StringIndexer(inputCol="tx_fraud_scenario", outputCol="scenario_no").fit(
        frauds
    )
    forest = RandomForestClassifier(
        labelCol="scenario_no", numTrees=30, maxDepth=6, minInstancesPerNode=5, seed=1
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="scenario_name", labels=indexer.labels
    )
    return Pipeline(stages=[forest, label_decoder]).fit(indexer.transform(frauds))


@scratch_scope()
def predict_scenarios(
    raw: DataFrame, test_from: date, path: str, forest_tasks: int = FOREST_TASKS
) -> DataFrame:
    """Train on the frauds before ``test_from`` and add a ``predicted_scenario`` to the later ones.

    The prediction is null only if the training set is empty. ``forest_tasks`` has the same meaning
    as in ``ModelSpec`` and is saved alongside the model.
    """
    examples = build_history_examples(raw, test_from, f"{path}/statistics")
    has_scenario = (col("label") == 1) & (col("tx_fraud_scenario") > 0)
    frauds = examples.filter(has_scenario)
    train_df = frauds.filter(is_before(test_from))
    test_df = frauds.filter(~is_before(test_from))
    if not train_df.isEmpty():
        with cached(
            repartition_deterministically(train_df, forest_tasks)
        ) as repartitioned:
            model = fit_scenario_model(
                with_feature_vector(repartitioned, HISTORY_FEATURES)
            )
        model.write().overwrite().save(f"{path}/classifier")
        model_card = create_local_table(
            raw.sparkSession, [{"forest_tasks": forest_tasks}], "forest_tasks int"
        )
        save_table(model_card, f"{path}/card")
        predictions = model.transform(with_feature_vector(test_df, HISTORY_FEATURES))
    else:
        predictions = test_df.withColumn("scenario_name", lit(None))
    predicted_scenario = col("scenario_name").cast("int").alias("predicted_scenario")
    result = predictions.select(
        "transaction_id", "tx_datetime", "tx_fraud_scenario", predicted_scenario
    )
    return save_table(result, f"{path}/scores")
