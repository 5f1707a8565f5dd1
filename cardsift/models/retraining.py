"""Retraining on the online feed, with labels corrected by customer reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.concurrency import run_concurrently
from cardsift.functions.utc import is_before
from cardsift.functions.validity import label_or_null
from cardsift.models.classifier import FraudClassifier
from cardsift.models.examples import (
    ONLINE_FEATURES,
    TERMINAL_FEATURES,
    build_online_examples,
    with_terminal_features,
)
from cardsift.operators.feedback import with_corrected_label
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.ranking import curve_areas
from cardsift.operators.statistics import SUMMARIZED_FIELDS, global_statistics
from cardsift.sources.scratch import materialize, save_table, scratch_scope


def get_labeled_examples_as_of(
    examples: DataFrame, reports: DataFrame, cutoff: date
) -> DataFrame:
    """Return examples before ``cutoff`` that the bank or a customer report had labelled by then."""
    known_reports = reports.filter(is_before(cutoff, "reported_at"))
    return with_corrected_label(
        examples.filter(is_before(cutoff)), known_reports
    ).dropna(subset=["label"])


@scratch_scope()
def retrain_and_compare(
    feed: DataFrame,
    reports: DataFrame,
    snapshots: DataFrame,
    old_cutoff: date,
    new_cutoff: date,
    path: str,
) -> DataFrame:
    """Score labelled transactions from ``new_cutoff`` onward with an old and a retrained model.

    Version 1 is trained on the bank's labels before ``old_cutoff``. Version 2 is trained on all
    data before ``new_cutoff``, corrected by the reports made by then. Both are saved under
    ``path``, along with their ``scores``, ``metrics`` and the global ``statistics`` used as a
    fallback for new customers. Labels of scored rows never leak into the features.
    """
    spark = feed.sparkSession
    history = deduplicate_transactions(
        feed.filter(is_before(old_cutoff, "received_at"))
    )
    global_stats = global_statistics(materialize(history.select(*SUMMARIZED_FIELDS)))
    global_stats = save_table(global_stats, f"{path}/statistics/global_stats")
    examples = materialize(build_online_examples(feed, snapshots, global_stats))
    examples = materialize(with_terminal_features(examples, new_cutoff))

    def train_and_save(version: int, labeled: DataFrame) -> FraudClassifier:
        classifier = FraudClassifier.fit(labeled, ONLINE_FEATURES + TERMINAL_FEATURES)
        classifier.save(spark, f"{path}/classifier/version={version}")
        return classifier

    bank_labeled = examples.filter(is_before(old_cutoff)).withColumn(
        "label", label_or_null()
    )
    old_model, new_model = run_concurrently(
        spark,
        lambda: train_and_save(1, bank_labeled.dropna(subset=["label"])),
        lambda: train_and_save(
            2, materialize(get_labeled_examples_as_of(examples, reports, new_cutoff))
        ),
    )
    test_df = with_corrected_label(examples.filter(~is_before(new_cutoff)), reports)
    scored = new_model.score(
        old_model.score(test_df.filter(col("label").isNotNull()), "old_score"),
        "new_score",
    )
    score_cols = ["old_score", "new_score"]
    scored = save_table(
        scored.select("transaction_id", "label", *score_cols), f"{path}/scores"
    )
    unpivoted = scored.unpivot("label", score_cols, "model", "score")
    save_table(curve_areas(unpivoted, ["model"]), f"{path}/metrics")
    return scored
