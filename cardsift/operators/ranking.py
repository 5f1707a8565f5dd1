"""Binary classification metrics for fraud scores, evaluated across all thresholds.

Every function takes a DataFrame with a ``score`` from 0 to 1 and a ``label`` of 0 or 1, and groups
by ``keys``, which must not be null. A row is flagged when its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cardsift.functions.quantiles import quantile_points
from cardsift.functions.validity import amount_or_null
from cardsift.operators.ordered import (
    ScanFunction,
    preceding_totals,
    spread_preceding_totals,
)
from cardsift.targets import (
    FALSE_ALARM_PERCENT,
    MISSED_FRAUDS_PER_100,
    MONTHLY_LOSS_LIMIT,
)

FOCAL_GAMMA = 2.0
# Probabilities are clipped to this lower bound so that a confident error has a finite loss.
MIN_PROBABILITY = 1e-12


def _class_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("n_fraud"),
        count_if(label == 0).alias("n_legit"),
    ]


def _steps(scored_df: DataFrame, keys: Sequence[str], scan: ScanFunction) -> DataFrame:
    """Count ``n_fraud`` and ``n_legit`` per distinct score, and ``tp`` and ``fp`` at or above it."""
    counts_df = scored_df.groupBy(*keys, "score").agg(*_class_counts())
    totals = {"tp": (F.sum, "n_fraud"), "fp": (F.sum, "n_legit")}
    cumulative_df = scan(counts_df, keys, [desc("score")], totals)
    return cumulative_df.withColumns(
        {
            name: coalesce(name, lit(0)) + col(source)
            for name, (_, source) in totals.items()
        }
    )


def _score_counts_with_class_totals(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-score counts with each group's class totals, ``frauds`` and ``legits``."""
    class_totals = {"frauds": (F.sum, "n_fraud"), "legits": (F.sum, "n_legit")}
    return _steps(
        scored_df, keys, partial(spread_preceding_totals, group_totals=class_totals)
    )


def _roc_auc() -> Column:
    """Aggregate per-score counts into ROC AUC. Pair counts use doubles as they can exceed 2**63."""
    frauds_ranked_higher = col("tp") - col("n_fraud") / 2
    n_pairs = F.sum("n_fraud").cast("double") * F.sum("n_legit")
    return try_divide(F.sum(frauds_ranked_higher * col("n_legit")), n_pairs).alias(
        "roc_auc"
    )


def curve_areas(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, ``fraud_share`` and the exact ``roc_auc`` and ``pr_auc``.

    Tied scores count half in ROC AUC. PR AUC is average precision without interpolation. Each
    model's scores are ranked in parallel across partitions, never in a single task.
    """
    n_fraud = F.sum("n_fraud")
    n_legit = F.sum("n_legit")
    precision = col("tp") / (col("tp") + col("fp"))
    grouped = _steps(scored_df, keys, spread_preceding_totals).groupBy(*keys)
    return grouped.agg(
        n_fraud.alias("n_fraud"),
        n_legit.alias("n_legit"),
        (n_fraud / (n_fraud + n_legit)).alias("fraud_share"),
        _roc_auc(),
        try_divide(F.sum(precision * col("n_fraud")), n_fraud).alias("pr_auc"),
    )


def rebalanced_pr_auc(
    scored_df: DataFrame, keys: Sequence[str], fraud_share: float
) -> DataFrame:
    """Compute the observed ``pr_auc`` and the PR AUC rebalanced to a fraud rate of ``fraud_share``.

    Precision rises with the fraud rate, so only the rebalanced values are comparable across
    periods (Siblini et al., 2020). They are null if a class is missing.
    """
    tp = col("tp")
    fp = col("fp")
    n_fraud = col("n_fraud")
    scaled_tp = try_divide(tp, "frauds") * fraud_share
    scaled_fp = try_divide(fp, "legits") * (1 - fraud_share)
    precisions = {
        "pr_auc": tp / (tp + fp),
        "rebalanced_pr_auc": scaled_tp / (scaled_tp + scaled_fp),
    }
    aucs = [
        try_divide(F.sum(precision * n_fraud), F.sum(n_fraud)).alias(name)
        for name, precision in precisions.items()
    ]
    observed_share = (F.sum(n_fraud) / F.sum(n_fraud + col("n_legit"))).alias(
        "fraud_share"
    )
    return (
        _score_counts_with_class_totals(scored_df, keys)
        .groupBy(*keys)
        .agg(observed_share, *aucs)
    )


def approximate_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ROC AUC within 0.0025, with one aggregation and no large sort.

    Each class is reduced to its quantile points and the AUC is computed from those, so the
    error is at most the sum of the two classes' rank errors.
    """
    classes_df = scored_df.groupBy(*keys, "label").agg(
        count("*").alias("class_size"), quantile_points("score").alias("points")
    )
    points_df = classes_df.select(
        *keys, "label", "class_size", explode("points").alias("score")
    )
    label = col("label")
    group_window = Window.partitionBy(*keys)
    class_sizes = {
        name: F.max(when(label == value, col("class_size")).otherwise(0)).over(
            group_window
        )
        for name, value in (("frauds", 1), ("legits", 0))
    }
    all_keys = [*keys, *class_sizes]
    grouped = _steps(
        points_df.withColumns(class_sizes), all_keys, preceding_totals
    ).groupBy(*all_keys)
    return grouped.agg(_roc_auc()).withColumnsRenamed(
        {"frauds": "n_fraud", "legits": "n_legit"}
    )


def operating_points(
    scored_df: DataFrame,
    keys: Sequence[str],
    max_fpr_percent: float = FALSE_ALARM_PERCENT,
) -> DataFrame:
    """Find the lowest threshold within the false positive rate limit, and its confusion matrix.

    If no score qualifies, ``threshold`` is null and nothing is flagged. ``missed_ok`` indicates
    whether the false negatives also meet their target.
    """
    is_within_limit = col("fp") * 100 <= col("legits") * max_fpr_percent
    tp, fp = (
        F.max(when(is_within_limit, col(name)).otherwise(0)) for name in ("tp", "fp")
    )
    n_fraud = F.max("frauds")
    n_legit = F.max("legits")
    grouped = _score_counts_with_class_totals(scored_df, keys).groupBy(*keys)
    return grouped.agg(
        F.min(when(is_within_limit, col("score"))).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (n_fraud - tp).alias("fn"),
        (n_legit - fp).alias("tn"),
        ((n_fraud - tp) * 100 <= (n_fraud + n_legit) * MISSED_FRAUDS_PER_100).alias(
            "missed_ok"
        ),
    )


def loss_limit_points(
    scored_df: DataFrame, keys: Sequence[str], max_loss: float = MONTHLY_LOSS_LIMIT
) -> DataFrame:
    """Find the highest threshold at which missed frauds total at most ``max_loss`` in ``tx_amount``.

    ``fpr`` is the resulting false positive rate. If ``fpr_ok`` is false, no score meets both targets.
    """
    fraud_amount = F.sum(when(col("label") == 1, amount_or_null())).alias("stolen")
    counts_df = scored_df.groupBy(*keys, "score").agg(*_class_counts(), fraud_amount)
    totals = {"missed_amount": (F.sum, "stolen"), "tn": (F.sum, "n_legit")}
    cumulative_df = spread_preceding_totals(counts_df, keys, ["score"], totals).fillna(
        0, list(totals)
    )

    def max_within_limit(col_name: str) -> Column:
        return F.max(when(col("missed_amount") <= max_loss, col(col_name)))

    fp = F.sum("n_legit") - max_within_limit("tn")
    points_df = cumulative_df.groupBy(*keys).agg(
        max_within_limit("score").alias("threshold"),
        max_within_limit("missed_amount").alias("missed_amount"),
        fp.alias("fp"),
        coalesce(try_divide(fp, F.sum("n_legit")), lit(0.0)).alias("fpr"),
    )
    return points_df.withColumn("fpr_ok", col("fpr") < FALSE_ALARM_PERCENT / 100)


def tune_threshold(
    scored_df: DataFrame, max_fpr_percent: float = FALSE_ALARM_PERCENT
) -> float | None:
    """Return the ``operating_points`` threshold for the scores of a single model."""
    single_model_df = scored_df.withColumn("model", lit(0))
    point = operating_points(single_model_df, ["model"], max_fpr_percent).first()
    return point.threshold if point else None


def threshold_grid(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves at the 101 thresholds from 0 to 100 percent."""
    score = col("score")
    rounded_pct = floor(score * 100 + 0.5).cast("int")
    # Compare with the threshold itself, since floating-point error can push score * 100 across it.
    bucket = rounded_pct - (score < rounded_pct / 100).cast("int")
    counts_df = scored_df.groupBy(*keys, bucket.alias("threshold_pct")).agg(
        *_class_counts()
    )

    map_entry = struct("threshold_pct", struct("n_fraud", "n_legit"))
    grid_df = (
        counts_df.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("cells"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .withColumn("cell", try_element_at("cells", "threshold_pct"))
        .select(*keys, "threshold_pct", "cell.*")
        .fillna(0, ["n_fraud", "n_legit"])
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(desc("threshold_pct"))
    tp = F.sum("n_fraud").over(cumulative_window)
    fp = F.sum("n_legit").over(cumulative_window)
    return grid_df.select(
        *keys,
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, F.sum("n_fraud").over(group_window)).alias("tpr"),
        try_divide(fp, F.sum("n_legit").over(group_window)).alias("fpr"),
        try_divide(tp, tp + fp).alias("ppv"),
    )


def focal_losses(
    scored_df: DataFrame, keys: Sequence[str], gamma: float = FOCAL_GAMMA
) -> DataFrame:
    """Compute the mean focal loss in one pass, weighting each class by the other class's share."""
    is_fraud = col("label") == 1
    score = col("score")
    label_prob = greatest(
        when(is_fraud, score).otherwise(1 - score), lit(MIN_PROBABILITY)
    )
    losses_df = scored_df.withColumn(
        "loss", F.pow(1 - label_prob, gamma) * -log(label_prob)
    )

    n_rows = count("*")
    fraud_share = count_if(is_fraud) / n_rows
    fraud_loss = F.sum(when(is_fraud, col("loss")).otherwise(0.0))
    legit_loss = F.sum(when(~is_fraud, col("loss")).otherwise(0.0))
    weighted_loss = (1 - fraud_share) * fraud_loss + fraud_share * legit_loss
    return losses_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        (1 - fraud_share).alias("fraud_weight"),
        (weighted_loss / n_rows).alias("focal_loss"),
    )
