"""Imputation quality checks: source auditing, backtesting and drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from cardsift.functions.validity import (
    IMPUTED_FIELD_VALIDATORS,
    needs_no_imputation,
    amount_or_null,
    terminal_or_null,
)
from cardsift.operators.impute import (
    BATCH_FIRST,
    Batch,
    Lookup,
    imputation_source,
    with_candidates,
)
from cardsift.operators.statistics import Statistics


def audit_imputation(
    batch: Batch, history: Statistics, fallback_order: Sequence[str] = BATCH_FIRST
) -> DataFrame:
    """Count cells and distinct customers per ``source_file``, field and imputation source."""
    source_structs = [
        struct(
            lit(field).alias("column_name"),
            imputation_source(field, fallback_order).alias("fill_source"),
        )
        for field in IMPUTED_FIELD_VALIDATORS
    ]
    is_valid_row = needs_no_imputation()
    return (
        with_candidates(batch.rows.filter(~is_valid_row), batch.lookups(history))
        .unionByName(batch.rows.filter(is_valid_row), allowMissingColumns=True)
        .select("source_file", "customer_id", inline(array(*source_structs)))
        .groupBy("source_file", "column_name", "fill_source")
        .agg(
            count("*").alias("n_cells"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )


def backtest_imputation(typed_df: DataFrame, history: Statistics) -> DataFrame:
    """Measure how well each historical statistic predicts the valid values in ``typed_df``.

    Returns one row per ``scope`` (customer, global) and ``statistic`` (terminal, median, mean).
    ``mean_error`` is the mismatch rate for terminals and the mean absolute error for amounts.
    """

    def build_predictions(scope: str, terminal_col: str) -> Column:
        return struct(
            terminal_or_null(terminal_col).alias("terminal"),
            col("median_amount").cast("double").alias("median"),
            col("average_amount").alias("mean"),
        ).alias(scope)

    def build_error_metrics(scope: str, statistic: str) -> Column:
        prediction = col(f"{scope}.{statistic}")
        if statistic == "terminal":
            error = (terminal_or_null() != prediction).cast("double")
        else:
            error = F.abs(amount_or_null() - prediction)
        return struct(
            lit(scope).alias("scope"),
            lit(statistic).alias("statistic"),
            count(error).alias("n_cells"),
            avg(error).alias("mean_error"),
        )

    customer_df = history.customers.select(
        "customer_id", build_predictions("customer", "terminal_id")
    )
    global_df = history.overall.select(
        build_predictions("global", "most_freq_terminal")
    )
    predictions_df = with_candidates(
        typed_df, [Lookup(customer_df, ["customer_id"]), Lookup(global_df)]
    )
    metrics = [
        build_error_metrics(scope, statistic)
        for scope in ("customer", "global")
        for statistic in ("terminal", "median", "mean")
    ]
    return predictions_df.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def statistics_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two customer statistics tables and report median and terminal drift per customer."""

    def select_with_prefix(stats_df: DataFrame, prefix: str) -> DataFrame:
        return stats_df.select(
            "customer_id",
            lit(True).alias(f"in_{prefix}"),
            col("median_amount").alias(f"{prefix}_median"),
            col("terminal_id").alias(f"{prefix}_terminal"),
        )

    presence = (
        when(col("in_new").isNull(), "old_only")
        .when(col("in_old").isNull(), "new_only")
        .otherwise("both")
    )
    terminal_changed = terminal_or_null("old_terminal") != terminal_or_null(
        "new_terminal"
    )
    joined_df = select_with_prefix(old_df, "old").join(
        select_with_prefix(new_df, "new"), "customer_id", "full"
    )
    return joined_df.select(
        "customer_id",
        presence.alias("presence"),
        "old_median",
        "new_median",
        (col("new_median") / col("old_median")).alias("median_ratio"),
        "old_terminal",
        "new_terminal",
        terminal_changed.alias("terminal_changed"),
    )
