"""Monthly fraud label and loss reports on training rows with repaired timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from cardsift.concurrency import run_concurrently
from cardsift.functions import utc
from cardsift.functions.validity import is_valid_amount
from cardsift.operators.medians import median_amounts
from cardsift.sources.scratch import materialize
from cardsift.targets import MONTHLY_LOSS_LIMIT


def _group_by_month(df: DataFrame) -> GroupedData:
    return df.groupBy(utc.month_label("tx_datetime").alias("tx_month"))


def label_balance(df: DataFrame) -> DataFrame:
    """Return monthly class counts and the number of rows whose scenario contradicts their label."""
    is_legit = col("tx_fraud") == 0
    is_fraud = col("tx_fraud") == 1
    has_scenario = col("tx_fraud_scenario") != 0
    is_inconsistent = (is_legit & has_scenario) | (is_fraud & ~has_scenario)
    n_legit = count_if(is_legit)
    n_fraud = count_if(is_fraud)
    return _group_by_month(df).agg(
        n_legit.alias("n_legit"),
        n_fraud.alias("n_fraud"),
        (count("*") - n_legit - n_fraud).alias("n_other"),
        count_if(is_inconsistent).alias("n_inconsistent"),
        try_divide(n_fraud, n_fraud + n_legit).alias("fraud_share"),
    )


def _with_imputed_amount(
    invalid_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Add ``guess``: the customer's median amount, falling back to the global median, then 0.

    Medians come from ``transactions_df`` and are computed only for the few customers who need one.
    """

    def compute_victim_medians() -> DataFrame:
        victims_df = materialize(invalid_df.select("customer_id").distinct())
        amounts_df = transactions_df.select("customer_id", "tx_amount")
        victim_amounts_df = amounts_df.join(victims_df, "customer_id", "left_semi")
        return materialize(
            median_amounts(materialize(victim_amounts_df), ["customer_id"])
        )

    customer_medians_df, global_median_df = run_concurrently(
        transactions_df.sparkSession,
        compute_victim_medians,
        lambda: materialize(median_amounts(transactions_df, [])),
    )
    imputed_amount = coalesce("median_amount", global_median_df.scalar(), lit(0.0))
    return invalid_df.join(customer_medians_df, "customer_id", "left").select(
        *invalid_df.columns, imputed_amount.alias("guess")
    )


def fraud_losses(df: DataFrame, limit: float = MONTHLY_LOSS_LIMIT) -> DataFrame:
    """Return monthly fraud count, victim count and total loss, flagging losses above ``limit``.

    Invalid amounts are imputed; ``imputed_loss`` is the portion of the loss they account for.
    ``df`` is read several times, so it should be a plain table or file scan.
    """
    is_fraud = col("tx_fraud") == 1
    needs_imputation = is_fraud & ~is_valid_amount()
    imputed_df = df.filter(~needs_imputation).unionByName(
        _with_imputed_amount(df.filter(needs_imputation), df), allowMissingColumns=True
    )
    return (
        _group_by_month(imputed_df)
        .agg(
            count_if(is_fraud).alias("n_frauds"),
            count_distinct(when(is_fraud, col("customer_id"))).alias("n_victims"),
            F.sum(when(is_fraud, coalesce("guess", "tx_amount")).otherwise(0.0)).alias(
                "loss"
            ),
            coalesce(F.sum("guess"), lit(0.0)).alias("imputed_loss"),
        )
        .withColumn("over_limit", col("loss") > limit)
    )
