"""Impute invalid terminal IDs and amounts from customer and global statistics.

A *candidate* is a struct column holding replacement ``terminal_id`` and ``tx_amount`` values: the
most frequent terminal and the median amount, either per customer or global, taken from historical
statistics or the current batch. A fallback order lists the candidates by priority.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cardsift.concurrency import run_concurrently
from cardsift.functions.validity import IMPUTED_FIELD_VALIDATORS, needs_no_imputation
from cardsift.operators.prepare import cast_fields, repair_timestamps
from cardsift.operators.statistics import Statistics, customer_summaries, global_summary
from cardsift.sources.scratch import materialize

HISTORY_ONLY = ("history_customer", "history_global")
BATCH_FIRST = ("batch_customer", "batch_global", "history_customer", "history_global")
HISTORY_FIRST = ("history_customer", "batch_customer", "history_global", "batch_global")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of candidates, unique on ``keys`` (a single row if no keys).

    The table is a plain scan, so Spark knows its size and broadcasts it if it is small. Otherwise
    both sides are shuffled, and adaptive query execution splits skewed partitions.
    """

    table: DataFrame
    keys: Sequence[str] = ()

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the table's candidate columns to ``df``, with nulls for unmatched rows."""
        if self.keys:
            return df.join(self.table, list(self.keys), "left")
        return df.withColumns(
            {name: self.table.select(name).scalar() for name in self.table.columns}
        )


def candidate_struct(name: str, terminal_col: str) -> Column:
    """Build the candidate struct ``name`` from ``terminal_col`` and ``median_amount``."""
    return struct(
        col(terminal_col).alias("terminal_id"), col("median_amount").alias("tx_amount")
    ).alias(name)


def global_lookup(global_stats_df: DataFrame) -> Lookup:
    """Build the ``history_global`` lookup from the historical global statistics."""
    return Lookup(
        global_stats_df.select(candidate_struct("history_global", "most_freq_terminal"))
    )


def history_lookups(history: Statistics) -> list[Lookup]:
    """Build the ``history_customer`` and ``history_global`` lookups."""
    customer_candidate = candidate_struct("history_customer", "terminal_id")
    return [
        Lookup(
            history.customers.select("customer_id", customer_candidate), ["customer_id"]
        ),
        global_lookup(history.overall),
    ]


def with_candidates(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add one column to ``df`` for each candidate in ``lookups``."""
    for lookup in lookups:
        df = lookup.attach(df)
    return df


def _candidate_columns(field: str, fallback_order: Sequence[str]) -> dict[str, str]:
    return {"own": field} | {name: f"{name}.{field}" for name in fallback_order}


def imputed_columns(fallback_order: Sequence[str]) -> dict[str, Column]:
    """Map each imputed field to its first valid value, or the last candidate if none is valid."""
    imputed_cols = {}
    for field, is_valid in IMPUTED_FIELD_VALIDATORS.items():
        *preferred_cols, fallback_col = _candidate_columns(
            field, fallback_order
        ).values()
        valid_values = (
            when(is_valid(col_name), col(col_name)) for col_name in preferred_cols
        )
        imputed_cols[field] = coalesce(*valid_values, fallback_col)
    return imputed_cols


def imputation_source(field: str, fallback_order: Sequence[str]) -> Column:
    """Return the source of a field's first valid value: ``own``, a candidate name, or ``none``."""
    is_valid = IMPUTED_FIELD_VALIDATORS[field]
    source_cols = _candidate_columns(field, fallback_order)
    valid_sources = (
        when(is_valid(col_name), source) for source, col_name in source_cols.items()
    )
    return coalesce(*valid_sources, lit("none"))


def impute_invalid_values(
    df: DataFrame, lookups: Sequence[Lookup], fallback_order: Sequence[str]
) -> DataFrame:
    """Replace invalid terminal IDs and amounts, preserving all rows, columns and valid values.

    Only rows with an invalid value are joined, so valid rows are never shuffled. ``df`` is read
    twice, so it should be a plain table or file scan.
    """
    is_valid_row = needs_no_imputation()
    imputed_df = with_candidates(df.filter(~is_valid_row), lookups).withColumns(
        imputed_columns(fallback_order)
    )
    return df.filter(is_valid_row).unionByName(imputed_df.select(*df.columns))


def impute_from_history(df: DataFrame, history: Statistics) -> DataFrame:
    """Impute from the customer's historical statistics, falling back to the global ones."""
    return impute_invalid_values(df, history_lookups(history), HISTORY_ONLY)


@dataclass(frozen=True)
class Batch:
    """Incoming typed rows with repaired timestamps, and the candidates computed from them.

    Every row must be scored, so none are dropped, unlike in training.
    """

    rows: DataFrame
    per_customer: Lookup
    overall: Lookup

    @classmethod
    def prepare(cls, raw_df: DataFrame, by: Sequence[str] = ()) -> Batch:
        """Parse raw rows once and compute their statistics.

        If ``by`` is given, such as ``["source_file"]``, statistics are computed per group.
        """
        return cls.of_typed(cast_fields(raw_df), by)

    @classmethod
    def of_typed(cls, typed_df: DataFrame, by: Sequence[str] = ()) -> Batch:
        """Build a batch like ``prepare``, from rows that have already been cast."""
        repaired_df = materialize(repair_timestamps(typed_df))
        join_keys = [*by, "customer_id"]
        customer_candidate = candidate_struct("batch_customer", "terminal_id")
        global_candidate = candidate_struct("batch_global", "most_freq_terminal")
        customer_df, global_df = run_concurrently(
            repaired_df.sparkSession,
            lambda: materialize(
                customer_summaries(repaired_df, by).select(
                    *join_keys, customer_candidate
                )
            ),
            lambda: materialize(
                global_summary(repaired_df, by).select(*by, global_candidate)
            ),
        )
        return cls(repaired_df, Lookup(customer_df, join_keys), Lookup(global_df, by))

    def lookups(self, history: Statistics) -> list[Lookup]:
        """Return the lookups for all four candidates.

        The two customer candidates share one table, so the rows are joined by customer only once.
        """
        history_customer, history_global = history_lookups(history)
        combined_df = materialize(history_customer.attach(self.per_customer.table))
        return [
            Lookup(combined_df, self.per_customer.keys),
            self.overall,
            history_global,
        ]

    def filled(
        self, history: Statistics, fallback_order: Sequence[str] = BATCH_FIRST
    ) -> DataFrame:
        """Return the rows imputed from batch and historical statistics in ``fallback_order``."""
        return impute_invalid_values(self.rows, self.lookups(history), fallback_order)
