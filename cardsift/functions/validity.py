"""Validation rules for terminals, amounts, labels, scores and customer verdicts.

The ``is_`` predicates never return null, so every row matches either a predicate or its negation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, translate, trim, when


def is_valid_terminal(terminal: str = "terminal_id") -> Column:
    """Check that the terminal ID is non-null and non-negative. Negative IDs are placeholders."""
    return expr(f"{terminal} IS NOT NULL AND {terminal} >= 0")


def is_valid_amount(amount: str = "tx_amount") -> Column:
    """Check that the amount is finite and positive."""
    return expr(f"{_is_number(amount)} AND {amount} > 0 AND {amount} < float('inf')")


def is_valid_score(score: str = "score") -> Column:
    """Check that the score is in [0, 1]. Failed model calls log null, NaN or -1."""
    return expr(f"{_is_number(score)} AND {score} >= 0 AND {score} <= 1")


def _is_number(value: str) -> str:
    # Check for NaN explicitly: Parquet min/max statistics omit it, so pushing down only a range
    # predicate could skip row groups that contain it.
    return f"{value} IS NOT NULL AND NOT isnan({value})"


# Maps each imputed field to its validator. Values that fail validation are imputed.
IMPUTED_FIELD_VALIDATORS = {
    "terminal_id": is_valid_terminal,
    "tx_amount": is_valid_amount,
}


def needs_no_imputation() -> Column:
    """Check that a row's terminal and amount are both valid."""
    return is_valid_terminal() & is_valid_amount()


def terminal_or_null(terminal: str = "terminal_id") -> Column:
    """Return the terminal ID, or null if it is a placeholder."""
    return when(is_valid_terminal(terminal), col(terminal))


def amount_or_null(amount: str = "tx_amount") -> Column:
    """Return the amount, or null if it is invalid so that aggregates ignore it."""
    return when(is_valid_amount(amount), col(amount))


def label_or_null(label: str = "tx_fraud") -> Column:
    """Return the label if it is 1 (fraud) or 0 (legitimate), otherwise null."""
    return expr(f"if({label} IN (0, 1), {label}, NULL)")


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so that Unicode look-alikes never match a keyword."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def verdict_to_label(verdict: str = "verdict") -> Column:
    """Map a customer verdict to a label: 1 for ``fraud``, 0 for ``legit``, otherwise null."""
    normalized = ascii_lower(trim(verdict))
    return when(normalized == "fraud", 1).when(normalized == "legit", 0)
