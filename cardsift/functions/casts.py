"""Safe casts that return null for strings that are not valid numbers of the target type.

Spark's built-in casts are too permissive: they accept ``1d``, hexadecimal floats and control
characters as padding. The format is therefore validated with a regex, which typical values skip
through a cheap fast-path check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import FloatType, StringType

from cardsift.schema import FIELD_TYPES

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_AMOUNT_PATTERN = (
    r"(?i)\A\s*+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan)\s*+\z"
)


def _starts_with_nonzero_digit(text: str) -> str:
    return f"{text} >= '1' AND {text} < ':'"


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    number = f"try_cast({text} AS {data_type})"
    # If the number's digit count equals the string's byte length, the string contains only digits.
    is_all_digits = f"{number} > pow(10, octet_length({text}) - 1)"
    is_fast_path = (
        f"{text} = '0' OR {_starts_with_nonzero_digit(text)} AND {is_all_digits}"
    )
    return expr(
        f"if({is_fast_path} OR {text} RLIKE r'{_INTEGER_PATTERN}', {number}, NULL)"
    )


def parse_amount(text: str) -> Column:
    """Parse a decimal number or ``nan`` as a float; null if invalid or on overflow."""
    # Every extra format that Spark accepts can be detected from the first or last character.
    is_fast_path = (
        f"{_starts_with_nonzero_digit(text)} AND substr({text}, -1) BETWEEN '0' AND '9'"
    )
    amount = f"try_cast(if({is_fast_path} OR {text} RLIKE r'{_AMOUNT_PATTERN}', {text}, NULL) AS float)"
    # Adding zero normalizes -0.0 to 0.0, so both are treated as one value in keys and state.
    return expr(f"{amount} + if(abs({amount}) = float('inf'), NULL, 0F)")


def parse_field(name: str) -> Column:
    """Cast the string column ``name`` to its type in the transaction schema."""
    data_type = FIELD_TYPES[name]
    if isinstance(data_type, StringType):
        return expr(f"nullif({name}, '')")
    if isinstance(data_type, FloatType):
        return parse_amount(name)
    return parse_integer(name, data_type.simpleString())
