"""Parquet tables optimized for key lookups without a full scan.

Tables are written sorted by key and with small pages. Lookup keys are pushed down to the scan,
where Parquet statistics skip every row group and page that cannot contain a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsift.sources.scratch import materialize

# For a table this small, a full scan is faster than collecting the lookup keys.
SMALL_TABLE_BYTES = 512 << 10
# Up to this many keys are pushed down as a predicate; larger key sets use a semi join.
MAX_PUSHED_KEYS = 1_000
# Spark pushes a longer IN list down to Parquet as little more than a min/max range filter.
_MAX_KEYS_PER_IN_LIST = 10
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


def save_lookup_table(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write ``df`` to ``path``, sorted for lookups by the first key, and return the saved table."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_df.write.mode("overwrite").options(**_SMALL_PAGE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose integer key is in the single-column ``keys_df``.

    Null keys never match. Above ``MAX_PUSHED_KEYS`` the keys are materialized, so that Spark knows
    their size and shuffles ``df`` only if they are too large to broadcast.
    """
    [key] = keys_df.columns
    keys_df = keys_df.dropna().distinct()
    key_values = sorted(row[key] for row in keys_df.take(MAX_PUSHED_KEYS + 1))
    if len(key_values) <= MAX_PUSHED_KEYS:
        return df.filter(
            _build_in_predicate(key, key_values) if key_values else lit(False)
        )
    return df.join(materialize(keys_df), key, "left_semi").select(df.columns)


def _build_in_predicate(key: str, values: Sequence[int]) -> str:
    if len(values) <= _MAX_KEYS_PER_IN_LIST:
        return f"{key} IN ({', '.join(f'{value:d}L' for value in values)})"
    mid = len(values) // 2
    return f"({_build_in_predicate(key, values[:mid])} OR {_build_in_predicate(key, values[mid:])})"
