"""Ranges and pseudorandom permutations of arbitrary length, built from column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Maximum number of range values generated in a single array.
RANGE_CHUNK_SIZE = 4096
# After this many rounds, only about one index in 16 million has never been swapped.
SHUFFLE_ROUNDS = 24


def spread_across_partitions(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy rows to a fixed count, so AQE does not coalesce them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def explode_range(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based index in ``index_col``.

    Long ranges are split into chunks and distributed across tasks.
    """
    start = col("run_start")
    chunks = df.filter(count > 0).withColumn(
        "run_start",
        explode(sequence(lit(0).cast("long"), count - 1, lit(RANGE_CHUNK_SIZE))),
    )
    indices = sequence(start, least(start + RANGE_CHUNK_SIZE, count) - 1)
    return (
        spread_across_partitions(chunks)
        .withColumn(index_col, explode(indices))
        .drop("run_start")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and swaps a pair based on a hash bit that is the same for both, so no lookup table is needed.
    """

    def apply_round(current: Column, round_idx: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_idx), size) - current, size)
        should_swap = xxhash64(key, round_idx, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(lit(list(range(SHUFFLE_ROUNDS))), index.cast("long"), apply_round)
