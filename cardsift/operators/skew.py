"""Data skew handling: route groups by size so that no single task processes an entire hot key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cardsift.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Row count above which a group is no longer sorted or collected in a single task.
HEAVY_ROWS = 50_000
# Up to this many hot keys are inlined in an IN filter; beyond that, a join is used.
MAX_LISTED_GROUPS = 1_000
# Expected number of sampled rows for a group whose size is exactly at the threshold.
_EXPECTED_SAMPLES_AT_THRESHOLD = 100


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    light: Transform,
    heavy: Transform,
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Apply ``heavy`` to groups of more than about ``heavy_rows`` rows and ``light`` to the rest.

    Both transforms must produce the same result. ``light`` shuffles once and processes each group
    in a single task; ``heavy`` takes more stages but distributes each group across the cluster.
    Every row goes through exactly one of them.

    Group sizes are estimated from a sample to avoid shuffling every key. The estimate affects only
    the routing, never the result, and is accurate enough that a group of twice the threshold is not
    treated as light. ``df`` is read up to three times, so it should be a plain table scan.
    """
    key_hash = xxhash64(*keys)
    sample_fraction = min(1.0, _EXPECTED_SAMPLES_AT_THRESHOLD / max(heavy_rows, 1))
    hot_keys_df = (
        df.select(key_hash.alias("heavy_group"))
        .sample(sample_fraction, seed=0)
        .groupBy("heavy_group")
        .count()
        .filter(col("count") > heavy_rows * sample_fraction)
        .select("heavy_group")
    )
    hot_key_hashes = [
        row.heavy_group for row in hot_keys_df.take(MAX_LISTED_GROUPS + 1)
    ]
    if not hot_key_hashes:
        return light(df)
    if len(hot_key_hashes) <= MAX_LISTED_GROUPS:
        is_hot_key = key_hash.isin(hot_key_hashes)
        return light(df.filter(~is_hot_key)).unionByName(heavy(df.filter(is_hot_key)))
    hot_keys_df = materialize(hot_keys_df)
    is_hot_key = key_hash == col("heavy_group")
    return light(df.join(hot_keys_df, is_hot_key, "left_anti")).unionByName(
        heavy(materialize(df.join(hot_keys_df, is_hot_key, "left_semi")))
    )
