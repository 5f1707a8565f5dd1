"""Compact, mergeable quantile summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx

QUANTILE_POINTS = 500
_SKETCH_ACCURACY = 10_000


def quantile_points(value: Column | str) -> Column:
    """Aggregate a group into the approximate medians of ``QUANTILE_POINTS`` equal-frequency buckets.

    Representing each bucket by its median gives a rank error of at most half a bucket plus the
    sketch error, about 0.11% of the group, regardless of the distribution.
    """
    midpoints = ", ".join(
        f"{(index + 0.5) / QUANTILE_POINTS}D" for index in range(QUANTILE_POINTS)
    )
    return percentile_approx(value, expr(f"array({midpoints})"), _SKETCH_ACCURACY)
