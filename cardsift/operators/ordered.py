"""Running aggregates over all preceding rows in an ordered group, excluding the current row.

``totals`` maps each output column to an aggregate function and its input column. The function must
be able to merge its own partial results: ``sum``, ``min`` or ``max``. The first row of each group
gets nulls. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, spark_partition_id

from cardsift.sources.scratch import materialize

RunningAggregates = Mapping[str, tuple[Callable[[str], Column], str]]
ScanFunction = Callable[
    [DataFrame, Sequence[str], Sequence[Column | str], RunningAggregates], DataFrame
]


def preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: RunningAggregates,
) -> DataFrame:
    """Compute running aggregates with one window per group. Suited to groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg_fn(input_col).over(preceding_window)
            for name, (agg_fn, input_col) in totals.items()
        }
    )


def spread_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: RunningAggregates,
    group_totals: RunningAggregates | None = None,
) -> DataFrame:
    """Compute running aggregates for groups of any size, provided ``order`` has few ties.

    Range partitioning splits the ordered rows into evenly sized partitions, even if values are
    skewed. Each partition is aggregated, then prefixed with an offset row holding the aggregates of
    all earlier partitions. The window then runs within each partition.

    ``group_totals`` are aggregated over the whole group and carried on the offset rows to avoid a
    join.
    """
    range_partitioned_df = rows.repartitionByRange(*keys, *order)
    # Materialize so that the aggregates and the rows use the same partition IDs after task retries.
    partitioned_df = materialize(
        range_partitioned_df.withColumn("slice_no", spark_partition_id())
    )

    group_totals = group_totals or {}
    all_totals = {**totals, **group_totals}
    partition_totals_df = partitioned_df.groupBy(*keys, "slice_no").agg(
        *(
            agg_fn(input_col).alias(name)
            for name, (agg_fn, input_col) in all_totals.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = preceding_totals(
        partition_totals_df, keys, ["slice_no"], _merge_aggregates(totals)
    ).withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in group_totals.items()
        }
    )
    data_df = partitioned_df.withColumns(
        {name: col(input_col) for name, (_, input_col) in totals.items()}
    )
    combined_df = data_df.withColumn("is_member", lit(True)).unionByName(
        offsets_df.withColumn("is_member", lit(False)), allowMissingColumns=True
    )
    # Restore one task per range partition. Hashing the IDs would assign several to some tasks.
    repartitioned_df = combined_df.repartitionById(
        max(len(partitioned_df.inputFiles()), 1), "slice_no"
    )
    window_keys = [*keys, "slice_no"]
    running_totals_df = preceding_totals(
        repartitioned_df,
        window_keys,
        ["is_member", *order],
        _merge_aggregates(all_totals),
    )
    return running_totals_df.filter("is_member").drop("slice_no", "is_member")


def _merge_aggregates(totals: RunningAggregates) -> RunningAggregates:
    """Return aggregates that merge partial results by reading their own output columns."""
    return {name: (agg_fn, name) for name, (agg_fn, _) in totals.items()}
