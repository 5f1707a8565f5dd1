"""Stratified sharding that preserves the corpus's source distribution in every shard.

Rows are shuffled within their source by a seeded hash and ranked. Sorting all rows by rank divided
by source size interleaves the sources evenly, and that global order is split into equal shards.
Shard sizes differ by at most one row, and a source's share of any contiguous range is close to its
overall share. Both rankings are range-partitioned, so no task processes a whole source or shard.

A null source is treated as its own stratum, and the text does not affect the assignment. Duplicate
rows each get their own slot and are spread apart. With fewer rows than shards, some are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from cardsift.llm.joins import row_key, with_rows
from cardsift.llm.sequences import explode_range
from cardsift.operators.ordered import spread_preceding_totals
from cardsift.sources.scratch import materialize

_PHASE_BITS = 32


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's consecutive position in that shard.

    ``docs`` must have ``doc_id`` and ``source``. Existing ``shard`` and ``slot`` columns are
    replaced. The result depends on the rows and the seed, but not on the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_counts = materialize(
        docs.groupBy(row_key(docs).alias("row_key"), "source").count()
    )
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    rows = explode_range(key_counts, col("count"), "copy").select(
        "row_key",
        "copy",
        struct("source").alias("stratum"),
        xxhash64(lit(seed), "row_key.doc_id", "copy").alias("draw"),
        lit(1).alias("one"),
    )
    sort_cols = ["draw", "row_key", "copy"]
    count_agg = (F.sum, "one")
    ranked = spread_preceding_totals(
        rows, ["stratum"], sort_cols, {"rank": count_agg}, {"size": count_agg}
    )

    # Offset each source by its own phase; otherwise all small sources would land in the same shards.
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(1 << _PHASE_BITS)) / (
        1 << _PHASE_BITS
    )
    fraction = (coalesce("rank", lit(0)) + phase) / col("size")
    relative_ranks = materialize(
        ranked.select(*sort_cols, "one", fraction.alias("fraction"))
    )
    ordered = spread_preceding_totals(
        relative_ranks, ["one"], ["fraction", *sort_cols], {"place": count_agg}
    )

    shard = expr(f"CAST(place * {n_shards} div {n_rows} AS INT)")
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    assignments = (
        ordered.fillna({"place": 0})
        .withColumn("shard", shard)
        .select("row_key", "shard", (col("place") - shard_start).alias("slot"))
    )
    return with_rows(assignments, docs, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset with one ``shard=N`` partition per shard.

    Reading a partition's files in name order yields its rows sorted by ``slot``.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
