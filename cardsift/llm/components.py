"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from cardsift.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two id columns. Each step is materialized, so losing an executor does not force
    earlier steps to be recomputed. The edges of a high-degree node are pre-aggregated or split by
    adaptive query execution, and never collected in one place.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _large_star(materialize(_small_star(edges).distinct()))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("leads_down")).unionByName(
        edges.select(col("root").alias("node"), lit(False).alias("leads_down"))
    )
    is_unconverged = bool_or("leads_down") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))
