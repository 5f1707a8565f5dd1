"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell
indices, a few bits each. Distance is the negative inner product. Scanning the approximations gives
a lower and an upper bound for every distance. Exact vectors are then read in order of lower bound
until the next bound exceeds the distance of the kth result.

Queries and vectors are partitioned into blocks of bounded size, and each task searches one vector
block for one query block. Only its top k per query reach the final ranking. Duplicate vectors
always tie, so a task scans only the few copies that could make the top k.

Integer vectors are scored as integers, and all others as doubles. A row is dropped if its id or
vector is null, a component is null or not finite, or its norm could make a score overflow. Vectors
with fewer dimensions are zero-padded. Ties go to the smaller id. Duplicate rows are separate
candidates. Queries that share an id are ranked together, and identical queries are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from cardsift.llm.arrays import (
    from_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from cardsift.sources.scratch import materialize

CELL_BITS = 6
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192

# Number of queries whose distance bounds are held in memory at once.
_QUERIES_PER_SCAN = 128
# Below these squared norms, the inner product of two vectors cannot overflow.
_MAX_SQUARED_LENGTH = {"long": 9.2e18, "double": 1e300}
# Relative margin added to the bounds, far larger than any floating-point rounding error.
_ROUNDING_MARGIN = 1e-11


def _infer_numeric_type(vectors: DataFrame) -> str:
    element_type = vectors.select("embedding").schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    numeric_type = _infer_numeric_type(vectors)
    vector = col("embedding").cast(f"array<{numeric_type}>")
    # Vectors with null or NaN components also fail the norm check below.
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH[numeric_type])
    ).select(col("vec_id").cast("long"), vector.alias("embedding"))


def _with_row_number(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_no``, so duplicate rows can be partitioned evenly."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    lengths, values = from_list_array(vectors)
    matrix = np.zeros((len(lengths), max(n_dims, lengths.max(initial=0))), values.dtype)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :n_dims]


@dataclass(frozen=True)
class QuantizationGrid:
    """A scalar quantizer. ``marks`` holds one row of inclusive cell boundaries per dimension."""

    marks: np.ndarray
    bits: int

    @classmethod
    def of(cls, vectors: DataFrame, bits: int) -> QuantizationGrid:
        """Fit boundaries at each dimension's quantiles. The outer ones span all values and zero."""
        quantiles = [cell / (1 << bits) for cell in range(1, 1 << bits)]
        boundaries = concat(
            array(least(F.min("value"), lit(0.0))),
            percentile_approx("value", quantiles, 4 << bits),
            array(greatest(F.max("value"), lit(0.0))),
        )
        components = posexplode(col("embedding").cast("array<double>")).alias(
            "axis", "value"
        )
        by_axis = (
            vectors.select(components)
            .groupBy("axis")
            .agg(boundaries.alias("marks"))
            .toArrow()
        )
        values = from_list_array(by_axis.sort_by("axis")["marks"])[1]
        return cls(values.reshape(-1, (1 << bits) + 1), bits)

    def approximate(self, vectors: pa.Array) -> pa.Array:
        """Quantize each vector to its cell indices, packed into ``bits`` bits per dimension."""
        matrix = _to_matrix(vectors, len(self.marks))
        cells = np.empty((*matrix.shape, 1), np.uint8)
        for axis, boundaries in enumerate(self.marks):
            cells[:, axis, 0] = np.searchsorted(boundaries[1:-1], matrix[:, axis])
        bits = np.unpackbits(cells, axis=2, count=self.bits, bitorder="little")
        packed = np.packbits(
            bits.reshape(len(matrix), len(self.marks) * self.bits), axis=1
        )
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def boxes(self, approximations: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-width of each approximation's bounding box."""
        n_vectors = len(approximations)
        n_dims = len(self.marks)
        packed = np.frombuffer(b"".join(approximations.to_pylist()), np.uint8).reshape(
            n_vectors, -1
        )
        bits = np.unpackbits(packed, axis=1, count=n_dims * self.bits)
        cells = bits.reshape(n_vectors, n_dims, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.uint8)
        )
        low, high = self.marks[:, :-1], self.marks[:, 1:]
        radii = (high - low) / 2 + _ROUNDING_MARGIN * np.maximum(abs(low), abs(high))
        axes = np.arange(n_dims)
        return ((low + high) / 2)[axes, cells], radii[axes, cells]


def _prune_duplicate_vectors(block: pa.Table, k: int, n_dims: int) -> pa.Table:
    """Drop rows outranked by ``k`` identical vectors, regardless of which id a query excludes."""
    cell_ids = block["cells"].combine_chunks().dictionary_encode().indices.to_numpy()
    dense_rows = np.flatnonzero(np.bincount(cell_ids)[cell_ids] > k)
    if not len(dense_rows):
        return block
    vectors = _to_matrix(block["embedding"].take(dense_rows), n_dims)
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    ids = block["vec_id"].to_numpy()[dense_rows]
    order = np.lexsort((ids, group_ids))
    is_group_start = run_start_mask(group_ids[order])
    run_ids = np.cumsum(is_group_start | run_start_mask(ids[order])) - 1
    id_rank = run_ids - run_ids[is_group_start][group_ids[order]]
    copy_idx = concat_ranges(0, np.bincount(run_ids))
    pruned_rows = dense_rows[order[(id_rank > k) | (copy_idx >= k)]]
    return block.take(np.delete(np.arange(len(block)), pruned_rows))


def _search_block(
    grid: QuantizationGrid, queries: pa.Table, block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return each query's top k in one block, with ``n_read``, the number of exact vectors read."""
    n_dims = len(grid.marks)
    block = _prune_duplicate_vectors(block, k, n_dims)
    ids = block["vec_id"].to_numpy()
    embeddings = block["embedding"].combine_chunks()
    centres, radii = grid.boxes(block["cells"])
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_SCAN):
        query_ids, query_matrix = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], n_dims
        )
        approx_dist = -query_matrix @ centres.T
        max_error = abs(query_matrix) @ radii.T
        if skip_own:
            approx_dist[query_ids[:, None] == ids] = np.inf
        lower = approx_dist - max_error
        kth = min(k, len(ids)) - 1
        cutoffs = np.partition(approx_dist + max_error, kth, axis=1)[:, kth]
        query_idx, vec_idx = np.nonzero(
            (lower <= cutoffs[:, None]) & np.isfinite(lower)
        )
        order = np.lexsort((lower[query_idx, vec_idx], query_idx))
        query_idx, vec_idx = query_idx[order], vec_idx[order]
        bound = lower[query_idx, vec_idx]
        scan_pos = concat_ranges(0, np.bincount(query_idx))

        top_k = np.empty(0, np.int64)
        scores = np.empty(0, query_matrix.dtype)
        n_read = np.zeros(len(query_matrix), np.int64)
        start = 0
        # Score the candidates of all queries together, doubling the step each round. A bound equal
        # to the cutoff must still be checked because it may be a tie.
        while (
            pending := (start <= scan_pos)
            & (scan_pos < 2 * start + k)
            & (bound <= cutoffs[query_idx])
        ).any():
            pending = np.flatnonzero(pending)
            new_scores = [
                (
                    query_matrix[query_idx[chunk]]
                    * _to_matrix(embeddings.take(vec_idx[chunk]), n_dims)
                ).sum(axis=1)
                for chunk in np.array_split(pending, ceil(len(pending) / len(ids)))
            ]
            n_read += np.bincount(query_idx[pending], minlength=len(query_matrix))
            top_k = np.concatenate([top_k, pending])
            scores = np.concatenate([scores, *new_scores])
            order = np.lexsort((ids[vec_idx[top_k]], -scores, query_idx[top_k]))
            rank = concat_ranges(1, np.bincount(query_idx[top_k]))
            cutoffs[query_idx[top_k[order[rank == k]]]] = -scores[order[rank == k]]
            top_k = top_k[order[rank <= k]]
            scores = scores[order[rank <= k]]
            start = 2 * start + k
        columns = (
            query_ids[query_idx[top_k]],
            ids[vec_idx[top_k]],
            scores,
            n_read[query_idx[top_k]],
        )
        results.append(
            pa.table(list(columns), names=["query_id", "vec_id", "score", "n_read"])
        )
    return pa.concat_tables(results)


class VectorApproximationFile:
    """A materialized index of quantized and exact vectors for valid ``vec_id``, ``embedding`` rows."""

    def __init__(self, vectors: DataFrame, bits: int = CELL_BITS) -> None:
        if not 1 <= bits <= 8:
            raise ValueError("a cell number has from 1 to 8 bits")
        vectors = _filter_valid_vectors(vectors)
        grid = QuantizationGrid.of(vectors, bits)
        cells = arrow_udf(lambda batch: grid.approximate(batch), "binary")("embedding")
        self.grid = grid
        self.rows = _with_row_number(vectors.withColumn("cells", cells))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        block_vectors: int = BLOCK_VECTORS,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``n_read`` is the number of exact vectors the query read in that result's block. With
        ``skip_own``, rows with the same id as the query are excluded.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        grid = self.grid
        numeric_type = _infer_numeric_type(self.rows)
        if _infer_numeric_type(queries) != numeric_type:
            raise TypeError(
                "queries and vectors must both hold integers, or both floats"
            )
        queries = _with_row_number(_filter_valid_vectors(queries).distinct())
        n_queries = queries.count()
        n_vectors = self.rows.count()
        n_query_blocks = max(ceil(n_queries / block_queries), 1)
        n_blocks = max(ceil(n_vectors / block_vectors), 1)

        def assign_block(count: int) -> Column:
            return pmod(F.hash("row_no"), lit(count))

        def explode_blocks(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        def search_tile(query_block: pa.Table, block: pa.Table) -> pa.Table:
            if not len(query_block) or not len(block):
                return pa.table({})
            return _search_block(grid, query_block, block, k, skip_own)

        tile_keys = ["query_block", "block"]
        tiled_queries = queries.withColumns(
            {
                "query_block": assign_block(n_query_blocks),
                "block": explode_blocks(n_blocks),
            }
        )
        tiled_vectors = self.rows.withColumns(
            {
                "query_block": explode_blocks(n_query_blocks),
                "block": assign_block(n_blocks),
            }
        )
        tiles = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_vectors.groupBy(*tile_keys)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        schema = f"query_id long, vec_id long, score {numeric_type}, n_read long"
        return (
            tiles.applyInArrow(search_tile, schema)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "n_read")
        )
