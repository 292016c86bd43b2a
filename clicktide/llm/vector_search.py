"""Exact top-k inner-product search on vector-approximation files (Weber, Schek and Blott, 1998).

Distance is defined as the negated inner product with the query, so the highest score has the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from clicktide.llm.workers import map_batches, run_bounds, rebatch_by_key
from clicktide.session import ScratchSpace, materialize

_QUERIES_PER_SCAN = 128
_QUERIES_PER_TILE = 2048
_BOUNDS_SCHEMA = "id long, block long, lower double, uppers array<double>"
_INT64_LIMIT = float(1 << 63)


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index with one row per block of vectors.

    ``cells`` holds a one-byte code per component, and ``marks`` holds the min and max of each cell in each dimension.
    Parquet stores these small columns separately from the exact ``vectors``.
    """

    blocks: DataFrame
    block_count: int


def build_approximation_file(
    vectors: DataFrame,
    bits: int = 8,
    block_values: int = 1 << 19,
    id_column: str = "vec_id",
    vector: str = "vector",
) -> ApproximationFile:
    """Index integer vectors in blocks of about ``block_values`` components, with ``2 ** bits`` cells per dimension.

    Each block uses its own quantiles as cell boundaries, so no training sample is needed. Rows with a null id, vector or
    component are dropped, as are duplicate rows. Shorter vectors are zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector)
    count, dimensions = valid_vectors.agg(F.count("*"), F.max(size("vector"))).first()
    block_count = count * (dimensions or 1) // block_values + 1
    with_block = valid_vectors.withColumn(
        "block", pmod(xxhash64("id", "vector"), lit(block_count))
    )
    partitioned = (
        with_block.distinct().repartition("block").sortWithinPartitions("block", "id")
    )
    schema = "block long, marks array<binary>, cells binary, ids binary, vectors binary"
    return ApproximationFile(
        materialize(map_batches(partitioned, _quantize_blocks, schema, bits=bits)),
        block_count,
    )


def top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    The first pass scans only the quantized cells, one query batch and block at a time, to get an upper bound on the
    ``k``-th distance. The second pass prunes blocks by that threshold, then scores exact vectors in lower-bound order
    until the top ``k`` are final. Neither pass materializes a row per query-vector pair.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Scores saturate at the int64 limits.
    Queries are validated and deduplicated like indexed vectors, and queries with the same id share one ranking. Empty
    input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with ScratchSpace(queries.sparkSession) as scratch:
        queries = scratch.table(
            _filter_valid_vectors(queries, id_column, vector).distinct()
        )
        bucket = pmod(
            xxhash64("id", "vector"), lit(queries.count() // _QUERIES_PER_TILE + 1)
        ).alias("lane")
        batches = queries.groupBy(bucket).agg(
            collect_list(struct("id", "vector")).alias("queries")
        )
        tiles = batches.withColumn(
            "block", explode(sequence(lit(0), lit(index.block_count - 1)))
        )
        scan_input = tiles.join(index.blocks.drop("vectors").hint("merge"), "block")
        bounds = scratch.table(
            map_batches(scan_input, _scan_bounds, _BOUNDS_SCHEMA, k=k)
        )

        bound_window = Window.partitionBy("id").orderBy("sure")
        upper_bounds = bounds.select("id", explode("uppers").alias("sure"))
        thresholds = (
            upper_bounds.withColumn("rank", row_number().over(bound_window))
            .where(col("rank") == k)
            .drop("rank")
        )
        with_threshold = scratch.table(
            queries.join(thresholds, "id", "left").fillna({"sure": float("inf")})
        )
        candidates = bounds.join(with_threshold, "id").where(
            col("lower") <= col("sure")
        )
        block_queries = candidates.groupBy("block", bucket).agg(
            collect_set(struct("id", "vector", "sure")).alias("queries")
        )
        refine_input = block_queries.join(index.blocks.hint("merge"), "block")
        scores = map_batches(
            refine_input,
            _refine_candidates,
            "query_id long, vec_id long, score long",
            k=k,
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return materialize(
            scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
                col("rank") <= k
            )
        )


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    return df.where(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _to_matrix(vectors: pa.Array, dimensions: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _quantize_blocks(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        for start, stop in pairwise(run_bounds(batch["block"].to_numpy())):
            vectors = _to_matrix(batch["vector"][start:stop])
            cells = np.empty(vectors.shape, np.uint8)
            cell_bounds = []
            for dimension, values in enumerate(vectors.T):
                sorted_values = np.sort(values)
                lows = np.unique(
                    sorted_values[np.arange(1 << bits) * len(values) >> bits]
                )
                highs = sorted_values[
                    np.append(np.searchsorted(sorted_values, lows[1:]), len(values)) - 1
                ]
                cells[:, dimension] = np.searchsorted(lows, values, side="right") - 1
                cell_bounds.append(np.stack([lows, highs], axis=1).tobytes())
            min_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
            arrays = {
                "cells": cells,
                "ids": batch["id"][start:stop].to_numpy(),
                "vectors": vectors.astype(min_dtype),
            }
            yield pa.record_batch(
                {"block": batch["block"][start : start + 1], "marks": [cell_bounds]}
                | {name: [values.tobytes()] for name, values in arrays.items()}
            )


class QuantizedBlock:
    """A block of quantized vectors, each represented by the centre and half-width of its cell."""

    def __init__(self, tile: pa.StructScalar) -> None:
        self.ids = np.frombuffer(tile["ids"].as_py(), np.int64)
        cells = np.frombuffer(tile["cells"].as_py(), np.uint8).reshape(
            len(self.ids), -1
        )
        cell_bounds = [
            np.frombuffer(buffer, np.int64).reshape(-1, 2)
            for buffer in tile["marks"].as_py()
        ]
        lows, highs = (
            np.stack(
                [ranges[codes] for ranges, codes in zip(cell_bounds, cells.T)]
            ).transpose(2, 0, 1)
            / 2
        )
        # Add a margin for floating-point rounding error so that the bounds hold for any 64-bit values.
        self._centres = lows + highs
        self._radii = (
            highs - lows + (np.abs(lows) + np.abs(highs)) * len(cell_bounds) * 1e-15
        )

    def bounds(
        self, queries: pa.StructArray
    ) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each query, its vector, and lower and upper distance bounds to every vector (infinite for self-matches)."""
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            chunk = queries[start : start + _QUERIES_PER_SCAN]
            vectors = _to_matrix(chunk.field("vector"), len(self._centres))[
                :, : len(self._centres)
            ]
            distances, max_error = (
                -(vectors @ self._centres),
                np.abs(vectors.astype(float)) @ self._radii,
            )
            is_self_match = chunk.field("id").to_numpy()[:, None] == self.ids
            lower, upper = (
                bound.clip(-_INT64_LIMIT, _INT64_LIMIT)
                for bound in (distances - max_error, distances + max_error)
            )
            lower[is_self_match] = upper[is_self_match] = np.inf
            yield from zip(chunk, vectors, lower, upper)


def _scan_bounds(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compute the minimum lower bound and the ``k`` smallest upper bounds for each query and block."""
    for batch in batches:
        for tile in batch.to_struct_array():
            queries = tile["queries"].values
            lower_bounds = []
            upper_bounds = []
            for _, _, lower, upper in QuantizedBlock(tile).bounds(queries):
                lower_bounds.append(lower.min())
                upper_bounds.append(
                    np.partition(upper, min(k, len(upper)) - 1)[:k].copy()
                )
            block = np.full(len(queries), tile["block"].as_py())
            yield pa.record_batch(
                {
                    "id": queries.field("id"),
                    "block": block,
                    "lower": lower_bounds,
                    "uppers": upper_bounds,
                }
            )


def _refine_candidates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            block, results = QuantizedBlock(tile), []
            vector_buffer = tile["vectors"].as_buffer()
            cell_buffer = tile["cells"].as_buffer()
            vectors = np.frombuffer(
                vector_buffer, f"i{vector_buffer.size // cell_buffer.size}"
            ).reshape(len(block.ids), -1)
            for query, vector, lower, _ in block.bounds(tile["queries"].values):
                indices, scores = read_in_bound_order(
                    vectors, vector, lower, min(query["sure"].as_py(), _INT64_LIMIT), k
                )
                results.append(
                    np.stack(
                        [
                            np.full(len(indices), query["id"].as_py()),
                            block.ids[indices],
                            scores,
                        ]
                    )
                )
            yield pa.record_batch(
                list(np.hstack(results)), ["query_id", "vec_id", "score"]
            )


def read_in_bound_order(
    vectors: np.ndarray, query: np.ndarray, lower: np.ndarray, threshold: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the top ``k`` vectors whose lower bound is at most ``threshold``.

    Vectors are scored in batches that double in size, until the next lower bound exceeds the current ``k``-th distance.
    Ties are broken by the smaller row index.
    """
    candidates = np.flatnonzero(lower <= threshold)
    candidates = candidates[np.argsort(lower[candidates])]
    indices = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    batch_size = k
    while len(candidates) and (
        len(indices) < k or lower[candidates[0]] <= -float(scores[-1])
    ):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        indices = np.append(indices, batch)
        scores = np.append(scores, _inner_products(vectors[batch], query))
        best = np.lexsort((indices, ~scores))[:k]
        indices = indices[best]
        scores = scores[best]
        batch_size = 2 * batch_size
    return indices, scores


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _INT64_LIMIT / 2:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-(1 << 63), (1 << 63) - 1)
        .astype(np.int64)
    )
