"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

The distance between a vector and a query is the negated score, so a lower bound on the distance gives an
upper bound on the score.
"""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.llm.batches import map_batches
from sensorweave.workspace import materialize, new_scratch_path

BLOCK_COMPONENTS = 1 << 18
BOUNDS_PER_BATCH = 1 << 21
INDEX_FIELDS = "ids binary, grid binary, cells binary, vectors binary"
HIT_FIELDS = "query_id long, vec_id long, score long"


def to_fixed_point(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component.
    """
    all_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(vectors: DataFrame, bits: int = 8) -> DataFrame:
    """Pack valid rows of ``vec_id`` and integer ``vector`` into index blocks without a shuffle.

    Each block has a quantization ``grid`` of 2^bits equal steps per dimension. It stores the grid ``cells``
    of its vectors separately from the exact ``vectors``.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for ids, matrix in (
            group for batch in batches for group in _matrices_by_dimension(batch)
        ):
            block_size = max(1, BLOCK_COMPONENTS // (1 + matrix.shape[1]))
            for start in range(0, len(ids), block_size):
                yield pack_block(
                    ids[start : start + block_size],
                    matrix[start : start + block_size],
                    bits,
                )

    return map_batches(_usable(vectors), pack_partition, INDEX_FIELDS)


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    batch_components: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``vector`` columns. Queries are broadcast in batches of about ``batch_components``
    values, and each batch scans the materialized ``index`` once. Each task emits at most ``k`` rows per query.

    Ties are broken by ascending ID, and rows with the query's own ID are excluded. Rows with a null ID, vector or
    component are skipped, as are vectors whose norm is large enough for a score to overflow 64 bits. Missing trailing
    components are treated as zero. Duplicate rows are separate candidates but count as one query, and different
    queries with the same ID share a ranking. Other columns are ignored. The result is empty if there are no queries
    or no candidates.
    """
    spark = index.sparkSession
    queries = materialize(_usable(queries).distinct(), "search-queries")
    (n_components,) = queries.select(F.sum(F.size("vector") + k)).first()
    n_batches = 1 + (n_components or 0) // batch_components
    hits_dir = new_scratch_path(spark, "search-hits")
    for batch_idx in range(n_batches):
        batch = queries.where(
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_batches)) == batch_idx
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(
            [
                group
                for chunk in batch.to_batches()
                for group in _matrices_by_dimension(chunk)
            ]
        )
        _scan_index(index, broadcast_queries, k).write.parquet(
            f"{hits_dir}/batch={batch_idx}"
        )
        broadcast_queries.unpersist()
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    hits = spark.read.schema(HIT_FIELDS).parquet(hits_dir)
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _usable(vectors: DataFrame) -> DataFrame:
    # By the Cauchy-Schwarz inequality, inner products of vectors below this squared norm fit in 64 bits.
    norm_predicate = (
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) < 9.2e18"
    )
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_vectors.where(f"vec_id IS NOT NULL AND {norm_predicate}")


def _matrices_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's IDs and matrix."""
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims):
        group = batch.filter(dims == dim)
        yield group["vec_id"].to_numpy(), group["vector"].flatten().to_numpy().reshape(
            len(group), dim
        )


def _scan_index(index: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        searches = [TopKSearch(ids, matrix, k) for ids, matrix in queries.value]
        for batch in batches:
            for row_idx in range(len(batch)):
                (block,) = batch.slice(row_idx, 1).to_pylist()
                for search in searches:
                    search.visit(block)
        for search in searches:
            yield from search.hits()

    return map_batches(index, search_partition, HIT_FIELDS)


def pack_block(ids: np.ndarray, vectors: np.ndarray, bits: int) -> dict[str, bytes]:
    """Quantize and serialize vectors of the same dimension into one ``INDEX_FIELDS`` row."""
    origin = vectors.min(axis=0)
    step = ((vectors.max(axis=0) - origin) >> bits) + 1
    smallest_dtype = np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
    return {
        "ids": _serialize_array(ids),
        "grid": _serialize_array(np.array([origin, step])),
        "cells": _serialize_array(((vectors - origin) // step).astype(np.uint8)),
        "vectors": _serialize_array(vectors.astype(smallest_dtype)),
    }


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


class TopKSearch:
    """Running top-k results for queries of the same dimension, updated one index block at a time."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
        self.vectors_read = 0

    def visit(self, block: dict[str, bytes]) -> None:
        """Compute score bounds from a block's cells, then exact scores for vectors that could enter the top k."""
        ids, (origin, step), cells, vectors = (
            np.load(io.BytesIO(block[name]))
            for name in ("ids", "grid", "cells", "vectors")
        )
        n_dims = min(len(origin), self._queries.shape[1])
        cell_mins = (origin + cells * step)[:, :n_dims].astype(float)
        max_residual = step[:n_dims] - 1.0
        max_magnitude = np.abs(cell_mins).max(axis=0) + max_residual
        batch_size = max(1, BOUNDS_PER_BATCH // len(ids))
        for start in range(0, len(self._queries), batch_size):
            queries = self._queries[start : start + batch_size, :n_dims].astype(float)
            # Widen the bounds by more than the worst-case floating-point summation error.
            tolerance = np.abs(queries) @ max_magnitude * (n_dims + 4) * 2.0**-50
            upper_deltas = queries.clip(min=0) @ max_residual + tolerance
            lower_deltas = queries.clip(max=0) @ max_residual - tolerance
            for i, scores in enumerate(queries @ cell_mins.T):
                self._refine(
                    start + i,
                    ids,
                    vectors[:, :n_dims],
                    scores + lower_deltas[i],
                    scores + upper_deltas[i],
                )

    def _refine(
        self,
        query_idx: int,
        ids: np.ndarray,
        vectors: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Score candidates by descending upper bound until the k-th best score exceeds the next bound."""
        k, (best_ids, best_scores) = self._k, self._best[query_idx]
        threshold = best_scores[-1] if len(best_scores) == k else -np.inf
        candidates = np.flatnonzero(
            (upper_bounds >= threshold) & (ids != self._query_ids[query_idx])
        )
        if len(candidates) > k:
            candidates = candidates[
                upper_bounds[candidates]
                >= np.partition(lower_bounds[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        batch_size = k
        while len(candidates) and (
            len(best_scores) < k or upper_bounds[candidates[0]] >= best_scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            best_ids = np.concatenate([best_ids, ids[batch]])
            best_scores = np.concatenate(
                [
                    best_scores,
                    vectors[batch] @ self._queries[query_idx, : vectors.shape[1]],
                ]
            )
            top_indices = np.lexsort((best_ids, -best_scores))[:k]
            best_ids = best_ids[top_indices]
            best_scores = best_scores[top_indices]
            self.vectors_read += len(batch)
        self._best[query_idx] = best_ids, best_scores

    def hits(self) -> Iterator[dict]:
        """Yield the current top-k results as ``HIT_FIELDS`` rows."""
        for query_id, (ids, scores) in zip(self._query_ids.tolist(), self._best):
            for vec_id, score in zip(ids.tolist(), scores.tolist()):
                yield {"query_id": query_id, "vec_id": vec_id, "score": score}
