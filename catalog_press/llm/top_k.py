"""Exact top-k search by inner product, over buckets of vectors with similar norms.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast retrieval of large entries in a matrix product", 2015. Queries
and vectors are both hash-partitioned into blocks of bounded size, and each pair of blocks is one task. A task scans
its buckets in descending norm order. A query's current k-th score, divided by its norm and the bucket's, is the
minimum cosine a better vector in that bucket must have. Above 1 the query is done. If that local threshold is high,
vectors are pruned by the query's largest coordinates, and otherwise by norm. The remaining candidates are scored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from catalog_press.sources.shipping import ship_library

_LONG = np.iinfo(np.int64)
_FIRST_BUCKET, _LARGEST_BUCKET = 32, 1024
_BUCKET_LENGTH_RATIO = 0.9
_QUERY_BATCH_SIZE = 512
_FOCUS_COORDINATES = 4
# Below this cosine, a coordinate's feasible range is too wide for pruning to pay off.
_COORDINATE_PRUNING_THRESHOLD = 0.7
# Tolerance applied to the pruning bounds, far larger than any rounding error.
_MARGIN = 1e-6
# Approximate cost of an inner product in a matrix multiplication, relative to computing it individually.
_DENSE_COST = 0.02


def quantize(vector: str | Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite one."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(
        is_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = 1_000_000
) -> DataFrame:
    """Return each query's top ``k`` vectors, excluding its own id: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an integer array. Scores are exact and clamped to the range of a
    long; ties go to the smaller ``vec_id``. Each block holds about ``block_values`` values.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate vectors are
    separate candidates, while queries are deduplicated by id, keeping the greatest vector. With fewer than ``k``
    candidates, all are returned. Other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", block_values, beside_each=2 * k
    )
    vectors, num_vector_blocks = _assign_blocks(
        _filter_valid_vectors(vectors), "vector_block", block_values, beside_each=2
    )
    queries = queries.withColumn(
        "vector_block", explode(sequence(lit(0), lit(num_vector_blocks - 1)))
    )
    vectors = vectors.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )

    block_pairs = queries.groupBy("query_block", "vector_block").cogroup(
        vectors.groupBy("query_block", "vector_block")
    )
    candidates = block_pairs.applyInArrow(
        lambda left, right: _search(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return rows.filter(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )


def _assign_blocks(
    rows: DataFrame, block_col: str, block_values: int, beside_each: int
) -> tuple[DataFrame, int]:
    row_count, dimensions = rows.agg(
        count("*"), zeroifnull(F.max(F.size("vector")))
    ).first()
    num_blocks = max(
        math.ceil(row_count * (dimensions + beside_each) / block_values), 1
    )
    return (
        rows.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


class VectorBlock:
    """A matrix of vectors sorted by descending norm."""

    def __init__(self, rows: pa.Table, dimensions: int):
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), dimensions), np.int64)
        matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        norms = np.linalg.norm(matrix, axis=1)
        order = np.lexsort((rows["vec_id"].to_numpy(), -norms))
        self.ids = rows["vec_id"].to_numpy()[order]
        self.whole = matrix[order]
        self.lengths = norms[order]
        self.directions = self.whole / np.maximum(self.lengths, 1)[:, None]

    def buckets(self) -> Iterator[slice]:
        """Yield slices with similar norms. Early ones are small so thresholds rise before most vectors are scanned."""
        start, size = 0, _FIRST_BUCKET
        while start < len(self.ids):
            norms = self.lengths[start : start + size]
            end = start + np.count_nonzero(norms >= _BUCKET_LENGTH_RATIO * norms[0])
            yield slice(start, end)
            start, size = end, min(2 * size, _LARGEST_BUCKET)


def candidate_mask(
    queries: VectorBlock, thresholds: np.ndarray, vectors: VectorBlock, bucket: slice
) -> np.ndarray:
    """Return a mask of the (query, bucket vector) pairs whose inner product may reach the query's threshold."""
    norms = vectors.lengths[bucket]
    mask = np.outer(queries.lengths * (1 + _MARGIN), norms) >= thresholds[:, None]
    min_cosines = thresholds / np.maximum(queries.lengths * norms[0], 1) - _MARGIN
    prunable = np.flatnonzero(
        mask[:, 0] & (min_cosines >= _COORDINATE_PRUNING_THRESHOLD)
    )

    # If a vector is within some angle of the query, their angles to any axis differ by at most that angle.
    max_angles = np.arccos(np.minimum(min_cosines[prunable], 1))
    for axes in np.argsort(-np.abs(queries.directions[prunable]), axis=1)[
        :, :_FOCUS_COORDINATES
    ].T:
        angles = np.arccos(np.clip(queries.directions[prunable, axes], -1, 1))
        lower = np.cos(np.minimum(angles + max_angles, np.pi))
        upper = np.cos(np.maximum(angles - max_angles, 0))
        coordinates = vectors.directions[bucket].T[axes]
        mask[prunable] &= (coordinates >= lower[:, None] - _MARGIN) & (
            coordinates <= upper[:, None] + _MARGIN
        )
    return mask


def _search(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_table, vector_table)
    )
    vectors = VectorBlock(vector_table, dimensions)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
        queries = VectorBlock(query_table.slice(start, _QUERY_BATCH_SIZE), dimensions)
        top_k = _TopKAccumulator(len(queries.ids), k)
        for bucket in vectors.buckets():
            thresholds = top_k.thresholds()
            if np.all(
                queries.lengths * (1 + _MARGIN) * vectors.lengths[bucket.start]
                < thresholds
            ):
                break
            mask = candidate_mask(queries, thresholds, vectors, bucket) & (
                queries.ids[:, None] != vectors.ids[bucket]
            )
            rows, columns, scores = _verify_candidates(
                queries, thresholds, vectors, bucket, mask
            )
            top_k.offer(rows, vectors.ids[bucket][columns], scores)
        results.append(np.stack([queries.ids[top_k.rows], top_k.ids, top_k.scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _verify_candidates(
    queries: VectorBlock,
    thresholds: np.ndarray,
    vectors: VectorBlock,
    bucket: slice,
    mask: np.ndarray,
) -> tuple:
    """Return the row, column and exact product of each candidate pair. Pairs below their threshold may be omitted."""
    # Doubles represent every partial sum exactly as long as the product of the norms is below 2^52.
    dtype = (
        float if queries.lengths[0] * vectors.lengths[bucket.start] < 2**52 else object
    )
    left = queries.whole.astype(dtype)
    right = vectors.whole[bucket].astype(dtype)
    if np.count_nonzero(mask) < _DENSE_COST * mask.size:
        rows, columns = np.nonzero(mask)
        products = (left[rows] * right[columns]).sum(axis=1)
    else:
        products = left @ right.T
        rows, columns = np.nonzero(
            mask & (products.astype(float, copy=False) >= thresholds[:, None])
        )
        products = products[rows, columns]
    return rows, columns, np.clip(products, -_LONG.max, _LONG.max).astype(np.int64)


class _TopKAccumulator:
    """The running top ``k`` vectors for each query, stored as parallel arrays."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.rows = self.ids = self.scores = np.empty(0, np.int64)
        self._last_scores = np.full(num_queries, _LONG.min)
        self._last_ids = np.full(num_queries, _LONG.max)

    def thresholds(self) -> np.ndarray:
        return np.where(self._last_scores <= -_LONG.max, -np.inf, self._last_scores)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth = self._last_scores[rows]
        is_better = (scores > kth) | (scores == kth) & (ids < self._last_ids[rows])
        rows = np.append(self.rows, rows[is_better])
        ids = np.append(self.ids, ids[is_better])
        scores = np.append(self.scores, scores[is_better])
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]
        self._last_scores[rows[kth]], self._last_ids[rows[kth]] = scores[kth], ids[kth]
