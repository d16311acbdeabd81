"""Nearest neighbours of a set of query vectors by blocks of matrix products.

Queries are dealt into blocks and all vectors into ``SLICES`` slices; a task
compares one block of queries with one slice, tile by tile.  In a tile both
sides are rounded to 8-bit integers.  The rounding errors of both vectors
bound how far the product can be off, so pairs that cannot be among the
nearest are ruled out, and only the rest is computed from the original
vectors in double precision.  What survives is merged into the nearest found
so far, so a task holds one block and one tile at a time and returns each of
its queries once.  The result is exact.

Defined results: vectors that are NULL, zero, hold NULL or non-finite
components, or differ in length from the most common one take no part.  Ties
go to the smaller id.  A query is not its own neighbour; rows that share its
id are the same vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, TILE, SLICES = 2048, 2048, 8


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, the length of the rounding error, and the length of the vector."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(x - whole * scale[:, None], axis=1)
    return whole, scale, error, np.linalg.norm(x, axis=1)


class Nearest:
    """The ``k`` nearest vectors of each query seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.whole, self.scale, self.error, self.length = _rounded(vectors)
        self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one tile."""
        # Of equal vectors only those with the k + 1 smallest ids can ever be needed.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        place = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        ids, vectors = ids[place <= self.k], vectors[place <= self.k]

        whole, scale, error, length = _rounded(vectors)
        exact = np.float32 if vectors.shape[1] <= 1000 else np.float64  # whole numbers up to 2**24 or 2**53
        product = self.whole.astype(exact) @ whole.astype(exact).T
        product = product * self.scale[:, None] * scale[None, :]
        slack = self.error[:, None] * (length + error) + self.length[:, None] * error + 1e-5 * self.length[:, None] * length
        product[self.ids[:, None] == ids[None, :]] = -np.inf
        if len(ids) > self.k:
            lower = np.partition(product - slack, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            self.least = np.maximum(self.least, lower)
        query, other = np.nonzero(product + slack >= self.least[:, None])
        real = self.ids[query] != ids[other]
        query, other = query[real], other[real]
        score = np.concatenate(
            [np.einsum("ij,ij->i", self.vectors[query[i : i + 50_000]], vectors[other[i : i + 50_000]]) for i in range(0, len(query), 50_000)]
            or [np.zeros(0)]
        )
        query, other, score = (np.r_[a, b] for a, b in zip(self.found, (query, ids[other], score), strict=True))
        order = np.lexsort((other, -score, query))
        query, other, score = query[order], other[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        best = rank < self.k
        self.found = query[best], other[best], score[best]


def _search(k: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors, nearest = None, [], [], None

        def result() -> Iterator[pa.RecordBatch]:
            if nearest is not None:
                query, other, score = nearest.found
                yield pa.RecordBatch.from_arrays([pa.array(nearest.ids[query]), pa.array(other), pa.array(score)], ["query_id", "vec_id", "score"])

        for batch in batches:
            cells, is_query = batch["cell"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            all_ids = batch["vec_id"].to_numpy()
            matrix = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cells)], strict=True):
                if a == b:
                    continue
                if cells[a] != cell:
                    yield from result()
                    cell, ids, vectors, nearest = cells[a], [], [], None
                if is_query[a]:
                    ids.append(all_ids[a:b])
                    vectors.append(matrix[a:b])
                elif ids:
                    nearest = nearest or Nearest(np.concatenate(ids), np.concatenate(vectors), k)
                    for i in range(a, b, TILE):
                        nearest.add(all_ids[i : min(b, i + TILE)], matrix[i : min(b, i + TILE)])
        yield from result()

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` marks the
    rows that are queries.  Every other row is a candidate for each of them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query")).dropDuplicates(["vec_id"])
    common = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("queries"))
    common = common.orderBy(F.desc("n"), "size").first()
    size, queries = (common["size"], common["queries"]) if common else (0, 0)
    usable = usable.where(F.size("vector") == size)
    blocks = max(1, math.ceil((queries or 0) / QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(SLICES))
    asked = usable.where("is_query").select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda s: block * SLICES + s)).alias("cell"), "is_query", "vec_id", "vector")
    others = usable.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * SLICES + part)).alias("cell"), F.lit(False).alias("is_query"), "vec_id", "vector")
    cells = asked.unionByName(others).repartition("cell").sortWithinPartitions("cell", F.desc("is_query"))
    found = cells.mapInArrow(_search(k, size), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
