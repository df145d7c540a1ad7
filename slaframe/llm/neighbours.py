"""Exact top-k search by inner product: columnar branch and bound.

Vectors are dealt into blocks, and every block of queries meets every block of candidates in a task of its
own.  Inside a task the candidates lie dimension by dimension.  A query adds up its scores over one block of
dimensions after the other; the norms of what is left of both vectors bound what the score can still gain
or lose, and candidates that can no longer reach the k-th best are dropped from the next dimensions.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_AT_ONCE = 8


def _matrix(vectors: pa.Table) -> np.ndarray:
    """Vectors of equal length as columns."""
    column = vectors.column("vector").combine_chunks()
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).T)


class CandidateBlock:
    """Candidates in vertical layout, the dimensions that vary most first, with the norms of what remains."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids = ids
        self.order = np.argsort(-np.abs(columns).sum(axis=1), kind="stable")
        self.columns = columns[self.order]
        squares = np.cumsum(self.columns[::-1] ** 2, axis=0)[::-1]
        self.rest = [np.sqrt(squares[i]) for i in range(0, len(columns), DIMENSIONS_AT_ONCE)] + [np.zeros(len(ids))]

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than ``own_id``; equal scores by smaller id."""
        query = query[self.order]
        alive = np.flatnonzero(self.ids != own_id)
        scores = np.zeros(len(alive))
        for step, first in enumerate(range(0, len(query), DIMENSIONS_AT_ONCE)):
            dimensions = slice(first, first + DIMENSIONS_AT_ONCE)
            block = self.columns[dimensions]
            scores += query[dimensions] @ (block if len(alive) == block.shape[1] else block[:, alive])
            if len(alive) <= k:
                continue
            margin = np.linalg.norm(query[first + DIMENSIONS_AT_ONCE :]) * self.rest[step + 1][alive] * (1 + 1e-9)
            least = np.partition(scores - margin, -k)[-k]
            fits = scores + margin >= least
            alive, scores = alive[fits], scores[fits]
        top = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][top], scores[top]


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to a whole number; null where that isn't finite."""

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled).cast("double"))  # NaN is above infinity

    return F.transform(vector, whole)


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on ``vec_id``.  Every vector but
    the query's own is a candidate; equal scores rank by smaller id.  A query with fewer candidates returns
    them all.  Rows whose id or vector is null, empty, or has a null or non-finite component take no part.
    Rows that repeat an id count as one vector, the greatest.  Vectors only meet those of the same length.
    Scores are exact for whole components as long as they stay below 2**53.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.forall("vector", finite) & (F.size("vector") > 0) & F.col("vec_id").isNotNull())
    rows = usable.groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("length", F.size("vector"))
    n, n_queries = vectors.agg(F.count("vec_id"), F.count(F.when(is_query, 1))).first()
    tiles, query_tiles = max(1, ceil(n / block)), max(1, ceil(n_queries / block))
    tile = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("vec_id", "vector", "length", tile(tiles).alias("tile"), every(query_tiles).alias("query_tile"))
    queries = rows.where(is_query).select("vec_id", "vector", "length", every(tiles).alias("tile"), tile(query_tiles).alias("query_tile"))

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asking.num_rows and asked.num_rows:
            candidates = CandidateBlock(asked.column("vec_id").to_numpy(), _matrix(asked))
            for own_id, query in zip(asking.column("vec_id").to_pylist(), _matrix(asking).T, strict=True):
                ids, scores = candidates.best(query, own_id, k)
                found.append((np.full(len(ids), own_id), ids, scores))
        columns = [np.concatenate(parts) for parts in zip(*found, strict=True)] or [np.zeros(0)] * 3
        return pa.table({name: pa.array(column.astype(np.int64)) for name, column in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    keys = ["query_tile", "tile", "length"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
