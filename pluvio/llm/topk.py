"""Exact top-k search by inner product over an impact-ordered index.

Every dimension is a posting list of all vectors, cut into segments of similar
values. A query's impact on a segment is its own component times the segment's best
value. Segments are processed from the highest impact down, whichever dimension they
belong to, adding to the vectors they hold. What a vector can still gain is bounded by
the next impact, so a vector whose bound falls below the k-th best exact score is out.
Processing stops when few vectors are left, and those are scored exactly. Nothing is
dropped without that proof, so the result is exact.

Vectors are searched in blocks. A block's index is built once, and all queries stream past it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pluvio.llm.tables import table
from pluvio.llm.vectors import block_count, every_block, matrix, own_block, padded, scaled, search_blocks, usable
from pluvio.session import settled

SCALE = 1024
LEVELS = 16  # segments of a dimension
ROUNDS = 8  # how often a query's bounds are tested


class ImpactIndex:
    """Posting segments of a block of integer vectors, (vectors, dimensions)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, dimensions = vectors.shape
        levels = min(LEVELS, n)
        order = np.argsort(vectors, axis=0, kind="stable")
        cuts = np.arange(levels + 1) * n // levels
        ordered = np.take_along_axis(vectors, order, axis=0)
        self.postings = order.T.ravel()  # dimension by dimension, values ascending
        self.start = (np.arange(dimensions)[:, None] * n + cuts[:-1]).ravel()
        self.length = np.tile(np.diff(cuts), dimensions)
        self.dimension = np.repeat(np.arange(dimensions), levels)
        self.low, self.high = ordered[cuts[:-1]].T.ravel(), ordered[cuts[1:] - 1].T.ravel()

    def search(self, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows that can be among the ``k`` best, row ``own`` aside, with their exact scores. Ties with the k-th are kept."""
        n, dimensions = self.vectors.shape
        part = query[self.dimension]
        impact = np.maximum(part * self.low, part * self.high)
        order = np.argsort(-impact, kind="stable")
        gained, seen = np.zeros(n, np.int64), np.zeros(n, np.int64)
        left = np.arange(n)[np.arange(n) != own]
        for segments, upcoming in self._rounds(order):
            length = self.length[segments]
            at = np.repeat(self.start[segments] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            rows = self.postings[at]
            np.add.at(gained, rows, np.repeat(impact[segments], length))
            seen += np.bincount(rows, minlength=n)
            if upcoming < 0 or len(left) <= 4 * k:
                break
            bound = gained[left] + (dimensions - seen[left]) * impact[upcoming]
            best = left[np.argpartition(-bound, k)[: 2 * k]]
            kth = np.sort(self.vectors[best] @ query)[-k]
            left = left[bound >= kth]
        return left, self.vectors[left] @ query

    @staticmethod
    def _rounds(order: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Segments of each round and the first one after it (-1 after the last)."""
        cuts = np.arange(ROUNDS + 1) * len(order) // ROUNDS
        return [(order[a:b], int(order[b]) if b < len(order) else -1) for a, b in zip(cuts, cuts[1:]) if b > a]


def integer_vectors(vectors: DataFrame, key: str = "vec_id", values: str = "embedding") -> DataFrame:
    """``(id, values)`` with each component times 1024, rounded down; without vectors that are null or hold a null, NaN or infinity."""
    return vectors.where(usable(values)).select(F.col(key).cast("long").alias("id"), scaled(values, SCALE).alias("values"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``(query_id, rank, id, score)``.

    Both tables have ``id`` and ``values`` (integers). Ties go to the smaller id. A query is never
    its own candidate, and shorter vectors count as ending in zeros; fewer than ``k`` candidates are
    all returned. Empty tables give an empty result.
    """
    rows, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("values"))).first()[0] or 0)
    blocks = block_count(rows, candidates.sparkSession.sparkContext.defaultParallelism)

    def build(block: pa.Table) -> tuple[np.ndarray, dict[int, int], ImpactIndex]:
        ids = block["id"].to_numpy()
        return ids, {i: r for r, i in enumerate(ids.tolist())}, ImpactIndex(matrix(block["values"]))

    def search(index: tuple[np.ndarray, dict[int, int], ImpactIndex], batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, held, postings = index
        columns = [[np.zeros(0, np.int64)] for _ in range(3)]
        for query, values in zip(batch["id"].to_pylist(), matrix(batch["values"])):
            at, score = postings.search(values, k, held.get(query, -1))
            best = np.lexsort((ids[at], -score))[:k]
            for column, part in zip(columns, (np.full(len(best), query), ids[at][best], score[best])):
                column.append(part)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["query_id", "id", "score"])

    there = candidates.select("id", padded("values", width).alias("values"), own_block(blocks))
    asked = queries.select("id", padded("values", width).alias("values"), every_block(blocks))
    best = search_blocks(there, asked, build, search, "query_id long, id long, score long", blocks)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches among all embeddings for every one whose id is divisible by 100."""
    vectors = settled(integer_vectors(table(spark, root, "embeddings")))
    return top_k(vectors.where("id % 100 = 0"), vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
