"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, turns a
vector; its hash is the signed axis that it then lies nearest to. Similar vectors often
share an axis. Every vector stands in several tables, each with rotations of its own, and
a query looks into its most promising buckets of each table (multiprobe). What it finds
there is ranked by the exact inner product.

How many buckets a query must try depends on the vectors. It is measured: the nearest
neighbours of a few queries are found by comparing them with every vector, and the
number of buckets is the smallest that would have found the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, table
from pluvio.llm.vectors import BLOCK_ROWS, every_block, matrix, own_block, padded, search_blocks, usable
from pluvio.session import broadcast_if_small, settled

TABLES = 8
NEAREST = 20
#: Share of the true neighbours that the number of probes must find, and queries that it is measured on.
RECALL, MEASURED_QUERIES = 0.96, 200
COMPARED = 1 << 22  # scores held at a time


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


@dataclass
class CrossPolytopes:
    """Hash functions of every table. A bucket is named by the signed axes of all of a table's functions."""

    signs: np.ndarray  # (tables, functions, 3 flips, width)

    @classmethod
    def draw(cls, width: int, functions: int, tables: int = TABLES, seed: int = 1) -> CrossPolytopes:
        size = 1 << max(0, (width - 1).bit_length())
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], (tables, functions, 3, size)))

    @property
    def axes(self) -> int:
        return 2 * self.signs.shape[-1]

    def _turned(self, x: np.ndarray, flips: np.ndarray) -> np.ndarray:
        """How near each vector lies to every signed axis after one rotation."""
        x = np.pad(x, ((0, 0), (0, flips.shape[-1] - x.shape[1])))
        for signs in flips:
            x = hadamard(x * signs)
        return np.hstack([x, -x])

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket of each vector in every table: (vectors, tables)."""
        found = np.zeros((len(x), len(self.signs)), np.int64)
        for t, functions in enumerate(self.signs):
            for flips in functions:
                found[:, t] = found[:, t] * self.axes + self._turned(x, flips).argmax(axis=1)
        return found

    def probes(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most promising buckets of each table, best first: (vectors, tables, count)."""
        rows, found = np.arange(len(x))[:, None], []
        for functions in self.signs:
            near, bucket = np.zeros((len(x), 1)), np.zeros((len(x), 1), np.int64)
            for flips in functions:
                turned = self._turned(x, flips)
                best = np.argsort(-turned, axis=1, kind="stable")[:, :count]
                near = (near[:, :, None] + turned[rows, best][:, None, :]).reshape(len(x), -1)
                bucket = (bucket[:, :, None] * self.axes + best[:, None, :]).reshape(len(x), -1)
                order = np.argsort(-near, axis=1, kind="stable")[:, :count]
                near, bucket = near[rows, order], bucket[rows, order]
            found.append(bucket)
        return np.stack(found, axis=1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` vectors with the largest inner product for each query, its own id aside: ``(query, vector, score)``.

    Ties go to the smaller id. Candidates are chosen by one matrix product, whose last bit
    depends on where a vector stands, and scored again by a sum that is the same for equal vectors.
    """
    found = []
    step = max(1, COMPARED // max(1, len(ids)))
    lengths = np.sqrt((vectors * vectors).sum(axis=1).max(initial=0.0))
    for low in range(0, len(queries), step):
        asked = queries[low : low + step]
        rough = asked @ vectors.T
        rough[query_ids[low : low + step, None] == ids] = -np.inf
        kth = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(asked), -np.inf)
        slack = 1e-12 * lengths * np.sqrt((asked * asked).sum(axis=1))
        query, vector = np.nonzero((rough >= (kth - slack)[:, None]) & (rough > -np.inf))
        score = (asked[query] * vectors[vector]).sum(axis=1)
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query[rank < k] + low, vector[rank < k], score[rank < k]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def needed_probes(vectors: DataFrame, queries: DataFrame, polytopes: CrossPolytopes, k: int, recall: float) -> int | None:
    """Buckets of each table to try for ``recall``, measured on some queries; None if ``axes`` buckets do not suffice."""
    asked = queries.orderBy(F.xxhash64("id")).limit(MEASURED_QUERIES).toPandas()
    if asked.empty:
        return 1
    ids, values = asked["id"].to_numpy(), np.vstack(asked["values"]).astype(float)
    tried = polytopes.probes(values, polytopes.axes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, own = matrix(batch["values"]).astype(float), batch["id"].to_numpy()
                query, vector, score = nearest(ids, values, own, x, k)
                which, at = np.unique(vector, return_inverse=True)
                reached = tried[query] == polytopes.buckets(x[which])[at][:, :, None]
                depth = np.where(reached.any(axis=2), reached.argmax(axis=2), polytopes.axes).min(axis=1)
                yield pa.RecordBatch.from_pydict({"query_id": ids[query], "id": own[vector], "score": score, "depth": depth})

    bound_batches()
    true = _ranked(vectors.select("id", "values").mapInArrow(compare, "query_id long, id long, score double, depth long"), k)
    depths = np.sort([r["depth"] for r in true.select("depth").collect()])
    if not len(depths):
        return 1
    last = depths[min(len(depths) - 1, int(np.ceil(recall * len(depths))) - 1)]
    return int(last) + 1 if last < polytopes.axes else None


def approximate_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """About ``recall`` of the ``k`` vectors with the largest inner product for each query: ``(query_id, rank, id, score)``.

    Both tables have ``id`` and ``values`` (finite numbers, all of one length). Ties go to the smaller
    id and a query is never its own neighbour. A query has fewer than ``k`` rows only where there are
    fewer vectors. Empty tables give an empty result.

    A table's buckets grow with the number of functions, which grows with the logarithm of the
    number of vectors. A bucket that holds more vectors than one task should is searched in parts.
    """
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    if not rows or not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    polytopes, probes, functions = None, None, 1
    while (2 * width) ** functions * BLOCK_ROWS < rows:
        functions += 1
    while probes is None:  # with a single function, every bucket can be tried
        polytopes = CrossPolytopes.draw(width, functions)
        probes = needed_probes(vectors, queries, polytopes, k, recall)
        functions -= 1
    return _probed(queries, vectors, polytopes, probes, k, max(1, rows * TABLES // BLOCK_ROWS))


def _probed(queries: DataFrame, vectors: DataFrame, polytopes: CrossPolytopes, probes: int, k: int, tasks: int) -> DataFrame:
    """Search the ``probes`` best buckets of every table."""

    bound_batches()
    @F.arrow_udf("array<long>")
    def hashed(values: pa.Array) -> pa.Array:
        return _lists(polytopes.buckets(matrix(values).astype(float)) if len(values) else np.zeros((0, 1), np.int64))

    @F.arrow_udf("array<long>")
    def probed(values: pa.Array) -> pa.Array:
        return _lists(polytopes.probes(matrix(values).astype(float), probes).reshape(len(values), -1) if len(values) else np.zeros((0, 1), np.int64))

    def placed(rows: DataFrame, buckets, each: int) -> DataFrame:
        """A row for every bucket; its number holds the table too."""
        names = rows.select("id", "values", F.posexplode(buckets("values")).alias("_at", "_code"))
        return names.select("id", "values", (F.col("_code") * len(polytopes.signs) + F.floor(F.col("_at") / each)).alias("bucket"))

    held = settled(placed(vectors, hashed, 1))
    large = held.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS).select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
    large = broadcast_if_small(settled(large))
    parts = F.coalesce("parts", F.lit(1))
    block = lambda part: F.xxhash64("bucket", part.cast("int")).alias("block")
    candidates = held.join(large, "bucket", "left").select("id", "values", block(F.pmod(F.xxhash64("id"), parts)))
    asked = placed(queries, probed, probes).join(large, "bucket", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def build(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return block["id"].to_numpy(), matrix(block["values"]).astype(float)

    def search(index: tuple[np.ndarray, np.ndarray], batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["id"].to_numpy()
        query, vector, score = nearest(ids, matrix(batch["values"]).astype(float), *index, k)
        return pa.RecordBatch.from_pydict({"query_id": ids[query], "id": index[0][vector], "score": score})

    schema = "query_id long, id long, score double"
    asked = asked.select("id", "values", block(F.col("_part")))
    found = search_blocks(candidates, asked, build, search, schema, tasks).repartition("query_id").dropDuplicates(["query_id", "id"])
    found = settled(_ranked(found, k).select("query_id", "rank", "id", "score"))

    # the few queries whose buckets held too little are compared with all vectors
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = settled(queries.join(served, "id", "left_anti"))
    if short.isEmpty():
        return found
    blocks = -(-vectors.count() // BLOCK_ROWS)
    everywhere = short.select("id", "values", every_block(blocks))
    whole = search_blocks(vectors.select("id", "values", own_block(blocks)), everywhere, build, search, schema, blocks)
    return found.join(short, found["query_id"] == short["id"], "left_anti").unionByName(_ranked(whole, k).select("query_id", "rank", "id", "score"))


def _lists(numbers: np.ndarray) -> pa.Array:
    rows, width = numbers.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, numbers.ravel())


def neighbouring_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest among all embeddings for every one whose id is divisible by 20.

    Vectors that are null, all zero, or hold a null, NaN or infinity take no part; shorter ones count as ending in zeros.
    """
    rows = table(spark, root, "embeddings").where(usable() & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("values"))
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    rows = settled(rows.withColumn("values", padded("values", width, "float")))
    return approximate_neighbours(rows.where("id % 20 = 0"), rows).withColumnRenamed("id", "vec_id")
