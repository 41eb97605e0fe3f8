"""Hard negatives: vectors that score close to a positive example but carry another label.

Each block of vectors is packed into an R-tree by sort-tile-recursive: sorted along one
dimension after another and cut into tiles. The box around a tile's vectors gives, dimension
by dimension, the interval of inner products that they can have with an anchor. A
search takes boxes from a queue, the most promising first. It skips boxes that lie
outside every score window or strictly below what has been found, so its result is exact.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pluvio.llm.vectors import block_count, every_block, matrix, own_block, padded, scaled, search_blocks, usable
from pluvio.session import settled

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # a negative's score in percent of the positive's
LEAF, FAN = 128, 8  # vectors of a leaf, boxes of an inner node


def tiles(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order of the vectors in which every run of ``leaf`` is a tile: sort-tile-recursive, widest dimension first."""
    width = vectors.shape[1]
    spread = np.argsort([-float(np.ptp(vectors[:, d])) for d in range(width)], kind="stable")
    done, queue = [], [(np.arange(len(vectors)), 0)]
    while queue:
        rows, depth = queue.pop()
        leaves = -(-len(rows) // leaf)
        if leaves > 1 and depth < width:
            slabs = int(np.ceil(leaves ** (1 / (width - depth)) - 1e-9))
            size = -(-leaves // slabs) * leaf  # whole leaves, so that tiles do not straddle slabs
            rows = rows[np.argsort(vectors[rows, spread[depth]], kind="stable")]
            queue.extend((rows[at : at + size], depth + 1) for at in reversed(range(0, len(rows), size)))
        else:
            done.append(rows)
    return np.concatenate(done)


class PackedTree:
    """R-tree over integer vectors with ids and labels. Nodes are numbered from the leaves up; the root is last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF, fan: int = FAN) -> None:
        order = tiles(vectors, leaf)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(order), leaf)
        self.rows = [(a, min(a + leaf, len(order))) for a in starts.tolist()]
        low, high = [np.minimum.reduceat(self.vectors, starts)], [np.maximum.reduceat(self.vectors, starts)]
        self.children: list[range] = []  # of the inner nodes
        below = 0
        while len(low[-1]) > 1:
            starts = np.arange(0, len(low[-1]), fan)
            self.children += [range(below + a, below + min(a + fan, len(low[-1]))) for a in starts.tolist()]
            below += len(low[-1])
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        self.low, self.high = np.vstack(low), np.vstack(high)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product that each query can have in each node: (queries, nodes)."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray, least: np.ndarray, most: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best allowed vectors with a score from ``least`` to ``most``, for each of several such windows.

        Returns ``(window, id, score)``. Ties go to the smaller id.
        """
        lowest, highest = bounds
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(least)
        needed = np.where(least <= most, least, np.inf)  # what a score must reach to count
        root = len(highest) - 1
        queue = [(-highest[root], root)]
        while queue:
            best, node = heappop(queue)
            if -best < needed.min():
                break
            if lowest[node] > most.max():
                continue
            if node >= len(self.rows):
                for child in self.children[node - len(self.rows)]:
                    heappush(queue, (-highest[child], child))
                continue
            start, end = self.rows[node]
            score = self.vectors[start:end] @ query
            fits = allowed[start:end] & (score >= needed[:, None]) & (score <= most[:, None])
            for w in np.flatnonzero(fits.any(axis=1)).tolist():
                ids = np.concatenate([found[w][0], self.ids[start:end][fits[w]]])
                scores = np.concatenate([found[w][1], score[fits[w]]])
                order = np.lexsort((ids, -scores))[:k]
                found[w] = ids[order], scores[order]
                if len(order) == k:
                    needed[w] = scores[order[-1]]
        sizes = [len(ids) for ids, _ in found]
        return np.repeat(np.arange(len(found)), sizes), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _searched(vectors: DataFrame, queries: DataFrame, blocks: int, kind: type, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The best ``k`` rows for each query: ``(query_id, window, rank, id, score)``.

    Without a ``window`` they are of the query's own label. With one they are of other labels, and a
    query has a window for each of its ``scores``, so many percent of it.
    """
    def build(block: pa.Table) -> PackedTree:
        return PackedTree(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["values"]).astype(kind))

    def search(tree: PackedTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, values = batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["values"]).astype(kind)
        lowest, highest = tree.bounds(values)
        columns = [[np.zeros(0, np.int64)] for _ in range(4)]
        for q, scores in enumerate(batch["scores"].to_pylist()):
            if window is None:
                allowed, least, most = (tree.labels == labels[q]) & (tree.ids != ids[q]), [-np.inf], [np.inf]
            else:
                allowed, least, most = tree.labels != labels[q], [-(-s * window[0] // 100) for s in scores], [s * window[1] // 100 for s in scores]
            at, found, score = tree.search(values[q], (lowest[q], highest[q]), allowed, np.array(least, float), np.array(most, float), k)
            for column, part in zip(columns, (np.full(len(found), ids[q]), at, found, score.astype(np.int64))):
                column.append(part)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["query_id", "window", "id", "score"])

    everywhere = queries.select("id", "label", "values", "scores", every_block(blocks))
    candidates = vectors.select("id", "label", "values", own_block(blocks))
    found = search_blocks(candidates, everywhere, build, search, "query_id long, window long, id long, score long", blocks)
    rank = F.row_number().over(W.partitionBy("query_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: F.Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
                   key: str = "vec_id", label: str = "label", values: str = "embedding") -> DataFrame:
    """Hard negatives of the rows that meet ``anchors``: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components become ``floor(256 * c)``, and scores are inner products of those. An anchor's positives
    are the other rows of its label with the highest scores. The negatives of a positive are the
    highest-scoring rows of other labels whose score lies within ``window`` percent of the positive's.
    Ties go to the smaller id. An anchor without a positive or a negative has no rows.

    Rows without a label take no part, nor do vectors that are null or hold a null, NaN or infinity; shorter
    ones count as ending in zeros. An empty table gives an empty result.
    """
    usable_rows = vectors.where(usable(values) & F.col(label).isNotNull()).select(
        F.col(key).alias("id"), F.col(label).alias("label"), scaled(values, SCALE).alias("values"), anchors.alias("asks"))
    width = usable_rows.agg(F.max(F.size("values"))).first()[0] or 0
    rows = settled(usable_rows.withColumn("values", padded("values", width)))
    count, top = rows.agg(F.count(F.lit(1)), F.max(F.array_max(F.transform("values", F.abs)))).first()
    # doubles hold the scores exactly up to 2 ** 53; Python's integers hold any
    kind = float if width * (top or 0) ** 2 < 1 << 53 else object
    blocks = block_count(count, rows.sparkSession.sparkContext.defaultParallelism)

    asked = rows.where("asks").select("id", "label", "values", F.lit(None).cast("array<long>").alias("scores"))
    near = _searched(rows, asked, blocks, kind, positives)
    near = near.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    near = settled(asked.drop("scores").join(near, F.col("id") == F.col("query_id")).withColumn("scores", F.col("positives.score")))
    found = _searched(rows, near, blocks, kind, negatives, window).withColumnRenamed("id", "negative_id")
    positive = F.col("positives")[F.col("window").cast("int")]
    return found.join(near.select("id", "positives"), F.col("query_id") == F.col("id")).select(
        F.col("query_id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", "negative_id",
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
