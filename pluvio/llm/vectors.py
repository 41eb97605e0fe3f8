"""Vectors of an embedding table, and searching them block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches

#: Vectors of a block that one task searches: at most the first number, and not below the second only to have more blocks.
BLOCK_ROWS, LEAST_ROWS = 1 << 15, 1 << 10


def usable(values: str = "embedding") -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(values).isNotNull() & finite


def scaled(values: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down to an integer."""
    return F.transform(values, lambda x: F.floor(x.cast("double") * scale))


def padded(values: str, width: int, kind: str = "long") -> Column:
    """Shorter vectors count as ending in zeros of type ``kind``, which changes no inner product."""
    zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(width) - F.size(values))
    return F.when(F.size(values) == width, F.col(values)).otherwise(F.concat(values, zeros))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as the rows of an array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_count(rows: int, parallelism: int) -> int:
    """Blocks for so many vectors: enough to occupy the executors, but none that are tiny or large."""
    return max(1, -(-rows // BLOCK_ROWS), min(parallelism, rows // LEAST_ROWS))


def own_block(blocks: int) -> Column:
    """Block of a vector, by a hash of its id."""
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")


def every_block(blocks: int) -> Column:
    """A row for each block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")


def search_blocks(candidates: DataFrame, queries: DataFrame, build: Callable[[pa.Table], Any],
                  search: Callable[[Any, pa.RecordBatch], pa.RecordBatch], schema: str, tasks: int) -> DataFrame:
    """What ``search`` finds for every query in the blocks it asks: rows of ``schema``.

    Both tables have an integer column ``block``; a query that asks several blocks has a row
    for each. A task receives a block's candidates first and builds their index once, then the
    queries stream past it in batches. So each candidate is shuffled once, and memory holds one
    block and one batch, however many queries there are.
    """
    rows = candidates.withColumn("_asks", F.lit(False)).unionByName(queries.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    bound_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, index = None, [], None
        for batch in batches:
            block, asks = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "_asks"))
            cuts = (np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(block)]):
                if start == end:
                    continue
                if block[start] != at:
                    at, held, index = block[start], [], None
                if not asks[start]:
                    held.append(batch.slice(start, end - start))
                elif held or index is not None:
                    if held:
                        index, held = build(pa.Table.from_batches(held)), []
                    yield search(index, batch.slice(start, end - start))

    return rows.repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int")).sortWithinPartitions("block", "_asks").mapInArrow(run, schema)
