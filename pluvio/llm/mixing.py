"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed pseudo-random order, played
up to ``max_repeats`` times. A document finishes at the virtual time

    (words its source has sent up to and including it) / (weight of the source)

and the mix takes documents in order of virtual finish time until the word
budget is spent. Sources therefore advance in proportion to their weights; one
that runs dry leaves its share to the others, again by weight.

The order is global, yet no step sorts a source, or the corpus, in one task:
running totals are taken inside cells of about ``cell_rows`` documents, and
only the cells' sums are accumulated across cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pluvio.llm.tables import table, word_count
from pluvio.session import broadcast_if_small, settled

#: Weights given to the sources in code-point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
CELL_ROWS = 5_000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Size, weight and target of each source: ``(source, source_size, weight, target)``.

    ``sized`` has ``source`` and ``size``. The targets share the total size by
    weight. None exceeds ``max_repeats`` times its source's size; the excess is
    shared among the other sources by weight. The null source comes last in the
    order that deals out the weights.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Fill to a common level: sources reach their limit in order of limit / weight.
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_level = W.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    filled = (sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(W.partitionBy()))
              .withColumn("below", F.coalesce(F.sum("limit").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("sharing", F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing)))
              .withColumn("level", (F.col("budget") - F.col("below")) / F.col("sharing"))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(W.partitionBy())["level"]))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                cell_rows: int = CELL_ROWS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, size, source_size, target, copies, finishes)`` for every
    row of ``docs``; ``copies`` runs from 0 to ``max_repeats``, and ``finishes`` has the
    virtual finish time of each copy. The word budget is the corpus size. The order depends only on ``doc_id`` and ``seed``, so reruns agree.

    A null text has size 0 and is taken as soon as its place in the queue comes;
    a null source is a source of its own; rows that repeat a ``doc_id`` are queued
    one after the other and treated alike; an empty table gives an empty result.
    Other columns are ignored.
    """
    sized = settled(docs.select("doc_id", "source", word_count().alias("size"),
                                F.xxhash64("doc_id", F.lit(seed)).alias("draw")))
    sources = settled(source_targets(sized, weights, max_repeats))
    rows, budget = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cells = rows // cell_rows + 1

    # Words sent by the source up to and including each document, in one pass over its queue.
    cell = F.pmod(F.shiftrightunsigned("draw", 1), F.lit(cells))
    queued = sized.withColumn("cell", cell)
    before = (queued.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
              .withColumn("before", F.sum("cell_size").over(W.partitionBy("source").orderBy("cell")) - F.col("cell_size"))
              .select(F.col("source").alias("s"), F.col("cell").alias("c"), "before"))
    in_cell = W.partitionBy("source", "cell").orderBy("draw", "doc_id", "size").rangeBetween(W.unboundedPreceding, W.currentRow)
    queued = (queued.withColumn("sent", F.sum("size").over(in_cell))
              .join(broadcast_if_small(before), F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
              .withColumn("sent", F.col("sent") + F.col("before")).drop("s", "c", "cell", "before")
              .join(broadcast_if_small(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    queued = settled(queued)

    finish = lambda lap: (F.col("sent") + F.col("source_size") * lap) / F.col("weight")
    laps = queued.select("doc_id", "size", F.explode(F.array(*[finish(k) for k in range(max_repeats)])).alias("finish"))
    last = _cut(laps, budget, cells)
    taken = F.filter(F.array(*[finish(k) for k in range(max_repeats)]), lambda time: time <= F.lit(last))
    return queued.select("doc_id", "source", "size", "source_size", "target", F.size(taken).alias("copies"), taken.alias("finishes"))


def _cut(laps: DataFrame, budget: int, cells: int) -> float:
    """Largest virtual finish time up to which the documents' sizes add up to at most ``budget``.

    The times are cut into ranges whose sums are accumulated in order; the range
    in which the budget runs out is cut again, until it holds a few rows.
    """
    low, high = laps.agg(F.min("finish"), F.max("finish")).first()
    if low is None:
        return 0.0
    spent, parts = 0, min(100_000, 16 * cells)
    inside = laps
    while True:
        width = (high - low) / parts
        if width <= 0 or low + width == low:
            return high if spent == 0 else low
        part = F.least(F.floor((F.col("finish") - F.lit(low)) / F.lit(width)), F.lit(parts - 1))
        sums = (inside.groupBy(part.alias("part"))
                .agg(F.sum("size").alias("size"), F.min("finish").alias("low"), F.max("finish").alias("high"),
                     F.count_distinct("finish").alias("times"))
                .withColumn("upto", F.sum("size").over(W.orderBy("part")) + F.lit(spent)))
        over = sums.where(F.col("upto") > F.lit(budget)).orderBy("part").first()
        if over is None:
            return high
        if over["times"] == 1:
            below = inside.where(F.col("finish") < F.lit(over["low"])).agg(F.max("finish")).first()[0]
            return below if below is not None else low - 1.0
        spent = over["upto"] - over["size"]
        low, high = over["low"], over["high"]
        inside = laps.where(F.col("finish").between(low, high))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged.

    Rows are sorted by virtual finish time across all partitions, so every stretch of the result has the
    sources in about their target shares, and the copies of a document lie far apart.
    """
    mix = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max_by("finishes", "copies").alias("finishes"))
    names = docs.columns
    copied = docs.join(broadcast_if_small(settled(mix)), F.col("doc_id") == F.col("taken_id"))
    timed = copied.select(*[F.col(f"`{c}`") for c in names], F.explode("finishes").alias("_finish"))
    return timed.orderBy("_finish", "doc_id").drop("_finish")


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, its source's size and target, and the words the mix takes from it."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))
