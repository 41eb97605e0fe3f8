"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full shingle sets, connected groups.

1. Each text becomes its set of five-word shingles and a SuperMinHash signature.
   Texts with equal sets form one class, which goes on as a single member.
2. Members that agree in a band of their signature meet in a bucket. A bucket is led
   by its smallest member; buckets with the same leader form one candidate group.
3. Within a group every pair is tested on the full sets. What most members share is
   set aside first, so near copies are compared by their few differences. A group
   with many shingles is cut into blocks, and each pair of blocks is a task of its own.
4. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.components import components
from pluvio.llm.superminhash import band_keys, signatures
from pluvio.llm.tables import bound_batches, table
from pluvio.llm.wordbatch import mix64, shingle_sets, slices
from pluvio.session import broadcast_if_small, settled

SHINGLE_WORDS = 5
PERCENT = 80  # intersection over union from which two texts are near-duplicates
#: 20 bands of 4 slots: two texts at 80 % meet in a band with a chance of 0.99997, at 85 % of 0.9999996.
SLOTS, BAND_SLOTS = 80, 4
BLOCK_SHINGLES = 2_000_000  # shingles of a candidate group that one block holds


def described(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, key, bands)`` of each row; equal sets have equal keys. Without words the key is null."""
    bound_batches()
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, hashes = shingle_sets(part.column("text"), SHINGLE_WORDS)
                size = np.diff(offsets)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix64(hashes))])
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix64(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
                keys = np.column_stack([size.astype(np.uint64), *(t[offsets[1:]] - t[offsets[:-1]] for t in (total, other))])
                bands = band_keys(signatures(offsets, hashes, SLOTS), BAND_SLOTS).astype(np.int64)
                full = size > 0
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(size.astype(np.int64)),
                    pa.array([k.tobytes() if f else None for k, f in zip(keys, full)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel()))],
                    ["doc_id", "n_shingles", "key", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, "doc_id long, n_shingles long, key binary, bands array<long>")


def group_links(ids: np.ndarray, offsets: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """For each of a group's texts, the smallest id that links lead to within the group.

    ``ids`` ascend. The symmetric difference of two sets is that of their differences from
    the shingles common to most members, so only shared differences have to be counted.
    In a large group of near copies most texts are linked with the most typical one, and the time
    grows with the number of texts, not of pairs.
    """
    n, size = len(ids), np.diff(offsets)
    owner = np.repeat(np.arange(n), size)
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count * 2 > n
    column = np.cumsum(common) - 1
    missing = np.ones((n, int(common.sum())), bool)
    usual = common[code]
    missing[owner[usual], column[code[usual]]] = False
    lacks, lacked = np.nonzero(missing)
    who = np.concatenate([owner[~usual], lacks])
    what = np.concatenate([code[~usual], np.flatnonzero(common)[lacked]])
    differences = np.bincount(who, minlength=n)
    order = np.lexsort((who, what))
    who, what = who[order], what[order]
    start = np.searchsorted(what, what, "left")
    length = np.searchsorted(what, what, "right") - start
    by_member = np.argsort(who, kind="stable")
    edges = np.searchsorted(who[by_member], np.arange(n + 1))
    root = np.arange(n)
    # The most typical text goes first. Texts linked with it, at once or through others, are not compared with each other.
    waiting, first = np.argsort(differences, kind="stable"), 1
    centre = waiting[0]
    while len(waiting):
        rows, waiting = waiting[:first], waiting[first:]
        first = max(1, 2_000_000 // n)
        lengths = edges[rows + 1] - edges[rows]
        held = by_member[np.arange(lengths.sum()) + np.repeat(edges[rows] - (np.cumsum(lengths) - lengths), lengths)]
        row = np.repeat(np.arange(len(rows)), lengths)
        shared = np.zeros(len(rows) * n, np.int64)
        for part in np.array_split(np.arange(len(held)), 1 + int(length[held].sum()) // 4_000_000):
            at, reps = held[part], length[held[part]]
            other = who[np.arange(reps.sum()) + np.repeat(start[at] - (np.cumsum(reps) - reps), reps)]
            shared += np.bincount(np.repeat(row[part], reps) * n + other, minlength=len(shared))
        apart = differences[rows, None] + differences - 2 * shared.reshape(-1, n)
        both = size[rows, None] + size
        # |a & b| = (both - apart) / 2 and |a | b| = (both + apart) / 2
        x, y = np.nonzero(100 * (both - apart) >= percent * (both + apart))
        ends = np.unique(root[rows[x]] * n + root[y])
        for a, b in zip((ends // n).tolist(), (ends % n).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        waiting = waiting[root[waiting] != root[centre]]
    return ids[root]


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group of near-duplicates of every row: ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept`` marks that document.
    A text that is null or has no word has no shingles and stands alone; one with fewer than
    five words has its word sequence as its only shingle; repeated rows share a group; an
    empty table gives an empty result. Other columns are ignored.
    """
    sets = settled(described(docs))
    classes = settled(sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("member"), F.max("doc_id").alias("last"),
                                                                       F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    banded = classes.select("member", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("member").alias("leader"), F.max("member").alias("other"))
               .where("leader < other").select(F.col("band").alias("b"), "leader"))
    met = settled(banded.join(broadcast_if_small(settled(buckets)), F.col("band") == F.col("b"))
                  .groupBy("member").agg(F.collect_set("leader").alias("leaders")))
    linked = components(_verified(docs, met, classes, percent))

    changed = (classes.join(linked, F.col("member") == F.col("node"), "left").where("node is not null or member < last")
               .select(F.col("key").alias("k"), F.coalesce("component", "member").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sets.join(changed, F.col("key") == F.col("k"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def _verified(docs: DataFrame, met: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of the same candidate group, tested on their full shingle sets."""
    sizes = (met.join(classes.select(F.col("member").alias("m"), "n_shingles"), F.col("member") == F.col("m"))
             .select(F.explode("leaders").alias("l"), "n_shingles").groupBy("l").agg(F.sum("n_shingles").alias("n")))
    large = sizes.where(F.col("n") > BLOCK_SHINGLES).select("l", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))

    bound_batches()
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, hashes = shingle_sets(part.column("text"), SHINGLE_WORDS)
                packed = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column("member"), part.column("leaders"), pa.array(packed, pa.binary())], ["member", "leaders", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = (texts.join(broadcast_if_small(met), F.col("doc_id") == F.col("member")).select("member", "leaders", "text")
               .mapInArrow(to_sets, "member long, leaders array<long>, shingles binary")
               .select("member", "shingles", F.explode("leaders").alias("leader"))
               .join(broadcast_if_small(settled(large)), F.col("leader") == F.col("l"), "left"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("member"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("member")
        ids = group["member"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        root = group_links(ids, np.cumsum([0, *map(len, sets)]), np.concatenate(sets), percent)
        return pa.table({"a": ids, "b": root}).filter(pa.array(ids != root))

    return (members.select("member", "shingles", "leader", F.explode(pairs).alias("blocks"))
            .groupBy("leader", "blocks").applyInArrow(link, "a long, b long"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they are."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(broadcast_if_small(settled(dropped)), docs["doc_id"] == F.col("dropped"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 % of shared shingles."""
    return near_duplicate_groups(table(spark, root, "documents"), percent=85)
