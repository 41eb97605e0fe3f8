"""Document fingerprints: Merkle trees over sections and paragraphs, with phrases as leaves.

Paragraphs are lines; a section ends at a blank line or at a paragraph whose own
digest says so, so an edit moves no boundary elsewhere. Digests of paragraphs make up
those of sections, and these the root: equal roots mean equal texts, and walking down
the differing branches only locates an edit. A paragraph's leaves are phrases of about a
dozen bytes, cut where the bytes themselves say so. A fingerprint is the root and the
smallest leaf digests, which estimate how much two texts share. The digests of the
sections are kept beside it, so that two deliveries of a corpus can be compared without their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, table
from pluvio.llm.wordbatch import mix64, slices

SKETCH = 64  # phrase digests in a fingerprint
PHRASE = 12  # mean bytes of a phrase
SECTION = 8  # mean paragraphs of a section without blank lines


class Section(NamedTuple):
    digest: bytes
    first: int  # number of its first paragraph
    paragraphs: list[bytes]


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def tree(text: str) -> tuple[bytes, list[Section]]:
    """Root digest and sections of a text."""
    sections, open_, first = [], [], 0
    lines = text.encode().split(b"\n")
    for k, line in enumerate(lines):
        open_.append(_digest(line))
        if not line.strip() or open_[-1][0] % SECTION == 0 or k == len(lines) - 1:
            sections.append(Section(_digest(b"".join(open_)), first, open_))
            open_, first = [], k + 1
    return _digest(b"".join(s.digest for s in sections)), sections


def lost_paragraphs(these: list[Section], those: list[Section]) -> list[int]:
    """Numbers of the paragraphs of one tree that the other lacks; equal branches are not entered."""
    kept = {s.digest for s in those}
    there = {p for s in those for p in s.paragraphs}
    return [s.first + k for s in these if s.digest not in kept for k, p in enumerate(s.paragraphs) if p not in there]


def edited_paragraphs(old: str, new: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs that only the old, and only the new text has."""
    (a, before), (b, after) = tree(old), tree(new)
    return ([], []) if a == b else (lost_paragraphs(before, after), lost_paragraphs(after, before))


def phrase_sketches(texts: pa.Array) -> list[np.ndarray]:
    """The ``SKETCH`` smallest different phrase digests of each text, in order."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if texts.buffers()[2] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return [np.zeros(0, np.uint32)] * len(texts)
    # a phrase ends with its paragraph, and after a byte where the hash of the last four is a multiple of PHRASE
    wide = data.astype(np.uint32)
    window = wide.copy()
    for back, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), 1):
        window[back:] += wide[:-back] * np.uint32(factor)
    window ^= window >> np.uint32(15)
    window *= np.uint32(0x2C1B3C6D)
    ends = (window >> np.uint32(8)) % np.uint32(PHRASE) == 0
    first = offsets[:-1][np.diff(offsets) > 0]
    for k in range(3):  # where the window would reach into the text before
        ends[np.minimum(first + k, len(data) - 1)] = False
    ends |= data == ord("\n")
    starts = np.append(True, ends[:-1])
    starts[first] = True
    at = np.flatnonzero(starts)
    place = np.arange(len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    digest = mix64(np.add.reduceat(mix64(data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8))), at)) >> np.uint64(32)
    owner = np.searchsorted(offsets, at, "right") - 1
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | digest)
    owner = (keys >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [(keys[a : min(b, a + SKETCH)] & np.uint64(0xFFFFFFFF)).astype(np.uint32) for a, b in zip(edges, edges[1:])]


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprinted texts have in common; 1 for equal roots."""
    (root, own), (other_root, other) = a.split(":"), b.split(":")
    if root == other_root:
        return 1.0
    own, other = ({s[k : k + 8] for k in range(0, len(s), 8)} for s in (own, other))
    smallest = sorted(own | other)[:SKETCH]
    both = own & other
    return sum(s in both for s in smallest) / max(len(smallest), 1)


def fingerprinted_trees(texts: list[str]) -> list[tuple[str, list[Section]]]:
    """Fingerprint and sections of each text: the root in hexadecimal, a colon, and the leaf digests of 8 digits each."""
    trees = [tree(t) for t in texts]
    return [(f"{root.hex()}:{s.astype('>u4').tobytes().hex()}", sections) for (root, sections), s in zip(trees, phrase_sketches(pa.array(texts, pa.large_string())))]


def fingerprints(texts: list[str]) -> list[str]:
    return [f for f, _ in fingerprinted_trees(texts)]


SECTIONS = "array<struct<digest:string,paragraph:int>>"


def branches(trees: list[list[Section]]) -> pa.Array:
    """The sections of each text as a column of their digests and the numbers of their first paragraphs."""
    sections = [s for t in trees for s in t]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, trees)]), pa.int32()), pa.StructArray.from_arrays(
        [pa.array([s.digest.hex() for s in sections], pa.string()), pa.array([s.first for s in sections], pa.int32())], ["digest", "paragraph"]))


def fingerprint_column(text: F.Column) -> F.Column:
    """Fingerprint and sections of each text of a column, as a struct; a null text has those of an empty one."""
    bound_batches()
    @F.arrow_udf(f"fingerprint string, sections {SECTIONS}")
    def fingerprinted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]), "text")
            found = [f for p in parts for f in fingerprinted_trees([t or "" for t in p.column(0).to_pylist()])]
            yield pa.StructArray.from_arrays([pa.array([f for f, _ in found], pa.string()), branches([t for _, t in found])], ["fingerprint", "sections"])

    return fingerprinted(text)


def changed_sections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where two deliveries of a corpus differ: ``(doc_id, paragraph, is_new)``, by their fingerprints alone.

    Both have ``doc_id``, ``fingerprint`` and ``sections``. Each row is a section that only the earlier or
    only the later delivery of its document has, by the number of its first paragraph. Documents with equal
    roots are left out before their sections are compared. One that only one delivery holds is listed with
    all its sections, and so is one without an id. Repeated rows count once.
    """
    def only(these: DataFrame, those: DataFrame, is_new: bool) -> DataFrame:
        differing = these.join(those, ["doc_id", "fingerprint"], "left_anti").select("doc_id", F.inline("sections"))
        return (differing.join(those.select("doc_id", F.inline("sections")), ["doc_id", "digest"], "left_anti")
                .select("doc_id", "paragraph", F.lit(is_new).alias("is_new")).distinct())

    return only(before, after, False).unionByName(only(after, before, True))


def beside_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in partitions that hold, after each document, the next one in descending order of id.

    Ids are cut into ranges; each range is followed by a copy (``guest``) of the document
    that comes after its last one, and the last range by one of the very first document.
    Within a range, rows are sorted. Repeated ids follow each other in the order of their texts.
    """
    ids = docs.select("doc_id")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (ids.repartitionByRange(parts, F.desc("doc_id")).groupBy(F.spark_partition_id().alias("part"))
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy(F.desc("high")).collect())
    highs = np.array([r["high"] for r in ranges], np.int64)

    @F.arrow_udf("array<int>")
    def placed(doc_ids: pa.Array) -> pa.Array:
        found = doc_ids.to_numpy(zero_copy_only=False)
        own = len(highs) - 1 - np.searchsorted(highs[::-1], found, "left")
        host = np.where(highs[own] == found, (own - 1) % len(highs), -1)
        return pa.array([[a] if b < 0 else [a, -1 - b] for a, b in zip(own.tolist(), host.tolist())], pa.list_(pa.int32()))

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), placed("doc_id").alias("places"))
            .select("doc_id", "text", F.explode("places").alias("place"))
            .select("doc_id", "text", (F.col("place") < 0).alias("guest"), F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("range"))
            .repartitionById(parts, F.col("range")).sortWithinPartitions("range", "guest", F.desc("doc_id"), "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, of the document with its last third replaced, how alike they are, and where they differ.

    The last ``floor(n_chars / 3)`` characters give way to the first as many of the next document
    in descending order of ``doc_id``; the first document follows the last. ``sections`` holds the
    branches of the document's tree, ``edited_at`` the numbers of the paragraphs that the edit removed
    or altered, found by walking down differing branches. A null text counts
    as empty; a single document is its own neighbour; an empty table gives an empty result.
    """
    bound_batches()
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, str, bool, int]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                rows = waiting + list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "guest", "range"))))
                pairs = [k for k in range(len(rows) - 1) if not rows[k][2] and rows[k][3] == rows[k + 1][3]]
                edited = [rows[k][1][: len(rows[k][1]) - len(rows[k][1]) // 3] + rows[k + 1][1][: len(rows[k][1]) // 3] for k in pairs]
                own, new = fingerprinted_trees([r[1] for r in rows]), fingerprinted_trees(edited)
                waiting = rows[-1:]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([rows[k][0] for k in pairs], pa.int64()), "n_chars": pa.array([len(rows[k][1]) for k in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    "fingerprint": pa.array([own[k][0] for k in pairs], pa.string()), "edited_fingerprint": pa.array([f for f, _ in new], pa.string()),
                    "near_edited": pa.array([likeness(own[k][0], f) for k, (f, _) in zip(pairs, new)], pa.float64()),
                    "near_next": pa.array([likeness(own[k][0], own[k + 1][0]) for k in pairs], pa.float64()),
                    "sections": branches([own[k][1] for k in pairs]),
                    "edited_at": pa.array([lost_paragraphs(own[k][1], t) for k, (_, t) in zip(pairs, new)], pa.list_(pa.int32()))})

    return beside_next(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                                 f"near_edited double, near_next double, sections {SECTIONS}, edited_at array<int>")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(table(spark, root, "documents"))
