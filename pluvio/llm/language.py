"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``order`` bytes. A byte costs
``-log2`` of its probability after the longest context that the tree knows; one
not seen there costs the context's escape probability on top of its cost after
the next shorter context, down to a uniform choice among 256 bytes (escape
method C, without exclusions). A text's language is the one whose frozen tree
codes it in the fewest bits. Statistics come from a bounded sample of labelled
documents; every byte of every text is coded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, fold, table
from pluvio.llm.wordbatch import slices

ORDER = 4
#: Labelled documents of each language that the trees are built from, on average.
SAMPLE_PER_LANGUAGE = 400
#: Contexts of all trees together: the most frequent ones are kept, and all of them where there are no more.
CONTEXTS = 25_000
UNDETERMINED = "und"


def context_counts(sample: DataFrame, order: int = ORDER) -> pd.DataFrame:
    """Occurrences of every byte string of 1 to ``order + 1`` bytes per language: ``(lang, size, gram, n)``.

    ``gram`` packs the bytes into an integer, the last byte lowest.
    """
    bound_batches()
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                data = np.frombuffer("\n".join(texts).encode(), np.uint8).astype(np.int64)
                for size in range(1, min(order + 1, len(data)) + 1):
                    gram = sum(data[k : len(data) - size + 1 + k] << (8 * (size - 1 - k)) for k in range(size))
                    grams, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "size": np.full(len(grams), size, np.int32), "gram": grams, "n": n.astype(np.int64)})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, size int, gram long, n long")
    counts = counts.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    return counts.toArrow().to_pandas(strings_to_categorical=True, self_destruct=True)


@dataclass
class ContextTrees:
    """The languages' trees over one shared set of contexts.

    ``child[node, byte]`` is the node of a context extended by one earlier byte, or
    0 if there is none; ``bits[node, byte]`` holds each language's code length.
    """

    languages: list[str]
    symbol: np.ndarray  # byte -> column, bytes never seen share column 0
    child: np.ndarray
    bits: np.ndarray
    order: int

    @classmethod
    def build(cls, counts: pd.DataFrame, order: int = ORDER, contexts: int = CONTEXTS) -> ContextTrees:
        languages = sorted(counts["lang"].unique())
        seen = np.sort(counts.loc[counts["size"] == 1, "gram"].unique())
        symbol = np.zeros(256, np.int64)
        symbol[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1
        code = {lang: k for k, lang in enumerate(languages)}
        tables = {size: part for size, part in counts.groupby("size")}
        nodes, parents, children = {(0, 0): 0}, [0], []
        totals = counts[counts["size"] <= order].groupby(["size", "gram"])["n"].sum().sort_index()
        kept = totals.iloc[np.argsort(-totals.to_numpy(), kind="stable")[:contexts]].sort_index()  # of equals, the shorter first
        for size in range(1, order + 1):
            for gram in kept.loc[[size]].index.get_level_values("gram").tolist() if size in kept.index.get_level_values("size") else []:
                shorter = gram & ((1 << 8 * (size - 1)) - 1)
                parent = nodes.get((size - 1, shorter))
                if parent is not None:
                    nodes[size, gram] = len(parents)
                    children.append((parent, symbol[gram >> 8 * (size - 1)], len(parents)))
                    parents.append(parent)
        child = np.zeros((len(parents), width), np.int32)
        for parent, column, node in children:
            child[parent, column] = node
        found = np.zeros((len(parents), width, len(languages)), np.float32)
        for size in range(order + 1):
            part = tables.get(size + 1, counts.iloc[:0])
            at = np.array([nodes.get((size, g), -1) for g in (part["gram"].to_numpy() >> 8).tolist()], np.int64)
            known = at >= 0
            last = symbol[part["gram"].to_numpy() & 255]
            np.add.at(found, (at[known], last[known], part["lang"].map(code).to_numpy()[known]), part["n"].to_numpy()[known])
        chance = np.empty_like(found)
        for node, parent in enumerate(parents):  # parents come first
            below = chance[parent] if node else np.full((width, len(languages)), 1 / 256)
            total, kinds = found[node].sum(axis=0), (found[node] > 0).sum(axis=0)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            chance[node] = np.where(found[node] > 0, found[node] / np.maximum(total + kinds, 1), escape * below)
        bits = np.negative(np.log2(chance, out=chance), out=chance)
        return cls(languages, symbol, child, bits, order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's tree needs for each text: an array (texts, languages)."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        column = self.symbol[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.zeros(0, np.int64)
        offsets = offsets - offsets[0]
        total = np.zeros((len(texts), len(self.languages)))
        block = 1 << 18
        for low in range(0, len(column), block):  # bounds the work space for long texts
            high = min(low + block, len(column))
            at = np.arange(low, high)
            owner = np.searchsorted(offsets, at, "right") - 1
            first, node, alive = offsets[owner], np.zeros(high - low, np.int64), np.ones(high - low, bool)
            for back in range(1, self.order + 1):
                alive &= at - back >= first
                deeper = self.child[node, column[np.maximum(at - back, 0)]]
                alive &= deeper > 0
                node = np.where(alive, deeper, node)
            bits = self.bits[node, column[low:high]]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            np.add.at(total, owner[starts], np.add.reduceat(bits, starts, axis=0, dtype=np.float64))
        return total


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, order: int = ORDER) -> ContextTrees | None:
    """Trees from the non-null ``text`` and ``lang`` of ``labelled``, or None if there is no such row.

    About ``per_language`` documents of each language are drawn by a hash of their text, and read whole.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < part).select("lang", "text")
    return ContextTrees.build(context_counts(sample, order), order)


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``score`` is the predicted language's share when the languages are weighed by
    the probability they give the text, evened out to one byte in eight, since
    neighbouring bytes are far from independent evidence. A text that is null or has
    no letter is ``und`` with score 0, as is every text when there are no trees.
    """
    if trees is None:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))

    bound_batches()
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for part in slices(pa.record_batch([texts], ["text"]), "text"):
                bits = trees.code_lengths(part.column(0)) / 8
                share = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                names.extend(trees.languages[k] for k in bits.argmin(axis=1))
                scores.extend(1 / share.sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    source = F.col(f"`{text}`")
    has_letter = F.coalesce(source.rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumn("_guess", predicted(F.when(has_letter, source).otherwise("")))
    return (guess.withColumn("lang_pred", F.when(has_letter, F.col("_guess.lang")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(has_letter, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from the statistics."""
    docs = table(spark, root, "documents")
    held_out = fold(folds=4) == 2
    return (identify(docs.select("doc_id", "text", held_out.alias("held_out")), train(docs.where(~held_out)))
            .select("doc_id", "held_out", "lang_pred", "score"))
