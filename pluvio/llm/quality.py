"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded from its
character statistics, a gated attention layer weighs the passages, and the
weighted mean of their encodings is scored. The attention weights are learned from
document labels alone, so a document can fail for one bad stretch without anyone
having marked it. Only character statistics are read, never language, source or id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, fold, table
from pluvio.llm.wordbatch import slices
from pluvio.session import settled

PASSAGE = 800  # bytes of a passage
THRESHOLD = 0.7
#: Labelled documents that the model is fitted on, on average, and the bytes that their encoded passages may take.
#: Where they take more, fewer documents are used; those are still read whole.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 1 << 28


def _kinds() -> np.ndarray:
    """Kind of each byte: lower case, upper case, digit, space, line break, non-ASCII, or one of the marks."""
    kinds = np.full(256, 6)
    kinds[ord("a") : ord("z") + 1], kinds[ord("A") : ord("Z") + 1], kinds[ord("0") : ord("9") + 1] = 0, 1, 2
    kinds[[9, 32]], kinds[[10, 13]], kinds[128:] = 3, 4, 5
    for k, marks in enumerate([".", ",;:", "!?", "'\"()-", "|/\\<>=_[]{}"]):
        kinds[[ord(m) for m in marks]] = 7 + k
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
FEATURES = N_KINDS**2 + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character statistics of every passage of every text: ``(owner, features)``.

    A passage is ``PASSAGE`` bytes, the last one of a text what remains. Its features
    are the shares of pairs of neighbouring character kinds, the share of bytes that
    repeat the one before, how few different byte triples it has, and its length. An
    empty or null text has one empty passage.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if texts.buffers()[2] else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    parts = np.maximum(1, -(-sizes // PASSAGE))
    owner = np.repeat(np.arange(len(texts)), parts)
    first = np.cumsum(parts) - parts
    nth = np.arange(len(owner)) - first[owner]
    start = offsets[:-1][owner] - offsets[0] + nth * PASSAGE
    length = np.minimum(PASSAGE, sizes[owner] - nth * PASSAGE)
    passage = np.repeat(np.arange(len(owner)), length)
    features = np.zeros((len(owner), FEATURES), np.float32)
    if len(data) > 1:
        kind = KINDS[data]
        pair = kind * N_KINDS + np.append(kind[1:], kind[-1])
        features[:, : N_KINDS**2] = np.bincount(passage * N_KINDS**2 + pair, minlength=len(owner) * N_KINDS**2).reshape(len(owner), -1)
        same = np.append(data[1:] == data[:-1], False)
        features[:, -3] = np.bincount(passage, same, minlength=len(owner))
        # different byte triples, counted by marking their hashes
        wide = data.astype(np.uint32)
        triple = wide * np.uint32(40503) + np.append(wide[1:], 0) * np.uint32(2654435) + np.append(wide[2:], [0, 0]) * np.uint32(805459861)
        seen = np.zeros(len(owner) * 1024, bool)
        seen[passage * 1024 + (triple >> np.uint32(16)) % np.uint32(1024)] = True
        features[:, -2] = seen.reshape(len(owner), 1024).sum(axis=1)
    features[:, :-1] /= np.maximum(length, 1)[:, None]
    features[:, : N_KINDS**2] = np.sqrt(features[:, : N_KINDS**2])
    features[:, -1] = length / PASSAGE
    return owner, features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document scorer, all as plain arrays."""

    encode: np.ndarray  # (features + 1, width): the last row is the bias
    gate_tanh: np.ndarray  # (width, attention)
    gate_open: np.ndarray
    attend: np.ndarray  # (attention,)
    score: np.ndarray  # (width + 1,)

    @classmethod
    def start(cls, width: int = 24, attention: int = 12, seed: int = 0) -> AttentionModel:
        draw = np.random.default_rng(seed).normal
        return cls(draw(0, 0.3, (FEATURES + 1, width)), draw(0, 0.3, (width, attention)), draw(0, 0.3, (width, attention)),
                   draw(0, 0.3, attention), np.zeros(width + 1))

    def parameters(self) -> list[np.ndarray]:
        return [self.encode, self.gate_tanh, self.gate_open, self.attend, self.score]

    def forward(self, owner: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """``owner`` numbers the documents from 0 without gaps, in order."""
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        h = np.tanh(features @ self.encode[:-1] + self.encode[-1])
        t, g = np.tanh(h @ self.gate_tanh), _sigmoid(h @ self.gate_open)
        raw = (t * g) @ self.attend
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        z = np.add.reduceat(weight[:, None] * h, starts, axis=0)
        return _sigmoid(z @ self.score[:-1] + self.score[-1]), z, weight, h, t, g

    def gradients(self, owner: np.ndarray, features: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        p, z, weight, h, t, g = self.forward(owner, features)
        error = (p - label) / len(label)
        dz = error[:, None] * self.score[:-1]
        dh = weight[:, None] * dz[owner]
        draw = weight * ((h - z[owner]) * dz[owner]).sum(axis=1)
        dt, dg = draw[:, None] * self.attend * g * (1 - t * t), draw[:, None] * self.attend * t * g * (1 - g)
        dh = (dh + dt @ self.gate_tanh.T + dg @ self.gate_open.T) * (1 - h * h)
        return [np.vstack([features.T @ dh, dh.sum(axis=0)]), h.T @ dt, h.T @ dg, (t * g).T @ draw, np.append(z.T @ error, error.sum())]

    def fit(self, owner: np.ndarray, features: np.ndarray, label: np.ndarray, steps: int = 1500, rate: float = 0.01, batch: int = 128, seed: int = 1) -> None:
        """About ``steps`` steps of Adam over shuffled batches of whole documents."""
        epochs = -(-steps // -(-len(label) // batch))
        random, edges = np.random.default_rng(seed), np.searchsorted(owner, np.arange(len(label) + 1))
        mean, square, step = [0.0] * 5, [0.0] * 5, 0
        for epoch in range(epochs):
            order = random.permutation(len(label))
            for k in range(0, len(order), batch):
                docs, step = order[k : k + batch], step + 1
                rows = np.concatenate([np.arange(edges[d], edges[d + 1]) for d in docs])
                bag = np.repeat(np.arange(len(docs)), edges[docs + 1] - edges[docs])
                for i, (w, d) in enumerate(zip(self.parameters(), self.gradients(bag, features[rows], label[docs]))):
                    d = d + 1e-5 * w
                    mean[i], square[i] = 0.9 * mean[i] + 0.1 * d, 0.99 * square[i] + 0.01 * d * d
                    w -= rate * (1 - epoch / epochs) * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)


def train(labelled: DataFrame, label: str, documents: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fit on about ``documents`` rows of ``labelled`` with a non-null label (0 or 1), or return None if there are none.

    Every passage of their texts counts, as the label holds for all of them. Passages are
    encoded where the texts are, and ``SAMPLE_BYTES`` bounds what reaches the driver.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    rows = labelled.count()
    if not rows:
        return None
    draw = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1_000_003)) / 1_000_003
    share = min(1.0, documents / rows)
    sample = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col(label).cast("double").alias("label"), draw.alias("draw")).where(F.col("draw") < share)

    bound_batches()
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, features = passage_features(part.column("text"))
                edges = np.searchsorted(owner, np.arange(part.num_rows + 1))
                packed = [features[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "draw": part.column("draw"), "features": packed})

    bags = settled(sample.mapInArrow(encoded, "label double, draw double, features binary"))
    size = bags.agg(F.sum(F.length("features"))).first()[0] or 0
    if size > SAMPLE_BYTES:
        bags = bags.where(F.col("draw") < share * SAMPLE_BYTES / size)
    bags = bags.toPandas()
    if bags.empty:
        return None
    bags = bags.sort_values(["label", "features"], ignore_index=True)  # one order, whatever the partitioning
    each = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in bags["features"]]
    model = AttentionModel.start()
    model.fit(np.repeat(np.arange(len(each)), [len(e) for e in each]), np.vstack(each), bags["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the chance, from 0 to 1, that a document is good. It replaces a column of that name.

    Every passage of every text is read. A null text scores as an empty one; without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.5))

    bound_batches()
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]), "text")
            yield pa.array(np.concatenate([np.zeros(0), *(model.forward(*passage_features(p.column(0)))[0] for p in parts)]), pa.float64())

    return docs.withColumn(name, scored(F.coalesce(F.col(f"`{text}`"), F.lit(""))))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, documents: int, balanced: bool = False) -> DataFrame:
    """``text`` and ``label`` of about ``documents`` labelled documents; of so many with each label where ``balanced``.

    The labels are sampled before they meet the texts, so they are few enough to go to every task
    and no text has to move.
    """
    marks = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("marked"), F.col(label).alias("_label"))
    sizes = {r[0]: r[1] for r in marks.groupBy("_label").count().collect()}
    share = lambda value: min(1.0, documents / (sizes[value] if balanced else sum(sizes.values())))
    wanted = F.create_map(*[F.lit(x) for value in sizes for x in (value, share(value))])[F.col("_label")] if sizes else F.lit(0.0)
    sample = marks.where(F.pmod(F.xxhash64("marked"), F.lit(1_000_003)) / 1_000_003 < wanted)
    return docs.join(F.broadcast(sample), docs["doc_id"] == F.col("marked")).select(docs["text"], F.col("_label").alias(label))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out from training."""
    docs = table(spark, root, "documents")
    held_out = fold(folds=4) == 2
    model = train(labelled_documents(docs.where(~held_out), table(spark, root, "labels"), "quality", SAMPLE_DOCUMENTS), "quality")
    return (score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
