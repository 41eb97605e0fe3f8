"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. A word enters as the mean of vectors
for the word itself and for its runs of three characters, so unseen forms of a known
insult are recognised. One gated network reads the window forwards, one backwards;
attention pools their states into the window's score. A text is toxic if any of its
windows is: its score is one minus the product of the windows' chances to be clean.
The network is trained in NumPy from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.quality import labelled_documents
from pluvio.llm.tables import bound_batches, fold, table
from pluvio.llm.wordbatch import slices, word_codes

WINDOW, STRIDE = 48, 24  # words
VECTOR, STATE, ATTENTION = 12, 8, 8
BUCKETS = 8192  # vectors for words and character runs, shared by hash
THRESHOLD = 0.5
#: Labelled documents of either kind that the network is fitted on, on average. Their texts are read whole, as a label holds for all of a text.
SAMPLE_DOCUMENTS = 3000
#: Bytes that their texts may take on average. Where they are longer, fewer documents are used.
SAMPLE_BYTES = 1 << 27
BLOCK = 2048  # windows worked on at once


def word_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character runs, as ``(offsets, buckets)``. Case and outer marks do not count."""
    bare = pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    whole = pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False) % BUCKETS
    framed = pc.binary_join_element_wise(*(pa.scalar(m, pa.large_string()) if m else bare.cast(pa.large_string()) for m in ("<", None, ">")), pa.scalar("", pa.large_string())).cast(pa.large_binary())
    offsets = np.frombuffer(framed.buffers()[1], np.int64)[framed.offset : framed.offset + len(framed) + 1]
    data = np.frombuffer(framed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    runs = data * np.uint32(0x9E3779B1)
    runs[1:] += data[:-1] * np.uint32(0x85EBCA77)
    runs[2:] += data[:-2] * np.uint32(0xC2B2AE3D)
    runs ^= runs >> np.uint32(15)
    buckets = (runs * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int64) % BUCKETS
    start = offsets[:-1] - offsets[0]  # a word's first two bytes begin no run; they hold the word itself, twice
    buckets[start] = buckets[start + 1] = whole
    return offsets - offsets[0], buckets


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of the texts whose words end at ``offsets``: ``(text, first word, words)``."""
    size = np.diff(offsets)
    each = np.maximum(1, -(-(size - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(size)), each)
    first = (np.arange(len(owner)) - (np.cumsum(each) - each)[owner]) * STRIDE
    return owner, offsets[:-1][owner] + first, np.minimum(WINDOW, size[owner] - first)


def positions(first: np.ndarray, size: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows' words, (words, windows), and a mask of those that belong to the window."""
    step = np.arange(WINDOW)[:, None]
    return np.minimum(first + step, words - 1), (step < size)[:, :, None].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Outer products of the last axes, summed over all others."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


class ToxicityNetwork:
    """The parameters, as a dict of arrays, with the forward pass, its gradients, and training."""

    def __init__(self, seed: int = 3) -> None:
        draw = lambda *shape, scale=0.3: np.random.default_rng(seed + len(shape) + shape[0]).normal(0, scale, shape).astype(np.float32)
        self.p = {"vectors": draw(BUCKETS, VECTOR), "pool": draw(2 * STATE, ATTENTION), "attend": draw(ATTENTION, 1),
                  "out": draw(2 * STATE, 1), "bias": np.full(1, -3, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": draw(VECTOR, 3 * STATE) * (1 if side == "f" else -1), f"start_{side}": np.zeros(3 * STATE, np.float32),
                       f"gates_{side}": draw(STATE, 2 * STATE), f"cand_{side}": draw(STATE, STATE)}

    def read(self, side: str, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every word, (words, windows, state), and what the gradients need. ``inputs`` and ``mask`` go by word first."""
        gates, cand = self.p[f"gates_{side}"], self.p[f"cand_{side}"]
        h, states, steps = np.zeros((inputs.shape[1], STATE), np.float32), np.empty((*inputs.shape[:2], STATE), np.float32), []
        for t in range(len(inputs)) if side == "f" else reversed(range(len(inputs))):
            zr = _sigmoid(inputs[t, :, : 2 * STATE] + h @ gates)
            z, r = zr[:, :STATE] * mask[t], zr[:, STATE:]
            c = np.tanh(inputs[t, :, 2 * STATE :] + (r * h) @ cand)
            steps.append((t, h, zr, c))
            h = states[t] = h + z * (c - h)
        return states, steps

    def pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Score of each window before the sigmoid, and the parts it is made of."""
        k = np.tanh(states @ self.p["pool"])
        weight = np.exp((k @ self.p["attend"]) - 50 * (1 - mask))
        weight /= weight.sum(axis=0)
        mean = (weight * states).sum(axis=0)
        return (mean @ self.p["out"] + self.p["bias"])[:, 0], mean, weight, k

    def window_scores(self, projected: dict[str, np.ndarray], codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Scores of windows given as word codes (words, windows), with the words' projected inputs for either side."""
        return self.pooled(np.concatenate([self.read(s, projected[s][codes], mask)[0] for s in "fb"], axis=2), mask)[0]

    def word_vectors(self, offsets: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.p["vectors"][buckets], offsets[:-1]) / np.diff(offsets)[:, None].astype(np.float32)

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {s: vectors @ self.p[f"in_{s}"] + self.p[f"start_{s}"] for s in "fb"}

    def clean_chances(self, projected: dict[str, np.ndarray], codes: np.ndarray, windows: tuple[np.ndarray, ...], texts: int) -> np.ndarray:
        """Logarithm of each text's chance to be clean, from all its windows."""
        owner, first, size = windows
        clean = np.zeros(texts)
        for k in range(0, len(owner), BLOCK):
            at, mask = positions(first[k : k + BLOCK], size[k : k + BLOCK], len(codes))
            logit = self.window_scores(projected, codes[at], mask)
            np.add.at(clean, owner[k : k + BLOCK], -np.logaddexp(0, logit.astype(np.float64)))
        return clean

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text, from all its windows; a text without words scores 0."""
        offsets, codes, words = word_codes(texts, lower=False)
        if not len(codes):
            return np.zeros(len(texts))
        projected = self.project(self.word_vectors(*word_parts(words)))
        clean = self.clean_chances(projected, codes, windows(offsets), len(texts))
        return np.where(np.diff(offsets) > 0, -np.expm1(clean), 0.0)

    def gradients(self, parts: tuple[np.ndarray, np.ndarray], codes: np.ndarray, mask: np.ndarray, owner: np.ndarray, label: np.ndarray, clean: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of the texts' scores. ``codes`` index the words of ``parts``.

        Where the windows are only some of the texts', ``clean`` has the texts' ``clean_chances``.
        """
        p, grad = self.p, {}
        vectors = self.word_vectors(*parts)
        projected, x = self.project(vectors), vectors[codes]
        read = {s: self.read(s, projected[s][codes], mask) for s in "fb"}
        states = np.concatenate([read[s][0] for s in "fb"], axis=2)
        logit, mean, weight, k = self.pooled(states, mask)
        if clean is None:
            clean = np.bincount(owner, -np.logaddexp(0, logit.astype(np.float64)), len(label))
        toxic = np.maximum(-np.expm1(clean), 1e-6)
        error = (_sigmoid(logit) * np.where(label > 0, -np.exp(clean) / toxic, 1.0)[owner] / len(label)).astype(np.float32)[:, None]
        grad["out"], grad["bias"] = mean.T @ error, error.sum(axis=0)
        dmean = error * p["out"].T
        dattend = weight * ((states - mean) * dmean).sum(axis=2, keepdims=True)
        dk = dattend * p["attend"].T * (1 - k * k)
        grad["attend"], grad["pool"] = _summed(k, dattend), _summed(states, dk)
        dstates = weight * dmean + dk @ p["pool"].T
        dx = np.zeros_like(x)
        for n, s in enumerate("fb"):
            gates, cand = p[f"gates_{s}"], p[f"cand_{s}"]
            dgates, dcand, dinputs = np.zeros_like(gates), np.zeros_like(cand), np.empty_like(projected[s], shape=(*codes.shape, 3 * STATE))
            dh = np.zeros_like(states[0, :, :STATE])
            for t, h, zr, c in reversed(read[s][1]):
                dh = dh + dstates[t, :, n * STATE : (n + 1) * STATE]
                z, r = zr[:, :STATE], zr[:, STATE:]
                masked = dh * mask[t]
                dc = masked * z * (1 - c * c)
                through = dc @ cand.T
                dzr = np.concatenate([masked * (c - h), through * h], axis=1) * zr * (1 - zr)
                dgates += h.T @ dzr
                dcand += (r * h).T @ dc
                dinputs[t] = np.concatenate([dzr, dc], axis=1)
                dh = dh - masked * z + through * r + dzr @ gates.T
            grad |= {f"gates_{s}": dgates, f"cand_{s}": dcand, f"start_{s}": dinputs.sum(axis=(0, 1)), f"in_{s}": _summed(x, dinputs)}
            dx += dinputs @ p[f"in_{s}"].T
        offsets, buckets = parts
        dwords = np.zeros_like(vectors)
        np.add.at(dwords, codes.ravel(), dx.reshape(-1, VECTOR))
        dwords /= np.diff(offsets)[:, None]
        grad["vectors"] = np.zeros_like(p["vectors"])
        np.add.at(grad["vectors"], buckets, np.repeat(dwords, np.diff(offsets), axis=0))
        return grad

    def batch_gradients(self, offsets: np.ndarray, codes: np.ndarray, parts: tuple[np.ndarray, np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients from all windows of the texts, in blocks, so that long texts take no more memory."""
        owner, first, size = windows(offsets)
        clean = None
        if len(owner) > BLOCK:
            clean = self.clean_chances(self.project(self.word_vectors(*parts)), codes, (owner, first, size), len(label))
        total = {}
        for k in range(0, len(owner), BLOCK):
            at, mask = positions(first[k : k + BLOCK], size[k : k + BLOCK], len(codes))
            for name, g in self.gradients(parts, codes[at], mask, owner[k : k + BLOCK], label, clean).items():
                total[name] = total[name] + g if name in total else g
        return total

    def fit(self, texts: pa.Array, label: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.03, seed: int = 4) -> None:
        """Adam over random batches, a quarter of whose texts are toxic."""
        random, kinds = np.random.default_rng(seed), [np.flatnonzero(label == k) for k in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([random.choice(k, n) for k, n in zip(kinds, (batch - batch // 4, batch // 4))])
            offsets, codes, words = word_codes(texts.take(pa.array(rows)), lower=False)
            for k, g in self.batch_gradients(offsets, codes, word_parts(words), label[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def train(labelled: DataFrame, label: str, documents: int = SAMPLE_DOCUMENTS) -> ToxicityNetwork | None:
    """Fit on about ``documents`` rows of ``labelled`` with each label, 0 and 1; None where one of them is missing."""
    labelled = labelled.where(F.col(label).isNotNull() & F.coalesce("text", F.lit("")).rlike(r"\S"))
    sizes = {r[0]: (r[1], r[2]) for r in labelled.groupBy(label).agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).collect()}
    if not {0, 1} <= set(sizes):
        return None
    shares = {value: min(1.0, documents / rows) for value, (rows, _) in sizes.items()}
    fits = min(1.0, SAMPLE_BYTES / sum(shares[value] * size for value, (_, size) in sizes.items()))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    part = F.when(F.col(label) == 1, F.lit(shares[1] * fits)).otherwise(F.lit(shares[0] * fits))
    sample = labelled.where(draw < part).select("text", label).toPandas()
    sample = sample[sample["text"].str.strip() != ""].sort_values(["text", label], ignore_index=True)  # one order, whatever the partitioning
    if sample[label].nunique() < 2:
        return None
    network = ToxicityNetwork()
    network.fit(pa.array(sample["text"], pa.string()), sample[label].to_numpy())
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork | None, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the chance, from 0 to 1, that a text is toxic. It replaces a column of that name.

    Every window of every text is read. A text that is null or has no words scores 0, as does every text without a network.
    """
    if network is None:
        return docs.withColumn(name, F.lit(0.0))

    bound_batches()
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]), "text")
            yield pa.array(np.concatenate([np.zeros(0), *(network.score(p.column(0)) for p in parts)]), pa.float64())

    return docs.withColumn(name, scored(F.col(f"`{text}`")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from training."""
    docs = table(spark, root, "documents")
    held_out = fold(folds=5) == 0
    network = train(labelled_documents(docs.where(~held_out), table(spark, root, "labels"), "toxic", SAMPLE_DOCUMENTS, balanced=True), "toxic")
    return (score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), network).drop("text")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
