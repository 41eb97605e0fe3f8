"""Byte-level BPE: a streaming encoder with bounded lookahead, and an incremental decoder.

A text is cut into pieces (words with their leading space, numbers, runs of
punctuation or white space), and a piece's bytes are merged pair by pair in the
order of the merge list. Most pieces are short and repeat, so their tokens are
remembered. A piece of any length is encoded in constant memory: later bytes can
change only a limited stretch of the tokens before them, whose length follows
from the merge list (``lookahead``). Tokens further back are final and leave the
buffer at once.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, table

PIECE = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WINDOW = 1 << 16  # characters whose pieces are held at a time
MEMO = 250_000  # pieces whose tokens a task remembers
DIRECT = 64  # bytes up to which a piece is merged at once


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 upward, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Tokens and merges by id; small enough to ship to every task."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]  # left, right, merged id, in order of priority
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, ids = byte_letters(), stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for word, i in ids.items():
            tokens[i] = bytes(letters[c] for c in word)
        for word, i in special.items():
            tokens[i] = word.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


def lookahead(vocabulary: Vocabulary) -> int:
    """How many bytes back from the end of a piece's known part later bytes can still change its tokens.

    Compare merging a text with merging the same text continued. They differ only
    right of some token boundary. The merge (a, b) moves that boundary left, by the
    length of a, when b starts at it in one of the two texts only. For that, b must
    have been built from what the previous move left there: the left part of an
    earlier merge. So the moves form a chain with rising priorities, in which the
    left part of each merge stands on the left edge of the next one's right part.
    The longest such chain bounds the change.
    """
    made = {new: (a, b) for a, b, new in vocabulary.merges}
    reach: dict[int, int] = {}  # by left part: longest chain that ends in a merge with it
    for a, b, _ in vocabulary.merges:
        before, edge = reach.get(b, 0), b
        while edge in made:
            edge = made[edge][0]
            before = max(before, reach.get(edge, 0))
        reach[a] = max(reach.get(a, 0), len(vocabulary.tokens[a]) + before)
    return max(reach.values(), default=0)


class Encoder(dict):
    """Token ids of a text, as packed little-endian 32-bit integers. As a dict: those of known pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.size = [len(t) for t in vocabulary.tokens]
        self.byte = [0] * 256
        for i, token in enumerate(vocabulary.tokens):
            if len(token) == 1 and i not in vocabulary.special.values():
                self.byte[token[0]] = i
        self.rank = {(a, b): k for k, (a, b, _) in enumerate(vocabulary.merges)}
        self.merged = [new for _, _, new in vocabulary.merges]
        self.lookahead = lookahead(vocabulary)
        self.special = {word: struct.pack("<I", i) for word, i in vocabulary.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > DIRECT:
            return b"".join(self.stream(data))
        if len(self) >= MEMO:
            self.clear()
        ids = self.merge(data)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short run of bytes: the merge with the best priority first, leftmost first."""
        ids, rank, none = [self.byte[b] for b in data], self.rank, len(self.merged)
        ranks = [rank.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            ids[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank.get((ids[at], ids[at + 1]), none)
            if at:
                ranks[at - 1] = rank.get((ids[at - 1], ids[at]), none)
        return ids

    def stream(self, data: bytes) -> Iterator[bytes]:
        """Tokens of a run of bytes of any length, each emitted once no later byte can change it."""
        start, step = 0, self.lookahead + 4 * DIRECT
        while start < len(data):
            end = min(start + step, len(data))
            ids, stable, kept = self.merge(data[start:end]), end - self.lookahead, 0
            if end == len(data):
                kept = len(ids)
            else:
                while start + self.size[ids[kept]] <= stable:
                    start += self.size[ids[kept]]
                    kept += 1
                if not kept:  # one token fills the buffer: look further ahead
                    step *= 2
                    continue
            yield struct.pack(f"<{kept}I", *ids[:kept])
            if end == len(data):
                return

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of a text, window by window. Special tokens are recognised where they are written out."""
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                yield self.special[part]
            else:
                yield from (b"".join(map(self.__getitem__, found)) for found in pieces(part))


def pieces(text: str) -> Iterator[list[str]]:
    """The pieces of a text, a bounded number at a time."""
    at = 0
    while at < len(text):
        found = PIECE.findall(text, at, at + WINDOW)
        if at + WINDOW < len(text):  # the last ones depend on what follows the window
            found = found[:-3] or [PIECE.match(text, at)[0]]
        yield found
        at += sum(map(len, found))


def decode(tokens: list[bytes], ids: bytes) -> Iterator[str]:
    """Text of packed token ids, block by block; a character may begin in one token and end in another."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, "<u4")
    for k in range(0, len(numbers), WINDOW):
        yield state.decode(b"".join(map(tokens.__getitem__, numbers[k : k + WINDOW].tolist())))
    yield state.decode(b"", final=True)


def encode_column(text: F.Column, vocabulary: Vocabulary) -> F.Column:
    """Token ids of a text column as a binary column of little-endian 32-bit integers; no ids for a null text."""
    bound_batches()
    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pa.array((b"".join(encoder.encode(t.as_py() or "")) for t in texts), pa.binary(), size=len(texts))

    return encoded(text)


def decode_column(ids: F.Column, vocabulary: Vocabulary) -> F.Column:
    """Text of a binary column of token ids; special tokens are written out; null stays null."""
    tokens = vocabulary.tokens

    bound_batches()
    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array((None if p.as_py() is None else "".join(decode(tokens, p.as_py())) for p in packed), pa.string(), size=len(packed))

    return decoded(ids)


def round_trip_column(text: F.Column, vocabulary: Vocabulary) -> F.Column:
    """Token ids of a text column with the text decoded from them, as ``struct<ids, text>``, in one pass through Python."""
    bound_batches()
    @F.arrow_udf("struct<ids: binary, text: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids = pa.array((b"".join(encoder.encode(t.as_py() or "")) for t in texts), pa.binary(), size=len(texts))
            back = pa.array(("".join(decode(vocabulary.tokens, i.as_py())) for i in ids), pa.string(), size=len(ids))
            yield pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    return coded(text)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids) and ``n_tokens``, which replace columns of those names.

    The vocabulary file is read once, where the job is started. A null or empty text
    has no tokens; repeated rows are encoded alike; an empty table gives an empty result.
    """
    ids = encode_column(F.col(f"`{text}`"), Vocabulary.read(path or vocabulary_path()))
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = round_trip_column(F.col("text"), Vocabulary.read(vocabulary_path()))
    return (table(spark, root, "documents").select("doc_id", coded.alias("coded"))
            .select("doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256")))
