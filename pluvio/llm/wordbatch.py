"""Words and word shingles of whole Arrow batches, as NumPy arrays.

A word is a run of characters other than space, tab and the other ASCII line
and page breaks; case is folded for A-Z only. Everything here works on one
Arrow batch inside a task, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _MIX1
    x ^= x >> np.uint64(27)
    x *= _MIX2
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(sizes) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def word_codes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text as codes into a dictionary.

    Returns ``(offsets, codes, dictionary)``: text ``i`` has the words
    ``dictionary[codes[offsets[i]:offsets[i + 1]]]``. A null text has none.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)  # before the cast: PyArrow misplaces the texts of a slice cast first
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    offsets = words.offsets.to_numpy().astype(np.int64)
    flat = words.flatten()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(pc.binary_length(flat), 0)
    if not pc.all(filled).as_py() and len(flat):
        kept = filled.to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        flat = flat.filter(filled)
    coded = flat.dictionary_encode()
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_hashes(dictionary: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct words, the same on every machine."""
    return pd.util.hash_array(dictionary.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint64)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    Returns ``(offsets, hashes)``. A text with fewer words has its whole word
    sequence as one shingle; a text without words has an empty set.
    """
    offsets, codes, dictionary = word_codes(texts)
    n = np.diff(offsets)
    if not len(codes):
        return np.zeros(len(n) + 1, np.int64), np.zeros(0, np.uint64)
    words = word_hashes(dictionary)[codes]
    owner = np.repeat(np.arange(len(n)), n)
    left = offsets[1:][owner] - np.arange(len(codes))  # words from here to the text's end
    hashes = np.zeros(len(codes), np.uint64)
    for k in range(width):
        inside = left > k
        shifted = np.zeros(len(codes), np.uint64)
        shifted[: max(len(codes) - k, 0)] = words[k:]
        hashes = np.where(inside, mix64(hashes * _STEP + shifted + np.uint64(k + 1)), hashes)
    starts = (left >= width) | (np.arange(len(codes)) == offsets[:-1][owner])
    hashes, owner = hashes[starts], owner[starts]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n)))]).astype(np.int64), hashes
