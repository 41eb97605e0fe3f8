"""SuperMinHash signatures of integer sets, computed for many sets at once.

Each element draws a random permutation of the ``m`` signature slots and offers
the value ``j + u`` (``u`` uniform in [0, 1)) to the ``j``-th slot of its
permutation; a slot keeps the smallest offer. Because one element's ranks are a
permutation rather than independent draws, small sets spread evenly over the
slots and the similarity estimate has a lower variance than plain MinHash. All
offers of round ``j`` lie in ``[j, j + 1)``, so a set whose slots are all
filled after a round is finished: large sets stop after one or two rounds.
"""

from __future__ import annotations

import numpy as np

from pluvio.llm.wordbatch import mix64

_ROUND = 0xD1342543DE82EF95


def signatures(offsets: np.ndarray, elements: np.ndarray, m: int = 64) -> np.ndarray:
    """Signature of each set ``elements[offsets[i]:offsets[i + 1]]`` as ``m`` 64-bit values.

    The top 7 bits of a value hold its round, the rest the uniform draw. Slots
    of an empty set keep the largest 64-bit value.
    """
    n_sets = len(offsets) - 1
    out = np.full((n_sets, m), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(n_sets), sizes)
    state = elements
    perm = None
    for j in range(m):
        if not len(owner):
            break
        draw = mix64(state + np.uint64(_ROUND * (j + 1) % 2**64))
        # position of the Fisher-Yates swap from some bits, the offer's fraction from others
        swap = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(m - j) >> np.uint64(32)).astype(np.int64)
        if perm is None:
            slot = swap
        else:
            rows = np.arange(len(owner))
            slot = perm[rows, swap].astype(np.int64)
            perm[rows, swap] = perm[:, j]
            perm[:, j] = slot
        offer = (np.uint64(j) << np.uint64(57)) | (mix64(draw) >> np.uint64(7))
        np.minimum.at(out.reshape(-1), owner * m + slot, offer)
        open_sets = (out == np.iinfo(np.uint64).max).any(axis=1)
        going = open_sets[owner]
        if perm is None:
            owner, state, first = owner[going], state[going], slot[going]
            perm = np.tile(np.arange(m, dtype=np.uint8), (len(owner), 1))
            perm[np.arange(len(owner)), first] = 0
            perm[:, 0] = first
        elif not going.all():
            owner, state, perm = owner[going], state[going], perm[going]
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` consecutive slots of each signature."""
    n, m = signature.shape
    parts = signature.reshape(n, m // rows, rows)
    keys = np.tile(np.arange(m // rows, dtype=np.uint64), (n, 1))
    for k in range(rows):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys
