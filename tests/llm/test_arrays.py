"""Operators' NumPy parts against plain Python, without Spark."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pluvio.llm import bpe, fingerprints, neardup, quality, topk, toxicity
from pluvio.llm.superminhash import signatures
from pluvio.llm.wordbatch import shingle_sets, slices

TEXTS = ["", " \t\n", "one", "One two  three four five", "one two three four five six", "ONE TWO THREE FOUR FIVE SIX", "é ö " * 9, None, "a b c d e f a b c d e f"]


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets():
    offsets, hashes = shingle_sets(pa.array(TEXTS))
    sets = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    for a, x in zip(sets, map(shingles, TEXTS)):
        assert len(a) == len(x)
        for b, y in zip(sets, map(shingles, TEXTS)):
            assert len(a & b) == len(x & y)


def test_slices_of_a_batch_keep_their_texts():
    texts = [f"Text {k} " * (k % 7) for k in range(50)]
    parts = list(slices(pa.record_batch([texts], ["text"]), "text", max_bytes=100))
    assert len(parts) > 1 and sum((p.column(0).to_pylist() for p in parts), []) == texts
    whole, cut = shingle_sets(pa.array(texts)), [shingle_sets(p.column(0)) for p in parts]
    assert np.array_equal(whole[1], np.concatenate([c[1] for c in cut]))


def test_signatures_estimate_similarity_better_than_independent_draws():
    random_ = np.random.default_rng(1)
    common, errors = 40, []
    for _ in range(300):
        a, b, c = (random_.integers(0, 2**63, n).astype(np.uint64) for n in (common, 10, 10))
        s = signatures(np.array([0, 50, 100]), np.concatenate([a, b, a, c]), 64)
        errors.append((s[0] == s[1]).mean() - 2 / 3)
    assert abs(np.mean(errors)) < 0.02
    assert np.var(errors) < (2 / 9) / 64  # the variance of 64 independent draws
    assert (signatures(np.array([0, 0]), np.zeros(0, np.uint64), 8) == np.iinfo(np.uint64).max).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12), st.sampled_from([50, 80, 85]))
def test_links_of_a_group(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = neardup.group_links(np.arange(len(sets)) + 5, np.cumsum([0, *map(len, sets)]), np.array([x for s in sets for x in sorted(s)], np.uint64), percent)
    assert found.tolist() == [r + 5 for r in root]


@pytest.fixture(scope="module")
def coder():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    vocabulary = bpe.Vocabulary.read(path)
    return bpe.Encoder(vocabulary), vocabulary.tokens, tokenizers.Tokenizer.from_file(path)


def same_tokens(coder, text):
    encoder, tokens, library = coder
    ids = b"".join(encoder.encode(text))
    assert ids == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert "".join(bpe.decode(tokens, ids)) == text


def test_tokens_of_random_texts(coder):
    draw = random.Random(2)
    parts = [" ", "  ", "a", "er", "the", "in", "'", "'re", "!!", "é", "日", "1", "½", "\n", "ing", "<|endoftext|>", "s", "\U0001f600", "\x00"]
    for k in range(600):
        same_tokens(coder, "".join(draw.choices(parts, k=draw.randint(0, 200))))


@pytest.mark.parametrize("text", ["a" * 3000, "!" * 4000, " " * 70000 + "x", "'" * 3000 + "s", "the" * 30000, "lengthening" * 900, "x y " * 20000])
def test_tokens_of_long_runs_leave_a_bounded_buffer(coder, text):
    same_tokens(coder, text)


def test_fingerprints():
    old = "\n".join(f"paragraph {k} of the text about topic {k * k}" for k in range(40))
    new = old.replace("topic 100", "something else")
    a, b, other = fingerprints.fingerprints([old, new, "\n".join("unrelated words %d" % (k * 7919) for k in range(40))])
    assert a == fingerprints.fingerprints(["x", old])[1] and a != b
    assert fingerprints.likeness(a, a) == 1 and fingerprints.likeness(a, b) > 0.8 > 0.2 > fingerprints.likeness(a, other)
    assert fingerprints.edited_paragraphs(old, new) == ([10], [10])
    assert fingerprints.edited_paragraphs(old, old) == ([], [])


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 10**6), st.integers(2, 200), st.integers(1, 12))
def test_top_k_is_exact(seed, n, k):
    draw = np.random.default_rng(seed)
    vectors = draw.integers(-5, 6, (n, 6))
    rows, scores = topk.ImpactIndex(vectors).search(vectors[0], k, own=0)
    exact = np.sort(vectors[1:] @ vectors[0])[::-1][:k]
    assert np.sort(scores)[::-1][:k].tolist() == exact.tolist()
    assert 0 not in rows and set(np.flatnonzero(vectors @ vectors[0] >= exact[-1])) - {0} <= set(rows.tolist())


def numeric(parameters, gradients, loss):
    for p, g in zip(parameters, gradients):
        flat, at = p.reshape(-1), int(np.abs(g).argmax())
        kept = flat[at]
        flat[at] = kept + 1e-4
        up = loss()
        flat[at] = kept - 1e-4
        down = loss()
        flat[at] = kept
        assert (up - down) / 2e-4 == pytest.approx(float(g.reshape(-1)[at]), rel=1e-2, abs=1e-6)


def test_gradients_of_the_quality_model():
    owner, features = quality.passage_features(pa.array(["Some words here. " * 90, "LOUD!! WORDS!!", "", "x"]))
    model, label = quality.AttentionModel.start(), np.array([1.0, 0, 1, 0])
    model.score += 0.3

    def loss():
        p = model.forward(owner, features)[0]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    numeric(model.parameters(), model.gradients(owner, features, label), loss)


def test_toxicity_learns_words_and_their_forms():
    # made-up insults and texts for the test
    draw = random.Random(3)
    plain = ["ba", "lo", "mi", "tu", "re", "ko", "san", "del"]
    word = lambda: "".join(draw.choices(plain, k=draw.randint(1, 3)))
    texts = [" ".join(word() if draw.random() > 0.04 * bad else "grumpf" + draw.choice(plain) for _ in range(80)) for k in range(300) for bad in [k % 2]]
    label = np.array(["grumpf" in t for t in texts], int)
    network = toxicity.ToxicityNetwork()
    network.fit(pa.array(texts[:200]), label[:200], steps=80)
    scores = network.score(pa.array([*texts[200:], "", None, "ba lo mi grumpfzzz tu"]))
    assert ((scores[:100] >= 0.5) == label[200:]).mean() > 0.9
    assert scores[100] == scores[101] == 0 and scores[102] > 0.5
