"""Vector operators against plain NumPy: whitening, neighbours and hard negatives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import negatives, neighbours, topk, whitening
from pluvio.llm.vectors import search_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, id string, values string, score string, rank int"


def embeddings(spark, vectors, labels=None):
    """A table with clashing column names, and unusable rows behind the given ones."""
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], None if labels is None else labels[k], "x", "y", "z", -1) for k, v in enumerate(vectors)]
    odd = [None, [None] * 4, [float("nan"), 1.0, 1.0, 1.0], [float("inf"), 1.0, 1.0, 1.0]]
    return spark.createDataFrame(rows + [(1000 + k, v, 1, "x", "y", "z", -1) for k, v in enumerate(odd)], SCHEMA)


def draw(n, width=12, seed=0):
    x = np.random.default_rng(seed).normal(size=(n, width)).astype(np.float32)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    x[n // 2 : n // 2 + n // 10] = x[0]  # copies, so that scores tie
    return x


def test_whitening(spark):
    x = draw(400) * np.linspace(1, 3, 12)
    x = x.astype(np.float32)
    got = whitening.whitened_vectors(embeddings(spark, x)).toPandas().set_index(["vec_id", "component"]).sort_index()
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    different = np.unique(whole, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    assert len(got) == 4 * len(x) and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    for c in range(1, 5):
        mine = got.xs(c, level="component")
        assert mine["deviation"].tolist() == ((n * whole - sums) ** 2).sum(axis=1).tolist()
        want = (whole - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        assert np.allclose(mine["whitened"], want * np.sign(want @ mine["whitened"]))
        assert mine["explained"].iloc[0] == pytest.approx(values[-c] / values.sum())


def test_whitening_stays_exact_for_large_values(spark):
    x = np.array([[2.0**31, 1], [2.0**31, 2], [-(2.0**31), 3]], np.float32)
    got = whitening.whitened_vectors(embeddings(spark, x)).where("component = 1").orderBy("vec_id").collect()
    whole = [[int(256 * float(v)) for v in row] for row in x]
    want = [sum((3 * v - sum(r[d] for r in whole)) ** 2 for d, v in enumerate(row)) for row in whole]
    assert [r["deviation"] for r in got] == [w if w < 2**63 else None for w in want] and got[0]["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whitened_vectors(embeddings(spark, [[1, 2]] * 3)).collect()
    assert len(same) == 6 and all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in same)
    assert whitening.whitened_vectors(embeddings(spark, [])).count() == 0
    mixed = whitening.whitened_vectors(embeddings(spark, [[1, 2, 3], [4], [], [1, 5, 3]]))
    assert mixed.where("vec_id = 2").count() == 3 and mixed.agg(F.max("identity_error")).first()[0] < 1e-9


def neighbour_rows(df, width=12):
    from pluvio.llm.vectors import usable

    return df.where(usable()).select(F.col("vec_id").alias("id"), F.col("embedding").alias("values"))


def test_neighbours_find_the_nearest(spark):
    x = draw(3000)
    rows = neighbour_rows(embeddings(spark, x))
    got = neighbours.approximate_neighbours(rows.where("id % 20 = 0"), rows, k=10).toPandas()
    exact, hits = x.astype(float), 0
    for query, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        score = (exact * exact[query]).sum(axis=1)
        assert found["rank"].tolist() == list(range(1, 11)) and query not in set(found["id"])
        assert np.array_equal(found["score"], score[found["id"]])
        assert found["id"].tolist() == found.sort_values(["score", "id"], ascending=[False, True])["id"].tolist()
        others = np.delete(np.arange(len(x)), query)
        hits += len(set(found["id"]) & set(others[np.lexsort((others, -score[others]))[:10]].tolist()))
    assert got["query_id"].nunique() == 150 and hits / 1500 >= 0.9


def test_few_vectors_are_all_neighbours(spark):
    rows = neighbour_rows(embeddings(spark, draw(9)))
    got = neighbours.approximate_neighbours(rows.where("id < 2"), rows)
    assert {tuple(r) for r in got.groupBy("query_id").count().collect()} == {(0, 8), (1, 8)}
    assert neighbours.approximate_neighbours(rows.limit(0), rows.limit(0)).count() == 0
    assert neighbours.approximate_neighbours(rows.where("id = 1"), rows.limit(0)).count() == 0


@pytest.mark.parametrize("functions", [1, 2, 3])
def test_the_first_probe_is_a_vectors_own_bucket(functions):
    x = draw(200).astype(float)
    polytopes = neighbours.CrossPolytopes.draw(12, functions, tables=3)
    probes = polytopes.probes(x, 20)
    assert np.array_equal(probes[:, :, 0], polytopes.buckets(x))
    assert all(len(set(p.tolist())) == 20 for row in probes for p in row)


def test_large_buckets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    x = draw(600)
    x[100:500] = x[7]  # copies that share every bucket
    rows = neighbour_rows(embeddings(spark, x))
    got = neighbours.approximate_neighbours(rows.where("id in (7, 300)"), rows, k=5).orderBy("query_id", "rank").collect()
    assert [r["id"] for r in got] == [100, 101, 102, 103, 104, 7, 100, 101, 102, 103]


def expected_negatives(x, labels, anchors, positives=5, negatives=3):
    whole, found = np.floor(256 * x.astype(float)).astype(np.int64), set()
    ids = np.arange(len(x))
    for a in anchors:
        score = whole @ whole[a]
        best = np.lexsort((ids, -score))
        for p in [p for p in best if labels[p] == labels[a] and p != a][:positives]:
            fits = [q for q in best if labels[q] != labels[a] and 50 * score[p] <= 100 * score[q] <= 95 * score[p]][:negatives]
            found |= {(int(a), int(p), r, int(q), int(score[p]), int(score[q])) for r, q in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("leaf,fan", [(128, 8), (3, 2)])
def test_hard_negatives_match_every_pair_compared(spark, monkeypatch, leaf, fan):
    monkeypatch.setattr(negatives.PackedTree.__init__, "__defaults__", (leaf, fan))
    monkeypatch.setattr("pluvio.llm.vectors.LEAST_ROWS", 100)  # several blocks
    x = draw(700, width=5)
    labels = np.random.default_rng(1).integers(0, 4, len(x)).tolist()
    got = negatives.hard_negatives(embeddings(spark, x, labels), F.col("vec_id") % 10 == 0)
    want = expected_negatives(x, labels, range(0, 700, 10))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 500


def test_hard_negatives_of_odd_tables(spark):
    every = F.lit(True)
    assert negatives.hard_negatives(embeddings(spark, [], []), every).count() == 0
    assert negatives.hard_negatives(embeddings(spark, [[1, 0], [1, 0]], [None, 2]), every).count() == 0
    opposed = [[1, 0], [-1, 0], [-1, 0]]  # a positive with a negative score has no window
    assert negatives.hard_negatives(embeddings(spark, opposed, [0, 0, 1]).where("vec_id < 1000"), F.col("vec_id") == 0).count() == 0


def test_bounds_hold_all_scores():
    x = np.floor(256 * draw(500)).astype(float)
    tree = negatives.PackedTree(np.arange(500), np.zeros(500), x, 16, 4)
    lowest, highest = tree.bounds(x[:20])
    for k, (a, b) in enumerate(tree.rows):
        score = x[:20] @ tree.vectors[a:b].T
        assert (lowest[:, k] <= score.min(axis=1)).all() and (score.max(axis=1) <= highest[:, k]).all()
    assert sorted(tree.ids.tolist()) == list(range(500)) and len(tree.children[-1]) <= 4


def test_blocks_meet_only_their_own_queries(spark):
    import pyarrow as pa

    candidates = spark.range(1000).selectExpr("id", "id % 7 as block")
    queries = spark.range(50).selectExpr("id", "explode(sequence(0L, 9L, 3L)) as block")  # block 9 has no candidates
    count = lambda index, batch: pa.RecordBatch.from_pydict({"block": batch["block"], "n": pa.array([index] * batch.num_rows, pa.int64())})
    got = search_blocks(candidates, queries, lambda block: block.num_rows, count, "block long, n long", 3).distinct().collect()
    assert {tuple(r) for r in got} == {(0, 143), (3, 143), (6, 142)}


def test_top_k_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("pluvio.llm.vectors.BLOCK_ROWS", 90)
    x = draw(800)
    rows = topk.integer_vectors(embeddings(spark, x))
    got = topk.top_k(rows.where("id % 50 = 0"), rows, 7).collect()
    whole, want, ids = np.floor(1024 * x.astype(float)).astype(np.int64), set(), np.arange(800)
    for q in range(0, 800, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:7]
        want |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert topk.top_k(rows.limit(0), rows).count() == 0 == topk.top_k(rows, rows.limit(0)).count()
