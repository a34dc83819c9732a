"""Clustering, whitening and removal of repeated windows against plain Python."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from sitecover.llm import centroid_clusters, repeated_windows, whitening

VECTORS = "vec_id long, embedding array<float>, cluster string, n int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = [(i, [rng.gauss((i % 5) * 0.3, 0.2) for _ in range(8)]) for i in range(300)]
    found += found[:20]  # repeated rows
    found += [(900 + i, [0.25] * 8) for i in range(5)]
    return found


@pytest.fixture(scope="module")
def vectors(spark, rows):
    odd = [(990, None), (991, [1.0]), (992, [None] * 8), (993, [math.nan] * 8), (994, [math.inf] * 8),
           (995, [1e30] * 8), (996, [])]
    return spark.createDataFrame([(i, v, "c", 1) for i, v in rows + odd], VECTORS).repartition(3)


def _codes(rows):
    return np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 64).astype(np.int64)


@pytest.mark.parametrize("count", [3, 40])
def test_clusters(vectors, rows, count):
    codes = _codes(rows)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"7:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = codes[order[:count]]

    def assign():
        away = ((codes[:, None] - centroids[None]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(2):
        own, _ = assign()
        centroids = np.array([codes[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                              for c in range(count)])
    found = centroid_clusters.fit_centroids(vectors, count, 2, 8, 7)
    assert found.tolist() == centroids.tolist()
    got = sorted(tuple(r) for r in centroid_clusters.cluster_vectors(vectors, found).collect())
    own, away = assign()
    assert got == sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, own, away))


def test_equally_near_centroids():
    centroids = np.array([[0, 0], [4, 0], [0, 4], [4, 4], [0, 0], [9, 9], [2, 2], [2, 2]] * 3)
    number, away = centroid_clusters.nearest(centroid_clusters.vantage_tree(centroids), centroids,
                                             np.array([[2, 2], [0, 0], [2, 0], [4, 2], [100, 100]]))
    assert number.tolist() == [6, 0, 0, 1, 5] and away.tolist() == [0, 0, 4, 4, 2 * 91 ** 2]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    centroids = centroid_clusters.fit_centroids(empty, 3, 2, 8, 7)
    assert centroid_clusters.cluster_vectors(empty, centroids).count() == 0
    assert whitening.fit(empty, 8) is None and whitening.whiten(empty, None).count() == 0
    same = spark.createDataFrame([(i, [0.5] * 8, "", 1) for i in range(9)], VECTORS)
    assert whitening.fit(same, 8) is None


def _check_whitening(vectors, rows, rank):
    codes = _codes(rows)
    model = whitening.fit(vectors, codes.shape[1], 6)
    covariance = np.cov(codes.T, bias=True)
    value, direction = np.linalg.eigh(covariance)
    value, direction = value[::-1][:min(rank, 6)], direction[:, ::-1][:, :min(rank, 6)]
    assert np.allclose(model.explained, value / covariance.trace(), rtol=1e-9)
    want = (codes - codes.mean(axis=0)) @ direction / np.sqrt(value)
    found = sorted((r.vec_id, r.deviation, r.whitened) for r in whitening.whiten(vectors, model).collect())
    expected = sorted((i, int(((len(rows) * c - codes.sum(axis=0)) ** 2).sum()), w.tolist())
                      for (i, _), c, w in zip(rows, codes, want))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose(np.abs([f[2] for f in found]), np.abs([e[2] for e in expected]), atol=1e-6)
    assert whitening.identity_error(vectors, model) < 1e-9


def test_whitening(vectors, rows):
    _check_whitening(vectors, rows, 8)


def test_whitening_without_full_rank(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        a, b, c = (rng.randrange(-64, 64) / 64 for _ in range(3))
        rows.append((i, [a, b, c * 50, a, -b, 0.5, a + b, 0.0]))
    _check_whitening(spark.createDataFrame([(*r, "", 1) for r in rows], VECTORS), rows, 3)


def test_deviation_beyond_a_long():
    vectors = np.array([[0, 0], [1, 0], [10 ** 6, 0]])
    got = whitening._deviations(vectors, 2_000_000_000, np.array([2_000_000_000, 5]))
    assert got.to_pylist() == [4 * 10 ** 18 + 25, 25, None]


def _texts():
    rng = random.Random(6)
    make = lambda n: " ".join("w%d" % rng.randrange(300) for _ in range(n))
    passage, short = make(25), make(9)
    texts = [make(rng.randrange(0, 80)) for _ in range(40)]
    texts += [f"{make(12)} {passage}\n\t{make(n)}" for n in (0, 3, 30)] + [f"{make(9)} {short} {make(9)}"] * 2
    texts += [f"{short} {make(20)} {short}", "x " * 500, "a b " * 30, " ".join(["ä"] * 40), None, "", " \n", "one"]
    return texts + texts[:5]


@pytest.mark.parametrize("length", [1, 10, 11])
def test_repeated_windows(spark, length):
    texts = _texts()
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    want = []
    for i, own in enumerate(words):
        gone = {k for at in range(len(own) - length + 1) if count[tuple(own[at:at + length])] > 1
                for k in range(at, at + length)}
        want.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, spans string").repartition(4)
    found = repeated_windows.remove_repeated_windows(docs, length)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert repeated_windows.remove_repeated_windows(docs.limit(0), length).count() == 0


def test_neighbouring_windows_share_anchors():
    words = np.arange(1, 200, dtype=np.uint64)
    at, anchor, occurrences = repeated_windows.window_anchors(words, np.array([0, 5, 100, 199]), 35)
    assert len(at) == 61 + 65 and set(anchor) == set(occurrences) and len(occurrences) < 40
