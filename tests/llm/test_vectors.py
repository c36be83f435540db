"""Clustering and whitening of vectors against plain numpy versions; all vectors are made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import clustering, queries, whitening

VECTORS = "vec_id long, embedding array<double>, cluster string"


def make(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], VECTORS).repartition(4)


def plain_clusters(rows, k, rounds, scale=256):
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    x = np.floor(scale * np.array([v for _, v in rows])).astype(np.int64)
    centroids = x[:k].copy()
    for n in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if n < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    return {i: (int(c), int(s[c])) for (i, _), c, s in zip(rows, cluster, squares)}, centroids


@pytest.mark.parametrize("scale", [256, 20_000_000])
def test_clusters_equal_plain_rounds(spark, scale):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.4, 5)).clip(-3, 3).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(300)] + [(1200 + i, [float(i % 2)] * 5) for i in range(60)]
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 5), (2003, [float("inf")] * 5), (2004, [1.0]), (2005, [1e300] * 5), (2006, [])]
    found, centroids = clustering.cluster_vectors(make(spark, rows + odd), clusters=9, rounds=6, dimensions=5, scale=scale)
    expected, expected_centroids = plain_clusters(rows, 9, 6, scale)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (centroids == expected_centroids).all()


def test_few_vectors_and_none(spark):
    found, centroids = clustering.cluster_vectors(make(spark, [(7, [0.5, 0.5]), (8, [0.0, 0.1])]), dimensions=2)
    assert len(centroids) == 2 and [r.distance for r in found.collect()] == [0, 0]
    found, centroids = clustering.cluster_vectors(make(spark, [(7, [0.5, 0.5]), (7, [0.5, 0.5])]), clusters=1, dimensions=2)
    assert clustering.with_inertia(found, centroids).count() == 2
    found, centroids = clustering.cluster_vectors(make(spark, [(1, None)]))
    assert clustering.with_inertia(found, centroids).count() == 0


def test_most_vectors_are_not_compared_again():
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(0, 50, (400, 3)), rng.integers(900, 950, (400, 3))]).astype("<i4")
    block = clustering.Block({"ids": list(range(800)), "x": x.tobytes(), "cluster": b"", "gap": b"", "heap": b""}, 2)
    assert block.move(np.array([[0, 0, 0], [900, 900, 900]]), np.zeros(2))[:, -1].tolist() == [400, 400]
    again = clustering.Block(block.row(np.zeros(1)), 2)
    again.x = None  # comparing any vector would fail
    with pytest.raises(AttributeError):
        again.move(np.array([[25, 25, 25], [925, 925, 925]]), np.full(2, 90.0))
    again = clustering.Block(block.row(np.zeros(1)), 2)
    assert not again.move(np.array([[25, 25, 25], [925, 925, 925]]), np.full(2, 90.0)).any()


@pytest.mark.parametrize("size", [3, 70])
def test_whitening_equals_plain_eigenvectors(spark, size):
    rng = np.random.default_rng(8)
    v = rng.normal(0, 1, (800, size)) * np.linspace(3, 0.5, size)
    rows = [(i, r.tolist()) for i, r in enumerate(v)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * size), (903, [1.0] * (size + 1)), (904, [])]
    found, fit = whitening.whiten(make(spark, rows), components=10)
    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(size, 10)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    got = np.zeros_like(expected)
    deviation = {}
    for r in found.collect():
        got[r.vec_id, r.component - 1] = r.whitened
        deviation[r.vec_id] = r.deviation
    got *= np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected).max() < 1e-8
    assert deviation == {i: int(((800 * x[i] - x.sum(axis=0)) ** 2).sum()) for i in range(800)}
    assert np.allclose(fit.variances, values, rtol=1e-12) and np.isclose(fit.total_variance, np.trace(np.cov(x.T, bias=True)))
    assert whitening.identity_error(found, k) < 1e-10


def test_deviations_are_exact_or_null():
    x = np.array([[1_000_005, 999_990], [1_000_000, 1_000_000]])
    sums = x.sum(axis=0)
    assert whitening.deviations(x, 2, sums) == [int(((2 * x[0] - sums) ** 2).sum())] * 2
    n, many = 3_000_000_000, x[1] * 3_000_000_000 + 1
    assert whitening.deviations(np.array([[1_000_000, 1_000_001], [1_000_000, 1_000_002]]), n, many) == [1 + (n - 1) ** 2, None]


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 7)]) for i in range(50)]
    found, fit = whitening.whiten(make(spark, rows))
    assert len(fit.variances) == 1 and found.count() == 50
    assert whitening.whiten(make(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))[0].count() == 0
    assert whitening.whiten(make(spark, []))[0].count() == 0


def test_vector_jobs_over_the_stored_tables(spark, sf0001):
    clusters = queries.vector_clusters(spark, sf0001)
    assert clusters.agg(F.sum("distance") == F.first("inertia")).first()[0]
    whitened = queries.whitened_vectors(spark, sf0001).agg(F.count("*"), F.countDistinct("vec_id"), F.max("identity_error"), F.min("explained")).first()
    assert whitened[0] == 32 * whitened[1] and whitened[2] < 1e-4 and whitened[3] > 0
