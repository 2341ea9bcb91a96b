"""Vector codes and clusters against searches that compare every centre."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vaultline.llm.clustering import SortedLists, cluster_vectors
from vaultline.llm.vector_codes import NeighbourLists, compress_vectors

ODD = [None, [], [0.5] * 7, [0.5] * 7 + [None], [0.5] * 7 + [math.nan], [math.inf] + [0.5] * 7]


def rows(n: int, seed: int = 2) -> list[tuple]:
    r = random.Random(seed)
    vectors = [[r.choice([-2.0, -0.26, 0.0, 0.25, r.uniform(-1, 1)]) for _ in range(8)] for _ in range(n)]
    vectors += vectors[:5] + [[1e30] * 8, [-1e30] * 8]  # copies, and components out of bounds
    # The smallest id has a whole vector, which sets the length of all others.
    return [(k * 7 % 1009, v, f"kept {k}") for k, v in enumerate(vectors + ODD)]


def moved_centres(points: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def nearest():
        gaps = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        return gaps.argmin(axis=1), gaps.min(axis=1)

    for _ in range(rounds):
        found, _ = nearest()
        for k in set(found.tolist()):
            centres[k] = points[found == k].sum(axis=0) // (found == k).sum()
    return centres, *nearest()


def whole(vectors: list, scale: int) -> np.ndarray:
    return np.clip(np.floor(np.array(vectors, float) * scale), -2**27, 2**27).astype(np.int64)


@pytest.mark.parametrize("lists", [NeighbourLists, SortedLists])
@pytest.mark.parametrize("size", [1, 2, 40])
def test_search_finds_the_first_of_the_nearest(lists, size):
    r = np.random.default_rng(size)
    centres, points = r.integers(-3, 3, (size, 4)), r.integers(-4, 4, (3_000, 4))
    gaps = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    found, distance = lists(centres).nearest(points)
    assert (found == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


@pytest.mark.parametrize("n", [300, 9])
def test_codes(spark, n):
    data = rows(n)
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, code string").repartition(5)
    coded, books = compress_vectors(table, parts=2, entries=20, rounds=3, scale=100)
    good = sorted(r for r in data if r[1] not in ODD)
    points = whole([r[1] for r in good], 100).reshape(-1, 2, 4)
    parts = [moved_centres(points[:, p], points[:20, p].copy(), 3) for p in range(2)]
    assert (books == np.stack([p[0] for p in parts])).all()
    want = {(r[0], f"{a:02x}{b:02x}", x + y) for r, a, b, x, y in zip(good, parts[0][1], parts[1][1], parts[0][2], parts[1][2], strict=True)}
    assert coded.columns == ["vec_id", "embedding", "code", "error"]
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == want


@pytest.mark.parametrize("n", [300, 9])
def test_clusters(spark, n):
    data = rows(n)
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, _assigned string").repartition(5)
    found, centroids = cluster_vectors(table, size=8, clusters=12, rounds=2)
    good = sorted((r for r in data if r[1] not in ODD), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = whole([r[1] for r in good], 64)
    centres, clusters, distances = moved_centres(points, points[:12].copy(), 2)
    assert (centroids == centres).all()
    assert found.columns == ["vec_id", "embedding", "_assigned", "cluster", "distance"]
    assert {(r.vec_id, r._assigned, r.cluster, r.distance) for r in found.collect()} == {
        (r[0], r[2], k, d) for r, k, d in zip(good, clusters, distances, strict=True)}


@pytest.mark.parametrize("data", [[], [(1, None), (2, [math.nan] * 8)]])
def test_tables_without_usable_vectors(spark, data):
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    assert compress_vectors(table)[0].collect() == []
    assert cluster_vectors(table, size=8)[0].collect() == []
