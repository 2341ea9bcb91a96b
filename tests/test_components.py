"""Connected components against a plain union-find on small random and adversarial graphs."""

from __future__ import annotations

import random

import pytest

from vaultline.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        if u is not None and v is not None:
            a, b = sorted((root(u), root(v)))
            parent[b] = a
    return {x: root(x) for x in parent}


def random_edges():
    r = random.Random(4)
    return [(r.randrange(200), r.randrange(200)) for _ in range(140)]


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],
    [(i, 50) for i in range(100)],
    [(3, 3), (None, 4), (7, 5), (5, 7), (7, 5)],
    random_edges(),
    [],
], ids=["chain", "star", "odd", "random", "empty"])
def test_labels_equal_union_find(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.label for r in got} == union_find(edges)
    assert len(got) == len({r.node for r in got})
