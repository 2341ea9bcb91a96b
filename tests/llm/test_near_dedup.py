from __future__ import annotations

import numpy as np
import pytest
from made_up import documents

from vaultline.llm import near_dedup
from vaultline.llm.near_dedup import group_near_copies, overlaps


def expected(rows, size, percent):
    sets = {}
    for doc, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    first = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and first[b] < first[a]:
                    first[a], changed = first[b], True
    return sorted((d, len(sets[d]), first[d], first[d] == d) for d in sets)


@pytest.mark.parametrize("size,block", [(4, 256), (5, 2)])
def test_equals_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = documents()
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=size).collect()
    assert sorted(map(tuple, got)) == expected(rows, size, 80)
    assert sum(not r.kept for r in got) >= 4


def test_rows_without_id_and_repeats(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c D e f")]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (None, 2, None, True), (None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)], key=repr)
    assert group_near_copies(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_overlaps_of_wide_sets():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 20_000, n)) for n in (9_000, 12_000, 10, 1)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert overlaps(sets).tolist() == want
