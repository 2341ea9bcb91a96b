from __future__ import annotations

from collections import Counter

import pytest
from made_up import documents

from vaultline.llm.repeats import drop_repeats, find_repeats


def expected(rows, size):
    texts = [(doc, (text or "").encode().lower().split()) for doc, text in rows]
    times = Counter(tuple(w[i:i + size]) for _, w in texts for i in range(len(w) - size + 1))
    out = []
    for doc, w in texts:
        inside = [False] * (len(w) + 1)
        starts = [i for i in range(len(w) - size + 1) if times[tuple(w[i:i + size])] > 1]
        for i in starts:
            inside[i:i + size] = [True] * size
        begin = None
        for i, covered in enumerate(inside):
            if covered and begin is None:
                begin = i
            elif not covered and begin is not None:
                out.append((doc, begin, i - begin))
                begin = None
    return sorted(out, key=repr)


@pytest.mark.parametrize("size,partitions", [(50, "8"), (20, "40")])
def test_equals_all_windows(spark, size, partitions):
    rows = documents() + [(500, "again and " * 40), (None, documents()[61][1])]
    rows += [rows[3]]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_words=size).distinct().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, got), key=repr) == sorted(set(expected(rows, size)), key=repr)
    assert len(got) > 15


def test_no_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(k, " ".join(f"{k}w{i}" for i in range(99))) for k in range(5)] + [(9, None)], "doc_id long, text string")
    assert find_repeats(docs).count() == 0
    assert find_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size,partitions", [(50, "8"), (20, "40")])
def test_one_occurrence_of_each_passage_stays(spark, size, partitions):
    rows = [r for r in documents() if r[1]] + [(500, "again and " * 40), (501, " " + documents()[61][1].replace(" ", " \t\n") + "  ")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (502, None)]], "doc_id long, text string, _row string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = drop_repeats(docs, min_words=size)
        left = {r.doc_id: r.text for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.columns == docs.columns and len(left) == len(rows) + 1 and left.pop(502) is None

    def windows(texts):
        words = [t.encode().lower().split() for t in texts]
        return Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))

    before, after = windows(t for _, t in rows), windows(left.values())
    repeats = {w for w, n in before.items() if n > 1}
    assert repeats <= set(after)
    assert len(repeats) > 50 and sum(after[w] for w in repeats) < 1.1 * len(repeats)
    for doc, text in rows:
        words = text.encode().lower().split()
        starts = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in repeats]
        inside = {k for i in starts for k in range(i, i + size)}
        assert not Counter(w for k, w in enumerate(words) if k not in inside) - Counter(left[doc].encode().lower().split())
        assert starts or left[doc] == text
