from __future__ import annotations

import re
import string
from collections import defaultdict

import pytest
from made_up import documents

from vaultline.llm.decontaminate import mark_contaminated


def words(text):
    folded = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, benchmark, size):
    windows = defaultdict(set)
    for item, text in benchmark:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i:i + size])].add(item)
    out = []
    for doc, text in docs:
        w, hit, items = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in items if x is not None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("max_windows", [100_000, 40])
def test_equals_plain_python(spark, max_windows):
    docs = documents()
    docs += [docs[3], (None, docs[60][1])]
    benchmark = [(1, docs[2][1]), (2, docs[60][1][100:400]), (3, "one TWO"), (4, "É"), (5, None), (6, " .. "), (7, docs[2][1]),
                 (None, docs[9][1]), (8, "words that no document holds in this order at all, not one")]
    got = mark_contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"),
        max_windows=max_windows).select("doc_id", "n_words", "n_hit", "item_ids")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, benchmark, 10)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 2, 3)], "doc_id long, text string, n_hit int, _doc int")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    out = mark_contaminated(docs, items.limit(0))
    assert out.columns == ["doc_id", "text", "_doc", "n_words", "n_hit", "item_ids"]
    assert [tuple(r) for r in out.collect()] == [(1, "a b", 3, 2, 0, [])]
    assert mark_contaminated(docs.limit(0), items).count() == 0
