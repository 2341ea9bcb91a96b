from __future__ import annotations

import random
from collections import defaultdict

import pytest
from made_up import documents
from pyspark.sql import functions as F

from vaultline.llm.line_dedup import drop_shared_lines, longest_line_sketch


def expected(rows, min_docs, min_chars=1):
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_docs,min_chars", [(10, 1), (2, 4)])
def test_equals_plain_python(spark, min_docs, min_chars):
    rows = documents() + [(i, f"own {i}\n\t Cookie NOTICE é \r\nend {i}") for i in range(100, 112)]
    rows += [(None, "Cookie notice é"), (100, rows[-12][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_shared_lines(docs, min_docs=min_docs, min_chars=min_chars).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, min_docs, min_chars)


def test_lines_of_copies_stay(spark):
    r = random.Random(2)
    base = [f"line {k} of a text with copies{' and a long end of many words' * (k == 7)}" for k in range(30)]
    copies = [(i, "\n".join(["shared", *base[:i % 30], f"new {i}", *base[i % 30 + 1:]])) for i in range(600)]
    pages = [(i, "shared\nmenu\n" + " ".join(f"w{r.randrange(10**6)}" for _ in range(9))) for i in range(1000, 1400)]
    docs = spark.createDataFrame(copies + pages, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, sketch=longest_line_sketch(F.col("text"))).collect()}
    assert got == {i: t.removeprefix("shared\n").removeprefix("menu\n") for i, t in copies + pages}


def test_texts_of_many_lines(spark):
    lines = [f"own {k}" if k % 3 else "shared" for k in range(100_000)]
    rows = [(0, "\n".join(lines))] + [(k, "shared") for k in range(1, 12)]
    got = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == "\n".join(x for x in lines if x != "shared")
    assert got[0].n_dropped == 33_334 and got[1].text == ""


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb", 7, "x", True)], "doc_id long, text string, n_lines int, _doc string, `_a.t` boolean")
    out = drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "_doc", "_a.t", "n_lines", "n_dropped"]
    assert [tuple(r) for r in out.collect()] == [(1, "a\nb", "x", True, 2, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0
