from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_boilerplate, keep_first_copies, run
from vaultline.sources.tables import read_table


def test_copies_stay_whole_and_boilerplate_goes(spark):
    r = random.Random(4)

    def line(words):
        return " ".join(f"w{r.randrange(10**6)}" for _ in range(words))

    base, menu = [line(20) for _ in range(40)], [line(12) for _ in range(4)]
    # Made-up near copies: each has one line of its own in place of one of the text's.
    copies = [(i, "\n".join([*base[:i], line(20), *base[i + 1:]])) for i in range(14)]
    # More than half of these texts is a menu that all of them share.
    pages = [(i, "\n".join([*menu, line(15)])) for i in range(100, 112)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in copies + pages], "doc_id long, text string, n_chars long")
    rest = drop_boilerplate(spark, docs, "")
    assert rest.columns == docs.columns
    assert {x.doc_id: x.text for x in rest.collect()} == dict(copies) | {i: t.split("\n")[-1] for i, t in pages}
    assert sorted(x.doc_id for x in keep_first_copies(spark, rest, "").collect()) == [0, *range(100, 112)]


@pytest.mark.parametrize("name,stage", STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, sf0001, name, stage):
    docs = read_table(spark, sf0001, "documents").limit(40)
    odd = [(None,) * len(docs.columns), (-1, None, None, None, None), (-2, "", "en", None, 0), (-3, " \n\n", None, "web", 3)]
    given = docs.unionByName(spark.createDataFrame([*odd, odd[2]], docs.schema)).withColumns(
        {c: F.lit(1) for c in ("copies_of", "row", "kept", "source_id")})
    out = stage(spark, given, sf0001)
    assert set(given.columns) <= set(out.columns)
    left = {r.doc_id for r in out.collect()}
    assert left <= {r.doc_id for r in given.collect()}
    assert name == "quality rules" or {None, -1, -2, -3} <= left
    assert stage(spark, given.limit(0), sf0001).count() == 0


def test_whole_pipeline_keeps_clean_documents_once(spark, sf0001):
    given = read_table(spark, sf0001, "documents")
    left = [r.doc_id for r in run(spark, sf0001).collect()]
    assert len(left) == len(set(left)) and given.count() / 3 < len(left) < given.count()
