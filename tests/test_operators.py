"""Operators that must behave like their plain counterparts while staying balanced at scale."""

from __future__ import annotations

import glob
import os
import random

from pyspark.sql import functions as F

from helpers import bag
from vaultline.operators.joins import lookup_join, number_rows
from vaultline.operators.vault import mint_new_values
from vaultline.functions.tokens import mint_token_py
from vaultline.sinks.files import write_lines


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        r = rnd.random()
        # A third of the rows share one key, a tenth have no key: made-up skew for the test.
        k = "hot" if r < 0.33 else (None if r < 0.43 else f"k{rnd.randrange(400)}")
        rows.append((i, k))
    return spark.createDataFrame(rows, "id long, k string")


def test_lookup_join_equals_plain_left_join(spark):
    df = _skewed(spark)
    counts = df.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("w"))
    lookup = counts.where(F.col("k") != "k3").withColumn("v", F.concat(F.lit("v-"), F.col("k")))
    plain = df.join(lookup.select("k", "v"), "k", "left").select("id", "k", "v")
    for max_hot in (1, 5, 100_000):
        got = lookup_join(df, lookup, ["k"], weight="w", max_hot_keys=max_hot, salt_by=["id"]).select("id", "k", "v")
        assert bag(got.collect()) == bag(plain.collect())
        inner = lookup_join(df, lookup, ["k"], weight="w", how="inner", max_hot_keys=max_hot).select("id", "k", "v")
        assert bag(inner.collect()) == bag(plain.where(F.col("v").isNotNull()).collect())


def test_lookup_join_broadcasts_only_hot_keys(spark):
    df = _skewed(spark)
    counts = df.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("w"))
    lookup = counts.withColumn("v", F.col("k"))
    plan = lookup_join(df, lookup, ["k"], weight="w", max_hot_keys=10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_number_rows_is_a_dense_total_order(spark):
    rnd = random.Random(3)
    vals = rnd.sample(range(10**6), 5000)
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got = number_rows(df, ["x"], partitions=7).collect()
    assert sorted((r["position"], r["x"]) for r in got) == list(enumerate(sorted(vals)))


def test_minting_reuses_known_values_and_avoids_taken_tokens(spark):
    key = "k"
    taken = mint_token_py(key, "G", "T", "b")
    # A made-up vault that already uses the token "b" would get, under another value.
    vault = spark.createDataFrame([(taken + "  ", "G", "T", "zz", "S", None), ("t-a", "G", "T", "a", "S", None)],
                                  "token string, tokengroup string, tokentemplate string, original_value string, "
                                  "source string, load_date timestamp_ntz")
    vals = spark.createDataFrame([("G", "T", "a"), ("G", "T", "b"), ("G", "T", "c")],
                                 "tokengroup string, tokentemplate string, original_value string")
    out = {r["original_value"]: r["token"] for r in mint_new_values(vals, vault, key).collect()}
    assert set(out) == {"b", "c"}
    assert out["b"] == mint_token_py(key, "G", "T", "b", attempt=1) != taken
    assert out["c"] == mint_token_py(key, "G", "T", "c")


def test_lines_writer_is_byte_exact_with_header_per_part(spark, scratch):
    # Made-up fields with quotes, a comment sign, padding and non-ASCII text.
    rows = [('"q"\x01 lead',), ("#hash\x01trail  ",), ("é€\x01x",)]
    df = spark.createDataFrame(rows, "value string").repartition(2)
    path = os.path.join(scratch, "out")
    assert write_lines(df, path, header="h1\x01h2") == 3
    body = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        data = open(f, "rb").read().decode("utf-8").split("\n")
        assert data[0] == "h1\x01h2" and data[-1] == ""
        body += data[1:-1]
    assert sorted(body) == sorted(r[0] for r in rows)


def test_empty_export_writes_header_only(spark, scratch):
    path = os.path.join(scratch, "empty")
    assert write_lines(spark.createDataFrame([], "value string"), path, header="h") == 0
    files = glob.glob(os.path.join(path, "part-*"))
    assert b"".join(open(f, "rb").read() for f in files) == b"h\n"


def test_page_by_histogram_equals_full_numbering(spark):
    from vaultline.operators.export import page

    rnd = random.Random(11)
    keys = rnd.sample(range(10**7), 3000)
    # Made-up skew: many keys crowd into a narrow range.
    keys += [10**7 + i for i in range(2000)]
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string")
    ordered = sorted(keys)
    for page_no, size in ((0, 100), (3, 700), (7, 650), (50, 100)):
        got = [(r.position, r.k) for r in page(df, ["k"], page_no, size, max_buckets=37).collect()]
        want = [(i, k) for i, k in enumerate(ordered)][page_no * size:(page_no + 1) * size]
        assert sorted(got) == want
