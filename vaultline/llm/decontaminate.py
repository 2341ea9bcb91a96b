"""Find documents that contain passages of a benchmark.

A passage is a window of consecutive words of a benchmark item.  The search is a set join
with a prefix filter: the shingles of every window are ordered by how rare they are in the
documents, and since a window only matches whole, its rarest shingle alone has to be looked
up.  A document position that holds such a shingle fixes where the window would begin; if
it fits between the ends of the text, the words there are compared exactly.

Only the windows are broadcast, in blocks of at most ``MAX_WINDOWS``; documents are never
shuffled by word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import digest, lower_ascii, own_name
from vaultline.sources.tables import materialize, read_table

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
# The size bound of one broadcast: so many pairs of a window and an item that holds it, on average.
MAX_WINDOWS = 100_000


def benchmark_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and characters beyond ASCII; none for a null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAKS), "")


def with_shingles(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """A row for every run of so many ``words``: its place ``at`` and a hash, ``shingle``.

    The expressions stay inside generated code, which reads the array of words in place.
    """
    here = df.select("*", F.posexplode("words").alias("at", "_word"))
    runs = [F.when(F.col("at") + k <= F.size("words"), F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(k)]))
            for k in lengths]
    shingle = runs[0] if len(runs) == 1 else F.explode(F.array(*runs))
    return here.select(*df.columns, "at", shingle.alias("shingle")).where(F.col("shingle").isNotNull())


def benchmark_windows(benchmark: DataFrame, text: str, item_id: str, size: int) -> DataFrame:
    """(words, items): each distinct window with the ids of the items that hold it.

    An item of fewer than ``size`` words is one window; an item without words has none.
    """
    words = benchmark.select(F.col(item_id).cast("string").alias("item"), benchmark_words(F.col(text)).alias("all")).where(
        F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, size))).alias("words")).groupBy(
        "words").agg(F.collect_set("item").alias("items"))


def _word_digest(words: Column) -> Column:
    """SHA-256 over the words; no word holds a space, so equal digests mean equal words."""
    return F.unhex(F.sha2(F.array_join(words, " "), 256))


def _matches(shingled: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """(doc, start, end, items) for each place in ``shingled`` where one of a block of windows occurs."""
    parts = reduce(DataFrame.unionByName, [
        with_shingles(windows.where(F.least(F.size("words"), F.lit(SHINGLE)) == k), [k]) for k in range(1, SHINGLE + 1)],
    ).select(_word_digest(F.col("words")).alias("window"), F.size("words").alias("length"), "items",
             F.col("at").alias("offset"), "shingle")
    frequency = materialize(shingled.select("shingle").join(
        F.broadcast(parts.select("shingle").distinct()), "shingle", "left_semi").groupBy("shingle").count())
    # A window with a shingle that no document holds occurs nowhere.
    rarest = parts.join(F.broadcast(frequency), "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "length", "items")).alias("first"),
    ).where(F.col("first.count") > 0)
    lookup = rarest.groupBy("first.shingle").agg(
        F.collect_list(F.struct("window", "first.offset", "first.length", "first.items")).alias("windows"))

    before = F.least(F.col("at"), F.lit(size - 1))
    near = shingled.join(F.broadcast(materialize(lookup)), "shingle").select(
        "doc", "at", "windows", before.alias("before"), F.slice("words", F.col("at") - before + 1, 2 * size - 1).alias("near"))
    fits = F.filter("windows", lambda w: (w["offset"] <= F.col("before"))
                    & (F.col("before") - w["offset"] + w["length"] <= F.size("near"))
                    & (_word_digest(F.slice("near", F.col("before") - w["offset"] + 1, w["length"])) == w["window"]))
    return near.select("doc", "at", F.explode(fits).alias("w")).select(
        "doc", (F.col("at") - F.col("w.offset")).alias("start"),
        (F.col("at") - F.col("w.offset") + F.col("w.length")).alias("end"), F.col("w.items").alias("items"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      item_text: str = "text", item_id: str = "item_id", size: int = 10,
                      max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window) and ``item_ids``.

    ``item_ids`` are the items with a window in the text, as strings in order.  Every row
    comes back once, also one that repeats another.  A null or empty text has no words and
    no hits; items without words match nothing; an item without an id still makes hits.
    """
    words = benchmark_words(F.col(text))
    row = F.struct(F.col(doc_id).alias("id"), digest(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    windows = materialize(benchmark_windows(benchmark, item_text, item_id, size))
    bounds = windows.agg(F.coalesce(F.sum(F.size("items") + 1), F.lit(0)).alias("n"), F.collect_set(F.least(F.size("words"), F.lit(SHINGLE))).alias("lengths")).first()

    shingled = with_shingles(docs.select(row.alias("doc"), words.alias("words")), sorted(bounds.lengths) or [SHINGLE])
    blocks = max(1, math.ceil(bounds.n / max_windows))
    found = reduce(DataFrame.unionByName, [
        _matches(shingled, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b), size) for b in range(blocks)])
    hits = found.groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("items").alias("items"))

    doc, spans, items, n_words = (own_name(docs, c) for c in ("_doc", "_spans", "_items", "_n_words"))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["n"])
    return docs.withColumn(doc, row).withColumn(n_words, F.size(words).cast("long")).join(
        hits.select(F.col("doc").alias(doc), F.col("spans").alias(spans), F.col("items").alias(items)), doc, "left",
    ).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_hit", "item_ids")],
        F.col(n_words).alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(items))), F.array().cast("array<string>")).alias("item_ids"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and a digest of the items."""
    marked = mark_contaminated(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
