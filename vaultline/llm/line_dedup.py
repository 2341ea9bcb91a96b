"""Drop lines that many documents share: menus, licence texts, cookie notices.

Every document's lines are exploded and reduced to a hash of their normalised form, the
distinct documents of each hash are counted, and lines above the threshold are dropped;
the remaining ones are put together again by position.  Only hashes and positions are
shuffled by line, so a line that a third of all documents carry costs what any other line
costs, and each text moves once at most, to meet its own list of dropped positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import digest, lower_ascii, own_name
from vaultline.sources.tables import materialize, read_table


def line_keys(text: Column) -> Column:
    """Each line of ``text`` without white space at its ends and with A-Z lower-cased."""
    return F.transform(F.split(lower_ascii(text), "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")))


def longest_line_sketch(text: Column) -> Column:
    """A hash of two words of the text's longest line, mostly the same for texts that differ in a few words.

    A line shared with other pages seldom is the longest, so pages with a common menu differ.
    """
    longest = F.reduce(F.split(text, "\n", -1), F.lit(""), lambda best, x: F.when(
        F.octet_length(x) > F.octet_length(best), x).otherwise(best))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)``, where the value is computed once however often it is used."""
        return F.transform(F.array(value), use)[0]

    pairs = once(longest, lambda line: once(F.split(F.trim(lower_ascii(line)), r"\s+", -1), lambda words: F.array_min(
        F.zip_with(words, F.slice(words, 2, 2**30), lambda a, b: F.xxhash64(a, b)))))
    return F.coalesce(pairs, F.lit(0))


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      min_docs: int = 10, min_chars: int = 1, sketch: Column | None = None) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` documents.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; all other columns stay.  Keys of
    fewer than ``min_chars`` characters never count as shared.  A null or empty text is one
    empty line and becomes an empty text.  Rows that repeat a document id count as one
    document, and rows without an id as none; both are cleaned like any other row.

    ``sketch`` is equal for most copies of one text.  With it, a line has to occur with
    ``min_docs`` different sketches, and with at least one for every three documents, or else
    it counts as part of a text that has copies and stays in all of them.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(F.col(doc_id).alias("id"), digest(whole).alias("text"))
    holder = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id if sketch is None else whole))
    # Hashes of whole texts are taken before the lines are dealt out, or each line would take them anew.
    keyed = docs.select(
        row.alias("doc"), holder.alias("holder"), (F.lit(0) if sketch is None else sketch).alias("sketch"),
        line_keys(whole).alias("keys"),
    ).select("doc", "holder", "sketch", F.posexplode("keys").alias("at", "key")).where(F.length("key") >= min_chars).withColumn("key", digest("key"))

    held = keyed.where(F.col("holder").isNotNull()).select("key", "sketch", "holder").distinct().groupBy("key", "sketch").agg(
        F.count(F.lit(1)).alias("docs")).groupBy("key").agg(F.count(F.lit(1)).alias("sketches"), F.sum("docs").alias("docs"))
    many = F.col("docs") >= min_docs if sketch is None else (F.col("sketches") >= min_docs) & (3 * F.col("sketches") >= F.col("docs"))
    shared = materialize(held.where(many).select("key"))
    # Which lines go, as a text of one sign per line: 1 for those that do.
    places = keyed.join(shared, "key", "left_semi").groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("at"))
    gaps = F.zip_with("at", F.concat(F.array(F.lit(-1)), F.slice("at", 1, F.size("at") - 1)), lambda here, last: F.concat(
        F.repeat(F.lit("0"), here - last - 1), F.lit("1")))
    dropped = places.select("doc", F.size("at").alias("n"), F.array_join(gaps, "").cast("binary").alias("going"))

    doc, n, going = (own_name(docs, c) for c in ("_doc", "_n", "_going"))
    joined = docs.withColumn(doc, row).join(dropped.toDF(doc, n, going), doc, "left")
    lines = F.split(whole, "\n", -1)
    rest = F.array_join(F.filter(lines, lambda _, i: F.substring(F.col(going), i + 1, F.lit(1)) != F.lit(b"1")), "\n")
    return joined.select(
        *[F.when(F.col(going).isNotNull(), rest).otherwise(whole).alias(c) if c == text else F.col(f"`{c}`")
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(n, F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many are boilerplate shared by ten documents, and what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
