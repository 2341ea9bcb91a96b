"""Find passages that occur more than once in a corpus, and drop all copies but one.

A place in a text is looked at only where the smallest word run of a sliding window begins.
The choice depends on the words alone, so copies of a passage are looked at in the same
places.  Hashes of the words that follow these places are sorted across the cluster and
compared with their neighbours.  Where two agree, every window of ``min_words`` words around
them is hashed, sorted and compared in the same way, which extends the match to the left and
right.  Neighbouring windows that repeat make up a passage.

The first occurrence of each repeated window in sorted order is the one that stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.shingles import WordHashes, ascii_words, mixed, run_hashes
from vaultline.llm.text import own_name
from vaultline.sources.tables import materialize, read_table

RUN_WORDS = 5
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def chosen_suffixes(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where suffixes are kept, and for each start of a window of ``min_words`` the first one in it.

    A window's first kept suffix lies in its first half, so at least half of the window
    follows it.
    """
    half = min_words // 2
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = run_hashes(words, RUN_WORDS)[:len(words) - min_words + half]
    first = np.lib.stride_tricks.sliding_window_view(runs, half).argmin(axis=1) + np.arange(len(runs) - half + 1)
    return np.unique(first), first


def runs_at(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, put together from runs of 1, 2, 4, ... words."""
    runs, size, done = words, 1, 0
    out = np.zeros(len(at), np.uint64)
    while len(at) and done < length:
        if length & size:
            out = mixed(mixed(out) + runs[at + done])
            done += size
        runs = mixed(mixed(runs[:-size]) + runs[size:])
        size *= 2
    return out.view(np.int64)


def _entries(keys: list[np.ndarray], at: list[np.ndarray], rows: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(rows, np.int64), [len(x) for x in at])),
        pa.array(np.concatenate(at).astype(np.int32))], ["key", "row", "at"])


def _suffixes(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys, places = [], []
            for text in batch.column("text"):
                words = known.of(ascii_words(text.as_py()))
                at, _ = chosen_suffixes(words, min_words)
                keys.append(runs_at(words, at, min_words - min_words // 2 + 1))
                places.append(at)
            if places:
                yield _entries(keys, places, batch.column("row").to_pylist())

    return run


def _windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for row, text, suffixes in zip(*(batch.column(c) for c in ("row", "text", "suffixes"))):
                words = known.of(ascii_words(text.as_py()))
                _, first = chosen_suffixes(words, min_words)
                at = np.flatnonzero(np.isin(first, suffixes.values.to_numpy()))
                yield _entries([runs_at(words, at, min_words)], [at], [row.as_py()])

    return run


def _marked(rows: pa.RecordBatch, twin: np.ndarray, edge: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    marked = pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array(twin), pa.array(edge), pa.array(first)], ["key", "row", "at", "twin", "edge", "first"])
    return marked.filter(pa.array(twin | edge))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted partition the entries that equal a neighbour, and the first and the last.

    ``first`` marks those whose key does not occur before them in the partition.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        same = key[1:] == key[:-1]
        twin, edge, first = np.zeros(len(key), bool), np.zeros(len(key), bool), np.ones(len(key), bool)
        twin[1:] |= same
        twin[:-1] |= same
        first[1:] = ~same
        if held is None:
            edge[0] = True
        else:
            row, was_twin, was_edge, was_first = held
            meets = row.column("key").to_numpy() == key[:1]
            twin[:1] |= meets
            first[:1] = ~meets
            yield _marked(row, was_twin | meets, was_edge, was_first)
        yield _marked(batch.slice(0, len(key) - 1), twin[:-1], edge[:-1], first[:-1])
        held = batch.slice(len(key) - 1), twin[-1:], edge[-1:], first[-1:]
    if held is not None:
        yield _marked(held[0], held[1], np.ones(1, bool), held[3])


def repeated(entries: DataFrame) -> DataFrame:
    """The rows (key, row, at) of ``entries`` whose key occurs more than once; ``first`` marks one per key.

    Entries are sorted into ranges, which may part equal keys, so a common key never has to
    fit one task.  The two ends of every range are then compared among themselves.
    """
    order = ("key", "row", "at")
    marked = materialize(materialize(entries).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, "key long, row long, at int, twin boolean, edge boolean, first boolean"))
    parted = marked.where("edge").groupBy("key").agg(
        (F.count(F.lit(1)) > 1).alias("parted"), F.min(F.struct("row", "at")).alias("least"))
    # A range that begins with a key of the range before it does not hold the key's first entry.
    begun = F.col("edge") & (F.struct("row", "at") > F.col("least"))
    return marked.join(F.broadcast(parted), "key", "left").where(F.col("twin") | F.coalesce("parted", F.lit(False))).select(
        *order, (F.col("first") & ~F.coalesce(begun, F.lit(False))).alias("first"))


def repeated_windows(named: DataFrame, min_words: int) -> DataFrame:
    """Per row of (row, text) that repeats others: where its repeated windows start, and the first ones among them."""
    entry = "key long, row long, at int"
    suffixes = repeated(named.select("row", "text").mapInArrow(_suffixes(min_words), entry))
    near = named.select("row", "text").join(suffixes.groupBy("row").agg(F.collect_set("at").alias("suffixes")), "row")
    return repeated(near.mapInArrow(_windows(min_words), entry)).groupBy("row").agg(
        F.array_sort(F.collect_set("at")).alias("starts"), F.collect_set(F.when(F.col("first"), F.col("at"))).alias("firsts"))


def _named(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    row = F.xxhash64(doc_id, F.coalesce(text, F.lit("")))
    return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), row.alias("row"))


def find_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """(doc_id, start_word, n_words) for every stretch of words that other places repeat.

    Each word of a stretch lies in a window of at least ``min_words`` words, A-Z in either
    case, that occurs elsewhere, in the same document or another.  Texts without such a
    window, empty and null ones among them, have no row.  Rows that repeat an id and its
    text count as copies of each other.
    """
    named = _named(docs, text, doc_id)
    windows = repeated_windows(named, min_words)

    # Windows that overlap or touch belong to one stretch.
    begins = F.filter("starts", lambda x, i: (i == 0) | (x > F.get("starts", i - 1) + min_words))
    ends = F.filter("starts", lambda x, i: (i == F.size("starts") - 1) | (F.get("starts", i + 1) > x + min_words))
    stretches = windows.select("row", F.inline(F.arrays_zip(
        begins.alias("start"), ends.alias("end"))).alias("start", "end"))
    return named.select("doc", "row").join(stretches, "row").select(
        F.col("doc").alias(doc_id), F.col("start").cast("long").alias("start_word"),
        (F.col("end") - F.col("start") + min_words).cast("long").alias("n_words"))


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of so many words lie in a window of ``length`` words from one of ``starts``."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:words] > 0


def without_words(text: str, dropped: np.ndarray) -> str:
    """``text`` without the marked words and the white space after each of them."""
    raw = text.encode()
    begins = [m.start() for m in WORD.finditer(raw)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], dropped, [False])).astype(np.int8)))
    kept, at = [], 0
    for first, after in edges.reshape(-1, 2):
        kept.append(raw[at:begins[first]])
        at = begins[after] if after < len(begins) else len(raw)
    return b"".join([*kept, raw[at:]]).decode()


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, starts, firsts in zip(*(batch.column(c) for c in ("text", "starts", "firsts"))):
                text, starts, firsts = text.as_py(), starts.values.to_numpy(), firsts.values.to_numpy()
                words = len(ascii_words(text))
                texts.append(without_words(text, covered(starts, min_words, words) & ~covered(firsts, min_words, words)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return run


def drop_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """``docs`` with one occurrence of every passage of ``min_words`` words or more.

    Each repeated window of words stays whole where it occurs first, by a hash of id and text.
    A word goes if it lies in repeated windows that all occur before.  Rows that repeat an id
    and its text are treated alike, so both keep or lose a passage.  Other texts stay as they
    are, null ones included; a text that is nothing but copies becomes empty.
    """
    named = _named(docs, text, doc_id).select("row", "text").where(F.col("text").isNotNull())
    windows = repeated_windows(named, min_words)
    cut = materialize(named.distinct().join(windows, "row").mapInArrow(_cut(min_words), "row long, text string"))
    row, rest = own_name(docs, "_row"), own_name(docs, "_rest")
    changed = cut.select(F.col("row").alias(row), F.col("text").alias(rest))
    keyed = docs.withColumn(row, F.xxhash64(doc_id, F.coalesce(text, F.lit(""))))
    left = F.when(F.col(text).isNotNull(), F.coalesce(rest, text)).alias(text)
    return keyed.join(changed, row, "left").select(*[left if c == text else F.col(f"`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of fifty words or more that the documents hold more than once."""
    return find_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
