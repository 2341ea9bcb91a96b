"""Score texts with an n-gram language model held in a log-frequency Bloom filter.

Words and word pairs are counted over the whole training text.  A filter stores the
logarithm of each count: an entry counted c times is inserted once per level 0, 1, ...,
log2(c), and a count is read back by asking for one level after another until a probe
fails.  Pairs are smoothed towards single words.

Every word and every pair of the training text is stored, so the filter grows with it, but
no broadcast does.  The filter is made of segments, and texts are looked up in one block of
at most ``MAX_SEGMENTS`` segments after another; what earlier blocks answered is kept as a
byte per entry and meets the texts again at the last block.  The exact counts of the most
frequent words are broadcast, at most ``MAX_FREQUENT`` of them, and those of all other words
are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.shingles import WordHashes, ascii_words, mixed
from vaultline.llm.text import digest
from vaultline.sources.tables import materialize, read_table

# The size bound of one broadcast block of the filter, at 2**20 bytes a segment.
MAX_SEGMENTS = 128
MAX_FREQUENT = 2**20
# A filter segment has 2**23 bits; at most one in a hundred absent entries seems present.
SEGMENT_BITS = 23
BITS_PER_ENTRY = 10
PROBES = 6
# How many tokens the single-word estimate counts for when a pair is scored.
PRIOR = 500.0
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))


def token_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """A hash per word, and one for the end of the text."""
    return np.append(known.of(ascii_words(text)), END)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash per token together with the token before it; the first follows an end."""
    return mixed(mixed(np.concatenate(([END], tokens[:-1]))) + tokens)


def _counts(hashes_of):
    """Counts per batch of texts, to be summed over all batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            if batch.num_rows:
                found, times = np.unique(np.concatenate(
                    [hashes_of(token_hashes(x.as_py(), known)) for x in batch.column("text")]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["entry", "n"])

    return run


def _spots(entries: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The bits of an entry at a level, within its segment."""
    a = mixed(entries + np.uint64(level + 1))
    b = mixed(a) | np.uint64(1)
    for k in range(PROBES):
        yield ((a + np.uint64(k) * b) >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """One segment of the filter, with every entry at every level of its count."""
    bits = np.zeros(2**SEGMENT_BITS, bool)
    entries, top = rows["entry"].to_numpy().view(np.uint64), np.log2(rows["n"].to_numpy()).astype(int)
    for level in range(int(top.max()) + 1):
        for spots in _spots(entries[top >= level], level):
            bits[spots] = True
    return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})


class CountFilter:
    """Approximate counts read from one block of the filter's segments."""

    def __init__(self, segments: list[bytes], number: int, width: int, total: int):
        self.bits = np.frombuffer(b"".join(segments), np.uint8)
        self.number, self.width, self.total = number, width, total

    @property
    def last(self) -> bool:
        return (self.number + 1) * self.width >= self.total

    def blocks(self, entries: np.ndarray) -> np.ndarray:
        """The number of the block that holds each entry."""
        return (entries % np.uint64(max(1, self.total))).astype(np.int64) // self.width

    def levels(self, entries: np.ndarray) -> np.ndarray:
        """How many levels each entry of this block has; 0 for an entry that is absent."""
        out = np.zeros(len(entries), np.int8)
        left = np.arange(len(entries)) if self.total else np.arange(0)
        level = 0
        while len(left):
            segment = (entries[left] % np.uint64(self.total)).astype(np.int64) - self.number * self.width
            held = np.ones(len(left), bool)
            for spots in _spots(entries[left], level):
                at = (segment << SEGMENT_BITS) + spots
                held &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            level += 1
            out[left] = level
        return out


def middle_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that have so many levels: 0, 1, 3, 6, 12, ..."""
    return np.where(levels > 1, 0.75 * 2.0**levels, levels)


def count_filters(counts: DataFrame) -> Iterator[CountFilter]:
    """The filter over all of (entry, n), block by block; its segments are filled on the executors."""
    size = counts.agg(F.sum(F.floor(F.log2("n")) + 1)).first()[0] or 0
    total = math.ceil(size * BITS_PER_ENTRY / 2**SEGMENT_BITS)
    if not total:
        yield CountFilter([], 0, MAX_SEGMENTS, 0)
        return
    # Entries are unsigned when they are looked up: the remainder follows from both halves.
    high, low = F.shiftrightunsigned("entry", 32), F.col("entry").bitwiseAND(F.lit(2**32 - 1))
    segment = (high % total * (2**32 % total) + low % total) % total
    filled = counts.withColumn("segment", segment).groupBy("segment").applyInPandas(_fill, "segment long, bits binary")
    if total > MAX_SEGMENTS:
        filled = materialize(filled)
    for first in range(0, total, MAX_SEGMENTS):
        here = range(first, min(first + MAX_SEGMENTS, total))
        held = {r.segment: r.bits for r in filled.where(F.col("segment").between(here[0], here[-1])).collect()}
        yield CountFilter([bytes(held.get(k, bytes(2**SEGMENT_BITS // 8))) for k in here], first // MAX_SEGMENTS, MAX_SEGMENTS, total)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of some 100,000 words, with the hashes of each text."""
    known = WordHashes()
    for batch in batches:
        first, held, waiting = 0, 0, []
        for k, x in enumerate(batch.column("text")):
            waiting.append(token_hashes(x.as_py(), known))
            held += len(waiting[-1])
            if held > 100_000 or k == batch.num_rows - 1:
                yield batch.slice(first, k + 1 - first), waiting
                first, held, waiting = k + 1, 0, []


def _entries(tokens: list[np.ndarray], m: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word and its pair in turn, the block to ask for each, and the exact count of frequent words.

    Frequent words are in no block (-1); the exact count of all others is 0.
    """
    flat = np.concatenate(tokens)
    entries = np.stack((flat, np.concatenate([pair_hashes(t) for t in tokens])), axis=1).ravel()
    exact = np.zeros(len(flat), np.int64)
    if len(m["top"]):
        at = np.minimum(np.searchsorted(m["top"], flat.view(np.int64)), len(m["top"]) - 1)
        exact = np.where(m["top"][at] == flat.view(np.int64), m["top_n"][at], 0)
    blocks = m["filter"].blocks(entries)
    blocks[::2][exact > 0] = -1
    return entries, blocks, exact


def _answers(model):
    """Per text the levels of its entries in the broadcast block, in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens in _portions(batches):
            entries, blocks, _ = _entries(tokens, model.value)
            here = np.flatnonzero(blocks == model.value["filter"].number)
            ends = np.searchsorted(here, 2 * np.cumsum([0, *map(len, tokens)]))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(model.value["filter"].levels(entries[here])))], ["row", "levels"])

    return run


def _score(model):
    """Scores per text from the last block and earlier answers, and the words whose exact counts are not broadcast."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for part, tokens in _portions(batches):
            starts = np.cumsum([0, *map(len, tokens[:-1])])
            entries, blocks, exact = _entries(tokens, m)
            levels = np.zeros(len(entries), np.int8)
            for k in range(m["filter"].number):
                levels[blocks == k] = part.column(f"block{k}").flatten().to_numpy()
            here = blocks == m["filter"].number
            levels[here] = m["filter"].levels(entries[here])
            found = middle_counts(levels)
            frequent = exact > 0
            count = np.where(frequent, exact, found[::2])
            before = np.concatenate(([0.0], count[:-1]))
            before[starts] = m["ends"]
            together = np.minimum(found[1::2], before)
            chance = (together + PRIOR * (count + 1) / m["size"]) / (before + PRIOR)
            rare = np.flatnonzero(~frequent)
            rest = pa.ListArray.from_arrays(
                pa.array(np.concatenate((np.searchsorted(rare, starts), [len(rare)])), pa.int32()), pa.array(entries[::2][rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                part.column("doc"), pa.array([len(t) for t in tokens], pa.int64()), pa.array(np.add.reduceat(frequent.astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(exact + 1), starts)), pa.array(np.add.reduceat(np.log10(chance), starts)), rest,
            ], ["doc", "n_tokens", "n_known", "known", "score", "rare"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, token counts, a single-word score and the model's score.

    ``n_tokens`` counts the words and one end; ``n_known`` those that occur in ``training``;
    ``train_tokens`` is the size of the training text.  ``base_score`` is the log10
    probability under exact single-word counts with one added, ``score`` under the smoothed
    pair model.  A null text is empty and has the end only.  Rows that repeat an id and its
    text are scored alike.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text).alias("text"))
    words = materialize(texts.mapInArrow(_counts(lambda t: t), "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pairs = texts.mapInArrow(_counts(pair_hashes), "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n"))

    top = words.where(F.col("n") >= total / MAX_FREQUENT).toPandas().sort_values("entry")
    rare_words = words.where(F.col("n") < total / MAX_FREQUENT)
    row = F.struct(F.col(doc_id).alias("id"), digest(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    named = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    keyed = docs.select(row.alias("row"), F.col(text).alias("text"))
    answers = []
    for block in count_filters(rare_words.unionByName(materialize(pairs))):
        model = spark.sparkContext.broadcast({
            "top": top["entry"].to_numpy(np.int64), "top_n": top["n"].to_numpy(np.int64),
            "filter": block, "ends": float(training.count()), "size": total + distinct + 1})
        if not block.last:
            answers.append(materialize(keyed.mapInArrow(_answers(model), T.StructType([
                keyed.schema["row"], T.StructField("levels", T.ArrayType(T.ByteType()))]))).withColumn("block", F.lit(block.number)))
            model.destroy()
    if answers:
        met = reduce(DataFrame.unionByName, answers).groupBy("row").agg(*[
            F.first(F.when(F.col("block") == k, F.col("levels")), ignorenulls=True).alias(f"block{k}") for k in range(len(answers))])
        named = docs.select(row.alias("row"), F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(met, "row").drop("row")

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = materialize(named.mapInArrow(
        _score(model), f"doc {kind}, n_tokens long, n_known long, known double, score double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    known_rare = scored.select("row", F.explode("rare").alias("entry")).join(rare_words, "entry").groupBy("row").agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    return scored.join(known_rare, "row", "left").select(
        F.col("doc").alias(doc_id), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known") + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of those outside a held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
