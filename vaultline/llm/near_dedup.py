"""Group documents whose word shingles overlap by a given share.

Documents with equal shingle sets form one class, and each class gets a MinHash signature
of 16-bit symbols.  Two signatures that differ in at most ``2 * CHUNKS - 1`` symbols have,
by the pigeonhole principle, a chunk with at most one difference.  Each chunk is therefore
looked up once for every symbol it may get wrong, with that symbol left out, and classes
that meet under such a key are candidates.  At a Jaccard similarity of 0.8 a pair stays
apart under all keys once in 100,000 cases; higher similarities are safer still.

Candidates are compared on their full shingle sets.  The classes that meet the same first
class are compared together, in blocks of bounded size, and only the groups found in a
block leave it, so large groups of near copies never turn into a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.shingles import WordHashes, ascii_words, mixed, run_hashes
from vaultline.operators.components import connected_components
from vaultline.operators.joins import broadcast_if_small
from vaultline.sources.tables import materialize, read_table

CHUNKS = 9
CHUNK_SYMBOLS = 5
# Two blocks of so many classes are compared in one task.
BLOCK = 256


def signature(shingles: np.ndarray) -> np.ndarray:
    """For every symbol the smallest shingle under its own hash function, cut to 16 bits."""
    n = CHUNKS * CHUNK_SYMBOLS
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    smallest = np.full(n, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        smallest = np.minimum(smallest, (shingles[at:at + 4096, None] * factors).min(axis=0))
    return mixed(smallest).astype(np.uint16)


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """A row of keys per signature: each chunk without each of its symbols in turn."""
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    keys = np.empty((len(signatures), CHUNKS * CHUNK_SYMBOLS), np.uint64)
    for k in range(keys.shape[1]):
        chunk, wrong = divmod(k, CHUNK_SYMBOLS)
        kept = np.full(len(signatures), k, np.uint64)
        for symbol in range(CHUNK_SYMBOLS):
            if symbol != wrong:
                kept = mixed(kept + chunks[:, chunk, symbol] + np.uint64(1))
        keys[:, k] = kept
    return keys.view(np.int64)


def _sketch(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [np.unique(run_hashes(known.of(ascii_words(text.as_py())), shingle_words)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc", "n_shingles", "same", "signature"])

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = signature_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(batch.num_rows, -1))
        node = batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1])))
        yield pa.RecordBatch.from_arrays([node, pa.array(keys.ravel())], ["node", "key"])


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [np.unique(run_hashes(known.of(ascii_words(text.as_py())), shingle_words)).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    rank = np.cumsum(common) - 1
    owner, member = owner[common[member]], rank[member[common[member]]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for at in range(0, int(common.sum()), width):
        a, b = np.searchsorted(member, (at, at + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], member[a:b] - at] = 1
        shared += (held @ held.T).astype(np.int64)
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _linked(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        shared = overlaps(list(block["shingles"]))
        size = shared.diagonal()
        near = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        first = np.arange(len(block))
        while True:  # every class takes the first class it is linked with, until none changes
            nearer = np.where(near, first[None, :], len(block)).min(axis=1)
            if (nearer == first).all():
                break
            first = nearer
        node = block["node"].to_numpy()
        rest = first != np.arange(len(block))
        return pd.DataFrame({"u": node[rest], "v": node[first[rest]]})

    return run


def group_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the sets of their runs of ``shingle_words`` words share at
    least ``percent`` per cent of their union; a shorter text is one run.  ``component_id``
    is the smallest id that links reach, and the document that has this id is ``kept``.
    A text without words, a null text and a row without an id are linked with nothing and
    kept.  Rows that repeat an id and its text are kept or dropped together.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    named = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    sketches = materialize(named.mapInArrow(
        _sketch(shingle_words), f"doc {kind}, n_shingles long, same binary, signature binary"))
    classes = materialize(sketches.where(F.col("same").isNotNull() & F.col("doc").isNotNull()).groupBy("same").agg(
        F.min("doc").alias("node"), F.first("signature").alias("signature")))

    keys = classes.select("node", "signature").mapInArrow(_keys, f"node {kind}, key long")
    meeting = materialize(keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(
        F.col("first") < F.col("last")).select("key", "first"))
    members = materialize(keys.join(meeting, "key").select("first", "node").distinct())

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = members.join(materialize(members.groupBy("first").agg(F.count(F.lit(1)).alias("n"))), "first").select(
        "first", "node", blocks.alias("blocks")).withColumn("own", own).select(
        "first", "node", "own", F.explode(others).alias("other")).select(
        "first", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    sets = materialize(named.withColumnRenamed("doc", "node").join(
        broadcast_if_small(materialize(members.select("node").distinct())), "node", "left_semi").mapInArrow(
        _sets(shingle_words), f"node {kind}, shingles array<long>"))
    links = dealt.join(sets, "node").groupBy("first", "low", "high").applyInPandas(_linked(percent), f"u {kind}, v {kind}")

    labels = connected_components(links)
    first_of = materialize(classes.join(labels, "node", "left").select(
        "same", F.coalesce("label", "node").alias("component_id")))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
    return sketches.join(first_of, "same", "left").select(
        F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the first document of its group of near copies, over runs of four words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_copies(docs, shingle_words=4)
