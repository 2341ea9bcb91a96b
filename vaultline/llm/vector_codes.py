"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by Orchard's search.  Every entry has a list of all others, sorted
by their distance to it.  The search walks along the list of the best entry so far and jumps to
the list of any better one; entries already compared are marked and skipped.  It stops beyond
twice the current distance, since entries that far from the best one cannot be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import own_name
from vaultline.llm.vectors import first_vectors, move_centres, numbers_text, usable, whole_numbers
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from vaultline.sources.tables import materialize, read_table

# How many neighbours a step of the search compares, and how many points search together.
STRIDE = 16
POINTS = 2_000


class NeighbourLists:
    """A codebook whose entries know their neighbours, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point its nearest entry, of equally near ones the first, and the squared distance."""
        found = [self._search(points[at:at + POINTS]) for at in range(0, len(points), POINTS)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), size), bool)
        seen[:, 0] = True
        at = np.zeros(len(points), np.int64)  # how far each point has walked along its list
        live = np.arange(len(points))
        while len(live):
            steps = at[live, None] + np.arange(STRIDE)
            inside = steps < size
            steps = np.minimum(steps, size - 1)
            near = self.order[best[live, None], steps]
            inside &= self.gaps[best[live, None], steps] <= 4 * distance[live, None]
            row, column = np.nonzero(inside & ~seen[live[:, None], near])
            new = np.full(near.shape, np.iinfo(np.int64).max)
            new[row, column] = ((points[live[row]] - self.entries[near[row, column]]) ** 2).sum(axis=1)
            seen[live[row], near[row, column]] = True

            closest = new.min(axis=1)
            entry = np.where(new == closest[:, None], near, size).min(axis=1)
            better = (closest < distance[live]) | (closest == distance[live]) & (entry < best[live])
            best[live[better]], distance[live[better]] = entry[better], closest[better]
            at[live] = np.where(better, 0, at[live] + STRIDE)
            live = live[better | inside[:, -1]]
        return best, distance


def compress_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a ``code`` and its ``error``, and the codebooks (part, entry, component).

    Components count as floor(scale * x).  Each codebook starts with the vectors of the smallest
    ids and moves to the means of its vectors in every round.  A code has two hex digits per
    part; the error is the squared distance between a vector and what its code stands for.

    Vectors that are null or hold a null or non-finite component are left out, as are those of
    another length than the vector with the smallest id.  Rows that repeat an id each count.
    With fewer vectors than ``entries`` the codebooks are smaller; without any there is no row.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits per part: at most 256 entries")
    finite = vectors.where(F.col(vec_id).isNotNull() & usable(vector, F.size(vector)) & (F.size(vector) > 0))
    first = finite.orderBy(vec_id, vector).select(F.size(vector)).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    kept = vectors.where(usable(vector, size))
    start = first_vectors(kept.where(F.col(vec_id).isNotNull()), vector, scale, [F.col(vec_id), F.col(vector)], entries)
    books = start.reshape(len(start), parts, size // parts).transpose(1, 0, 2) if first else np.zeros((parts, 1, 1), np.int64)
    for _ in range(rounds):
        books = move_centres(kept, vector, scale, books, NeighbourLists)

    @F.arrow_udf("code string, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [NeighbourLists(book) for book in books]
        for batch in batches:
            points = whole_numbers(batch, scale).reshape(len(batch), parts, -1)
            found = [s.nearest(points[:, k]) for k, s in enumerate(searches)] if len(batch) else []
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8) if found else np.empty((0, parts), np.uint8)
            yield pa.StructArray.from_arrays([
                pa.array([c.tobytes().hex() for c in codes], pa.string()),
                pa.array(sum(f[1] for f in found) if found else [], pa.int64())], ["code", "error"])

    coded = own_name(vectors, "_coded")
    return kept.withColumn(coded, encode(F.col(vector))).select(
        *[F.col(f"`{c}`") for c in vectors.columns if c not in ("code", "error")], f"{coded}.code", f"{coded}.error"), books


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    # A row without a label belongs to the rows without one; a join would not match nulls.
    coded = materialize(coded.select("vec_id", "code", "error", F.coalesce(F.col("label").cast("string"), F.lit("none")).alias("label")))
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return lookup_join(coded, errors, ["label"], weight="n", max_broadcast_rows=MAX_BROADCAST_ROWS).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers_text(books).encode()).hexdigest()).alias("codebooks_sha256"))
