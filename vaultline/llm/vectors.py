"""Vectors as whole numbers, and rounds that move centres to the means of their vectors.

Whole numbers make every sum exact, so results do not depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components stay within this bound, so that squared distances fit 64 bits.
MAX_COMPONENT = 2**27


class Search(Protocol):
    """Finds the nearest of some centres; of equally near ones the first."""

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point the number of its nearest centre and the squared distance to it."""


def usable(vector: str, size: Column | int) -> Column:
    """Whether a vector has ``size`` components and all of them are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole & (F.size(vector) == size), F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """A row floor(scale * x) for every usable vector; components out of bounds become the bound."""
    values = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(values * scale).clip(-MAX_COMPONENT, MAX_COMPONENT).astype(np.int64).reshape(len(vectors), -1)


def first_vectors(vectors: DataFrame, vector: str, scale: int, order: list[Column], n: int) -> np.ndarray:
    """The first ``n`` vectors in an order, as whole numbers."""
    rows = vectors.orderBy(*order).limit(n).select(vector).toArrow().column(0).combine_chunks()
    return whole_numbers(rows, scale) if len(rows) else np.empty((0, 0), np.int64)


def move_centres(vectors: DataFrame, vector: str, scale: int, centres: np.ndarray,
                 search: Callable[[np.ndarray], Search]) -> np.ndarray:
    """Centres moved to the floor of the mean of their vectors; one without vectors stays.

    ``centres`` has the shape (parts, centres, width): each part of a vector has centres of its
    own.  Tasks add up their vectors first, so only one row per task and centre is shuffled.
    """
    parts, _, width = centres.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [search(c) for c in centres]
        n, total = np.zeros(centres.shape[:2], np.int64), np.zeros(centres.shape, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = whole_numbers(batch.column(0), scale).reshape(batch.num_rows, parts, width)
            for part in range(parts):
                found, _ = searches[part].nearest(points[:, part])
                order = np.argsort(found, kind="stable")
                held, first, times = np.unique(found[order], return_index=True, return_counts=True)
                n[part, held] += times
                total[part, held] += np.add.reduceat(points[order, part], first, axis=0)
        part, centre = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(centre), pa.array(n[part, centre]), *map(pa.array, total[part, centre].T)],
            ["part", "centre", "n", *[f"at{k}" for k in range(width)]])

    columns = ["n", *[f"at{k}" for k in range(width)]]
    sums = vectors.select(vector).mapInArrow(totals, "part long, centre long, " + ", ".join(f"{c} long" for c in columns))
    moved = centres.copy()
    for part, centre, n, *total in sums.groupBy("part", "centre").agg(*[F.sum(c) for c in columns]).collect():
        moved[part, centre] = np.array(total) // n
    return moved


def numbers_text(numbers: np.ndarray) -> str:
    """All numbers in order as decimal text, joined by commas."""
    return ",".join(map(str, numbers.ravel().tolist()))
