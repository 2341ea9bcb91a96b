"""Interleave sources so that every stretch of the output keeps their target weights.

Each source's documents are cut into blocks of equal length.  The j-th block of a source
with weight w is released at slot (j - 1) / w and due by slot j / w, and the earliest
deadline goes first (proportionate fairness).  At any slot a source is then less than one
block away from its target.  Weights are whole numbers of slots out of a period, after
which the schedule repeats: one period is worked out once, and every block of the corpus
finds its slot in that small table.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.llm.text import own_name
from vaultline.sources.tables import materialize, read_table

PERIOD = 1_000
BLOCK_CHARS = 100_000
# Documents numbered together in one task.
STRAND_ROWS = 2_000


def slots_of(weights: Mapping[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Whole slots per source that add up to the period, one at least for a positive weight."""
    live = {k: w for k, w in weights.items() if w > 0}
    period = max(period, 10 * len(live))
    exact = {k: w * period / sum(live.values()) for k, w in live.items()}
    slots = {k: max(1, int(x)) for k, x in exact.items()}
    by_rest = sorted(live, key=lambda k: (slots[k] - exact[k], str(k)))
    spare = period - sum(slots.values())
    for k in by_rest[:max(0, spare)]:
        slots[k] += 1
    for _ in range(-spare):
        slots[max(slots, key=lambda k: (slots[k], str(k)))] -= 1
    return slots


def schedule(slots: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, its n-th block, slot) for one period, by earliest deadline among released blocks."""
    period = sum(slots.values())
    waiting = [(0, str(source), source, 0) for source in slots]
    heapq.heapify(waiting)
    ready: list = []
    plan = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, source, n = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(n + 1) * period // slots[source]), name, source is None, n, source))
        _, name, _, n, source = heapq.heappop(ready)
        plan.append((source, n, slot))
        if n + 1 < slots[source]:
            heapq.heappush(waiting, ((n + 1) * period // slots[source], name, source, n + 1))
    return plan


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], length: Column | None = None, source: str = "source",
                doc_id: str = "doc_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` in mixed order, with ``slot`` and ``in_mix``.

    Every row comes back once.  ``in_mix`` marks the slots before the first source runs
    out; up to there the text of each source is less than one block from its weight.  The
    rest follows in the same order, and rows whose source has no positive weight come last,
    with a null slot.  ``length`` measures a row (default: the characters of ``text``), a null
    as 0.  The key None is the weight of rows without a source.  Within a
    source the order is a hash of the id; a document belongs to the block in which it begins.
    """
    length = F.length("text") if length is None else length
    slots = slots_of(weights)
    period, plan = sum(slots.values()), schedule(slots)
    spark, kind = docs.sparkSession, docs.schema[source].dataType.simpleString()
    strand, size, place, own, of, part, start, share, n, at = (own_name(docs, c) for c in (
        "_strand", "_size", "_place", "_own", "_of", "_part", "_start", "_share", "_n", "_at"))
    shares = spark.createDataFrame(list(slots.items()), f"{of} {kind}, {share} int")
    table = spark.createDataFrame(plan, f"{of} {kind}, {n} int, {at} int")

    order = F.xxhash64(F.lit(7), doc_id)
    strands = max(1, docs.count() // STRAND_ROWS)
    sized = docs.withColumn(strand, F.pmod(order, F.lit(strands))).withColumn(size, F.coalesce(length, F.lit(0)).cast("long"))
    within = Window.partitionBy(source, strand).orderBy(order, doc_id, size).rowsBetween(Window.unboundedPreceding, -1)
    numbered = sized.select("*", F.coalesce(F.sum(size).over(within), F.lit(0)).alias(place), F.col(source).alias(own))

    totals = materialize(sized.groupBy(F.col(source).alias(own), F.col(strand).alias(part)).agg(F.sum(size).alias(size)).join(
        F.broadcast(shares), F.col(own).eqNullSafe(F.col(of)), "left").select(F.col(own).alias(of), part, size, share))
    earlier = Window.partitionBy(of).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(of, part, share, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(start))
    chars = F.col(start) + F.col(place)
    block = F.floor(chars / block_chars)
    placed = numbered.join(starts, F.col(own).eqNullSafe(F.col(of)) & (F.col(strand) == F.col(part))).select(
        *[F.col(f"`{c}`") for c in docs.columns], own, chars.alias(place),
        F.floor(block / F.col(share)).alias(strand), (block % F.col(share)).alias(size))
    slotted = placed.join(F.broadcast(table), F.col(own).eqNullSafe(F.col(of)) & (F.col(size) == F.col(n)), "left")

    held = {r[of]: r[size] for r in totals.where(F.col(share).isNotNull()).groupBy(of).agg(F.sum(size).alias(size)).collect()}
    when = {(s, k): slot for s, k, slot in plan}
    full = {s: held.get(s, 0) // block_chars for s in slots}
    first_gap = min((k // slots[s] * period + when[s, k % slots[s]] for s, k in full.items()), default=0)

    slot = F.col(strand) * period + F.col(at)
    return slotted.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("slot", "in_mix")], slot.alias("slot"),
        F.coalesce(slot < first_gap, F.lit(False)).alias("in_mix"), F.col(place),
    ).orderBy(F.col("slot").asc_nulls_last(), place, doc_id).drop(place)


def flattened_weights(docs: DataFrame, length: Column | None = None, source: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """A weight per source: its characters to a power below one, so that small sources gain.

    One number per source reaches the driver; sources are the named collections of a corpus.
    """
    length = F.length("text") if length is None else length
    sizes = docs.groupBy(source).agg(F.sum(length).alias("chars")).collect()
    return {r[source]: float(r["chars"] or 0) ** power for r in sizes}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's slot in a mixture whose weights are the square roots of the sources' sizes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return mix_sources(docs, flattened_weights(docs, F.col("n_chars")), F.col("n_chars"))
