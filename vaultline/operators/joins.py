"""Join and ordering building blocks that stay balanced when one key holds much of the data.

Identifier tables are dominated by a few values (placeholder ids, busy persons, one huge
file).  A plain shuffle join sends every row of such a key, and every null key, to a single
task.  ``lookup_join`` splits those rows off: keys whose weight makes them hot are joined
through a broadcast of a provably small table, and the remaining rows are shuffled with a
salt that spreads hot and null keys over all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.sources.tables import materialize

# Keys holding at least 1/MAX_HOT_KEYS of the total weight are joined by broadcast.  The
# weights sum to the total, so at most MAX_HOT_KEYS keys can qualify: that is the size
# bound of the broadcast side, whatever the data size.
MAX_HOT_KEYS = 100_000
SALT_BUCKETS = 512
# Small dimension tables (feed specs, run history) are broadcast only below this count.
MAX_BROADCAST_ROWS = 1_000_000

_HOT = "__hot"
_SALT = "__salt"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    how: str = "left",
    salt_by: Sequence[str] | None = None,
    max_hot_keys: int | None = None,
    salt_buckets: int = SALT_BUCKETS,
    stored: bool = False,
    max_broadcast_rows: int = 0,
) -> DataFrame:
    """Join ``lookup`` (unique on ``keys``) onto ``df``, keeping each ``df`` row once.

    ``weight`` names a lookup column holding how many ``df`` rows carry the key (the count
    from the aggregation that usually built the lookup).  Without it this is a plain join
    and Spark's adaptive execution handles skew.  ``how`` is 'left' or 'inner'.
    ``salt_by`` are ``df`` columns hashed to spread unmatched rows (default: all).
    ``stored`` says the lookup is already a stored copy (cheap to read several times).
    A lookup with at most ``max_broadcast_rows`` rows is broadcast whole instead; callers
    pass ``MAX_BROADCAST_ROWS`` when the lookup's rows are narrow.
    """
    keys = list(keys)
    max_hot_keys = max_hot_keys or MAX_HOT_KEYS
    values = [c for c in lookup.columns if c not in keys and c != weight]
    if weight is None:
        return df.join(lookup.select(*keys, *values), keys, how)
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")

    # The lookup feeds three branches (threshold, hot side, cold side): compute it once.
    if not stored:
        lookup = materialize(lookup)
    # A lookup of checked, bounded size is broadcast whole: the big side is not shuffled.
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup.select(*keys, *values)), keys, how)
    threshold = lookup.agg(F.sum(weight) / F.lit(float(max_hot_keys))).scalar()
    hot = lookup.where(F.col(weight) >= threshold).select(
        *keys, F.lit(True).alias(_HOT), *[F.col(v).alias(f"__hot_{v}") for v in values]
    )
    x = df.join(F.broadcast(hot), keys, "left")

    spread = F.lit(1) + F.pmod(F.xxhash64(*(salt_by or df.columns)), F.lit(salt_buckets))
    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()
    x = x.withColumn(_SALT, F.when(F.col(_HOT).isNull() & ~any_null_key, F.lit(0)).otherwise(spread))
    cold = lookup.select(*keys, *values, F.lit(0).alias(_SALT), F.lit(True).alias("__cold"))
    y = x.join(cold, [*keys, _SALT], "left")
    if how == "inner":
        y = y.where(F.col(_HOT).isNotNull() | F.col("__cold").isNotNull())
    return y.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col(_HOT).isNotNull(), F.col(f"__hot_{v}")).otherwise(F.col(v)).alias(v) for v in values],
    )


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast after checking its row count; leave it to Spark otherwise."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in a total order without funnelling them through one task.

    Rows are range-partitioned and sorted within each partition; each row's number is its
    index in the partition plus the row count of all earlier partitions.  Only the
    per-partition counts (one row per partition) are broadcast.  The sorted frame is
    checkpointed to ``spark.checkpoint.dir``, which must be set.  ``order_by`` must be a
    total order (unique), so reruns number rows identically.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("__mid", mid).select(
        "*", F.shiftright(F.col("__mid"), 33).alias("__pid"),
        (F.col("__mid") - F.shiftleft(F.shiftright(F.col("__mid"), 33), 33)).alias("__local"),
    )
    # Range boundaries come from sampling, so the counts and the per-partition indexes must
    # read the same materialized partitioning; a reliable checkpoint also cuts the lineage.
    tagged = materialize(tagged)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql.window import Window

    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    out = tagged.join(F.broadcast(offsets), "__pid", "left")
    return out.select(
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
