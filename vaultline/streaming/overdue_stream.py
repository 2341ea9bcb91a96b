"""Raise an alert for each token that one register delivered and the other did not in time.

A streaming aggregation keeps when each token first arrived on either side.  Every micro-batch
files the tokens it changed under the days on which they fall due.  Once both streams have
passed such a day, only what is filed under it is looked at, so the work follows the calendar
and not the number of tokens that wait.  A micro-batch publishes its filings, the time reached
and its alerts in one step, and one that is executed again finds them and raises nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.sinks.files import folder_exists, publish_folder, published_table, staging_folder
from vaultline.sources.tables import materialize, run_folder, stream_table

MAX_WAIT = dt.timedelta(days=30)
ARRIVALS = "token string, source timestamp_ntz, vault timestamp_ntz"
CLOCK = "source timestamp_ntz, vault timestamp_ntz"
ALERTS = "token string, side string, first_seen timestamp_ntz, due_at timestamp_ntz"
SIDES = ("source", "vault")


def arrivals(source: DataFrame, vault: DataFrame) -> DataFrame:
    """Per token when it first and last arrived on either side; null where a side never had it."""
    both = source.select("token", F.col("extracted_at").alias("source"), F.lit(None).cast("timestamp_ntz").alias("vault")).unionByName(
        vault.select("token", F.lit(None).cast("timestamp_ntz").alias("source"), F.col("load_date").alias("vault")))
    return both.where(F.col("token").isNotNull()).groupBy("token").agg(
        *[F.min(side).alias(side) for side in SIDES], *[F.max(side).alias(f"last_{side}") for side in SIDES])


def overdue(known: DataFrame, passed: dt.datetime, max_wait: dt.timedelta = MAX_WAIT) -> DataFrame:
    """Alerts for tokens that fell due before ``passed`` and had no partner until then.

    ``known`` may tell several times of a token; the earliest arrivals count.
    """
    first = known.groupBy("token").agg(*[F.min(side).alias(side) for side in SIDES])
    due = first.withColumn("first_seen", F.least(*SIDES)).withColumn("due_at", F.col("first_seen") + F.lit(max_wait))
    return due.where((F.col("due_at") < F.lit(passed)) & (F.least(*SIDES).isNotNull()) & (
        F.col("source").isNull() | F.col("vault").isNull() | (F.greatest(*SIDES) > F.col("due_at")))).select(
        "token", F.when(F.col("source") == F.col("first_seen"), F.lit("source")).otherwise(F.lit("vault")).alias("side"), "first_seen", "due_at")


def raise_alerts(spark: SparkSession, out_dir: str, name: str, changed: DataFrame, reached: tuple[dt.datetime | None, ...],
                 max_wait: dt.timedelta = MAX_WAIT) -> None:
    """Publish the folder ``name`` with changed tokens, the time each stream reached and new alerts."""
    final = os.path.join(out_dir, name)
    if folder_exists(spark, final):
        return
    clock = tuple(published_table(spark, os.path.join(out_dir, "batch-*", "clock"), CLOCK).agg(*[F.max(side) for side in SIDES]).first())
    now = [max((t for t in (old, new) if t is not None), default=None) for old, new in zip(clock, reached, strict=True)]
    staged = staging_folder(final)
    days = F.array_distinct(F.array_compact(F.array(*[F.to_date(F.col(side) + F.lit(max_wait)) for side in SIDES])))
    # Sorted by day, so that a later look at some days skips the others inside the files.
    changed.select("token", *SIDES, F.explode(days).alias("due_day")).repartitionByRange("due_day").sortWithinPartitions(
        "due_day").write.parquet(os.path.join(staged, "filed"))
    spark.createDataFrame([tuple(now)], CLOCK).coalesce(1).write.parquet(os.path.join(staged, "clock"))
    if None not in now:
        since = None if None in clock else min(clock)
        filed = published_table(spark, os.path.join(out_dir, "batch-*", "filed"), f"{ARRIVALS}, due_day date").where(
            F.col("due_day") <= F.lit(min(now).date()))
        if since is not None:
            filed = filed.where(F.col("due_day") >= F.lit(since.date()))
        raised = published_table(spark, os.path.join(out_dir, "batch-*", "alerts"), ALERTS).select("token")
        known = filed.select("token", *SIDES).unionByName(changed.select("token", *SIDES))
        overdue(known, min(now), max_wait).join(raised, "token", "left_anti").write.parquet(os.path.join(staged, "alerts"))
    publish_folder(spark, staged, final)


def start_overdue_stream(source: DataFrame, vault: DataFrame, out_dir: str, checkpoint: str,
                         max_wait: dt.timedelta = MAX_WAIT, available_now: bool = True) -> StreamingQuery:
    """Watch two streams, each ordered by its time, and publish alerts in ``out_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch)
        reached = changed.agg(*[F.max(f"last_{side}") for side in SIDES]).first()
        raise_alerts(batch.sparkSession, out_dir, f"batch-{batch_id:09d}", changed, tuple(reached), max_wait)

    w = arrivals(source, vault).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def finish(spark: SparkSession, out_dir: str, as_of: dt.datetime, max_wait: dt.timedelta = MAX_WAIT) -> None:
    """Tell that both streams have ended at ``as_of``, which lets the last tokens fall due."""
    nothing = spark.createDataFrame([], ARRIVALS)
    raise_alerts(spark, out_dir, f"batch-end-{as_of:%Y%m%d%H%M%S}", nothing, (as_of, as_of), max_wait)


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return published_table(spark, os.path.join(out_dir, "batch-*", "alerts"), ALERTS)


def overdue_pending_tokens(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                           as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Tokens of the master system or the vault whose partner did not arrive within 30 days."""
    run = run_folder(spark, "overdue-stream")
    out = os.path.join(run, "out")
    start_overdue_stream(
        stream_table(spark, tables_dir, "source_tokens", max_files_per_trigger),
        stream_table(spark, tables_dir, "vault_entries", max_files_per_trigger), out, os.path.join(run, "query")).awaitTermination()
    finish(spark, out, as_of)
    return alerts(spark, out)
