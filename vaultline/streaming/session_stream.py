"""Group the changes to each identity into bursts of activity, as rows arrive.

Time is cut into spans as long as the greatest gap within a session.  Changes to a token in
one span always belong together, so a micro-batch publishes one row per token and span that
it touched: first and last change, their number and the source systems.  Such rows add up,
in any order.  Sessions are made of the spans when they are read, so a late row corrects the
session that it extends, or joins two.  A token has no more rows to sort than there are spans,
however many changes it has.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from vaultline.functions.policy import TOKEN_POLICIES, ColumnPolicy
from vaultline.sinks.files import folder_exists, publish_folder, published_table, staging_folder
from vaultline.sources.tables import run_folder, stream_table

MAX_GAP = dt.timedelta(days=7)
TOKEN = ["column_name", "token"]
SPANS = ("column_name string, token string, span timestamp_ntz, session_start timestamp_ntz, session_end timestamp_ntz, "
         "changes long, source_systems array<string>")


def activity_spans(rows: DataFrame, max_gap: dt.timedelta = MAX_GAP, policies: Sequence[ColumnPolicy] = TOKEN_POLICIES) -> DataFrame:
    """The changes to each token, added up per span of ``max_gap``."""
    tokens = F.array(*[F.struct(F.lit(p.column).alias("column_name"), F.col(p.column).alias("token")) for p in policies])
    changes = rows.select("changed_at", "source_system", F.inline(tokens)).where(F.col("token").isNotNull())
    span = F.window("changed_at", f"{max_gap // dt.timedelta(microseconds=1)} microseconds")
    return changes.groupBy(*TOKEN, span.alias("span")).agg(
        F.min("changed_at").alias("session_start"), F.max("changed_at").alias("session_end"), F.count(F.lit(1)).alias("changes"),
        F.collect_set("source_system").alias("source_systems")).withColumn("span", F.col("span.start"))


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*TOKEN, *keys).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("changes").alias("changes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("source_systems")))).alias("source_systems"))


def sessions(spans: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """One row per token and session; ``spans`` may tell several parts of a span."""
    in_order = Window.partitionBy(*TOKEN).orderBy("span")
    apart = F.col("session_start") - F.lag("session_end").over(in_order) > F.lit(max_gap)
    numbered = _merged(spans, "span").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("apart").over(in_order))
    return _merged(numbered, "session").select(*TOKEN, "session_start", "session_end", "changes", "source_systems")


def start_session_stream(rows: DataFrame, out_dir: str, checkpoint: str, max_gap: dt.timedelta = MAX_GAP,
                         available_now: bool = True) -> StreamingQuery:
    """Add up the changes of a stream of tokenized rows in ``out_dir``, each row once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        final = os.path.join(out_dir, f"batch-{batch_id:09d}")
        if folder_exists(batch.sparkSession, final):
            return
        staged = staging_folder(final)
        activity_spans(batch, max_gap).write.parquet(staged)
        publish_folder(batch.sparkSession, staged, final)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def current_sessions(spark: SparkSession, out_dir: str, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """All sessions as the rows that have arrived so far make them."""
    return sessions(published_table(spark, os.path.join(out_dir, "batch-*"), SPANS), max_gap)


def token_activity_sessions(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                            max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Bursts of changes to each identity, at most seven days apart from one change to the next."""
    run = run_folder(spark, "session-stream")
    out = os.path.join(run, "out")
    start_session_stream(stream_table(spark, tables_dir, "tokenized_records", max_files_per_trigger), out,
                         os.path.join(run, "query"), max_gap).awaitTermination()
    return current_sessions(spark, out, max_gap)
