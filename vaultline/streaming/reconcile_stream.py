"""Pair the tokens of two registers as their rows arrive, in any order.

A streaming aggregation keeps, per token, the smallest and the largest row of either side.
These four rows tell whether a side is missing, holds several different rows, or agrees with
the other, and they only ever move outwards, so the order of arrival does not matter.  A
token that one side lacks simply waits in this state.  Each micro-batch writes the tokens it
changed into a folder of its own that appears once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.sinks.files import folder_exists, publish_folder, published_table, staging_folder
from vaultline.sources.tables import run_folder, stream_table

COMPARE = ["tokengroup", "tokentemplate"]
ROW = "struct<tokengroup:string,tokentemplate:string>"
CHANGES = f"token string, source_low {ROW}, source_high {ROW}, vault_low {ROW}, vault_high {ROW}, batch_id long"
PENDING = ("source_only", "vault_only")


def token_state() -> Column:
    """How a token stands, from the smallest and largest row of each side."""
    return (
        F.when(F.col("vault_low").isNull(), F.lit("source_only"))
        .when(F.col("source_low").isNull(), F.lit("vault_only"))
        .when((F.col("source_low") != F.col("source_high")) | (F.col("vault_low") != F.col("vault_high")), F.lit("duplicate"))
        .when(F.col("source_low") == F.col("vault_low"), F.lit("matched"))
        .otherwise(F.lit("mismatched"))
    )


def side_ranges(source: DataFrame, vault: DataFrame) -> DataFrame:
    """Per token the smallest and largest row of either side; null where a side has none."""
    both = source.select("token", F.struct(*COMPARE).alias("source"), F.lit(None).cast(ROW).alias("vault")).unionByName(
        vault.select("token", F.lit(None).cast(ROW).alias("source"), F.struct(*COMPARE).alias("vault")))
    return both.where(F.col("token").isNotNull()).groupBy("token").agg(*[
        f(side).alias(f"{side}_{name}") for side in ("source", "vault") for name, f in (("low", F.min), ("high", F.max))])


def start_reconcile_stream(source: DataFrame, vault: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Reconcile two streams by token; the tokens that a micro-batch changed go to ``out_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, final = batch.sparkSession, os.path.join(out_dir, f"batch-{batch_id:09d}")
        if not folder_exists(spark, final):
            staged = staging_folder(final)
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(staged)
            publish_folder(spark, staged, final)

    w = side_ranges(source, vault).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def final_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each token's latest state."""
    widest = published_table(spark, os.path.join(out_dir, "batch-*"), CHANGES).groupBy("token").agg(*[
        f(f"{side}_{name}").alias(f"{side}_{name}") for side in ("source", "vault") for name, f in (("low", F.min), ("high", F.max))])
    return widest.select("token", token_state().alias("state"))


def pairings_per_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per micro-batch: earlier pending tokens that found their partner in it."""
    paired = F.when(~token_state().isin(*PENDING), F.col("batch_id"))
    firsts = published_table(spark, os.path.join(out_dir, "batch-*"), CHANGES).groupBy("token").agg(
        F.min("batch_id").alias("seen"), F.min(paired).alias("paired"))
    return firsts.where(F.col("paired") > F.col("seen")).groupBy(F.col("paired").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("paired"))


def reconcile_pending_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming reconciliation over both tables as they arrive; return final states."""
    run = run_folder(spark, "reconcile-stream")
    start_reconcile_stream(
        stream_table(spark, tables_dir, "source_tokens", max_files_per_trigger),
        stream_table(spark, tables_dir, "vault_entries", max_files_per_trigger),
        os.path.join(run, "out"), os.path.join(run, "query")).awaitTermination()
    return final_states(spark, os.path.join(run, "out"))
