"""Tokenize received files as their lines arrive.

The stream only stores lines; Spark's file sink records which files belong to finished
micro-batches, so a restarted stream stores no line twice.  ``publish_files`` then tokenizes
the files that are complete and not published yet.  Everything one call produces appears
under a new run folder in one step, and the status tables of the run folders say which
files are done, so a call that was stopped can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators.joins import broadcast_if_small
from vaultline.plans.feeds import run_tokenize_files
from vaultline.plans.person_tokens import mint_key
from vaultline.sinks.files import published_table
from vaultline.sources.tables import read_table, run_folder, stream_table

STATUS = "file_name string, feed_name string, status string, rows_in long, rows_out long, rows_quarantined long"
COUNTS = "feed_name string, field_count int, n long"


def start_feed_stream(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Store a stream of received feed lines under ``state``."""
    w = lines.writeStream.format("parquet").option("path", os.path.join(state, "received")).option(
        "checkpointLocation", os.path.join(state, "query"))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def publish_files(spark: SparkSession, specs: DataFrame, vault_path: str, out_dir: str, state: str, key: bytes | str,
                  received_before: dt.datetime | None = None, new_vault_path: str | None = None) -> int:
    """Tokenize and write the stored files that no earlier call published; returns how many.

    While lines still arrive, ``received_before`` leaves out files with a line received at
    or after that time, which may be incomplete.  A file delivered again after it was
    published is recognized by its name.  A feed's width counts the lines of all runs.
    """
    done = published_table(spark, os.path.join(out_dir, "run-*", "status"), STATUS)
    lines = spark.read.parquet(os.path.join(state, "received")).join(done.select("file_name"), "file_name", "left_anti")
    if received_before is not None:
        open_files = lines.where(F.col("received_at") >= F.lit(received_before)).select("file_name").distinct()
        lines = lines.join(broadcast_if_small(open_files), "file_name", "left_anti")
    if lines.isEmpty():
        return 0
    run = os.path.join(out_dir, f"run-{dt.datetime.now():%Y%m%dT%H%M%S%f}")
    counts = published_table(spark, os.path.join(out_dir, "run-*", "counts"), COUNTS)
    return run_tokenize_files(spark, lines, specs, vault_path, run, key, dt.datetime.now(), new_vault_path=new_vault_path,
                              earlier_counts=counts).outcomes.count()


def final_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each published file's outcome."""
    return published_table(spark, os.path.join(out_dir, "run-*", "status"), STATUS)


def tokenize_feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the received lines as a stream, tokenize the files, and return each file's outcome."""
    run = run_folder(spark, "feed-stream")
    state, out = os.path.join(run, "state"), os.path.join(run, "files")
    start_feed_stream(stream_table(spark, tables_dir, "feed_lines", max_files_per_trigger), state).awaitTermination()
    publish_files(spark, read_table(spark, tables_dir, "feed_specs"), os.path.join(tables_dir, "vault_entries.parquet"),
                  out, state, mint_key(spark), new_vault_path=os.path.join(run, "vault"))
    return final_outcomes(spark, out)
