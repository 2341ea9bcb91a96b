"""Deliver the value of each token once, as tokenized rows arrive.

Every micro-batch is a small export of its own: its distinct tokens, without those that the
ledger or an earlier micro-batch delivered, are resolved through the vault and written.  The
mapping file, the ledger rows and the manifest of a micro-batch appear together under its
number, so a micro-batch that is executed again finds its output and writes nothing.
A token without a value yet is not marked as delivered and is looked up again when it recurs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.policy import TOKEN_POLICIES, ColumnPolicy
from vaultline.operators.export import export_pairs, stacked_tokens
from vaultline.sinks.files import (
    count_written,
    delimited_line,
    folder_exists,
    publish_folder,
    published_table,
    staging_folder,
    write_lines,
)
from vaultline.sources.tables import materialize, read_table, run_folder, stream_table

HEADER = "actual_data\x01tokenised_data"
LEDGER = "column_name string, token string"


def deliver_batch(vault: DataFrame, ledger: DataFrame, out_dir: str, policies: Sequence[ColumnPolicy] = TOKEN_POLICIES):
    """A ``foreachBatch`` function that exports a micro-batch of tokenized rows once."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark, final = batch.sparkSession, os.path.join(out_dir, f"batch-{batch_id:09d}")
        if folder_exists(spark, final):
            return
        delivered = ledger.select("column_name", "token").unionByName(
            published_table(spark, os.path.join(out_dir, "batch-*", "ledger"), LEDGER))
        tokens = stacked_tokens(batch, policies, order_col=None, time_col=None)
        pairs = materialize(export_pairs(tokens, vault, delivered, policies).accepted)
        staged = staging_folder(final)
        data = os.path.join(staged, "mapping.tkn")
        n = write_lines(pairs.select(delimited_line(["actual_data", "tokenised_data"])), data, HEADER)
        pairs.select("column_name", F.col("tokenised_data").alias("token")).write.parquet(os.path.join(staged, "ledger"))
        manifest = count_written(spark, data, header=True) if n else spark.createDataFrame(
            [("mapping.tkn", 0)], "filename string, records bigint")
        manifest.write.parquet(os.path.join(staged, "manifest"))
        publish_folder(spark, staged, final)

    return deliver


def start_export_stream(rows: DataFrame, vault: DataFrame, ledger: DataFrame, out_dir: str, checkpoint: str,
                        policies: Sequence[ColumnPolicy] = TOKEN_POLICIES, available_now: bool = True) -> StreamingQuery:
    """Start the streaming export of ``rows`` (a streaming DataFrame) into ``out_dir``."""
    w = rows.writeStream.foreachBatch(deliver_batch(vault, ledger, out_dir, policies)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def delivered_pairs(spark: SparkSession, out_dir: str, vault: DataFrame,
                    policies: Sequence[ColumnPolicy] = TOKEN_POLICIES) -> DataFrame:
    """Every delivered pair with its clear value; the ledger itself holds tokens only."""
    delivered = published_table(spark, os.path.join(out_dir, "batch-*", "ledger"), LEDGER)
    wide = delivered.select(*[F.when(F.col("column_name") == p.column, F.col("token")).alias(p.column) for p in policies])
    nothing = spark.createDataFrame([], LEDGER)
    return export_pairs(stacked_tokens(wide, policies, order_col=None, time_col=None), vault, nothing, policies).accepted.select(
        "column_name", "actual_data", "tokenised_data")


def export_new_mappings_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming export over the tokenized table as it arrives; return what was delivered."""
    run = run_folder(spark, "export-stream")
    rows = stream_table(spark, tables_dir, "tokenized_records", max_files_per_trigger)
    vault = read_table(spark, tables_dir, "vault_entries")
    start_export_stream(rows, vault, read_table(spark, tables_dir, "delivery_ledger"),
                        os.path.join(run, "out"), os.path.join(run, "query")).awaitTermination()
    return delivered_pairs(spark, os.path.join(run, "out"), vault)
