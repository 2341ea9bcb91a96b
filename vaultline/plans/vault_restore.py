"""Rebuild vault entries from the log of calls to the token service.

A vault that lost loads still has its tokens in use.  The calls that minted or resolved them
are logged, so the pairs of token and value can be read back from the log.  A pair that
contradicts another one is reported and never appended.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import rtrim_spaces
from vaultline.operators import service as sv
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from vaultline.operators.vault import GROUP_KEYS, vault_rows
from vaultline.sinks.files import folder_exists, publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table

PAIR = [*GROUP_KEYS, "token", "original_value"]


def logged_pairs(calls: DataFrame) -> DataFrame:
    """(tokengroup, tokentemplate, token, original_value, sent_at) of every entry that was answered.

    Replies are matched by position, so only those exactly as long as their request count.
    """
    answered = sv.decoded_calls(calls).where((F.col("http_status") == 200) & (F.col("n_reply") == F.col("n_request")))
    entries = answered.select("direction", "sent_at", F.inline(F.arrays_zip(
        F.col("_req").alias("asked"), F.col("_rep").alias("got")))).where(F.col("got.status") == sv.OK)
    sent, received = sv.sent_value(F.col("direction"), F.col("asked")), sv.received_value(F.col("direction"), F.col("got"))
    minted = F.col("direction") == "tokenize"
    return entries.select(
        "asked.tokengroup", "asked.tokentemplate", rtrim_spaces(F.when(minted, received).otherwise(sent)).alias("token"),
        F.when(minted, sent).otherwise(received).alias("original_value"), "sent_at").where(
        F.col("token").isNotNull() & F.col("original_value").isNotNull())


def missing_pairs(calls: DataFrame, vault: DataFrame) -> DataFrame:
    """The distinct logged pairs that the vault lacks, each 'restored' or in 'conflict'.

    A pair is in conflict if its token has another value, or its value another token, in the
    log or in the vault.
    """
    held = vault.where(F.col("original_value").isNotNull()).select(
        *GROUP_KEYS, rtrim_spaces("token").alias("token"), "original_value", F.lit(None).cast("timestamp_ntz").alias("sent_at"), F.lit(True).alias("held"))
    pairs = materialize(logged_pairs(calls).withColumn("held", F.lit(False)).unionByName(held).groupBy(*PAIR).agg(
        F.min("sent_at").alias("first_seen"), F.bool_or("held").alias("held")))
    out = pairs.where(~F.col("held")).drop("held")
    for key in ("token", "original_value"):
        # A value with very many tokens is split by the join, which knows how many pairs it has.
        contested = pairs.groupBy(*GROUP_KEYS, key).agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") > 1).withColumn(
            f"other_{key}", F.lit(True))
        out = lookup_join(out, contested, [*GROUP_KEYS, key], weight="pairs", salt_by=["token", "original_value"],
                          max_broadcast_rows=MAX_BROADCAST_ROWS)
    conflict = F.col("other_token").isNotNull() | F.col("other_original_value").isNotNull()
    return out.select(*PAIR, "first_seen", F.when(conflict, F.lit("conflict")).otherwise(F.lit("restored")).alias("status"))


def restore_vault_from_service_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged pairs of token and value that the vault lacks."""
    return missing_pairs(read_table(spark, tables_dir, "service_calls"), read_table(spark, tables_dir, "vault_entries"))


def run_restore_vault(spark: SparkSession, calls: DataFrame, vault_path: str, out_dir: str, load_ts: dt.datetime,
                      source: str = "service-log") -> DataFrame:
    """Append the restored pairs to the vault and return how many pairs were restored or in conflict.

    The new folder ``out_dir`` gets these counts, the tokens in conflict and the calls left
    out with the reason; it holds no clear value.  A run that stopped before ``out_dir``
    appeared can start again: pairs that it had appended are no longer missing.
    """
    if folder_exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} is already published")
    found = materialize(missing_pairs(calls, spark.read.parquet(vault_path)))
    restored = found.where(F.col("status") == "restored")
    if not restored.isEmpty():
        vault_rows(restored, source, F.lit(load_ts)).write.mode("append").parquet(vault_path)
    staged = staging_folder(out_dir)
    found.groupBy("status").agg(F.count(F.lit(1)).alias("pairs")).write.parquet(os.path.join(staged, "counts"))
    found.where(F.col("status") == "conflict").select(*GROUP_KEYS, "token", "first_seen").write.parquet(os.path.join(staged, "conflicts"))
    sv.audit(calls).where(F.col("outcome").isin("unauthorized", "unavailable", "short_reply") | (F.col("n_failed") > 0)).select(
        "call_id", F.col("outcome").alias("reason"), F.when(F.col("outcome") == "failed_entries", F.col("n_failed")).otherwise(
            F.col("n_request")).alias("entries_left_out")).write.parquet(os.path.join(staged, "left_out"))
    publish_folder(spark, staged, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "counts"))
