"""Mint tokens for new identifiers as person records arrive.

Each micro-batch is reduced to its distinct values.  Those that the vault lacks are minted
and appended to it, so a value that recurs, or a micro-batch that is executed again, finds
its token there and mints nothing.  When each new value was first loaded is recorded per
micro-batch, in a folder that appears once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.normalize import normalize_value
from vaultline.functions.policy import PERSON_POLICIES, ColumnPolicy
from vaultline.operators.vault import GROUP_KEYS, mint_new_values, restrict_to, value_index, vault_rows
from vaultline.plans.person_tokens import mint_key
from vaultline.sinks.files import folder_exists, publish_folder, published_table, staging_folder
from vaultline.sources.tables import materialize, run_folder, stream_table

KEYS = [*GROUP_KEYS, "original_value"]
VAULT = "token string, tokengroup string, tokentemplate string, original_value string, source string, load_date timestamp_ntz"
SEEN = "tokengroup string, tokentemplate string, original_value string, first_loaded timestamp_ntz"


def batch_values(rows: DataFrame, policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Each distinct normalized value with the earliest ``loaded_at`` of a record that has it."""
    arr = F.array(*[
        F.struct(F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"),
                 normalize_value(p.column, p.dtype, p.width).alias("original_value"))
        for p in policies
    ])
    return rows.select(F.inline(arr), "loaded_at").where(F.col("original_value").isNotNull()).groupBy(*KEYS).agg(
        F.min("loaded_at").alias("first_loaded"))


def upsert_batch(vault_path: str, new_vault_path: str, state_dir: str, key: bytes | str, source: str,
                 policies: Sequence[ColumnPolicy] = PERSON_POLICIES):
    """A ``foreachBatch`` function that adds the new values of a micro-batch to the vault once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, final = batch.sparkSession, os.path.join(state_dir, "seen", f"batch-{batch_id:09d}")
        if folder_exists(spark, final):
            return
        values = materialize(batch_values(batch, policies))
        vault = spark.read.parquet(vault_path).select("token", *KEYS)
        if new_vault_path != vault_path:
            # Values that only the stream has added stay new: their load time may still move.
            values = materialize(values.join(restrict_to(vault, values, KEYS, stored=True), KEYS, "left_anti"))
            vault = vault.unionByName(published_table(spark, new_vault_path, VAULT).select("token", *KEYS))
        minted = materialize(mint_new_values(values.select(*KEYS), vault, key,
                                             known=restrict_to(vault, values, KEYS, stored=True).select(*KEYS)))
        if not minted.isEmpty():
            vault_rows(minted, source, F.current_timestamp()).write.mode("append").parquet(new_vault_path)
        staged = staging_folder(final)
        values.select(*KEYS, "first_loaded").write.parquet(staged)
        publish_folder(spark, staged, final)

    return handle


def start_vault_upsert_stream(rows: DataFrame, vault_path: str, state_dir: str, key: bytes | str, source: str = "stream",
                              policies: Sequence[ColumnPolicy] = PERSON_POLICIES, available_now: bool = True,
                              new_vault_path: str | None = None) -> StreamingQuery:
    """Start minting for a stream of person records.

    New tokens are appended to the vault at ``vault_path``, or to ``new_vault_path`` where
    the vault itself must not change.
    """
    handle = upsert_batch(vault_path, new_vault_path or vault_path, state_dir, key, source, policies)
    w = rows.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(state_dir, "query"))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def minted_so_far(spark: SparkSession, new_vault_path: str, state_dir: str, source: str = "stream") -> DataFrame:
    """The values that the stream added, with their token and earliest load time."""
    added = value_index(published_table(spark, new_vault_path, VAULT).where(F.col("source") == source))
    seen = published_table(spark, os.path.join(state_dir, "seen", "batch-*"), SEEN).groupBy(*KEYS).agg(
        F.min("first_loaded").alias("first_loaded"))
    return added.join(seen, KEYS).select(*KEYS, "token", "first_loaded")


def vault_upsert_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the person table, minting each new value once; return the minted values."""
    run = run_folder(spark, "vault-stream")
    vault_path, added = os.path.join(tables_dir, "vault_entries.parquet"), os.path.join(run, "vault")
    rows = stream_table(spark, tables_dir, "person_records", max_files_per_trigger)
    start_vault_upsert_stream(rows, vault_path, run, mint_key(spark), new_vault_path=added).awaitTermination()
    return minted_so_far(spark, added, run)
