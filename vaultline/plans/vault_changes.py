"""Jobs that change the vault as a whole: new tokens after a key change, and forgotten persons.

Each job has a query that shows its effect on the tokenized table and a writer that puts all
parts of the change into one new folder, which appears when every part is complete.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import rtrim_spaces
from vaultline.functions.policy import TOKEN_POLICIES
from vaultline.operators.export import ledger_keys, policy_of
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from vaultline.operators.tokenize import used_tokens
from vaultline.operators.vault import GROUP_KEYS, mint_new_values, policy_filter, token_index
from vaultline.plans.person_tokens import mint_key
from vaultline.sinks.files import publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table

VALUE_KEYS = [*GROUP_KEYS, "original_value"]


@dataclass
class Rotation:
    """The tokenized table, vault and ledger with new tokens, and which token became which."""

    rows: DataFrame
    vault: DataFrame
    ledger: DataFrame
    replaced: DataFrame


def rotation(tokenized: DataFrame, vault: DataFrame, ledger: DataFrame, new_key: str) -> Rotation:
    """New tokens, derived from ``new_key``, for every clear value of the vault.

    A token in use is replaced if it resolves to exactly one value; all others stay.  New
    tokens equal no token that any of the three tables holds.  The same key gives the same
    tokens, so a job that was stopped can be repeated.
    """
    taken = [tokenized.select(F.col(p.column).alias("token")) for p in TOKEN_POLICIES] + [vault.select("token"), ledger.select("token")]
    tokens = taken[0]
    for more in taken[1:]:
        tokens = tokens.unionByName(more)
    values = vault.where(F.col("original_value").isNotNull()).groupBy(*VALUE_KEYS).agg(F.count(F.lit(1)).alias("loads"))
    minted = materialize(mint_new_values(materialize(values), tokens.where(F.col("token").isNotNull()).distinct(), new_key,
                                         known=values.select(*VALUE_KEYS).limit(0)))

    resolved = token_index(vault).where(F.col("status") == "ok").select(*GROUP_KEYS, "token", F.col("value").alias("original_value"))
    replaced = materialize(resolved.join(minted.select(*VALUE_KEYS, F.col("token").alias("new_token")), VALUE_KEYS).select(
        *GROUP_KEYS, "token", "new_token"))
    rows = tokenized
    for p in TOKEN_POLICIES:
        uses = used_tokens(tokenized, p).select("token", "rows").join(
            policy_filter(replaced, p.tokengroup, p.tokentemplate).select("token", "new_token"), "token")
        rows = lookup_join(rows, uses.withColumnRenamed("token", p.column), [p.column], weight="rows",
                           max_broadcast_rows=MAX_BROADCAST_ROWS).withColumn(
            p.column, F.coalesce("new_token", p.column)).drop("new_token")

    new_vault = lookup_join(vault, minted.select(*VALUE_KEYS, F.col("token").alias("_new"), "loads"), VALUE_KEYS, weight="loads",
                            max_broadcast_rows=MAX_BROADCAST_ROWS).withColumn("token", F.coalesce("_new", "token")).drop("_new")
    group, template = policy_of(F.col("column_name"), TOKEN_POLICIES)
    new_ledger = ledger.withColumns({"tokengroup": group, "tokentemplate": template}).join(
        replaced, [*GROUP_KEYS, "token"], "left").withColumn("token", F.coalesce("new_token", "token")).select(*ledger.columns)
    return Rotation(rows.select(*tokenized.columns), new_vault.select(*vault.columns), new_ledger, replaced)


def next_key(spark: SparkSession) -> str:
    """The key to rotate to: ``vaultline.mint.next_key``, or else one derived from the current key."""
    return spark.conf.get("vaultline.mint.next_key", None) or f"{mint_key(spark)}/next"


def rotate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized table as it will be after the minting key has changed."""
    tables = [read_table(spark, tables_dir, t) for t in ("tokenized_records", "vault_entries", "delivery_ledger")]
    return rotation(*tables, next_key(spark)).rows


def run_rotation(spark: SparkSession, tokenized: DataFrame, vault: DataFrame, ledger: DataFrame, new_key: str, out_dir: str) -> None:
    """Write the rotated tables, the old-to-new token list and the tokens left unchanged to the new ``out_dir``."""
    r = rotation(tokenized, vault, ledger, new_key)
    staged = staging_folder(out_dir)
    for name, table in (("rows", r.rows), ("vault", r.vault), ("ledger", r.ledger), ("replaced", r.replaced)):
        table.write.parquet(os.path.join(staged, name))
    used = [used_tokens(tokenized, p) for p in TOKEN_POLICIES]
    used[0].unionByName(used[1]).join(r.replaced, [*GROUP_KEYS, "token"], "left_anti").select("column_name", "token", "rows").write.parquet(
        os.path.join(staged, "unchanged"))
    publish_folder(spark, staged, out_dir)


def deleted_tokens(tokenized: DataFrame) -> DataFrame:
    """(column_name, tokengroup, tokentemplate, token, last_changed) of tokens that every system deleted.

    In each source system that has rows with the token, the latest of them is a deletion.
    """
    parts = []
    for p in TOKEN_POLICIES:
        last = tokenized.where(F.col(p.column).isNotNull()).groupBy(F.col(p.column).alias("token"), "source_system").agg(
            F.max(F.struct("batch_seq", "row_id", "change_type")).alias("last"), F.max("changed_at").alias("changed_at"))
        parts.append(last.groupBy("token").agg(
            F.bool_and(F.coalesce(F.col("last.change_type") == "D", F.lit(False))).alias("gone"), F.max("changed_at").alias("last_changed"),
        ).where("gone").select(
            F.lit(p.column).alias("column_name"), F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"),
            "token", "last_changed"))
    return parts[0].unionByName(parts[1])


def erased(tokenized: DataFrame, vault: DataFrame, ledger: DataFrame) -> DataFrame:
    """The deleted tokens with how many vault rows they have and whether they were delivered."""
    keys = [*GROUP_KEYS, "token"]
    gone = materialize(deleted_tokens(tokenized))
    held = vault.select(*GROUP_KEYS, rtrim_spaces("token").alias("token")).join(gone.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vault_rows"))
    delivered = ledger_keys(ledger, TOKEN_POLICIES).withColumn("delivered", F.lit(True))
    return gone.join(held, keys, "left").join(delivered, ["column_name", *keys], "left").select(
        "column_name", *GROUP_KEYS, "token", "last_changed", F.coalesce("vault_rows", F.lit(0)).cast("long").alias("vault_rows"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"))


def erase_deleted_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens to forget, since every source system has deleted their person."""
    tables = [read_table(spark, tables_dir, t) for t in ("tokenized_records", "vault_entries", "delivery_ledger")]
    return erased(*tables).drop(*GROUP_KEYS)


def run_erasure(spark: SparkSession, tokenized: DataFrame, vault: DataFrame, ledger: DataFrame, out_dir: str) -> None:
    """Write the vault without the forgotten identifiers, and the consumer's deletion list, to the new ``out_dir``."""
    gone = materialize(erased(tokenized, vault, ledger))
    staged = staging_folder(out_dir)
    vault.withColumn("_token", rtrim_spaces("token")).join(
        gone.select(*GROUP_KEYS, F.col("token").alias("_token")), [*GROUP_KEYS, "_token"], "left_anti").select(*vault.columns).write.parquet(
        os.path.join(staged, "vault"))
    gone.where("delivered").select("column_name", "token").write.parquet(os.path.join(staged, "deletions"))
    publish_folder(spark, staged, out_dir)
