"""Jobs that tokenize the person table and resolve the tokenized table through the vault.

Each function takes a Spark session and the folder holding the tables and returns a lazily
planned DataFrame; the ``run_*`` functions in ``vaultline.plans.publish`` add the writes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import normalize_value, rtrim_spaces
from vaultline.functions.policy import LICENCE, NATIONAL_ID, PERSON_POLICIES, TOKEN_POLICIES
from vaultline.operators.tokenize import (
    detokenize_columns,
    distinct_values,
    resolved_token_pairs,
    tokenize_columns,
    used_tokens,
    value_lookup,
)
from vaultline.operators.vault import GROUP_KEYS, resolve_tokens, token_index
from vaultline.sources.tables import materialize, read_table

INCREMENTAL_CUTOFF = dt.datetime(2025, 7, 1)


def mint_key(spark: SparkSession) -> str:
    """The secret that new tokens are derived from.

    It comes from ``vaultline.mint.key`` of the session or from the environment variable
    VAULTLINE_MINT_KEY.  There is no default: with a known key, short identifiers could be
    guessed from their tokens.
    """
    key = spark.conf.get("vaultline.mint.key", None) or os.environ.get("VAULTLINE_MINT_KEY")
    if not key:
        raise ValueError("set vaultline.mint.key or VAULTLINE_MINT_KEY to a secret before minting tokens")
    return key


def tokenize_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records with national_id and licence replaced by vault tokens, all else unchanged."""
    records = read_table(spark, tables_dir, "person_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    return tokenize_columns(records, PERSON_POLICIES, vault, mint_key(spark), row_key="record_id").rows


def tokenize_person_records_incremental(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Tokens for the records loaded after ``cutoff`` (by arrival, so late changes are included)."""
    records = read_table(spark, tables_dir, "person_records").where(F.col("loaded_at") > F.lit(cutoff))
    vault = read_table(spark, tables_dir, "vault_entries")
    narrow = records.select("record_id", "loaded_at", "national_id", "licence")
    return tokenize_columns(narrow, PERSON_POLICIES, vault, mint_key(spark)).rows


def normalize_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized national id and licence of every record, as sent for tokenizing."""
    records = read_table(spark, tables_dir, "person_records")
    return records.select(
        "record_id",
        normalize_value("national_id", NATIONAL_ID.dtype).alias("national_id_norm"),
        normalize_value("licence", LICENCE.dtype, LICENCE.width).alias("licence_norm"),
    )


def distinct_values_to_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct normalized identifier with its record count and number of raw spellings."""
    records = read_table(spark, tables_dir, "person_records")
    return distinct_values(records, PERSON_POLICIES, with_spellings=True).select(
        *GROUP_KEYS, "value", F.col("records").cast("bigint"), F.col("spellings").cast("bigint")
    )


def vault_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New tokens for the normalized identifiers the vault lacks, with their record counts."""
    records = read_table(spark, tables_dir, "person_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    _, minted = value_lookup(distinct_values(records, PERSON_POLICIES), vault, mint_key(spark))
    return minted.select(*GROUP_KEYS, "original_value", "token", F.col("record_count").cast("bigint"))


def batch_resolution_requests(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """The distinct normalized identifiers grouped into service requests of at most 1,000."""
    from vaultline.operators.service import batch_requests

    records = read_table(spark, tables_dir, "person_records")
    return batch_requests(distinct_values(records, PERSON_POLICIES).select(*GROUP_KEYS, "value"), batch_size)


def vault_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct token in use with its clear value and a status explaining failures."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    return resolved_token_pairs(tok, TOKEN_POLICIES, vault).select("column_name", "token", "value", "status")


def detokenize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized table's rows with each token's clear value beside it."""
    tok = read_table(spark, tables_dir, "tokenized_records").select("row_id", "national_id_token", "licence_token")
    vault = read_table(spark, tables_dir, "vault_entries")
    return detokenize_columns(tok, TOKEN_POLICIES, vault, salt_by=["row_id"]).select(
        "row_id", "national_id_token", "licence_token", "national_id_token_detoken", "licence_token_detoken"
    ).withColumnsRenamed({"national_id_token_detoken": "national_id_detoken", "licence_token_detoken": "licence_detoken"})


def null_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token column: rows with a token against rows that resolve to a value."""
    tok = read_table(spark, tables_dir, "tokenized_records").select("row_id", "national_id_token", "licence_token")
    vault = read_table(spark, tables_dir, "vault_entries")
    # Row counts per token and per resolved token come from the distinct tokens, so the
    # row-level join back is not needed for the counts.
    res = resolved_token_pairs(tok, TOKEN_POLICIES, vault)
    per = res.groupBy("column_name").agg(
        F.sum("rows").alias("tokens"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(F.lit(0))).alias("values"),
    )
    cols = spark.createDataFrame([(p.column,) for p in TOKEN_POLICIES], "column_name string")
    out = cols.join(F.broadcast(per), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values"),
    )
    return out.withColumn("agree", F.col("tokens") == F.col("values"))


def vault_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens bound to several values and values bound to several tokens."""
    from vaultline.operators.vault import vault_conflicts

    return vault_conflicts(read_table(spark, tables_dir, "vault_entries"))


def vault_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token column and source system: how much of what is in use the vault resolves."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    idx = token_index(vault).where(F.col("status").isin("ok", "ambiguous")).select(*GROUP_KEYS, "token")
    parts = []
    for p in TOKEN_POLICIES:
        u = (
            tok.where(F.col(p.column).isNotNull())
            .groupBy("source_system", F.col(p.column).alias("token"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(p.column).alias("column_name"), F.lit(p.tokengroup).alias("tokengroup"),
                    F.lit(p.tokentemplate).alias("tokentemplate"), "*")
        )
        parts.append(u)
    used = parts[0].unionByName(parts[1])
    j = used.join(idx.withColumn("_ok", F.lit(True)), [*GROUP_KEYS, "token"], "left")
    return j.groupBy("column_name", "source_system").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.count("_ok").alias("resolved_tokens"),
        F.sum(F.when(F.col("_ok"), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("resolved_rows"),
    ).withColumn("coverage", F.col("resolved_tokens") / F.col("distinct_tokens"))


def unresolvable_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in use that no vault row resolves, with their use count and time span."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    parts = []
    for p in TOKEN_POLICIES:
        parts.append(
            tok.where(F.col(p.column).isNotNull())
            .groupBy(F.col(p.column).alias("token"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("changed_at").alias("first_changed"),
                 F.max("changed_at").alias("last_changed"))
            .select(F.lit(p.column).alias("column_name"), F.lit(p.tokengroup).alias("tokengroup"),
                    F.lit(p.tokentemplate).alias("tokentemplate"), "*")
        )
    used = parts[0].unionByName(parts[1])
    res = resolve_tokens(used, vault)
    return res.where(F.col("status").isin("missing", "null_value")).select(
        "column_name", "token", "rows", "first_changed", "last_changed"
    )


def tokenize_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct identifiers whose vault round trip (value to token to value) is not one-to-one."""
    records = read_table(spark, tables_dir, "person_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    vals = distinct_values(records, PERSON_POLICIES).select(*GROUP_KEYS, F.col("value").alias("original_value"))
    pairs = materialize(vault.where(F.col("original_value").isNotNull()).select(
        *GROUP_KEYS, "original_value", rtrim_spaces("token").alias("token")
    ).distinct())
    # A value with one token leads back to as many values as that token has, which is counted
    # per token.  Only values with several tokens may be led back to the same value twice.
    bound = materialize(pairs.groupBy(*GROUP_KEYS, "token").agg(F.count(F.lit(1)).alias("values")))
    reached = materialize(vals.join(pairs, [*GROUP_KEYS, "original_value"]).join(bound, [*GROUP_KEYS, "token"]).groupBy(
        *GROUP_KEYS, "original_value").agg(F.count(F.lit(1)).alias("tokens_found"), F.max("values").alias("most")))
    several = reached.where((F.col("tokens_found") > 1) & (F.col("most") > 1))
    shared = several.select(*GROUP_KEYS, "original_value").join(pairs, [*GROUP_KEYS, "original_value"]).join(
        pairs.withColumnRenamed("original_value", "back"), [*GROUP_KEYS, "token"]).groupBy(
        *GROUP_KEYS, "original_value").agg(F.count_distinct("back").alias("values_back"))
    out = reached.join(shared, [*GROUP_KEYS, "original_value"], "left").withColumn(
        "values_back", F.coalesce("values_back", "most"))
    return out.where((F.col("tokens_found") != 1) | (F.col("values_back") != 1)).select(
        *GROUP_KEYS, F.col("original_value").alias("value"), "tokens_found", "values_back")


def clear_value_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-column values that are really clear identifiers: vault values or nine-digit ids."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    clear = vault.where(F.col("original_value").isNotNull()).select(
        rtrim_spaces("original_value").alias("_k")
    ).distinct().withColumn("_in_vault", F.lit(True))
    parts = [
        used_tokens(tok, p).select("column_name", F.col("token").alias("value"), "rows") for p in TOKEN_POLICIES
    ]
    used = parts[0].unionByName(parts[1]).withColumn("_k", rtrim_spaces("value"))
    j = used.join(clear, "_k", "left")
    digits = F.replace(F.col("value"), F.lit("-"), F.lit("")).rlike("^[0-9]{9}\\z")
    reason = F.when(F.col("_in_vault"), F.lit("vault_value")).when(digits, F.lit("digits"))
    return j.select("column_name", "value", "rows", reason.alias("reason")).where(F.col("reason").isNotNull())
