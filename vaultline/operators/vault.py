"""The token vault as a Spark table: resolve, mint, check and compact.

The vault is an append-only table ``(token, tokengroup, tokentemplate, original_value,
source, load_date)``.  Tokens may be stored with trailing space padding, so every lookup
keys on the right-trimmed token.  Rows with a null ``original_value`` never resolve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.functions.normalize import rtrim_spaces
from vaultline.functions.tokens import mint_token
from vaultline.operators.joins import broadcast_if_small
from vaultline.sources.tables import materialize

GROUP_KEYS = ["tokengroup", "tokentemplate"]


def token_index(vault: DataFrame) -> DataFrame:
    """One row per (tokengroup, tokentemplate, trimmed token) with its resolution.

    ``value`` is the only distinct non-null ``original_value`` (null when there is none or
    more than one) and ``status`` is 'ok', 'null_value' or 'ambiguous'.  Distinctness is
    decided by min = max, which aggregates partially on the map side (no distinct shuffle).
    """
    g = vault.groupBy(*GROUP_KEYS, rtrim_spaces("token").alias("token")).agg(
        F.count("original_value").alias("_nn"),
        F.min("original_value").alias("_lo"),
        F.max("original_value").alias("_hi"),
    )
    return g.select(
        *GROUP_KEYS,
        "token",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("value"),
        F.when(F.col("_nn") == 0, F.lit("null_value"))
        .when(F.col("_lo") == F.col("_hi"), F.lit("ok"))
        .otherwise(F.lit("ambiguous"))
        .alias("status"),
    )


def value_index(vault: DataFrame) -> DataFrame:
    """One row per known (tokengroup, tokentemplate, original_value) with its token.

    A value loaded under several tokens keeps the smallest trimmed token, so the choice
    does not depend on load order or partitioning.
    """
    return (
        vault.where(F.col("original_value").isNotNull())
        .groupBy(*GROUP_KEYS, "original_value")
        .agg(F.min(rtrim_spaces("token")).alias("token"))
    )


def resolve_tokens(tokens: DataFrame, vault: DataFrame) -> DataFrame:
    """Resolve ``tokens`` (tokengroup, tokentemplate, token, ...) exactly against the vault.

    Adds ``value`` and ``status`` ('ok', 'missing', 'null_value', 'ambiguous').  The input
    token is not trimmed, so a padded token in the input does not match.  ``tokens`` should
    be distinct on its keys; the join is then one-to-one.  Only vault rows whose trimmed
    token is asked for are aggregated, so the cost follows the tokens, not the vault.
    """
    out = tokens.join(index_for(vault, tokens), [*GROUP_KEYS, "token"], "left")
    return out.withColumn("status", F.coalesce(F.col("status"), F.lit("missing")))


def index_for(vault: DataFrame, tokens: DataFrame, stored: bool = False) -> DataFrame:
    """``token_index`` of only the vault rows whose trimmed token occurs in ``tokens``.

    ``stored`` says ``tokens`` is already a stored copy, distinct on its keys.
    """
    wanted = tokens.select(*GROUP_KEYS, F.col("token").alias("_tk"))
    rows = restrict_to(vault.withColumn("_tk", rtrim_spaces("token")), wanted, [*GROUP_KEYS, "_tk"], stored=stored)
    return token_index(rows.drop("_tk"))


def restrict_to(big: DataFrame, keys: DataFrame, on: Sequence[str], stored: bool = False) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys``, filtered map-side when ``keys`` is small.

    ``keys`` is stored (unless ``stored`` says it already is, distinct on ``on``) and
    counted; at most MAX_BROADCAST_ROWS keys are broadcast, otherwise the semi-join
    shuffles as usual.
    """
    k = keys.select(*on) if stored else materialize(keys.select(*on).distinct())
    return big.join(broadcast_if_small(k), list(on), "left_semi")


def policy_filter(df: DataFrame, tokengroup: str, tokentemplate: str) -> DataFrame:
    return df.where((F.col("tokengroup") == tokengroup) & (F.col("tokentemplate") == tokentemplate))


def taken_tokens(vault: DataFrame) -> DataFrame:
    """Every token the vault already uses, as stored and right-trimmed."""
    return vault.select(F.explode(F.array_distinct(F.array(F.col("token"), rtrim_spaces("token")))).alias("token"))


def mint_new_values(values: DataFrame, vault: DataFrame, key: bytes | str,
                    known: DataFrame | None = None) -> DataFrame:
    """Mint tokens for the (tokengroup, tokentemplate, original_value) rows the vault lacks.

    ``values`` must be distinct on those three columns; other columns are carried along.
    ``known`` may give the vault's known keys already restricted to these values.  A
    candidate token that collides with a vault token or with another candidate is minted
    again with the next attempt number; a second collision fails the job, without naming
    any value.  Only the candidates' tokens are looked up in the vault (a broadcast filter
    when they are few), so the check does not shuffle the whole vault.  The result is
    deterministic, so a restarted run mints the same tokens.
    """
    keys = [*GROUP_KEYS, "original_value"]
    if known is None:
        known = vault.where(F.col("original_value").isNotNull()).select(*keys)
    unknown = values.join(known.select(*keys), keys, "left_anti")
    # The candidates feed the collision check and both outcomes: mint them once.
    cand = materialize(unknown.withColumn("token", mint_token(key, "tokengroup", "tokentemplate", "original_value", 0)))
    in_vault = taken_tokens(vault).join(broadcast_if_small(cand.select("token")), "token", "left_semi")
    repeated = cand.groupBy("token").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("token")
    clashes = materialize(in_vault.unionByName(repeated).distinct())
    if clashes.isEmpty():
        return cand
    clashes = broadcast_if_small(clashes)
    good = cand.join(clashes, "token", "left_anti")
    again = materialize(cand.join(clashes, "token", "left_semi").withColumn(
        "token", mint_token(key, "tokengroup", "tokentemplate", "original_value", 1)
    ))
    # The re-minted tokens must not meet any vault token, first-round token or each other.
    seen = taken_tokens(vault).unionByName(good.select("token")).join(
        broadcast_if_small(again.select("token")), "token", "left_semi").distinct()
    again_checked = again.join(seen.withColumn("_hit", F.lit(True)), "token", "left").withColumn(
        "_dup", F.count(F.lit(1)).over(Window.partitionBy("token"))
    )
    again_ok = again_checked.select(
        *[c for c in again.columns if c != "token"],
        F.when(F.col("_hit").isNull() & (F.col("_dup") == 1), F.col("token"))
        .otherwise(F.raise_error(F.lit("token collision persisted after re-minting")))
        .alias("token"),
    )
    return good.unionByName(again_ok.select(*good.columns))


def vault_rows(minted: DataFrame, source: str, load_date: Column) -> DataFrame:
    """Minted tokens in the vault's own column layout, ready to append."""
    return minted.select(
        "token", *GROUP_KEYS, "original_value", F.lit(source).alias("source"), load_date.cast("timestamp_ntz").alias("load_date")
    )


def vault_conflicts(vault: DataFrame) -> DataFrame:
    """Tokens bound to several values and values bound to several tokens, per group and template."""
    v = vault.where(F.col("original_value").isNotNull()).select(
        *GROUP_KEYS, rtrim_spaces("token").alias("token"), "original_value"
    ).distinct()
    tv = (
        v.groupBy(*GROUP_KEYS, "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("token_values").alias("kind"), *GROUP_KEYS, F.col("token").alias("subject"), "n")
    )
    vt = (
        v.groupBy(*GROUP_KEYS, "original_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("value_tokens").alias("kind"), *GROUP_KEYS, F.col("original_value").alias("subject"), "n")
    )
    return tv.unionByName(vt)


def summarize_loads(vault: DataFrame) -> DataFrame:
    """Vault loads in the mergeable summary form that ``compact`` reduces: one row per source."""
    return vault.groupBy(*GROUP_KEYS, rtrim_spaces("token").alias("token"), "source").agg(
        F.min("original_value").alias("_lo"),
        F.max("original_value").alias("_hi"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.count(F.lit(1)).alias("loads"),
    )


def compact_summaries(summaries: DataFrame) -> DataFrame:
    # Summaries hold one row per (token, source), so the source set collected per token is
    # bounded by the number of loading systems, not by how often a token was loaded.
    g = summaries.groupBy(*GROUP_KEYS, "token").agg(
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.sum("loads").alias("loads"),
    )
    return g.select(
        *GROUP_KEYS,
        "token",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("original_value"),
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("conflict"),
        "first_load",
        "last_load",
        "sources",
        F.col("loads").cast("bigint").alias("loads"),
    )


def compacted_as_summaries(compacted: DataFrame) -> DataFrame:
    """Turn a compacted vault back into summaries, so new loads can be folded into it.

    A conflicting token keeps its conflict: its min and max become two values that differ
    and sort outside any identifier, which no later load can make equal again.
    """
    return compacted.select(
        *GROUP_KEYS,
        "token",
        F.posexplode_outer("sources").alias("_pos", "source"),
        F.when(F.col("conflict"), F.lit("")).otherwise(F.col("original_value")).alias("_lo"),
        F.when(F.col("conflict"), F.lit("\uffff")).otherwise(F.col("original_value")).alias("_hi"),
        "first_load",
        "last_load",
        "loads",
    ).select(
        *GROUP_KEYS, "token", "source", "_lo", "_hi", "first_load", "last_load",
        F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, F.col("loads")).otherwise(F.lit(0)).alias("loads"),
    )


def compact(vault: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """One row per trimmed token: its single value (or null with conflict), load span and sources.

    Every output column is an associative summary (min, max, set union, sum), so compacting
    a previous compaction together with new loads equals compacting all loads at once.
    """
    s = summarize_loads(vault)
    if previous is not None:
        s = s.unionByName(compacted_as_summaries(previous))
    return compact_summaries(s)


def load_daily(vault: DataFrame) -> DataFrame:
    """Per day and source: rows loaded, tokens first seen, reloads and exact repeated rows."""
    keyed = vault.withColumn("_tk", rtrim_spaces("token"))
    first = keyed.groupBy(*GROUP_KEYS, "_tk").agg(F.min("load_date").alias("_first"))
    j = keyed.join(first, [*GROUP_KEYS, "_tk"], "inner")
    j = j.withColumn("day", F.to_date("load_date"))
    per = j.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(
            F.when(F.col("load_date") == F.col("_first"), F.struct(*GROUP_KEYS, "_tk"))
        ).alias("new_tokens"),
        F.count_if(F.col("load_date") > F.col("_first")).alias("reloads"),
    )
    distinct_rows = (
        vault.distinct().withColumn("day", F.to_date("load_date")).groupBy("day", "source")
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    return per.join(distinct_rows, ["day", "source"], "left").select(
        "day", "source", "rows", "new_tokens", "reloads",
        (F.col("rows") - F.coalesce(F.col("_distinct"), F.lit(0))).alias("exact_repeats"),
    )


def suspect_tokens(vault: DataFrame, pattern: str) -> DataFrame:
    """Distinct vault tokens matching a case-sensitive regular expression, with their load count."""
    return (
        vault.where(F.col("token").rlike(pattern))
        .groupBy("token", *GROUP_KEYS)
        .agg(F.count(F.lit(1)).alias("loads"))
    )


def restrict_source(vault: DataFrame, source: str) -> DataFrame:
    """Keep only the vault rows loaded by one source system."""
    return vault.where(F.col("source") == F.lit(source))
