"""Tokenize and detokenize table columns through the Spark vault.

Tokenizing a table never resolves a value twice: the normalized values are aggregated to
one row per distinct value (a map-side partial aggregation, so hot values cost nothing
extra), resolved against the vault or minted, and joined back with ``lookup_join``, which
splits placeholder-like hot values off to a broadcast path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.normalize import normalize_value
from vaultline.functions.policy import ColumnPolicy
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from vaultline.sources.tables import materialize
from vaultline.operators.vault import (
    GROUP_KEYS,
    mint_new_values,
    policy_filter,
    resolve_tokens,
    restrict_to,
    value_index,
)


def normalized(df: DataFrame, policies: Sequence[ColumnPolicy], suffix: str = "") -> DataFrame:
    """Replace (or, with a suffix, add) each policy column by its normalized text."""
    out = df
    for p in policies:
        out = out.withColumn(p.column + suffix, normalize_value(p.column, p.dtype, p.width))
    return out


def distinct_values(df: DataFrame, policies: Sequence[ColumnPolicy], with_spellings: bool = False) -> DataFrame:
    """One row per distinct (tokengroup, tokentemplate, value) with how many rows carry it.

    ``df`` holds raw values; nulls and values empty after normalizing are left out.  With
    ``with_spellings`` the number of distinct raw spellings of each value is added.
    """
    parts = []
    for p in policies:
        v = df.select(F.col(p.column).alias("_raw"), normalize_value(p.column, p.dtype, p.width).alias("value"))
        v = v.where(F.col("value").isNotNull())
        if with_spellings:
            g = v.groupBy("value", "_raw").agg(F.count(F.lit(1)).alias("_n")).groupBy("value").agg(
                F.sum("_n").alias("records"), F.count(F.lit(1)).alias("spellings")
            )
        else:
            g = v.groupBy("value").agg(F.count(F.lit(1)).alias("records"))
        parts.append(g.select(F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Tokenized:
    """Result of tokenizing a table: the tokenized rows, and the vault rows to append."""

    rows: DataFrame
    minted: DataFrame


def value_lookup(values: DataFrame, vault: DataFrame, key: bytes | str) -> tuple[DataFrame, DataFrame]:
    """Tokens for distinct values: reused from the vault, else minted.

    ``values`` is (tokengroup, tokentemplate, value, records).  Returns the lookup
    (tokengroup, tokentemplate, value, token, records) and the minted rows
    (tokengroup, tokentemplate, original_value, token, record_count).  Only vault rows
    holding one of these values are aggregated, so the work follows the values.
    """
    keys = [*GROUP_KEYS, "original_value"]
    vals = materialize(values.withColumnRenamed("value", "original_value"))
    relevant = restrict_to(vault.where(F.col("original_value").isNotNull()), vals, keys, stored=True)
    known = value_index(relevant)
    minted = mint_new_values(vals, vault, key, known=known.select(*keys))
    reused = vals.join(known, keys, "inner")
    lookup = reused.unionByName(minted.select(*reused.columns))
    return (
        lookup.withColumnRenamed("original_value", "value"),
        minted.withColumnRenamed("records", "record_count"),
    )


def tokenize_columns(
    df: DataFrame,
    policies: Sequence[ColumnPolicy],
    vault: DataFrame,
    key: bytes | str,
    *,
    row_key: str | None = None,
) -> Tokenized:
    """Replace each policy column of ``df`` by its token; rows, other columns and order stay.

    Equal normalized values get equal tokens; null or blank values get null tokens.  When
    ``row_key`` names a unique column, the token work runs on a narrow projection and is
    joined back once by that key, so wide rows are shuffled once instead of per column.
    """
    values = distinct_values(df, policies)
    lookup, minted = value_lookup(values, vault, key)
    # Every column's join reads the same resolved values; resolve (and mint) them once.
    lookup = materialize(lookup)
    if row_key and lookup.count() <= MAX_BROADCAST_ROWS:
        # Small enough to broadcast: join on the full rows directly, with no shuffle at all.
        row_key = None

    cols = [p.column for p in policies]
    work = df.select(row_key, *cols) if row_key else df
    work = normalized(work, policies)
    for p in policies:
        lk = policy_filter(lookup, p.tokengroup, p.tokentemplate).select(
            F.col("value").alias(p.column), F.col("token").alias(f"__tok_{p.column}"), "records"
        )
        work = lookup_join(work, lk, [p.column], weight="records", salt_by=[row_key] if row_key else None,
                           stored=True, max_broadcast_rows=MAX_BROADCAST_ROWS)
        work = work.withColumn(p.column, F.col(f"__tok_{p.column}")).drop(f"__tok_{p.column}")
    if row_key:
        rest = df.drop(*cols)
        rows = rest.join(work, row_key, "inner").select(*df.columns)
    else:
        rows = work.select(*df.columns)
    return Tokenized(rows=rows, minted=minted)


def detokenize_columns(
    df: DataFrame,
    policies: Sequence[ColumnPolicy],
    vault: DataFrame,
    suffix: str = "_detoken",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``<column><suffix>`` with each token's clear value; tokens stay as they are.

    A token resolves to the single non-null value of the vault rows with its group,
    template and right-trimmed token; none or several values give null, as does a null token.
    """
    out = df
    for p in policies:
        res = resolved_column_tokens(df, p, vault).select(
            F.col("token").alias(p.column), F.col("value").alias(p.column + suffix), "rows"
        )
        out = lookup_join(out, res, [p.column], weight="rows", salt_by=salt_by, max_broadcast_rows=MAX_BROADCAST_ROWS)
    return out


def used_tokens(df: DataFrame, p: ColumnPolicy) -> DataFrame:
    """Distinct non-null tokens of one column with the rows carrying each."""
    return (
        df.where(F.col(p.column).isNotNull())
        .groupBy(F.col(p.column).alias("token"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(p.column).alias("column_name"), F.lit(p.tokengroup).alias("tokengroup"),
                F.lit(p.tokentemplate).alias("tokentemplate"), "token", "rows")
    )


def resolved_column_tokens(df: DataFrame, p: ColumnPolicy, vault: DataFrame) -> DataFrame:
    """Distinct tokens of one column, resolved: column_name, token, rows, value, status."""
    return resolve_tokens(used_tokens(df, p), vault).select("column_name", "token", "rows", "value", "status")


def resolved_token_pairs(df: DataFrame, policies: Sequence[ColumnPolicy], vault: DataFrame) -> DataFrame:
    """All columns' distinct tokens with their resolution, stacked without cross-column dedup."""
    parts = [resolved_column_tokens(df, p, vault) for p in policies]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def null_parity(detokenized: DataFrame, policies: Sequence[ColumnPolicy], suffix: str = "_detoken") -> DataFrame:
    """Per token column: rows with a token, rows with a resolved value, and whether they agree."""
    aggs = []
    for p in policies:
        aggs += [F.count(p.column).alias(f"t_{p.column}"), F.count(p.column + suffix).alias(f"v_{p.column}")]
    one = detokenized.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(p.column).alias("column_name"), F.col(f"t_{p.column}").alias("tokens"),
                 F.col(f"v_{p.column}").alias("values"))
        for p in policies
    ])
    return one.select(F.inline(stacked)).withColumn("agree", F.col("tokens") == F.col("values"))

