"""Vault maintenance jobs: daily load statistics and compaction to one row per token.

``run_compaction`` replaces a compacted vault atomically: the new version is written to a
fresh folder first, and only then is a pointer row appended naming it.  Readers take the
newest pointer, so they see either the old or the new version, never a half-written one.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from vaultline.functions.normalize import rtrim_spaces
from vaultline.operators.vault import compact, load_daily
from vaultline.sinks.files import folder_exists
from vaultline.sources.tables import read_table


def vault_load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source: rows loaded, tokens first seen, reloads and exact repeats."""
    return load_daily(read_table(spark, tables_dir, "vault_entries"))


def vault_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vault compacted to one row per trimmed token with value, load span and sources."""
    return compact(read_table(spark, tables_dir, "vault_entries"))


def vault_token_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tokens loaded under more than one (tokengroup, tokentemplate) pair.

    Tokens are looked up within a group and template, so a token reused across policies
    resolves differently depending on the column it sits in; a clean vault has none.
    """
    v = read_table(spark, tables_dir, "vault_entries").select(
        rtrim_spaces("token").alias("token"), "tokengroup", "tokentemplate")
    per = v.groupBy("token", "tokengroup", "tokentemplate").agg(F.count(F.lit(1)).alias("_loads"))
    return per.groupBy("token").agg(
        F.count(F.lit(1)).alias("policies"),
        F.array_sort(F.collect_list(F.concat_ws("/", "tokengroup", "tokentemplate"))).alias("policy_list"),
        F.sum("_loads").cast("bigint").alias("loads"),
    ).where(F.col("policies") > 1)


def current_compacted(spark: SparkSession, root: str) -> DataFrame | None:
    """The compacted vault named by the newest pointer, or None if no version was published yet.

    Only a missing folder means that.  A pointer that cannot be read is an error: taken for an
    empty vault, the next compaction would hide all earlier entries.
    """
    pointers = os.path.join(root, "pointers")
    if not folder_exists(spark, pointers):
        return None
    row = spark.read.schema("published_ms long, version string").parquet(pointers).orderBy("published_ms", ascending=False).first()
    return None if row is None else spark.read.parquet(os.path.join(root, row["version"]))


def run_compaction(spark: SparkSession, new_loads: DataFrame, root: str) -> str:
    """Fold new loads into the current compaction and publish the result as a new version."""
    previous = current_compacted(spark, root)
    version = f"v-{uuid.uuid4().hex}"
    compact(new_loads, previous).write.parquet(os.path.join(root, version))
    spark.createDataFrame([(int(time.time() * 1000), version)], "published_ms long, version string").coalesce(1) \
        .write.mode("append").parquet(os.path.join(root, "pointers"))
    return version
