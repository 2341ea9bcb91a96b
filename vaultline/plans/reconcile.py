"""Reconciliation jobs: the master system's tokens (source_tokens) against the vault, by token.

Compared columns are the source table without its extraction bookkeeping and the vault
without clear values and load bookkeeping: (token, tokengroup, tokentemplate).
``run_reconcile`` writes the reports of a run, with '/' escaping in its delimited files.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import rtrim_spaces
from vaultline.functions.policy import TOKEN_POLICIES
from vaultline.operators import reconcile as rc
from vaultline.operators.export import stacked_tokens
from vaultline.operators.vault import restrict_source, suspect_tokens as vault_suspects
from vaultline.sinks.files import delimited_line, escape_field, folder_exists, publish_folder, staging_folder, write_lines
from vaultline.sources.tables import materialize, read_table

COMPARE = ["tokengroup", "tokentemplate"]
SOURCE_BOOKKEEPING = ["batch_no", "extracted_at"]
VAULT_BOOKKEEPING = ["original_value", "source", "load_date"]
DEFAULT_SOURCE = "CRM"
# A control character or a trailing space.
SUSPECT_PATTERN = "[\\x00-\\x1F]| $"


def _sides(spark: SparkSession, tables_dir: str, vault_source: str | None = None):
    src = read_table(spark, tables_dir, "source_tokens")
    vlt = read_table(spark, tables_dir, "vault_entries")
    if vault_source is not None:
        vlt = restrict_source(vlt, vault_source)
    return rc.prepare_side(src, COMPARE), rc.prepare_side(vlt, COMPARE)


def _paired(spark: SparkSession, tables_dir: str, vault_source: str | None = None):
    s, v = _sides(spark, tables_dir, vault_source)
    return s, v, rc.paired(s.rows, v.rows, COMPARE)


def reconcile_vault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the token reconciliation, including rows dropped for a null token."""
    s, v, p = _paired(spark, tables_dir)
    tot = rc.summary(p)
    # Both null counts are single-row aggregates; attach them as scalar subqueries.
    return tot.select(
        "*",
        s.null_keys.select(F.col("n").cast("bigint")).scalar().alias("source_null_keys"),
        v.null_keys.select(F.col("n").cast("bigint")).scalar().alias("vault_null_keys"),
    )


def column_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compared column, key included: paired keys that agree and that disagree."""
    _, _, p = _paired(spark, tables_dir)
    return rc.column_stats(p, COMPARE)


def match_stats_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column statistics per source extraction batch, and their sums (batch_no null)."""
    src = read_table(spark, tables_dir, "source_tokens")
    _, v = _sides(spark, tables_dir)
    per = rc.stats_by_batch(src, v.rows, COMPARE, "batch_no")
    per = per.select(F.col("batch_no").cast("int"), "column_name", F.col("matched").cast("bigint"),
                     F.col("unmatched").cast("bigint"))
    total = rc.merge_stats(per).select(F.lit(None).cast("int").alias("batch_no"), "column_name", "matched", "unmatched")
    return per.unionByName(total)


def mismatched_rows(spark: SparkSession, tables_dir: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Paired tokens whose group or template differ, both versions side by side."""
    _, _, p = _paired(spark, tables_dir)
    return rc.mismatches(p, COMPARE, ignore)


def source_only_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master system's distinct rows whose token the vault does not hold."""
    s, _ = _sides(spark, tables_dir)
    vault = read_table(spark, tables_dir, "vault_entries")
    return rc.one_sided_rows(s.rows, vault)


def vault_only_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vault rows whose token the master system lacks, with sources and last load."""
    vault = read_table(spark, tables_dir, "vault_entries")
    src = read_table(spark, tables_dir, "source_tokens")
    _, v = _sides(spark, tables_dir)
    only = rc.one_sided_rows(v.rows, src)
    loads = vault.join(src.select("token").where(F.col("token").isNotNull()).distinct(), "token", "left_anti").groupBy(
        "token").agg(F.count_distinct("source").alias("sources"), F.max("load_date").alias("last_load"))
    return only.join(loads, "token", "left").select("token", *COMPARE, "sources", "last_load")


def duplicate_reconcile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with more than one distinct row on either side."""
    s, v = _sides(spark, tables_dir)
    return rc.duplicate_keys(s.rows, "source").unionByName(rc.duplicate_keys(v.rows, "vault"))


def check_reconcile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compared column names present on one side only; empty means the comparison may run."""
    src = read_table(spark, tables_dir, "source_tokens").drop(*SOURCE_BOOKKEEPING)
    vlt = read_table(spark, tables_dir, "vault_entries").drop(*VAULT_BOOKKEEPING)
    return spark.createDataFrame(rc.check_columns(src.columns, vlt.columns), "column_name string, side string")


def side_by_side_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row next to every vault row with the same token, with an agreement flag."""
    s, v = _sides(spark, tables_dir)
    return rc.side_by_side(s.rows, v.rows, COMPARE).select(
        "token", "source_tokengroup", "source_tokentemplate", "vault_tokengroup", "vault_tokentemplate", "same"
    )


def common_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's distinct rows whose token also occurs on the other side."""
    s, v = _sides(spark, tables_dir)
    a = rc.common_rows(s.rows, v.rows).select(F.lit("source").alias("side"), "token", *COMPARE)
    b = rc.common_rows(v.rows, s.rows).select(F.lit("vault").alias("side"), "token", *COMPARE)
    return a.unionByName(b)


def reconcile_used_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every token in use exists in the vault, exactly or only after trimming padding."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    vault = read_table(spark, tables_dir, "vault_entries")
    used = stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None).select("token").distinct()
    exact = vault.select("token").distinct().withColumn("_exact", F.lit(True))
    trimmed = vault.select(rtrim_spaces("token").alias("token")).distinct().withColumn("_trim", F.lit(True))
    j = used.join(exact, "token", "left").join(trimmed, "token", "left")
    return j.agg(
        F.count(F.lit(1)).alias("used_tokens"),
        F.count_if(F.col("_exact").isNotNull()).alias("in_vault"),
        F.count_if(F.col("_exact").isNull() & F.col("_trim").isNotNull()).alias("in_vault_trimmed"),
        F.count_if(F.col("_exact").isNull() & F.col("_trim").isNull()).alias("missing"),
    )


def reconcile_single_source(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The reconciliation totals against only the vault rows one source system loaded."""
    _, _, p = _paired(spark, tables_dir, vault_source=source)
    return rc.summary(p).select(F.lit(source).alias("source"), "*")


def padded_token_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source tokens that match a vault token only once trailing spaces are removed."""
    src = read_table(spark, tables_dir, "source_tokens").select("token").where(F.col("token").isNotNull()).distinct()
    vt = read_table(spark, tables_dir, "vault_entries").select("token").distinct()
    unmatched = src.join(vt, "token", "left_anti").withColumn("trimmed", rtrim_spaces("token"))
    vk = vt.select(F.col("token").alias("_t"), rtrim_spaces("token").alias("trimmed"))
    return unmatched.join(vk, "trimmed", "inner").groupBy("token", "trimmed").agg(
        F.count(F.lit(1)).alias("vault_variants")
    )


def suspect_tokens(spark: SparkSession, tables_dir: str, pattern: str = SUSPECT_PATTERN) -> DataFrame:
    """Distinct vault tokens matching a case-sensitive pattern, with their load counts."""
    return vault_suspects(read_table(spark, tables_dir, "vault_entries"), pattern)


def reconcile_column_values(spark: SparkSession, tables_dir: str, key: str = rc.KEY,
                            columns: tuple[str, ...] | None = None) -> DataFrame:
    """How often the two registers agree about a token, for every attribute both of them keep."""
    master, vault = read_table(spark, tables_dir, "master_register"), read_table(spark, tables_dir, "vault_register")
    compare = [c for c in columns or master.columns if c != key and c in vault.columns]
    sides = [rc.prepare_side(df, compare, key).rows for df in (master, vault)]
    return rc.value_stats(rc.paired(*sides, compare, key), compare, key)


# ----------------------------------------------------------------------------------------
# Writing the reports


@dataclass
class ReconcileReport:
    folder: str
    summary: DataFrame
    stats: DataFrame
    mismatches: DataFrame
    source_only: DataFrame
    vault_only: DataFrame
    duplicate_keys: DataFrame
    one_sided_columns: list[tuple[str, str]]


def run_reconcile(spark: SparkSession, source: DataFrame, vault: DataFrame, out_dir: str, run_ts: dt.datetime,
                  ignore: tuple[str, ...] = (), columns: tuple[str, ...] | None = None,
                  complete_only: bool = False) -> ReconcileReport:
    """Compare the columns that both sides have and publish all reports of the run in one step.

    The new folder ``reconcile_<run_ts>`` holds the totals, the statistics per column, the
    mismatched rows, the rows of either side without a partner, the keys with several rows,
    which are not compared, and the columns that only one side has.

    ``columns`` names the columns to compare where not all shared ones should be; it is an
    error if a side lacks one of them.  With ``complete_only`` source rows with a null in any
    compared column are left out.
    """
    src = source.drop(*[c for c in SOURCE_BOOKKEEPING if c in source.columns])
    vlt = vault.drop(*[c for c in VAULT_BOOKKEEPING if c in vault.columns])
    one_sided = rc.check_columns(src.columns, vlt.columns)
    lacking = [c for c in [rc.KEY, *(columns or ())] if c not in src.columns or c not in vlt.columns]
    if lacking:
        raise ValueError(f"columns to compare that a side lacks: {lacking}")
    compare = [c for c in columns or src.columns if c != rc.KEY and c in vlt.columns]
    src = src.select(rc.KEY, *compare)
    if complete_only:
        src = src.dropna()
    s, v = rc.prepare_side(src, compare), rc.prepare_side(vlt, compare)
    pairs = materialize(rc.paired(s.rows, v.rows, compare))
    report = ReconcileReport(
        folder=os.path.join(out_dir, f"reconcile_{run_ts:%Y%m%d%H%M%S}"),
        summary=rc.summary(pairs),
        stats=rc.column_stats(pairs, compare),
        mismatches=rc.mismatches(pairs, compare, ignore),
        source_only=rc.one_sided_rows(s.rows, v.rows),
        vault_only=rc.one_sided_rows(v.rows, s.rows),
        duplicate_keys=rc.duplicate_keys(s.rows, "source").unionByName(rc.duplicate_keys(v.rows, "vault")),
        one_sided_columns=one_sided,
    )
    staged = staging_folder(report.folder)
    report.summary.write.parquet(os.path.join(staged, "summary"))
    report.stats.write.parquet(os.path.join(staged, "match_stats"))
    columns_found = spark.createDataFrame(one_sided, "column_name string, side string")
    differing = report.mismatches.select(
        rc.KEY, *[f"{p}_{c}" for c in compare for p in ("source", "vault")], F.array_join("diff", ";").alias("diff"))
    for name, rows in (("mismatches", differing), ("source_only", report.source_only), ("vault_only", report.vault_only),
                       ("duplicate_keys", report.duplicate_keys), ("one_sided_columns", columns_found)):
        write_csv_escaped(rows, os.path.join(staged, f"{name}.csv"))
    publish_folder(spark, staged, report.folder)
    return report


def write_csv_escaped(df: DataFrame, path: str) -> int:
    """CSV with a header, no quoting, and '/' before each ',', '/', CR and LF inside a field."""
    line = delimited_line([escape_field(c) for c in df.columns], sep=",")
    return write_lines(df.select(line), path, header=",".join(df.columns))


# ----------------------------------------------------------------------------------------
# Bringing the vault's register in line


def align_vault_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that make the vault's register say what the master's says, one row per token."""
    return rc.register_changes(read_table(spark, tables_dir, "master_register"), read_table(spark, tables_dir, "vault_register"))


def run_align_register(spark: SparkSession, master: DataFrame, vault: DataFrame, out_dir: str, run_ts: dt.datetime,
                       load_column: str = "load_date") -> str:
    """Publish the aligned register of a run in one step; returns its new folder.

    The folder ``register_<run_ts>`` holds the whole ``register``, the number of ``changes`` per
    action and the ``conflicts``.  New rows have ``run_ts`` as their load time; columns that the
    master does not know are null in them.  Tokens in conflict keep the rows they have.  A run
    that is started again finds its folder and changes nothing.
    """
    final = os.path.join(out_dir, f"register_{run_ts:%Y%m%d%H%M%S}")
    if folder_exists(spark, final):
        return final
    changes = materialize(rc.register_changes(master, vault))
    applied = changes.where(F.col("action") != "conflict")
    kept = vault.join(applied.select(rc.KEY), rc.KEY, "left_anti").select(*vault.columns)
    known = [c for c in changes.columns if c != "action"]
    new = applied.where(F.col("action") != "delete").select(*[
        F.lit(run_ts).cast(f.dataType).alias(f.name) if f.name == load_column else
        (F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in vault.schema])
    staged = staging_folder(final)
    kept.unionByName(new).write.parquet(os.path.join(staged, "register"))
    changes.groupBy("action").count().write.parquet(os.path.join(staged, "changes"))
    changes.where(F.col("action") == "conflict").select(rc.KEY).write.parquet(os.path.join(staged, "conflicts"))
    publish_folder(spark, staged, final)
    return final
