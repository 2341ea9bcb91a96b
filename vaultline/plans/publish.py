"""Jobs that tokenize a table and write it, in full or incrementally by arrival time.

Order of work: mint tokens for the values the vault lacks and append them to the vault;
tokenize from the extended vault (so every token written is already in the vault); write
the result to a hidden folder; give that folder its final name only when it has exactly as
many rows as the input.  Minting is deterministic and known values are never minted again,
so a restarted run appends nothing twice.  The incremental form keeps each run's (lower,
upper] arrival window inside the folder it publishes, and the next run starts where the
last one ended.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.policy import ColumnPolicy
from vaultline.operators.tokenize import distinct_values, tokenize_columns, value_lookup
from vaultline.operators.vault import vault_rows
from vaultline.sinks.files import publish_folder, published_table, staging_folder
from vaultline.sources.tables import materialize


@dataclass
class TokenizeRun:
    output: str
    rows: int
    minted: int


def extend_vault(spark: SparkSession, df: DataFrame, policies: Sequence[ColumnPolicy], vault_path: str,
                 key: bytes | str, source: str, load_ts: dt.datetime) -> int:
    """Append tokens for the normalized values of ``df`` the vault lacks; returns how many."""
    vault = spark.read.parquet(vault_path)
    _, minted = value_lookup(distinct_values(df, policies), vault, key)
    minted = materialize(minted)
    n = minted.count()
    if n:
        vault_rows(minted, source, F.lit(load_ts)).write.mode("append").parquet(vault_path)
    return n


def _write_tokenized(spark: SparkSession, df: DataFrame, policies: Sequence[ColumnPolicy], vault_path: str, path: str,
                     key: bytes | str, row_key: str | None, source: str, load_ts: dt.datetime | None) -> TokenizeRun:
    """Extend the vault, write the tokenized rows to ``path`` and check that none is missing."""
    minted = extend_vault(spark, df, policies, vault_path, key, source, load_ts or dt.datetime.now())
    rows = tokenize_columns(df, policies, spark.read.parquet(vault_path), key, row_key=row_key).rows
    obs = Observation("tokenized")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(path)
    written, expected = int(obs.get["n"]), df.count()
    if written != expected:
        raise RuntimeError(f"tokenized {written} rows from {expected}; nothing is published")
    return TokenizeRun(output=path, rows=written, minted=minted)


def run_tokenize_table(spark: SparkSession, df: DataFrame, policies: Sequence[ColumnPolicy], vault_path: str,
                       out_path: str, key: bytes | str, *, row_key: str | None = None, source: str = "tokenizer",
                       load_ts: dt.datetime | None = None) -> TokenizeRun:
    """Tokenize ``df`` into the new folder ``out_path`` through the vault at ``vault_path``, extending it first."""
    staged = staging_folder(out_path)
    run = _write_tokenized(spark, df, policies, vault_path, staged, key, row_key, source, load_ts)
    publish_folder(spark, staged, out_path)
    return replace(run, output=out_path)


WINDOW = "lower timestamp_ntz, upper timestamp_ntz, output string, rows long"


def published_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The arrival windows covered so far, with the folder and number of their rows."""
    return published_table(spark, os.path.join(out_dir, "run-*", "window"), WINDOW)


def run_tokenize_incremental(spark: SparkSession, records: DataFrame, policies: Sequence[ColumnPolicy],
                             vault_path: str, out_dir: str, key: bytes | str, *,
                             cutoff: dt.datetime | None = None, upper: dt.datetime | None = None,
                             time_col: str = "loaded_at", row_key: str | None = None) -> TokenizeRun | None:
    """Tokenize the records that arrived after the previous run (or ``cutoff``) up to ``upper``.

    Windows are (lower, upper] on ``time_col``, so consecutive runs cover each record once,
    late changes included (they count by arrival).  Rows and window appear together in one
    new folder of ``out_dir``; a run that fails is simply repeated.
    """
    last = published_windows(spark, out_dir).agg(F.max("upper")).first()[0]
    lower = last if last is not None else cutoff
    if upper is None:
        upper = records.agg(F.max(time_col)).first()[0]
    if upper is None or (lower is not None and upper <= lower):
        return None
    window = F.col(time_col) <= F.lit(upper)
    if lower is not None:
        window = window & (F.col(time_col) > F.lit(lower))
    final = os.path.join(out_dir, f"run-{upper:%Y%m%dT%H%M%S%f}")
    staged = staging_folder(final)
    run = _write_tokenized(spark, records.where(window), policies, vault_path, os.path.join(staged, "rows"), key, row_key,
                           "tokenizer", None)
    output = os.path.join(final, "rows")
    spark.createDataFrame([(lower, upper, output, run.rows)], WINDOW).write.parquet(os.path.join(staged, "window"))
    publish_folder(spark, staged, final)
    return replace(run, output=output)
