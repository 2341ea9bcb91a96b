"""Mapping export jobs: which (clear value, token) pairs to deliver, in what order, and the run state.

The query functions return DataFrames over the tables; ``run_export`` performs a delivery.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import token_to_string
from vaultline.functions.policy import TOKEN_POLICIES
from vaultline.operators import export as ex
from vaultline.operators.joins import broadcast_if_small
from vaultline.operators.vault import index_for
from vaultline.sinks.files import (
    count_written,
    delimited_line,
    folder_exists,
    publish_folder,
    published_table,
    staging_folder,
    write_lines,
)
from vaultline.sources.tables import materialize, read_table

WINDOW_START = dt.datetime(2026, 1, 1)
WINDOW_END = dt.datetime(2026, 7, 1)
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 6, 0, 0)
PAGE_SIZE = 100_000
HEADER = "actual_data\x01tokenised_data"


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "tokenized_records"), read_table(spark, tables_dir, "vault_entries"),
            read_table(spark, tables_dir, "delivery_ledger"))


def export_new_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolvable pair never delivered before for its column, minus unwritable ones."""
    tok, vault, ledger = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    return ex.export_pairs(tokens, vault, ledger, TOKEN_POLICIES).accepted.select(
        "column_name", "actual_data", "tokenised_data"
    )


def changed_between(tok: DataFrame, start, end) -> DataFrame:
    """Rows changed in [start, end], both ends inclusive."""
    return tok.where((F.col("changed_at") >= start) & (F.col("changed_at") <= end))


def export_new_mappings_since_last_run(spark: SparkSession, tables_dir: str, start: dt.datetime = WINDOW_START,
                                       end: dt.datetime = WINDOW_END) -> DataFrame:
    """The export restricted to rows changed inside a time window (opt-in narrowing)."""
    tok, vault, ledger = _tables(spark, tables_dir)
    tok = changed_between(tok, F.lit(start), F.lit(end))
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    return ex.export_pairs(tokens, vault, ledger, TOKEN_POLICIES).accepted.select(
        "column_name", "actual_data", "tokenised_data"
    )


def stack_token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (column, token) of both token columns with the resolved value and use count."""
    tok, vault, _ = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    from vaultline.operators.vault import token_index

    idx = token_index(vault).select(*ex.KEYS, "value")
    return tokens.join(idx, ex.KEYS, "left").select("column_name", "token", "value", F.col("rows").cast("bigint"))


def new_since_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each column that no earlier export delivered."""
    tok, _, ledger = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    fresh = tokens.join(ex.ledger_keys(ledger, TOKEN_POLICIES), ["column_name", *ex.KEYS], "left_anti")
    return fresh.select("column_name", "token", F.col("rows").cast("bigint"))


def unwritable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that cannot go into the \\x01-separated export, and which field is at fault."""
    from vaultline.functions.normalize import has_unwritable
    from vaultline.operators.vault import token_index

    tok, vault, _ = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    pairs = tokens.join(token_index(vault).select(*ex.KEYS, "value"), ex.KEYS, "left")
    reason = F.when(has_unwritable("token"), F.lit("token")).when(has_unwritable("value"), F.lit("value"))
    return pairs.select("column_name", "token", "value", reason.alias("reason"), F.col("rows").cast("bigint")).where(
        F.col("reason").isNotNull()
    )


def interleave_export_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new pairs in delivery order: per-column ordinals by first appearance, alternated."""
    tok, vault, ledger = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col="batch_seq", time_col=None)
    accepted = ex.export_pairs(tokens, vault, ledger, TOKEN_POLICIES).accepted
    return ex.interleave(accepted, TOKEN_POLICIES)


def first_row_per_token_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-loaded row of each (national id token, licence token) combination."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    return ex.first_row_per_group(tok, ["national_id_token", "licence_token"], "batch_seq", "rows_in_group").select(
        *tok.columns, "rows_in_group"
    )


def page_tokenized_records(spark: SparkSession, tables_dir: str, page_no: int = 0,
                           page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the tokenized table in load order, with each row's position."""
    tok = read_table(spark, tables_dir, "tokenized_records").select(
        "row_id", "national_id_token", "licence_token", "changed_at", "batch_seq"
    )
    return ex.page(tok, ["batch_seq"], page_no, page_size)


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens the ledger shows as delivered more than once for the same column."""
    ledger = read_table(spark, tables_dir, "delivery_ledger")
    runs = read_table(spark, tables_dir, "export_runs").select("run_id", "run_ts")
    j = ledger.join(broadcast_if_small(runs), "run_id", "left")
    g = j.groupBy("column_name", "token").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("run_id").alias("runs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
    return g.where(F.col("deliveries") > 1)


def last_export_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run (greatest run_ts, then run_id), the run count and the next run id."""
    runs = read_table(spark, tables_dir, "export_runs")
    g = runs.agg(
        F.max(F.struct("run_ts", "run_id", "records", "file_name")).alias("_last"),
        F.count(F.lit(1)).alias("runs"),
        (F.max("run_id") + 1).alias("next_run_id"),
    )
    return g.select("_last.run_id", "_last.run_ts", "_last.records", "_last.file_name", "runs", "next_run_id")


def changed_since_last_run(spark: SparkSession, tables_dir: str, end: dt.datetime = WINDOW_END) -> DataFrame:
    """Tokenized rows changed from the latest export run up to ``end``, both inclusive."""
    tok = read_table(spark, tables_dir, "tokenized_records")
    start = read_table(spark, tables_dir, "export_runs").agg(F.max("run_ts")).scalar()
    return changed_between(tok, start, F.lit(end))


def export_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the export sees per column, from rows read to pairs written."""
    tok, vault, ledger = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None)
    classified = ex.classify_tokens(tokens, vault, ledger, TOKEN_POLICIES)
    return ex.stage_counts(tok, classified, TOKEN_POLICIES)


def ledger_symmetric_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in exactly one of the ledger and the current tokenized table, per column."""
    tok, _, ledger = _tables(spark, tables_dir)
    cur = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col=None).select(
        "column_name", "token", F.lit(True).alias("_cur"))
    led = ledger.select("column_name", "token").distinct().withColumn("_led", F.lit(True))
    j = cur.join(led, ["column_name", "token"], "full_outer")
    return j.where(F.col("_cur").isNull() | F.col("_led").isNull()).select(
        "column_name", "token", F.when(F.col("_cur"), F.lit("current")).otherwise(F.lit("ledger")).alias("side")
    )


def undelivered_token_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolvable tokens never delivered, per column and month of first change."""
    tok, vault, ledger = _tables(spark, tables_dir)
    tokens = ex.stacked_tokens(tok, TOKEN_POLICIES, order_col=None, time_col="changed_at")
    pending = ex.new_pairs(tokens, vault, ledger, TOKEN_POLICIES).where(F.col("value").isNotNull())
    return pending.groupBy("column_name", F.trunc(F.col("first_changed"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tokens"), F.sum("rows").cast("bigint").alias("rows")
    )


def ledger_first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger compacted to each token's first delivery per column."""
    ledger = read_table(spark, tables_dir, "delivery_ledger")
    runs = read_table(spark, tables_dir, "export_runs").select("run_id").distinct()
    g = ledger.groupBy("column_name", "token").agg(
        F.min(F.struct("delivered_at", "run_id")).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    )
    g = g.select("column_name", "token", F.col("_first.run_id").alias("first_run_id"),
                 F.col("_first.delivered_at").alias("first_delivered"), "deliveries")
    known = broadcast_if_small(runs.select(F.col("run_id").alias("first_run_id"), F.lit(True).alias("known_run")))
    return g.join(known, "first_run_id", "left").select(
        "column_name", "token", "first_run_id", "first_delivered", "deliveries",
        F.coalesce(F.col("known_run"), F.lit(False)).alias("known_run"),
    )


def export_replay(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The pairs a past run delivered, rebuilt from the ledger and the vault (default: latest run).

    Answers a consumer's redelivery request without re-running the export: the run's ledger
    tokens are resolved as the export resolves them; tokens the vault no longer resolves to a
    single value come back with a null actual_data.
    """
    ledger = read_table(spark, tables_dir, "delivery_ledger")
    if run_id is None:
        last = last_export_run(spark, tables_dir).select("run_id")
        ledger = ledger.join(F.broadcast(last), "run_id", "inner")
    else:
        ledger = ledger.where(F.col("run_id") == F.lit(run_id))
    keyed = materialize(ex.ledger_keys(ledger, TOKEN_POLICIES))
    vault = read_table(spark, tables_dir, "vault_entries")
    idx = index_for(vault, keyed, stored=True).select(*ex.KEYS, "value")
    return keyed.join(idx, ex.KEYS, "left").select(
        "column_name", F.col("value").alias("actual_data"), F.col("token").alias("tokenised_data"))


def export_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export run's recorded record count against the ledger rows it left behind.

    status: 'crashed' (no recorded count), 'no_ledger' (a count but no ledger rows),
    'mismatch' (the two differ) or 'ok'; ledger rows of unknown runs are reported as 'orphan'.
    """
    runs = read_table(spark, tables_dir, "export_runs").select("run_id", "run_ts", "records", "file_name")
    ledger = read_table(spark, tables_dir, "delivery_ledger").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.count_distinct("column_name", "token").alias("ledger_tokens"))
    j = runs.join(ledger, "run_id", "full_outer")
    status = (
        F.when(F.col("run_ts").isNull(), F.lit("orphan"))
        .when(F.col("records").isNull(), F.lit("crashed"))
        .when(F.col("ledger_rows").isNull(), F.lit("no_ledger"))
        .when(F.col("records") != F.col("ledger_rows"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("run_id", "run_ts", "records", F.coalesce(F.col("ledger_rows"), F.lit(0)).alias("ledger_rows"),
                    F.coalesce(F.col("ledger_tokens"), F.lit(0)).alias("ledger_tokens"), status.alias("status"))


def mapping_file_name(run_ts: dt.datetime) -> str:
    return f"mapping_{run_ts:%Y%m%d}.tkn"


def export_manifest(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The manifest of one export: file name and exact record count (0 for an empty export)."""
    pairs = export_new_mappings(spark, tables_dir)
    counts = pairs.agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.lit(mapping_file_name(run_ts)).alias("filename"), F.col("records").cast("bigint"))


# ----------------------------------------------------------------------------------------
# Delivering an export


@dataclass
class ExportRun:
    run_id: int
    records: int
    rejected: int
    manifest: DataFrame


HISTORY = ("run_id long, run_ts timestamp_ntz, records long, rejected long, file_name string, data_path string, "
           "window_start timestamp_ntz, window_end timestamp_ntz")
LEDGER = "column_name string, token string, run_id long, delivered_at timestamp_ntz"
MANIFEST = "filename string, records long"


def committed_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Run history of this exporter; a run is in it if its delivery counts."""
    return published_table(spark, os.path.join(state_dir, "run-*", "history"), HISTORY)


def committed_ledger(spark: SparkSession, state_dir: str, base_ledger: DataFrame | None) -> DataFrame:
    """Delivered tokens of committed runs, plus any ledger inherited from earlier systems."""
    own = published_table(spark, os.path.join(state_dir, "run-*", "ledger"), LEDGER).select("column_name", "token", "run_id")
    return own if base_ledger is None else own.unionByName(base_ledger.select("column_name", "token", "run_id"))


def publish_triggers(spark: SparkSession, state_dir: str) -> None:
    """Write the trigger file of every committed run that has none yet."""
    for run in committed_runs(spark, state_dir).orderBy("run_id").collect():
        final = os.path.join(os.path.dirname(run.data_path), f"trigger_{run.run_ts:%Y%m%d}.end")
        if not folder_exists(spark, final):
            staged = staging_folder(final)
            spark.read.schema(MANIFEST).parquet(os.path.join(state_dir, f"run-{run.run_id:09d}", "manifest")).coalesce(
                1).write.option("header", True).csv(staged)
            publish_folder(spark, staged, final)


def run_export(spark: SparkSession, tokenized: DataFrame, vault: DataFrame, state_dir: str, out_dir: str,
               run_ts: dt.datetime, base_ledger: DataFrame | None = None,
               base_runs: DataFrame | None = None,
               window: tuple[dt.datetime, dt.datetime] | None = None, ordered: bool = False) -> ExportRun:
    """Deliver the new pairs: mapping file, then the run's record, then the trigger file.

    The record (ledger rows, history and manifest) appears in ``state_dir`` in one step and
    decides that the pairs are delivered.  The consumer waits for the trigger, which is made
    from the record, now or by the next run if this one stops in between.  A run that stops
    before its record leaves a file that no trigger names, and the next run delivers the
    same pairs.  ``base_ledger`` and ``base_runs`` are inherited state from earlier systems.

    With ``window`` only rows changed in [start, end] contribute.  With ``ordered`` the
    mapping is one file whose lines alternate between the columns, each in the order in
    which its tokens first occur (``batch_seq``).  Numeric token columns are read as digits.
    """
    publish_triggers(spark, state_dir)
    ids = [r.agg(F.max("run_id")).first()[0] for r in (committed_runs(spark, state_dir), base_runs) if r is not None]
    run_id = max([0, *(int(i) for i in ids if i is not None)]) + 1

    if window is not None:
        tokenized = changed_between(tokenized, F.lit(window[0]), F.lit(window[1]))
    kinds = dict(tokenized.dtypes)
    tokenized = tokenized.withColumns({p.column: token_to_string(p.column, kinds[p.column]) for p in TOKEN_POLICIES})
    tokens = ex.stacked_tokens(tokenized, TOKEN_POLICIES, order_col="batch_seq" if ordered else None, time_col=None)
    pairs = ex.export_pairs(tokens, vault, committed_ledger(spark, state_dir, base_ledger), TOKEN_POLICIES)
    accepted = materialize(pairs.accepted)
    name = mapping_file_name(run_ts)
    data_path = os.path.join(out_dir, f"run_id={run_id}", f"attempt={uuid.uuid4().hex}", name)
    line = delimited_line(["actual_data", "tokenised_data"]).alias("line")
    if ordered:
        # One file is what the consumer asks for, so its lines pass through one task, unbuffered.
        lines = ex.interleave(accepted, TOKEN_POLICIES).select("position", line).repartitionByRange(1, "position").sortWithinPartitions(
            "position").select("line")
    else:
        lines = accepted.select(line)
    records = write_lines(lines, data_path, HEADER)

    manifest = count_written(spark, data_path, header=True).select(
        F.concat(F.lit(name + "/"), F.col("filename")).alias("filename"), "records")
    if records == 0:
        manifest = spark.createDataFrame([(name, 0)], MANIFEST)
    manifest = materialize(manifest)
    rejected = pairs.rejected.count()
    record = os.path.join(state_dir, f"run-{run_id:09d}")
    staged = staging_folder(record)
    accepted.select("column_name", F.col("tokenised_data").alias("token"), F.lit(run_id).cast("long").alias("run_id"),
                    F.lit(run_ts).cast("timestamp_ntz").alias("delivered_at")).write.parquet(os.path.join(staged, "ledger"))
    lo, hi = window if window is not None else (None, None)
    spark.createDataFrame([(run_id, run_ts, records, rejected, name, data_path, lo, hi)], HISTORY).write.parquet(
        os.path.join(staged, "history"))
    manifest.write.parquet(os.path.join(staged, "manifest"))
    publish_folder(spark, staged, record)
    publish_triggers(spark, state_dir)
    return ExportRun(run_id=run_id, records=records, rejected=rejected, manifest=manifest)
