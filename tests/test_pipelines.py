"""End-to-end jobs that write: export delivery, reconciliation reports, tokenized feeds."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from vaultline.functions.policy import PERSON_POLICIES
from vaultline.operators.tokenize import detokenize_columns, normalized, tokenize_columns
from vaultline.plans import export as ex_plan
from vaultline.plans import feeds as feed_plan
from vaultline.plans import reconcile as rc_plan
from vaultline.sources.tables import read_table


def _read_mapping(path):
    lines = []
    for f in glob.glob(os.path.join(path, "part-*")):
        data = open(f, "rb").read().decode("utf-8").split("\n")
        assert data[0] == "actual_data\x01tokenised_data"
        lines += [tuple(x.split("\x01")) for x in data[1:] if x]
    return lines


def test_export_delivers_once_and_rerun_is_empty(spark, sf001, scratch):
    tok = read_table(spark, sf001, "tokenized_records")
    vault = read_table(spark, sf001, "vault_entries")
    ledger = read_table(spark, sf001, "delivery_ledger")
    runs = read_table(spark, sf001, "export_runs")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    first = ex_plan.run_export(spark, tok, vault, state, out, dt.datetime(2026, 7, 1, 6), ledger, runs)
    expected = ex_plan.export_new_mappings(spark, sf001)
    assert first.records == expected.count() and first.run_id == 305
    (folder,) = glob.glob(os.path.join(out, f"run_id={first.run_id}", "attempt=*", "mapping_20260701.tkn"))
    data = _read_mapping(folder)
    assert sorted(data) == sorted((r[1], r[2]) for r in expected.collect())
    assert first.manifest.agg(F.sum("records")).first()[0] == first.records
    second = ex_plan.run_export(spark, tok, vault, state, out, dt.datetime(2026, 7, 2, 6), ledger, runs)
    assert second.records == 0 and second.run_id == 306
    assert second.manifest.collect()[0]["records"] == 0


def delivered_by_triggers(spark, out):
    """The pairs a consumer reads that follows the trigger files, and the runs they name."""
    pairs, runs = [], []
    for trigger in glob.glob(os.path.join(out, "run_id=*", "attempt=*", "trigger_*.end")):
        names = {r.filename.split("/")[0] for r in spark.read.option("header", True).csv(trigger).collect()}
        assert len(names) == 1
        pairs += _read_mapping(os.path.join(os.path.dirname(trigger), names.pop()))
        runs.append(trigger)
    return sorted(pairs), len(runs)


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stopped_export_delivers_each_pair_once(spark, sf001, scratch, monkeypatch, stop_at):
    tok, vault = read_table(spark, sf001, "tokenized_records"), read_table(spark, sf001, "vault_entries")
    ledger = read_table(spark, sf001, "delivery_ledger")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    calls = []

    def stopping(name):
        real = getattr(ex_plan, name)

        def run(*args, **kwargs):
            calls.append(name)
            if len(calls) == stop_at + 1:
                raise RuntimeError("made-up stop between two writes")
            return real(*args, **kwargs)

        monkeypatch.setattr(ex_plan, name, run)

    for name in ("write_lines", "count_written", "publish_folder"):  # the last runs for the record and for the trigger
        stopping(name)
    with pytest.raises(RuntimeError):
        ex_plan.run_export(spark, tok, vault, state, out, dt.datetime(2026, 7, 1, 6), ledger)
    monkeypatch.undo()
    again = ex_plan.run_export(spark, tok, vault, state, out, dt.datetime(2026, 7, 2, 7), ledger)
    assert again.run_id == (2 if stop_at == 3 else 1)
    pairs, runs = delivered_by_triggers(spark, out)
    assert pairs == sorted((r[1], r[2]) for r in ex_plan.export_new_mappings(spark, sf001).collect())
    assert runs == again.run_id


def test_ordered_export_of_numeric_tokens(spark, scratch):
    # Made-up tokens: one column is stored as floating-point numbers.
    rows = [(4, 500000000000002.0, "L1"), (1, 500000000000001.0, None), (2, None, "L2"), (3, 500000000000003.0, "L2"), (5, 500000000000009.0, None)]
    tok = spark.createDataFrame(rows, "batch_seq long, national_id_token double, licence_token string")
    vault = spark.createDataFrame(
        [(f"50000000000000{i}", "PX10", "DIGITS9", f"90000000{i}") for i in (1, 2, 3)] + [(t, "PX20", "ALNUM20", f"D-{t}") for t in ("L1", "L2")],
        "token string, tokengroup string, tokentemplate string, original_value string")
    ex_plan.run_export(spark, tok, vault, os.path.join(scratch, "state"), os.path.join(scratch, "out"), dt.datetime(2026, 7, 1), ordered=True)
    (part,) = glob.glob(os.path.join(scratch, "out", "run_id=1", "attempt=*", "mapping_20260701.tkn", "part-*"))
    assert open(part, encoding="utf-8").read().split("\n") == [
        "actual_data\x01tokenised_data", "900000001\x01500000000000001", "D-L2\x01L2", "900000003\x01500000000000003", "D-L1\x01L1",
        "900000002\x01500000000000002", ""]


def _recon_views(spark, sf001):
    customer = read_table(spark, sf001, "customer")
    k = F.col("c_custkey")
    source = customer.where(k % 10 != 0).select(
        F.concat(F.lit("T"), k.cast("string")).alias("token"),
        F.when(k % 13 == 0, F.lit(None)).otherwise(F.col("c_mktsegment")).alias("segment"),
        F.col("c_nationkey").alias("nation"))
    vault = customer.where(k % 12 != 1).select(
        F.concat(F.lit("T"), k.cast("string")).alias("token"),
        F.when(k % 26 == 0, F.lit(None)).when(k % 11 == 0, F.lit("CHANGED")).otherwise(F.col("c_mktsegment")).alias("segment"),
        F.when(k % 7 == 0, F.col("c_nationkey") + 1).otherwise(F.col("c_nationkey")).alias("nation"))
    return source, vault


def test_reconcile_counts_on_derived_tables(spark, sf001, scratch):
    source, vault = _recon_views(spark, sf001)
    rep = rc_plan.run_reconcile(spark, source, vault, scratch, dt.datetime(2026, 7, 1, 8, 30))
    s = rep.summary.first()
    assert (s.source_rows, s.vault_rows, s.common_keys, s.source_only, s.vault_only) == (1350, 1375, 1225, 125, 150)
    stats = {r.column_name: (r.matched, r.unmatched) for r in rep.stats.collect()}
    assert stats["segment"][1] == 151 and stats["nation"][1] == 175
    assert rep.mismatches.count() == 304
    def lines(name):
        out = []
        for f in sorted(glob.glob(os.path.join(rep.folder, name, "part-*"))):
            out += [x for x in open(f, "rb").read().decode().split("\n") if x]
        return out

    assert rep.folder == os.path.join(scratch, "reconcile_20260701083000")
    src = lines("source_only.csv")
    assert src[0] == "token,segment,nation" and sum(1 for x in src if x != src[0]) == 125
    vlt = lines("vault_only.csv")
    assert vlt[0] == "token,segment,nation" and sum(1 for x in vlt if x != vlt[0]) == 150
    mm = lines("mismatches.csv")
    header = "token,source_segment,vault_segment,source_nation,vault_nation,diff"
    assert mm[0] == header and sum(1 for x in mm if x != header) == 304
    assert all(len(x.split(",")) == 6 for x in mm)
    assert spark.read.parquet(os.path.join(rep.folder, "summary")).collect() == [s]


def test_reconcile_reports_repeated_keys_and_one_sided_columns(spark, sf001, scratch, monkeypatch):
    master, vault = read_table(spark, sf001, "master_register"), read_table(spark, sf001, "vault_register")
    vault = vault.withColumn("checked_by", F.lit("x"))
    run_ts = dt.datetime(2026, 7, 1)
    with pytest.raises(ValueError, match="checked_by"):
        rc_plan.run_reconcile(spark, master, vault, scratch, run_ts, columns=("status", "checked_by"))
    with monkeypatch.context() as stopped:
        stopped.setattr(rc_plan, "publish_folder", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rc_plan.run_reconcile(spark, master, vault, scratch, run_ts)
    assert glob.glob(os.path.join(scratch, "*")) == []
    rep = rc_plan.run_reconcile(spark, master, vault, scratch, run_ts)
    assert ("checked_by", "vault") in rep.one_sided_columns
    written = {name: spark.read.option("header", True).csv(os.path.join(rep.folder, f"{name}.csv"))
               for name in ("duplicate_keys", "one_sided_columns")}
    assert {tuple(r) for r in written["one_sided_columns"].collect()} == set(rep.one_sided_columns)
    columns = [c for c in master.columns if c in vault.columns]
    want = sum(df.where("token is not null").select(*columns).distinct().groupBy("token").count().where("count > 1").count()
               for df in (master, vault))
    assert written["duplicate_keys"].count() == want > 0


def test_reconcile_partition_law(spark, sf001):
    s, v, p = rc_plan._paired(spark, sf001)
    for side, other in ((s.rows, v.rows), (v.rows, s.rows)):
        common = side.join(other.select("token").distinct(), "token", "left_semi")
        only = side.join(other.select("token").distinct(), "token", "left_anti")
        assert common.count() + only.count() == side.count()


def test_tokenize_then_detokenize_gives_normalized_values(spark, sf001):
    records = read_table(spark, sf001, "person_records")
    vault = read_table(spark, sf001, "vault_entries")
    t = tokenize_columns(records, PERSON_POLICIES, vault, "k", row_key="record_id")
    full_vault = vault.unionByName(t.minted.select(
        "token", "tokengroup", "tokentemplate", "original_value",
        F.lit("test").alias("source"), F.lit(None).cast("timestamp_ntz").alias("load_date")))
    assert t.rows.count() == records.count()
    back = detokenize_columns(t.rows.select("record_id", "national_id", "licence"), PERSON_POLICIES, full_vault)
    norm = normalized(records.select("record_id", "national_id", "licence"), PERSON_POLICIES)
    j = back.join(norm.withColumnsRenamed({"national_id": "n0", "licence": "l0"}), "record_id")
    bad = j.where(~F.col("national_id_detoken").eqNullSafe(F.col("n0")) | ~F.col("licence_detoken").eqNullSafe(F.col("l0")))
    assert bad.count() == 0


def test_tokens_do_not_depend_on_partitioning(spark, sf001):
    records = read_table(spark, sf001, "person_records")
    vault = read_table(spark, sf001, "vault_entries")
    a = tokenize_columns(records, PERSON_POLICIES, vault, "k", row_key="record_id").rows
    b = tokenize_columns(records.repartition(3), PERSON_POLICIES, vault.repartition(5), "k", row_key="record_id").rows
    assert bag(a.collect()) == bag(b.collect())


def test_feed_files_written_only_for_good_lines(spark, sf001, scratch):
    vault_path = os.path.join(scratch, "vault")
    read_table(spark, sf001, "vault_entries").write.parquet(vault_path)
    run = feed_plan.run_tokenize_files(spark, read_table(spark, sf001, "feed_lines"),
                                       read_table(spark, sf001, "feed_specs"), vault_path,
                                       os.path.join(scratch, "out"), "k", dt.datetime(2026, 7, 1))
    outcomes = {r.file_name: r for r in run.outcomes.collect()}
    assert all(r.rows_in == r.rows_out + r.rows_quarantined for r in outcomes.values() if r.status == "ok")
    written = spark.read.text(os.path.join(scratch, "out", "files"))
    per_file = {r.file_name: r["count"] for r in written.groupBy("file_name").count().collect()}
    for name, r in outcomes.items():
        assert per_file.get(name, 0) == r.rows_out
    # Every new value reached the vault before the files that use it.
    assert spark.read.parquet(vault_path).count() == read_table(spark, sf001, "vault_entries").count() + run.minted
    lines = [r.value for r in written.limit(50).collect()]
    assert all("\r" not in x and "\n" not in x for x in lines)


def test_shuffle_path_equals_broadcast_path(spark, sf001, monkeypatch):
    from vaultline.operators import tokenize as tk
    from vaultline.plans import person_tokens as plans

    small = {
        "tok": bag(plans.tokenize_person_records(spark, sf001).collect()),
        "detok": bag(plans.detokenize_records(spark, sf001).collect()),
    }
    # Force the narrow projection, the hot-key broadcast and the salted shuffle join.
    monkeypatch.setattr(tk, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("vaultline.operators.joins.MAX_HOT_KEYS", 50)
    assert bag(plans.tokenize_person_records(spark, sf001).collect()) == small["tok"]
    assert bag(plans.detokenize_records(spark, sf001).collect()) == small["detok"]


def test_files_on_disk_read_back_byte_for_byte(spark, sf001, scratch):
    import duckdb

    from vaultline.operators.feeds import distinct_lines
    from vaultline.sources.files import read_feed_files

    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, arg_max(raw, received_at) FROM read_parquet('{sf001}/feed_lines.parquet') "
        "GROUP BY ALL ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, _, raw in rows:
        files.setdefault(name, []).append(raw)
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\n".join(lines) + b"\n")
    got = read_feed_files(spark, folder).select("file_name", "line_no", "raw")
    want = distinct_lines(read_table(spark, sf001, "feed_lines")).select("file_name", "line_no", "raw")
    assert bag(got.collect()) == bag(want.collect())


def test_table_job_publishes_and_rerun_mints_nothing(spark, sf001, scratch):
    from vaultline.functions.policy import PERSON_POLICIES
    from vaultline.plans import publish
    from vaultline.plans import person_tokens as plans

    vault_path = os.path.join(scratch, "vault")
    read_table(spark, sf001, "vault_entries").write.parquet(vault_path)
    records = read_table(spark, sf001, "person_records")
    key = plans.mint_key(spark)
    first = publish.run_tokenize_table(spark, records, PERSON_POLICIES, vault_path, os.path.join(scratch, "a"), key,
                                         row_key="record_id")
    assert first.rows == records.count() and first.minted == plans.vault_upsert(spark, sf001).count()
    out = spark.read.parquet(os.path.join(scratch, "a"))
    assert bag(out.collect()) == bag(plans.tokenize_person_records(spark, sf001).collect())
    again = publish.run_tokenize_table(spark, records, PERSON_POLICIES, vault_path, os.path.join(scratch, "b"), key)
    assert again.minted == 0


def test_incremental_runs_cover_each_record_once(spark, sf001, scratch):
    from vaultline.functions.policy import PERSON_POLICIES
    from vaultline.plans import publish
    from vaultline.plans import person_tokens as plans

    vault_path = os.path.join(scratch, "vault")
    read_table(spark, sf001, "vault_entries").write.parquet(vault_path)
    records = read_table(spark, sf001, "person_records").select("record_id", "loaded_at", "national_id", "licence")
    key = plans.mint_key(spark)
    out = os.path.join(scratch, "out")
    cuts = [dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1), None]
    publish.run_tokenize_incremental(spark, records, PERSON_POLICIES, vault_path, out, key,
                                       upper=dt.datetime(2024, 6, 1))
    for c in cuts:
        publish.run_tokenize_incremental(spark, records, PERSON_POLICIES, vault_path, out, key, upper=c)
    assert publish.run_tokenize_incremental(spark, records, PERSON_POLICIES, vault_path, out, key) is None
    runs = publish.published_windows(spark, out).collect()
    union = None
    for r in runs:
        part = spark.read.parquet(r.output)
        union = part if union is None else union.unionByName(part)
    full = plans.tokenize_person_records(spark, sf001).select("record_id", "loaded_at", "national_id", "licence")
    assert union.count() == records.count()
    assert bag(union.collect()) == bag(full.collect())


def test_windowed_export_records_its_window(spark, sf001, scratch):
    tok = read_table(spark, sf001, "tokenized_records")
    vault = read_table(spark, sf001, "vault_entries")
    ledger = read_table(spark, sf001, "delivery_ledger")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    window = (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1))
    run = ex_plan.run_export(spark, tok, vault, state, out, dt.datetime(2026, 7, 1, 6), ledger, window=window)
    assert run.records == ex_plan.export_new_mappings_since_last_run(spark, sf001).count()
    hist = ex_plan.committed_runs(spark, state).first()
    assert (hist.window_start, hist.window_end) == window


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_in_two_steps_equals_one(spark, data_root, scratch, scale):
    from vaultline.operators.vault import compact
    from vaultline.plans import vault_admin

    vault = read_table(spark, os.path.join(data_root, scale), "vault_entries")
    cut = dt.datetime(2025, 6, 1)
    root = os.path.join(scratch, "compacted")
    vault_admin.run_compaction(spark, vault.where(F.col("load_date") < cut), root)
    vault_admin.run_compaction(spark, vault.where(F.col("load_date") >= cut), root)
    got = vault_admin.current_compacted(spark, root)
    assert bag(got.collect()) == bag(compact(vault).collect())


def test_compaction_stops_at_a_damaged_pointer(spark, sf001, scratch):
    from vaultline.plans import vault_admin

    vault = read_table(spark, sf001, "vault_entries")
    assert vault_admin.current_compacted(spark, scratch) is None
    version = vault_admin.run_compaction(spark, vault, scratch)
    (pointer,) = glob.glob(os.path.join(scratch, "pointers", "part-*.parquet"))
    with open(pointer, "r+b") as f:
        f.write(b"damaged for the test")
    for name in glob.glob(os.path.join(scratch, "pointers", ".*.crc")):
        os.remove(name)
    with pytest.raises(Exception, match="(?i)parquet"):
        vault_admin.run_compaction(spark, vault.limit(5), scratch)
    assert [os.path.basename(x) for x in glob.glob(os.path.join(scratch, "v-*"))] == [version]
