"""Streams end where a batch run over the same rows ends, however the input is cut."""

from __future__ import annotations

import datetime as dt
import os

from helpers import bag
from vaultline.plans import export as ex_plan
from vaultline.plans import reconcile as rc_plan
from vaultline.plans import person_tokens as tk_plan
from vaultline.sources.tables import read_table, stream_table
from vaultline.streaming import export_stream, reconcile_stream, vault_stream


def _split(spark, src_dir, name, dest, key, parts):
    """Copy a table into ``parts`` single-file arrivals, ordered by ``key``."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(key, "ascending")]))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"{name}-{i + 1:03d}.parquet"))


def _tables_copy(spark, sf001, dest, streamed, key, parts):
    for t in ("vault_entries", "delivery_ledger", "export_runs", "source_tokens", "person_records", "tokenized_records"):
        if t not in streamed:
            read_table(spark, sf001, t).write.parquet(os.path.join(dest, f"{t}.parquet"))
    for t in streamed:
        _split(spark, sf001, t, os.path.join(dest, "arrivals"), key[t], parts)


def files_under(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


def test_export_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    _tables_copy(spark, sf001, scratch, ["tokenized_records"], {"tokenized_records": "batch_seq"}, 4)
    arrivals = os.path.join(scratch, "arrivals")
    vault, ledger = read_table(spark, sf001, "vault_entries"), read_table(spark, sf001, "delivery_ledger")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    export_stream.start_export_stream(stream_table(spark, arrivals, "tokenized_records", 1), vault, ledger, out, ck).awaitTermination()
    before = files_under(out)
    # A restart over the same source, and every micro-batch executed again, write nothing.
    export_stream.start_export_stream(stream_table(spark, arrivals, "tokenized_records", 1), vault, ledger, out, ck).awaitTermination()
    again = export_stream.deliver_batch(vault, ledger, out)
    for batch_id in range(4):
        again(spark.read.parquet(arrivals), batch_id)
    assert files_under(out) == before
    got = export_stream.delivered_pairs(spark, out, vault)
    assert bag(got.collect()) == bag(ex_plan.export_new_mappings(spark, sf001).collect())
    # What a consumer finds on disk is each pair once.
    lines = [r.value for r in spark.read.text(os.path.join(out, "batch-*", "mapping.tkn")).collect()]
    pairs = [tuple(x.split("\x01")) for x in lines if x != export_stream.HEADER]
    assert sorted(pairs) == sorted((r.actual_data, r.tokenised_data) for r in got.collect())


def test_reconcile_stream_any_arrival_order(spark, sf001, scratch):
    _tables_copy(spark, sf001, scratch, ["source_tokens", "vault_entries"],
                 {"source_tokens": "batch_no", "vault_entries": "load_date"}, 3)
    arr = os.path.join(scratch, "arrivals")
    q = reconcile_stream.start_reconcile_stream(
        stream_table(spark, arr, "source_tokens", 1), stream_table(spark, arr, "vault_entries", 1),
        os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = reconcile_stream.final_states(spark, os.path.join(scratch, "out"))
    _, _, p = rc_plan._paired(spark, sf001)
    assert bag(got.collect()) == bag(p.select("token", "state").collect())
    paired = reconcile_stream.pairings_per_batch(spark, os.path.join(scratch, "out"))
    assert paired.count() >= 1


def test_vault_upsert_stream_adds_each_value_once(spark, sf001, scratch):
    _tables_copy(spark, sf001, scratch, ["person_records"], {"person_records": "loaded_at"}, 3)
    arrivals, vault = os.path.join(scratch, "arrivals"), os.path.join(scratch, "vault_entries.parquet")
    key, state = tk_plan.mint_key(spark), os.path.join(scratch, "st")
    start = spark.read.parquet(vault).count()
    vault_stream.start_vault_upsert_stream(stream_table(spark, arrivals, "person_records", 1), vault, state, key).awaitTermination()
    added = spark.read.parquet(vault).where("source = 'stream'").select("tokengroup", "tokentemplate", "original_value", "token")
    batch = tk_plan.vault_upsert(spark, sf001).select(*added.columns)
    assert bag(added.collect()) == bag(batch.collect())
    # A micro-batch that stopped after its vault rows, and one that finished, add nothing again.
    again = vault_stream.upsert_batch(vault, vault, state, key, "stream")
    for batch_id in (0, 99):
        again(spark.read.parquet(arrivals), batch_id)
    assert spark.read.parquet(vault).count() == start + added.count()


# Made-up feeds: mf has two identifiers in other positions than its spec lists them; the
# first file of late has 3 fields and its later ones 4; some specs cannot be applied.
SPEC = ("feed_name string, delimiter string, encoding string, col_position array<int>, tokengroup array<string>, "
        "tokentemplate array<string>, dtype array<string>, output_path string")
SPECS = [
    ("mf", "|", None, [4, 2], ["PX20", "PX10"], ["ALNUM20", "DIGITS9"], ["str", "int"], "/out"),
    ("late", "|", None, [1], ["PX10"], ["DIGITS9"], ["int"], "/out"),
    ("uneven", "|", None, [1, 2], ["PX10"], ["DIGITS9", "DIGITS9"], ["int", "int"], "/out"),
    ("twice", "|", None, [1, 1], ["PX10"] * 2, ["DIGITS9"] * 2, ["int", "int"], "/out"),
]
FILES = {
    "mf_20250101_000_0000.dat": ["a|900-00-0001|x y |d0000001|z", "b| |q||", "too|few", "c|900000001.0|\x01|D2|e", "é|900000002|\"|d0000001|"],
    "late_20250101_000_0000.dat": [f"90000000{i}|b|c" for i in range(1, 4)],
    "late_20250102_000_0000.dat": [f"90000001{i}|b|c|d" for i in range(1, 6)],
    "uneven_20250101_000_0000.dat": ["900000001|900000002"], "twice_20250101_000_0000.dat": ["900000001|b"],
    "none_20250101_000_0000.dat": ["900000001|b"],
}


def feed_rows(names, day=1):
    return [(name, i + 1, line.encode(), dt.datetime(2025, 1, day)) for name in names for i, line in enumerate(FILES[name])]


def test_tokens_stand_at_their_positions(spark, scratch):
    from vaultline.functions.tokens import mint_token_py
    from vaultline.plans import feeds as feed_plan

    vault, out = os.path.join(scratch, "vault"), os.path.join(scratch, "out")
    known = "token string, tokengroup string, tokentemplate string, original_value string, source string, load_date timestamp_ntz"
    spark.createDataFrame([("knownToken          ", "PX10", "DIGITS9", "900000001", "x", None)], known).write.parquet(vault)
    lines = spark.createDataFrame(feed_rows(FILES) + feed_rows(list(FILES)[:1], 2), "file_name string, line_no long, raw binary, received_at timestamp_ntz")
    run = feed_plan.run_tokenize_files(spark, lines, spark.createDataFrame(SPECS, SPEC), vault, out, "k", dt.datetime(2025, 2, 1))
    got = {r.file_name: (r.status, r.rows_in, r.rows_out, r.rows_quarantined) for r in run.outcomes.collect()}
    assert got == {
        "mf_20250101_000_0000.dat": ("ok", 5, 3, 2), "late_20250101_000_0000.dat": ("ok", 3, 0, 3), "late_20250102_000_0000.dat": ("ok", 5, 5, 0),
        "uneven_20250101_000_0000.dat": ("bad_spec", 1, 0, 0), "twice_20250101_000_0000.dat": ("bad_spec", 1, 0, 0),
        "none_20250101_000_0000.dat": ("bad_spec", 1, 0, 0)}
    licence = mint_token_py("k", "PX20", "ALNUM20", "d0000001".ljust(20))
    new_id = mint_token_py("k", "PX10", "DIGITS9", "900000002")
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in files_under(os.path.join(out, "files", "file_name=mf_20250101_000_0000.dat")) if f.endswith(".txt"))
    assert text == f"a\x01knownToken\x01x y \x01{licence}\x01z\nb\x01\x01q\x01\x01\né\x01{new_id}\x01\"\x01{licence}\x01\n"
    bad = spark.read.parquet(os.path.join(out, "quarantine")).where("file_name like 'mf%'").collect()
    assert {(r.line_no, r.reason) for r in bad} == {(3, "short"), (4, "separator")}
    added = spark.read.parquet(vault)
    assert added.where("token IS NULL OR tokengroup IS NULL").count() == 0 and added.count() == 1 + 1 + 1 + 5
    assert {f.dataType.simpleString() for f in added.schema if f.name == "load_date"} == {"timestamp_ntz"}


def test_byte_order_marks_never_reach_an_identifier(spark, scratch):
    from vaultline.functions.tokens import mint_token_py
    from vaultline.plans import feeds as feed_plan

    # Made-up files of one feed: UTF-8 and UTF-16 with a byte order mark.
    text, ts = "900000001|b|c|d\n900000002|b|c|d", dt.datetime(2025, 1, 1)
    files = {"late_20250101_000_0008.dat": text.encode("utf-8-sig"), "late_20250101_000_0016.dat": text.encode("utf-16")}
    rows = [(name, k, line, ts) for name, raw in files.items() for k, line in enumerate(raw.split(b"\n"), 1)]
    vault, out = os.path.join(scratch, "vault"), os.path.join(scratch, "out")
    spark.createDataFrame([], vault_stream.VAULT).write.parquet(vault)
    run = feed_plan.run_tokenize_files(
        spark, spark.createDataFrame(rows, "file_name string, line_no long, raw binary, received_at timestamp_ntz"),
        spark.createDataFrame(SPECS, SPEC), vault, out, "k", ts)
    assert {r.file_name[-6:-4]: r.status for r in run.outcomes.collect()} == {"08": "ok", "16": "bad_encoding"}
    written = [r.value.split("\x01")[0] for r in spark.read.text(os.path.join(out, "files")).collect()]
    assert sorted(written) == sorted(mint_token_py("k", "PX10", "DIGITS9", f"90000000{i}") for i in (1, 2))
    assert spark.read.parquet(vault).count() == 2


def test_a_table_of_part_files_streams_every_row(spark, scratch):
    from vaultline.streaming import feed_stream

    state, seen = os.path.join(scratch, "state"), []
    lines = spark.createDataFrame(feed_rows(FILES), "file_name string, line_no long, raw binary, received_at timestamp_ntz")
    # A folder of part files, one more part in it, then a drop beside it.
    for name, mode in (("feed_lines", "error"), ("feed_lines", "append"), ("feed_lines-2", "error")):
        lines.repartition(3).write.mode(mode).parquet(os.path.join(scratch, f"{name}.parquet"))
        feed_stream.start_feed_stream(stream_table(spark, scratch, "feed_lines"), state).awaitTermination()
        seen.append(bag(spark.read.parquet(os.path.join(state, "received")).collect()))
    assert seen == [bag(lines.collect() * k) for k in (1, 2, 3)]


def test_feed_stream_equals_batch_and_writes_each_file_once(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from vaultline.plans import feeds as feed_plan
    from vaultline.streaming import feed_stream

    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    rows = feed_rows(FILES)
    # The third arrival cuts a file in two, and the last one delivers a file again.
    for n, part in enumerate([rows[:5], rows[5:10], rows[10:], feed_rows(list(FILES)[:1], 2)]):
        columns = [pa.array(c) for c in zip(*part)]
        pq.write_table(pa.table(columns, ["file_name", "line_no", "raw", "received_at"]), os.path.join(arrivals, f"feed_lines-{n}.parquet"))
    specs, vault = spark.createDataFrame(SPECS, SPEC), os.path.join(scratch, "vault")
    spark.createDataFrame([], vault_stream.VAULT).write.parquet(vault)
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "files")
    for _ in range(2):
        feed_stream.start_feed_stream(stream_table(spark, arrivals, "feed_lines", 1), state).awaitTermination()
    assert spark.read.parquet(os.path.join(state, "received")).count() == len(rows) + 5
    first = feed_stream.publish_files(spark, specs, vault, out, state, "k", received_before=dt.datetime(2025, 1, 2))
    second = feed_stream.publish_files(spark, specs, vault, out, state, "k")
    before = files_under(out)
    assert (first, second, feed_stream.publish_files(spark, specs, vault, out, state, "k")) == (5, 1, 0)
    assert files_under(out) == before
    all_lines = spark.read.parquet(arrivals)
    want = feed_plan.run_tokenize_files(spark, all_lines, specs, vault, os.path.join(scratch, "batch"), "k", dt.datetime(2025, 2, 1))
    assert bag(feed_stream.final_outcomes(spark, out).collect()) == bag(want.outcomes.collect())
    assert want.minted == 0
