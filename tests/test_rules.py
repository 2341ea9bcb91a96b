"""Rules checked on small rows built by the tests, including deliberately awkward ones."""

from __future__ import annotations

import datetime as dt

from helpers import bag
from vaultline.functions.normalize import token_to_string
from vaultline.functions.policy import ColumnPolicy
from vaultline.operators import export as ex
from vaultline.operators import feeds as fd
from vaultline.operators import reconcile as rc

VAULT_SCHEMA = ("token string, tokengroup string, tokentemplate string, original_value string, source string, "
                "load_date timestamp_ntz")


def test_null_matches_null_but_not_the_text_not_avail(spark):
    src = spark.createDataFrame([("t1", None), ("t2", None), ("t3", "x")], "token string, g string")
    vlt = spark.createDataFrame([("t1", None), ("t2", "Not_Avail"), ("t3", "x")], "token string, g string")
    p = rc.paired(src, vlt, ["g"])
    assert {r.token: r.state for r in p.collect()} == {"t1": "matched", "t2": "mismatched", "t3": "matched"}
    stats = {r.column_name: (r.matched, r.unmatched) for r in rc.column_stats(p, ["g"]).collect()}
    assert stats == {"token": (3, 0), "g": (2, 1)}


def test_duplicate_and_null_keys_are_reported_not_compared(spark):
    src = spark.createDataFrame([("k", "a"), ("k", "b"), (None, "z"), ("m", "a")], "token string, g string")
    vlt = spark.createDataFrame([("k", "a"), ("m", "a"), ("m", "a")], "token string, g string")
    s, v = rc.prepare_side(src, ["g"]), rc.prepare_side(vlt, ["g"])
    tot = rc.summary(rc.paired(s.rows, v.rows, ["g"])).first()
    assert (tot.common_keys, tot.duplicate_keys, tot.source_rows, tot.vault_rows) == (1, 1, 3, 2)
    assert s.null_keys.first().n == 1


def test_numeric_tokens_are_written_as_integral_text(spark):
    df = spark.createDataFrame([(123456789.0,), (None,)], "t double")
    assert [r[0] for r in df.select(token_to_string("t", "double")).collect()] == ["123456789", None]


def test_three_columns_interleave_like_round_robin(spark):
    policies = [ColumnPolicy(f"c{i}", f"G{i}", "T", "str") for i in range(3)]
    sizes = {"c0": 5, "c1": 2, "c2": 4}
    rows = [(c, f"v-{c}-{i}", f"t-{c}-{i}", 100 * i + j) for j, (c, n) in enumerate(sizes.items()) for i in range(n)]
    pairs = spark.createDataFrame(rows, "column_name string, actual_data string, tokenised_data string, first_seq long")
    got = sorted((r.position, r.column_name, r.ordinal) for r in ex.interleave(pairs, policies).collect())
    want, pos = [], 0
    for o in range(max(sizes.values())):
        for c in ("c0", "c1", "c2"):
            if o < sizes[c]:
                want.append((pos, c, o))
                pos += 1
    assert got == want


def test_export_of_three_columns_skips_ledger_and_unwritable(spark):
    policies = [ColumnPolicy(f"c{i}", f"G{i}", "T", "str") for i in range(3)]
    # Made-up tokens and values; "tb\\r" and the value with \\x01 must be refused.
    tok = spark.createDataFrame([("ta", "tb\r", "tc"), ("ta", "tx", None)], "c0 string, c1 string, c2 string")
    vault = spark.createDataFrame([
        ("ta", "G0", "T", "va", "S", None), ("tb\r", "G1", "T", "vb", "S", None),
        ("tc ", "G2", "T", "v\x01c", "S", None), ("tx", "G1", "T", "vx", "S", None)], VAULT_SCHEMA)
    ledger = spark.createDataFrame([("c0", "ta")], "column_name string, token string")
    tokens = ex.stacked_tokens(tok, policies, order_col=None, time_col=None)
    out = ex.export_pairs(tokens, vault, ledger, policies)
    assert bag(out.accepted.select("column_name", "actual_data", "tokenised_data").collect()) == bag(
        [("c1", "vx", "tx")])
    assert bag(out.rejected.select("column_name", "reason").collect()) == bag([("c1", "token"), ("c2", "value")])


def test_spec_position_past_width_fails_the_feed(spark):
    specs = spark.createDataFrame(
        [("f", "|", None, [1, 4], ["G", "G"], ["T", "T"], ["int", "str"], "/out/f"),
         ("g", "|", None, [3], ["G"], ["T"], ["int"], "/out/g")],
        "feed_name string, delimiter string, encoding string, col_position array<int>, tokengroup array<string>, "
        "tokentemplate array<string>, dtype array<string>, output_path string")
    ts = dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame(
        [("f_20250101_000_0000.dat", 1, bytearray(b"a|b|c"), ts), ("g_20250101_000_0000.dat", 1, bytearray(b"x|y|z"), ts),
         ("g_20250101_000_0000.dat", 2, bytearray(b"x|y|z|extra"), ts)],
        "file_name string, line_no long, raw binary, received_at timestamp_ntz")
    parsed = fd.with_width(fd.parsed_lines(fd.distinct_lines(lines), specs))
    problems = bag(fd.spec_problems(specs, fd.feed_widths(parsed)).collect())
    assert problems == bag([("f", 4, "position_out_of_range")])
    from vaultline.plans.feeds import file_outcomes

    out = {r.file_name: (r.status, r.rows_in, r.rows_out, r.rows_quarantined)
           for r in file_outcomes(parsed, specs).collect()}
    # The last field position (equal to the width) is valid; the long line is quarantined.
    assert out == {"f_20250101_000_0000.dat": ("bad_spec", 1, 0, 0), "g_20250101_000_0000.dat": ("ok", 2, 1, 1)}


def test_empty_source_gives_empty_export_and_zero_stage_counts(spark):
    policies = [ColumnPolicy("c0", "G0", "T", "str")]
    tok = spark.createDataFrame([], "c0 string")
    vault = spark.createDataFrame([], VAULT_SCHEMA)
    ledger = spark.createDataFrame([], "column_name string, token string")
    tokens = ex.stacked_tokens(tok, policies, order_col=None, time_col=None)
    assert ex.export_pairs(tokens, vault, ledger, policies).accepted.count() == 0
    counts = ex.stage_counts(tok, ex.classify_tokens(tokens, vault, ledger, policies), policies).first()
    assert (counts.rows_read, counts.distinct_tokens, counts.written) == (0, 0, 0)


def test_quarantine_reasons_and_spec_problems(spark):
    from vaultline.plans.feeds import file_outcomes

    specs = spark.createDataFrame(
        [("q", ";", None, [1, 2], ["G", "G"], ["T"], ["int", "date"], "/out/q"),
         ("silent", ";", None, [1], ["G"], ["T"], ["int"], "/out/silent")],
        "feed_name string, delimiter string, encoding string, col_position array<int>, tokengroup array<string>, "
        "tokentemplate array<string>, dtype array<string>, output_path string")
    ts = dt.datetime(2025, 1, 1)
    # Made-up lines: good ones, a short and a long one, one holding \x01, one holding a CR,
    # and a quote and trailing spaces that are ordinary text.
    raw = [b'1;"a";x', b"2;b;y  ", b"3;c", b"4;d;z;w", b"5;e\x01;v", b"6;f\r;u", b"7;g;t"]
    lines = spark.createDataFrame(
        [("q_20250101_000_0000.dat", i + 1, bytearray(r), ts) for i, r in enumerate(raw)],
        "file_name string, line_no long, raw binary, received_at timestamp_ntz")
    parsed = fd.with_width(fd.parsed_lines(fd.distinct_lines(lines), specs))
    reasons = {r.line_no: r.reason for r in parsed.withColumn("reason", fd.malformed_reason()).collect()}
    assert reasons == {1: None, 2: None, 3: "short", 4: "long", 5: "separator", 6: "line_break", 7: None}
    problems = bag(fd.spec_problems(specs, fd.feed_widths(parsed)).collect())
    assert problems == bag([("q", None, "list_length"), ("q", 2, "unknown_dtype"), ("silent", None, "no_files")])
    (out,) = file_outcomes(parsed, specs).collect()
    assert (out.status, out.rows_in, out.rows_out, out.rows_quarantined) == ("bad_spec", 7, 0, 0)
