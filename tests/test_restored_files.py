"""Tokenized files in clear text or repaired, against a plain version of the rules."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from vaultline.plans.sqltext import COMPARISON_KEY
from vaultline.plans.tokenized_files import detokenize_feed_files, repair_clear_files, run_detokenize_files, run_repair_files
from vaultline.sources.tables import read_table


def expected(lines, specs, vault):
    specs = {s.feed_name: s for s in specs}
    values = defaultdict(set)
    for r in vault:
        if r.original_value is not None:
            values[r.tokengroup, r.tokentemplate, r.token.rstrip(" ")].add(r.original_value)
    rows = [(f, n, re.match("(.*)_[0-9]{8}_", f)[1], x.split("\x01")) for f, n, x in {(r.file_name, r.line_no, r.line) for r in lines}]
    counts = defaultdict(Counter)
    for _, _, feed, fields in rows:
        counts[feed][len(fields)] += 1
    widths = {feed: max(c, key=lambda k: (c[k], k)) for feed, c in counts.items()}
    out, unresolved_files = [], set()
    for f, n, feed, fields in rows:
        s = specs.get(feed)
        places = s.col_position if s else []
        if not s or len({len(places), len(s.tokengroup), len(s.tokentemplate)}) > 1 or len(set(places)) < len(places) or any(
                not 1 <= p <= widths[feed] for p in places):
            out.append([f, n, "bad_spec", None, None])
            continue
        text, missing = None, None
        if len(fields) == widths[feed]:
            missing = 0
            for p, g, t in zip(places, s.tokengroup, s.tokentemplate):
                if fields[p - 1]:
                    found = values[g, t, fields[p - 1]]
                    fields[p - 1] = min(found) if len(found) == 1 else ""
                    missing += len(found) != 1
            if any(s.delimiter in x or "\r" in x or "\n" in x for x in fields):
                missing = None
            else:
                text = s.delimiter.join(fields)
                if missing:
                    unresolved_files.add(f)
        out.append([f, n, "ok", text, missing])
    return Counter((f, n, "unresolved" if status == "ok" and f in unresolved_files else status, text, m) for f, n, status, text, m in out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_equal_the_plain_version(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    tables = [read_table(spark, folder, t).collect() for t in ("tokenized_feed_lines", "feed_specs", "vault_entries")]
    got = detokenize_feed_files(spark, folder)
    assert Counter(map(tuple, got.collect())) == expected(*tables)


def test_files_are_written_with_a_report(spark, sf001, scratch):
    lines, specs, vault = (read_table(spark, sf001, t) for t in ("tokenized_feed_lines", "feed_specs", "vault_entries"))
    out = os.path.join(scratch, "clear")
    report = run_detokenize_files(spark, lines, specs, vault, out).collect()
    assert sum(r.rows_read for r in report) == lines.distinct().count()
    written = {r.file_name: r["count"] for r in spark.read.text(os.path.join(out, "files")).groupBy("file_name").count().collect()}
    assert written == {r.file_name: r.rows_written for r in report if r.rows_written}
    assert all(r.rows_read == r.rows_written + r.rows_quarantined for r in report)
    with pytest.raises(FileExistsError):
        run_detokenize_files(spark, lines.limit(0), specs, vault, out)


def identifier(field):
    text = field.strip()
    digits = text.replace("-", "").replace(".0", "")
    if re.fullmatch("[0-9]{9}", digits):
        return "PX10", "DIGITS9", digits
    return ("PX20", "ALNUM20", text.ljust(20)[:20]) if re.fullmatch("[A-Za-z][0-9]{6,12}", text) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clear_identifiers_are_replaced(spark, data_root, scale):
    from vaultline.functions.tokens import mint_token_py

    folder = os.path.join(data_root, scale)
    known = defaultdict(set)
    for r in read_table(spark, folder, "vault_entries").collect():
        known[r.tokengroup, r.tokentemplate, r.original_value].add(r.token.rstrip(" "))
    want = Counter()
    for f, n, line in {tuple(r) for r in read_table(spark, folder, "tokenized_feed_lines").select("file_name", "line_no", "line").collect()}:
        fields, places, bad = line.split("\x01"), [], False
        for k, field in enumerate(fields):
            if found := identifier(field):
                fields[k] = min(known[found]) if known.get(found) else mint_token_py(COMPARISON_KEY, *found)
                places.append(k + 1)
                bad = bad or bool(set("\x01\r\n") & set(fields[k]))
        want[f, n, tuple(places), None if bad else "\x01".join(fields)] += 1
    got = repair_clear_files(spark, folder).collect()
    assert Counter((r.file_name, r.line_no, tuple(r.positions), r.line) for r in got) == want
    assert any(r.positions for r in got)


def test_only_files_with_clear_identifiers_are_rewritten(spark, sf001, scratch):
    vault, out = os.path.join(scratch, "vault"), os.path.join(scratch, "out")
    read_table(spark, sf001, "vault_entries").write.parquet(vault)
    lines = read_table(spark, sf001, "tokenized_feed_lines")
    report = run_repair_files(spark, lines, vault, out, "k", dt.datetime(2026, 7, 1)).collect()
    written = spark.read.text(os.path.join(out, "files"))
    assert {r.file_name for r in written.select("file_name").distinct().collect()} == {r.file_name for r in report}
    assert not any(identifier(x) for r in written.collect() for x in r.value.split("\x01"))
