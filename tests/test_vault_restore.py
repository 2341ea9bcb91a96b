"""Vault entries rebuilt from the service log, against a plain reading of the log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from vaultline.plans import vault_restore as vr
from vaultline.sources.tables import read_table

VAULT = "token string, tokengroup string, tokentemplate string, original_value string, source string, load_date timestamp_ntz"
CALLS = ("call_id long, direction string, tokengroup string, tokentemplate string, sent_at timestamp_ntz, http_status int, "
         "request_body string, reply_body string")
DAY = dt.datetime(2026, 1, 1)


def expected(calls, vault):
    held = {(v.tokengroup, v.tokentemplate, v.token.rstrip(" "), v.original_value) for v in vault if v.original_value is not None}
    seen = {}
    for c in calls:
        if c.http_status != 200 or not (c.reply_body or "").startswith("["):
            continue
        asked, got = json.loads(c.request_body, strict=False), json.loads(c.reply_body, strict=False)
        if len(asked) != len(got):
            continue
        for a, g in zip(asked, got):
            token, value = (g.get("token"), a.get("data")) if c.direction == "tokenize" else (a.get("token"), g.get("data"))
            if g.get("status") == "OK" and token is not None and value is not None:
                pair = (a["tokengroup"], a["tokentemplate"], token.rstrip(" "), value)
                seen[pair] = min(seen.get(pair, c.sent_at), c.sent_at)
    every = held | set(seen)
    tokens, values = {}, {}
    for g, t, token, value in every:
        tokens.setdefault((g, t, token), set()).add(value)
        values.setdefault((g, t, value), set()).add(token)
    return {(*p, at, "conflict" if len(tokens[p[:3]]) > 1 or len(values[(*p[:2], p[3])]) > 1 else "restored")
            for p, at in seen.items() if p not in held}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_plain_reading_of_the_log(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = expected(read_table(spark, folder, "service_calls").collect(), read_table(spark, folder, "vault_entries").collect())
    got = [tuple(r) for r in vr.restore_vault_from_service_log(spark, folder).collect()]
    assert len(got) > 100 and len(got) == len(set(got)) and set(got) == want


def call(n, asked, got, status=200, direction="tokenize"):
    # Made-up calls; the replies keep control characters as they are.
    given, received = ("data", "token") if direction == "tokenize" else ("token", "data")
    request = json.dumps([{given: a, "tokengroup": "G", "tokentemplate": "T"} for a in asked])
    reply = None if got is None else "[" + ",".join(f'{{"{received}": "{x}", "status": "OK"}}' for x in got) + "]"
    return (n, direction, "G", "T", DAY + dt.timedelta(hours=n), status, request, reply)


def test_restored_pairs_are_appended_once_and_conflicts_never(spark, scratch):
    calls = spark.createDataFrame([
        call(1, ["a", "b"], ["ta  ", "t\x01b"]), call(2, ["ta"], ["a"], direction="detokenize"), call(3, ["c", "d"], ["tc"]),
        call(4, ["e"], ["te"]), call(5, ["te"], ["f"], direction="detokenize"), call(6, ["g"], None, 503), call(7, ["h"], ["th"]),
    ], CALLS)
    vault = os.path.join(scratch, "vault")
    spark.createDataFrame([("other", "G", "T", "h", "x", DAY), ("tb", "G", "T", None, "x", DAY)], VAULT).write.parquet(vault)
    counts = vr.run_restore_vault(spark, calls, vault, os.path.join(scratch, "first"), DAY)
    assert {r.status: r.pairs for r in counts.collect()} == {"restored": 2, "conflict": 3}
    assert {r.call_id: r.reason for r in spark.read.parquet(os.path.join(scratch, "first", "left_out")).collect()} == {
        3: "short_reply", 6: "unavailable"}
    again = vr.run_restore_vault(spark, calls, vault, os.path.join(scratch, "second"), DAY)
    assert {r.status: r.pairs for r in again.collect()} == {"conflict": 3}
    held = sorted((r.token, r.original_value) for r in spark.read.parquet(vault).collect() if r.source == "service-log")
    assert held == [("t\x01b", "b"), ("ta", "a")]
