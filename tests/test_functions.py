"""Scalar rules: normalization, minting, charsets and field escaping."""

from __future__ import annotations

import base64
import hashlib
import hmac

from pyspark.sql import functions as F

from vaultline.functions.charset import decode_cp1252, encode_cp1252
from vaultline.functions.normalize import WHITESPACE, normalize_value, strip_whitespace
from vaultline.functions.tokens import mint_token, mint_token_py
from vaultline.sinks.files import escape_field


def _norm(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(normalize_value("v", dtype)).collect()]


def test_int_spellings_collapse(spark):
    assert _norm(spark, ["900-00-0004", "900000004.0", "\t900000004\t", "　900000004 "], "int") == [
        "900000004"] * 4


def test_int_keeps_leading_zeros_and_removes_inner_dot_zero(spark):
    assert _norm(spark, ["007", "10.05", "1.00.0"], "int") == ["007", "105", "10"]


def test_blank_and_dash_become_null(spark):
    assert _norm(spark, ["-", "   ", "", None, "\x1f"], "int") == [None] * 5
    assert _norm(spark, ["   ", "", None, "\x85"], "str") == [None] * 4


def test_str_pads_and_cuts_to_twenty(spark):
    out = _norm(spark, ["D1", "NA", " d0123 ", "LICENCE-OVERLONG-0000123", "LICENCE-OVERLONG-0000999"], "str")
    assert out[0] == "D1".ljust(20) and out[1] == "NA".ljust(20) and out[2] == "d0123".ljust(20)
    assert out[3] == out[4] == "LICENCE-OVERLONG-000"


def test_strip_matches_python_strip(spark):
    samples = [WHITESPACE + "a b" + WHITESPACE, " x ", "\u001cq\u001f"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    assert [r[0] for r in df.select(strip_whitespace("v")).collect()] == [s.strip() for s in samples]
    # Every character Python strips is in the set, and nothing else in the Latin-1 range.
    assert {c for c in map(chr, range(0x3001)) if c.strip() == ""} == set(WHITESPACE)


def test_mint_matches_rfc2104_hmac(spark):
    key = "k-made-up-for-the-test"
    rows = [("PX10", "DIGITS9", "900000004"), ("PX20", "ALNUM20", "D01234567".ljust(20)), ("G", "T", "é€")]
    df = spark.createDataFrame(rows, "g string, t string, v string")
    got = [r[0] for r in df.select(mint_token(key, "g", "t", "v")).collect()]
    for (g, t, v), tok in zip(rows, got):
        msg = b"".join(str(len(x.encode())).encode() + b":" + x.encode() for x in (g, t, v, "0"))
        want = base64.b64encode(hmac.new(key.encode(), msg, hashlib.sha256).digest()).decode()[:20]
        assert tok == want == mint_token_py(key, g, t, v)
        assert len(tok) == 20 and tok.isprintable()


def test_mint_is_deterministic_and_value_sensitive(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("a ",)], "v string")
    toks = [r[0] for r in df.select(mint_token("key", F.lit("G"), F.lit("T"), "v")).collect()]
    assert toks[0] == toks[1] and len(set(toks[1:])) == 3


def test_cp1252_bytes_decode_and_round_trip(spark):
    raw = bytes([0x63, 0x61, 0x66, 0xE9, 0x20, 0x80])
    every = bytes(range(1, 256))
    df = spark.createDataFrame([(bytearray(raw),), (bytearray(every),)], "raw binary")
    out = df.select(decode_cp1252("raw").alias("t")).select("t", encode_cp1252("t").alias("back")).collect()
    assert out[0]["t"] == "café €"
    assert bytes(out[1]["back"]) == every
    expected = "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in every)
    assert out[1]["t"] == expected


def test_exception_field_escaping(spark):
    df = spark.createDataFrame([("a,b/c",), ("x\ry\nz",), ("plain",)], "v string")
    assert [r[0] for r in df.select(escape_field("v")).collect()] == ["a/,b//c", "x/\ry/\nz", "plain"]
