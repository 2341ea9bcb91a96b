"""The remote provider against in-process fake services (made up for these tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import functions as F

from vaultline.providers.remote import resolve_remote


class FakeService:
    """A made-up service: tokens are 'T' + the value; behaviour is switched by flags."""

    def __init__(self, expire=0, short=False, fail_at=None, control=False, log=None):
        self.expire, self.short, self.fail_at, self.control = expire, short, fail_at, control
        self.log = log

    def refresh(self):
        self.expire = max(0, self.expire - 1) if self.expire < 2 else self.expire

    def call(self, direction, body):
        req = json.loads(body)
        if self.log is not None:
            self.log[0].add(1)
            self.log[1].add(len(req))
        if self.expire:
            return 401, '{"message": "expired"}'
        key = "token" if direction == "tokenize" else "data"
        sent = "data" if direction == "tokenize" else "token"
        rep = [{key: ("T" + e[sent]) + ("\x07" if self.control else ""), "status": "OK"} for e in req]
        if self.fail_at is not None:
            rep[self.fail_at] = {key: None, "status": "FAILED"}
        if self.short:
            rep = rep[:-1]
        text = json.dumps(rep)
        if self.control:
            text = text.replace("\\u0007", "\x07")  # raw control character, as some services send
        return 200, text


def _values(spark, n, group="G"):
    return spark.createDataFrame([(group, "T", f"v{i:05d}") for i in range(n)],
                                 "tokengroup string, tokentemplate string, value string").coalesce(1)


class _Max(AccumulatorParam):
    def zero(self, v):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def test_batches_never_exceed_limit(spark):
    for n, want_calls in ((1000, 1), (1001, 2)):
        calls = spark.sparkContext.accumulator(0)
        biggest = spark.sparkContext.accumulator(0, _Max())
        out = resolve_remote(_values(spark, n), "tokenize", lambda: FakeService(log=(calls, biggest))).collect()
        assert len(out) == n and all(r.result == "T" + r.value for r in out)
        assert calls.value == want_calls and biggest.value == 1000


def test_one_expired_credential_is_retried(spark):
    out = resolve_remote(_values(spark, 3), "tokenize", lambda: FakeService(expire=1)).collect()
    assert sorted(r.result for r in out) == ["Tv00000", "Tv00001", "Tv00002"]


def test_two_expired_credentials_fail(spark):
    with pytest.raises(Exception, match="credential rejected"):
        resolve_remote(_values(spark, 3), "tokenize", lambda: FakeService(expire=2)).collect()


def test_short_reply_fails_without_values_in_message(spark):
    with pytest.raises(Exception) as e:
        resolve_remote(_values(spark, 5), "tokenize", lambda: FakeService(short=True)).collect()
    assert "4 replies for 5 values" in str(e.value) and "v0000" not in str(e.value)


def test_failed_status_fails_or_is_kept(spark):
    with pytest.raises(Exception) as e:
        resolve_remote(_values(spark, 5), "tokenize", lambda: FakeService(fail_at=2)).collect()
    assert "entry 2 failed" in str(e.value) and "v00002" not in str(e.value)
    kept = resolve_remote(_values(spark, 5), "tokenize", lambda: FakeService(fail_at=2), on_failure="keep")
    bad = kept.where(F.col("result").isNull()).collect()
    assert [(r.value, r.status) for r in bad] == [("v00002", "FAILED")]


def test_raw_control_characters_in_replies_parse(spark):
    out = resolve_remote(_values(spark, 2), "detokenize", lambda: FakeService(control=True)).collect()
    assert all(r.result.endswith("\x07") for r in out)


def test_remote_tokenize_and_detokenize_round_trip(spark, sf001):
    from helpers import bag
    from vaultline.functions.policy import PERSON_POLICIES
    from vaultline.operators.tokenize import normalized
    from vaultline.providers.remote import detokenize_columns_remote, tokenize_columns_remote
    from vaultline.sources.tables import read_table

    records = read_table(spark, sf001, "person_records").select("record_id", "national_id", "licence")
    tok = tokenize_columns_remote(records, PERSON_POLICIES, lambda: FakeService(expire=1), row_key="record_id")
    assert tok.count() == records.count()
    back = detokenize_columns_remote(tok, PERSON_POLICIES, lambda: Reverser())
    norm = normalized(records, PERSON_POLICIES)
    got = back.select("record_id", F.col("national_id_detoken").alias("national_id"),
                      F.col("licence_detoken").alias("licence"))
    assert bag(got.collect()) == bag(norm.collect())


class Reverser:
    """A made-up service whose tokens are 'T' + value, so detokenizing strips the 'T'."""

    def refresh(self):
        pass

    def call(self, direction, body):
        req = json.loads(body)
        return 200, json.dumps([{"data": e["token"][1:], "status": "OK"} for e in req])
