"""Bursts of activity: the same in one batch, in many, out of order and after a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vaultline.sources.tables import read_table
from vaultline.streaming import session_stream as ss


def expected(rows, gap=dt.timedelta(days=7)):
    changes = defaultdict(list)
    for r in rows:
        for column in ("national_id_token", "licence_token"):
            if r[column] is not None:
                changes[column, r[column]].append((r.changed_at, r.source_system))
    out = []
    for key, found in changes.items():
        session = []
        for change in sorted(found):
            if session and change[0] - session[-1][0] > gap:
                out.append((key, session))
                session = []
            session.append(change)
        out.append((key, session))
    return sorted((*key, s[0][0], s[-1][0], len(s), sorted({x for _, x in s})) for key, s in out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_equal_a_plain_pass(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = expected(read_table(spark, folder, "tokenized_records").collect())
    assert sorted(tuple(r) for r in ss.token_activity_sessions(spark, folder).collect()) == want


@pytest.mark.parametrize("gap", [dt.timedelta(days=30), dt.timedelta(hours=5)])
def test_late_rows_correct_reported_sessions(spark, sf0001, scratch, gap):
    landing, out, checkpoint = (os.path.join(scratch, x) for x in ("landing", "out", "query"))
    rows = read_table(spark, sf0001, "tokenized_records")
    sizes = []
    for k in (2, 0, 1):  # each restart finds rows between those that came before
        rows.where(F.col("row_id") % 3 == k).coalesce(1).write.parquet(os.path.join(landing, f"part-{k}"))
        arriving = spark.readStream.schema(rows.schema).parquet(os.path.join(landing, "part-*"))
        ss.start_session_stream(arriving, out, checkpoint, gap).awaitTermination()
        sizes.append(ss.current_sessions(spark, out, gap).agg(F.sum("changes")).first()[0])
    ss.start_session_stream(arriving, out, checkpoint, gap).awaitTermination()
    assert sizes == sorted(set(sizes))
    assert sorted(tuple(r) for r in ss.current_sessions(spark, out, gap).collect()) == expected(rows.collect(), gap)
