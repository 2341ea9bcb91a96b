"""Alerts for tokens without a partner: the same in one batch, in many, and after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import bag, duck_over
from vaultline.sources.tables import read_table
from vaultline.streaming import overdue_stream as ov
from vaultline.streaming import streams_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = bag(duck_over(folder).execute(streams_sql.OVERDUE_PENDING_TOKENS).fetchall())
    assert want
    assert bag(ov.overdue_pending_tokens(spark, folder).collect()) == want


def test_alerts_do_not_depend_on_batches_or_restarts(spark, sf001, scratch):
    landing, out, checkpoint = (os.path.join(scratch, x) for x in ("landing", "out", "query"))
    # Each delivery has the rows before its day; that of the vault lags behind by two months.
    tables = {"source_tokens": ("extracted_at", ["2025-03-01", "2026-05-15", "2027-01-01"]),
              "vault_entries": ("load_date", ["2025-01-01", "2026-03-15", "2027-01-01"])}
    raised = []
    for k in range(3):
        for name, (time, ends) in tables.items():
            new = (F.col(time) < ends[k]) & (F.col(time) >= (ends[k - 1] if k else "2000-01-01"))
            read_table(spark, sf001, name).where(new).coalesce(1).write.parquet(os.path.join(landing, f"{name}-{k}.parquet"))
        streams = [spark.readStream.schema(read_table(spark, sf001, name).schema).parquet(os.path.join(landing, f"{name}-*.parquet")) for name in tables]
        ov.start_overdue_stream(*streams, out, checkpoint).awaitTermination()
        raised.append(ov.alerts(spark, out).count())
    ov.finish(spark, out, ov.dt.datetime(2026, 7, 1))
    ov.finish(spark, out, ov.dt.datetime(2026, 7, 1))
    assert raised == sorted(raised) and 0 < raised[-1] <= ov.alerts(spark, out).count()
    assert bag(ov.alerts(spark, out).collect()) == bag(duck_over(sf001).execute(streams_sql.OVERDUE_PENDING_TOKENS).fetchall())
