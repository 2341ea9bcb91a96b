"""Aligning the vault's register with the master's, applied and run again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import bag
from vaultline.plans import reconcile as rc_plan
from vaultline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_an_aligned_register_has_only_conflicts_left(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    master, vault = read_table(spark, folder, "master_register"), read_table(spark, folder, "vault_register")
    # Made up for the test: latest rows that contradict each other, and a number that is none.
    changed = master.where("token is not null").limit(3)
    master = master.unionByName(changed.replace({t: "another" for t in (r.tokentemplate for r in changed.collect())}, subset=["tokentemplate"]))
    nan = spark.createDataFrame([("nan token", float("nan"))], "token string, score double")
    master = master.unionByName(nan.selectExpr("*", "'g' tokengroup", "'t' tokentemplate", "timestamp_ntz'2026-01-01' extracted_at"), allowMissingColumns=True)

    first = rc_plan.rc.register_changes(master, vault).collect()
    assert {r.action for r in first} == {"insert", "update", "delete", "conflict"}
    conflicts = {r.token for r in first if r.action == "conflict"}
    run_ts = dt.datetime(2026, 7, 1, 5)
    done = rc_plan.run_align_register(spark, master, vault, scratch, run_ts)
    register = spark.read.parquet(os.path.join(done, "register"))
    assert register.columns == vault.columns
    assert {r.token for r in rc_plan.rc.register_changes(master, register).collect()} == conflicts
    assert {r.token for r in spark.read.parquet(os.path.join(done, "conflicts")).collect()} == conflicts
    before = bag(register.collect())
    assert rc_plan.run_align_register(spark, master, register, scratch, run_ts) == done
    assert bag(spark.read.parquet(os.path.join(done, "register")).collect()) == before

    latest = master.groupBy("token").agg({"extracted_at": "max"}).withColumnRenamed("max(extracted_at)", "extracted_at")
    pairs = rc_plan.run_reconcile(spark, master.join(latest, ["token", "extracted_at"]), register, scratch, run_ts)
    assert all(r.unmatched == 0 for r in pairs.stats.collect())
