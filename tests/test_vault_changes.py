"""What the vault-wide changes promise about the tables they write."""

from __future__ import annotations

import os

from helpers import bag
from pyspark.sql import functions as F

from vaultline.functions.normalize import rtrim_spaces
from vaultline.functions.policy import TOKEN_POLICIES
from vaultline.operators.export import export_pairs, stacked_tokens
from vaultline.operators.tokenize import detokenize_columns
from vaultline.plans import vault_changes as vc
from vaultline.sources.tables import read_table


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("tokenized_records", "vault_entries", "delivery_ledger")]


def clear_values(rows, vault):
    return bag(detokenize_columns(rows, TOKEN_POLICIES, vault).select(
        "row_id", "national_id_token_detoken", "licence_token_detoken").collect())


def test_rotated_tokens_resolve_as_before_and_nothing_is_exported_again(spark, sf001, scratch):
    rows, vault, ledger = tables(spark, sf001)
    out = os.path.join(scratch, "rotated")
    vc.run_rotation(spark, rows, vault, ledger, "another key", out)
    new_rows, new_vault, new_ledger, replaced = (spark.read.parquet(os.path.join(out, t)) for t in ("rows", "vault", "ledger", "replaced"))
    assert clear_values(new_rows, new_vault) == clear_values(rows, vault)
    old = vault.select(rtrim_spaces("token").alias("token")).unionByName(ledger.select("token"))
    assert replaced.select(F.col("new_token").alias("token")).join(old, "token", "left_semi").isEmpty()
    assert (new_vault.count(), new_ledger.count()) == (vault.count(), ledger.count())

    def undelivered(tokenized, held, delivered):
        pairs = export_pairs(stacked_tokens(tokenized, TOKEN_POLICIES, order_col=None, time_col=None), held, delivered, TOKEN_POLICIES)
        return {tuple(r) for side in (pairs.accepted, pairs.rejected) for r in side.select("column_name", "actual_data").collect()}

    # A pair that could not be written for its old token may have become writable.
    assert undelivered(new_rows, new_vault, new_ledger) <= undelivered(rows, vault, ledger)


def test_erased_tokens_are_gone_and_all_others_resolve(spark, sf001, scratch):
    rows, vault, ledger = tables(spark, sf001)
    out = os.path.join(scratch, "erased")
    vc.run_erasure(spark, rows, vault, ledger, out)
    gone = vc.erased(rows, vault, ledger)
    left = spark.read.parquet(os.path.join(out, "vault"))
    assert vault.count() - left.count() == gone.select("tokengroup", "tokentemplate", "token", "vault_rows").distinct().agg(
        F.sum("vault_rows")).first()[0] > 0
    for p in TOKEN_POLICIES:
        forgotten = gone.where(F.col("column_name") == p.column).select(F.col("token").alias(p.column))
        kept, lost = rows.join(forgotten, p.column, "left_anti"), rows.join(forgotten, p.column, "left_semi")
        value = f"{p.column}_detoken"
        assert bag(detokenize_columns(kept, [p], left).select("row_id", value).collect()) == bag(
            detokenize_columns(kept, [p], vault).select("row_id", value).collect())
        assert detokenize_columns(lost, [p], left).where(F.col(value).isNotNull()).isEmpty()
    assert spark.read.parquet(os.path.join(out, "deletions")).count() == gone.where("delivered").count()
