"""Reconcile a master system's token table against the vault, keyed by token.

Each side is reduced to its distinct rows and then to one summary row per token (how many
distinct rows, and the row itself when there is one).  Because both summaries are unique
per token, a single full outer join pairs them with no risk of a hot key, and every
report (totals, per-column statistics, mismatches, unpaired and duplicate keys) is a
filter or aggregate over that one joined table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "token"
STATES = ("matched", "mismatched", "source_only", "vault_only", "duplicate")


@dataclass
class Side:
    """A side's distinct non-null-key rows and the number of rows dropped for a null key."""

    rows: DataFrame
    null_keys: DataFrame  # one row, column n


def prepare_side(df: DataFrame, compare: Sequence[str], key: str = KEY) -> Side:
    """Distinct (key, compared columns) rows with a non-null key; null-key rows are counted."""
    cols = [key, *compare]
    sel = df.select(*cols)
    return Side(
        rows=sel.where(F.col(key).isNotNull()).distinct(),
        null_keys=sel.agg(F.count_if(F.col(key).isNull()).alias("n")),
    )


def per_key(rows: DataFrame, compare: Sequence[str], prefix: str, key: str = KEY,
            group: Sequence[str] = ()) -> DataFrame:
    """One row per key: number of distinct rows, and the compared values of the smallest row."""
    g = rows.groupBy(*group, key).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.min(F.struct(*[F.col(c) for c in compare])).alias("_r"),
    )
    return g.select(*group, key, f"{prefix}n", *[F.col(f"_r.{c}").alias(f"{prefix}{c}") for c in compare])


def paired(source: DataFrame, vault: DataFrame, compare: Sequence[str], key: str = KEY) -> DataFrame:
    """Full outer join of the per-key summaries, with a state per key.

    state: 'source_only' / 'vault_only' when the key is on one side, 'duplicate' when a side
    has several distinct rows for it, else 'matched' or 'mismatched' by null-safe equality.
    """
    s = per_key(source, compare, "source_", key)
    v = per_key(vault, compare, "vault_", key)
    j = s.join(v, key, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}"))
    state = (
        F.when(F.col("vault_n").isNull(), F.lit("source_only"))
        .when(F.col("source_n").isNull(), F.lit("vault_only"))
        .when((F.col("source_n") > 1) | (F.col("vault_n") > 1), F.lit("duplicate"))
        .when(same, F.lit("matched"))
        .otherwise(F.lit("mismatched"))
    )
    return j.withColumn("state", state)


def summary(pairs: DataFrame) -> DataFrame:
    """Totals over the paired keys (one row)."""
    return pairs.agg(
        F.coalesce(F.sum("source_n"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("vault_n"), F.lit(0)).cast("bigint").alias("vault_rows"),
        F.count_if(F.col("state").isin("matched", "mismatched")).alias("common_keys"),
        F.count_if(F.col("state") == "mismatched").alias("mismatched_rows"),
        F.count_if(F.col("vault_n").isNull()).alias("source_only"),
        F.count_if(F.col("source_n").isNull()).alias("vault_only"),
        F.count_if((F.col("source_n") > 1) | (F.col("vault_n") > 1)).alias("duplicate_keys"),
    )


def column_stats(pairs: DataFrame, compare: Sequence[str], key: str = KEY) -> DataFrame:
    """Matched and unmatched counts per column over the comparable keys, key included."""
    common = pairs.where(F.col("state").isin("matched", "mismatched"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in compare:
        aggs.append(F.count_if(F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}"))).alias(f"m_{c}"))
    one = common.agg(*aggs)
    stacked = F.array(
        F.struct(F.lit(key).alias("column_name"), F.col("_n").alias("matched"), F.lit(0).cast("bigint").alias("unmatched")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("matched"),
                   (F.col("_n") - F.col(f"m_{c}")).alias("unmatched")) for c in compare],
    )
    return one.select(F.inline(stacked))


def value_stats(pairs: DataFrame, compare: Sequence[str], key: str = KEY) -> DataFrame:
    """Per column, key included: pairs that match and do not, over all pairs and over complete ones.

    A pair is complete if its source row has no null in any compared column.
    """
    common = pairs.where(F.col("state").isin("matched", "mismatched"))
    complete = F.lit(True)
    for c in compare:
        complete = complete & F.col(f"source_{c}").isNotNull()
    same = {key: F.lit(True)} | {c: F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}")) for c in compare}
    one = common.agg(*[F.count_if(test).alias(f"{name}_{k}") for k, match in enumerate(same.values()) for name, test in (
        ("matched", match), ("unmatched", ~match), ("complete_matched", complete & match), ("complete_unmatched", complete & ~match))])
    return one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *[
        F.col(f"{name}_{k}").alias(name) for name in ("matched", "unmatched", "complete_matched", "complete_unmatched")])
        for k, c in enumerate(same)])))


def mismatches(pairs: DataFrame, compare: Sequence[str], ignore: Sequence[str] = (), key: str = KEY) -> DataFrame:
    """Comparable keys whose non-ignored columns differ, side by side, with the differing columns."""
    checked = [c for c in compare if c not in set(ignore)]
    common = pairs.where(F.col("state").isin("matched", "mismatched"))
    diff = F.filter(
        F.array(*[F.when(~F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}")), F.lit(c)) for c in checked]),
        lambda x: x.isNotNull(),
    ) if checked else F.array().cast("array<string>")
    out = common.withColumn("diff", diff).where(F.size("diff") > 0)
    cols = [key]
    for c in compare:
        cols += [f"source_{c}", f"vault_{c}"]
    return out.select(*cols, "diff")


def one_sided_rows(side_rows: DataFrame, other_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct rows of one side whose key is absent from the other side (exact match)."""
    return side_rows.join(other_keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def common_rows(side_rows: DataFrame, other_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct rows of one side whose key also occurs on the other side."""
    return side_rows.join(other_keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def duplicate_keys(side_rows: DataFrame, side: str, key: str = KEY) -> DataFrame:
    """Keys with more than one distinct row on a side."""
    return (
        side_rows.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
        .select(F.lit(side).alias("side"), key, "variants")
    )


def side_by_side(source_rows: DataFrame, vault_rows: DataFrame, compare: Sequence[str], key: str = KEY) -> DataFrame:
    """Every pairing of a source row and a vault row with the same key.

    Both inputs are distinct rows, so a key pairs at most (its source variants) x (its vault
    variants) rows: a handful of group and template spellings, not the key's load count.
    """
    s = source_rows.select(key, *[F.col(c).alias(f"source_{c}") for c in compare])
    v = vault_rows.select(key, *[F.col(c).alias(f"vault_{c}") for c in compare])
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}"))
    return s.join(v, key, "inner").withColumn("same", same)


def check_columns(source_cols: Sequence[str], vault_cols: Sequence[str]) -> list[tuple[str, str]]:
    """Column names present on one side only (case-sensitive, order ignored)."""
    s, v = set(source_cols), set(vault_cols)
    return [(c, "source") for c in sorted(s - v)] + [(c, "vault") for c in sorted(v - s)]


def merge_stats(stats: DataFrame) -> DataFrame:
    """Sum per-batch column statistics into whole totals."""
    return stats.groupBy("column_name").agg(
        F.sum("matched").cast("bigint").alias("matched"), F.sum("unmatched").cast("bigint").alias("unmatched")
    )


def stats_by_batch(source: DataFrame, vault_rows: DataFrame, compare: Sequence[str], batch_col: str,
                   key: str = KEY) -> DataFrame:
    """Column statistics of each source batch reconciled alone against the whole vault.

    A batch without a comparable key has a row of zeros for every column.
    """
    s = per_key(source.select(batch_col, key, *compare).where(F.col(key).isNotNull()).distinct(),
                compare, "source_", key, group=[batch_col])
    v = per_key(vault_rows, compare, "vault_", key)
    comparable = (F.col("source_n") == 1) & (F.col("vault_n") == 1)
    aggs = [F.count_if(comparable).alias("_n")]
    for c in compare:
        aggs.append(F.count_if(comparable & F.col(f"source_{c}").eqNullSafe(F.col(f"vault_{c}"))).alias(f"m_{c}"))
    # Batches whose keys are all null, or that meet no vault key, are counted from the source.
    batches = source.select(batch_col).distinct()
    met = s.join(v, key, "inner").groupBy(batch_col).agg(*aggs)
    per = batches.join(met, batches[batch_col].eqNullSafe(met[batch_col]), "left").select(
        batches[batch_col], *[F.coalesce(c, F.lit(0)).alias(c) for c in met.columns if c != batch_col])
    stacked = F.array(
        F.struct(F.lit(key).alias("column_name"), F.col("_n").alias("matched"), F.lit(0).cast("bigint").alias("unmatched")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("matched"),
                   (F.col("_n") - F.col(f"m_{c}")).alias("unmatched")) for c in compare],
    )
    return per.select(batch_col, F.inline(stacked))


def register_changes(master: DataFrame, vault: DataFrame, key: str = KEY, time: str = "extracted_at") -> DataFrame:
    """Per token whose vault rows are not exactly the master's latest row: what to do, and that row.

    ``action`` is 'insert', 'update', 'delete' or, where the master's latest rows contradict
    each other, 'conflict'; the other columns are null for the last two.  Both sides are cut to
    the columns they share.  The smallest and largest row of a token tell whether it has several.
    """
    columns = [c for c in master.columns if c in vault.columns and c != key]
    types = master.schema
    row = F.struct(*columns)
    latest = master.where(F.col(key).isNotNull()).groupBy(key, time).agg(F.min(row).alias("low"), F.max(row).alias("high")).groupBy(key).agg(
        F.max(F.struct(time, "low", "high")).alias("wanted"))
    held_row = F.struct(*[F.col(c).cast(types[c].dataType).alias(c) for c in columns])
    held = vault.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(held_row).alias("held_low"), F.max(held_row).alias("held_high"))
    wanted = F.col("wanted.low")
    action = (F.when(F.col("wanted").isNull(), F.lit("delete")).when(~wanted.eqNullSafe(F.col("wanted.high")), F.lit("conflict"))
              .when(F.col("held_low").isNull(), F.lit("insert"))
              .when(~wanted.eqNullSafe(F.col("held_low")) | ~wanted.eqNullSafe(F.col("held_high")), F.lit("update")))
    told = F.col("action").isin("insert", "update")
    return latest.join(held, key, "full_outer").withColumn("action", action).where(F.col("action").isNotNull()).select(
        key, "action", *[F.when(told, wanted[c]).alias(c) for c in columns])
