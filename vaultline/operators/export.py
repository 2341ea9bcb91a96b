"""The incremental mapping export: deliver each (clear value, token) pair once per column.

The export works on distinct tokens, never on rows: the tokenized table is aggregated per
(column, token) first, tokens already in the delivery ledger are removed *before* anything is
resolved, and only the remainder is joined with the vault.  The ledger is mapped onto the
same (tokengroup, tokentemplate, token) key as the vault index, so the two joins share one
partitioning of the token set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.normalize import has_unwritable
from vaultline.functions.policy import ColumnPolicy
from vaultline.operators.joins import number_rows
from vaultline.operators.vault import GROUP_KEYS, index_for
from vaultline.sources.tables import materialize

KEYS = [*GROUP_KEYS, "token"]


def stacked_tokens(df: DataFrame, policies: Sequence[ColumnPolicy], order_col: str | None = "batch_seq",
                   time_col: str | None = "changed_at") -> DataFrame:
    """Distinct non-null (column_name, token) of all token columns, with use statistics.

    Columns: column_name, tokengroup, tokentemplate, token, rows, and when available
    first_seq (smallest ``order_col``) and first_changed / last_changed.
    """
    parts = []
    for p in policies:
        aggs = [F.count(F.lit(1)).alias("rows")]
        if order_col:
            aggs.append(F.min(order_col).alias("first_seq"))
        if time_col:
            aggs += [F.min(time_col).alias("first_changed"), F.max(time_col).alias("last_changed")]
        g = df.where(F.col(p.column).isNotNull()).groupBy(F.col(p.column).alias("token")).agg(*aggs)
        parts.append(g.select(
            F.lit(p.column).alias("column_name"), F.lit(p.tokengroup).alias("tokengroup"),
            F.lit(p.tokentemplate).alias("tokentemplate"), "*",
        ))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def policy_of(column: Column, policies: Sequence[ColumnPolicy]) -> tuple[Column, Column]:
    """The (tokengroup, tokentemplate) of a column name, as expressions."""
    g = t = None
    for p in policies:
        cond = column == F.lit(p.column)
        g = (F.when(cond, F.lit(p.tokengroup)) if g is None else g.when(cond, F.lit(p.tokengroup)))
        t = (F.when(cond, F.lit(p.tokentemplate)) if t is None else t.when(cond, F.lit(p.tokentemplate)))
    return g, t


def ledger_keys(ledger: DataFrame, policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Delivered (column_name, tokengroup, tokentemplate, token), one row each."""
    g, t = policy_of(F.col("column_name"), policies)
    return ledger.select("column_name", g.alias("tokengroup"), t.alias("tokentemplate"), "token").where(
        F.col("tokengroup").isNotNull()
    ).distinct()


def classify_tokens(tokens: DataFrame, vault: DataFrame, ledger: DataFrame,
                    policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Tag each distinct token with its export stage.

    ``stage`` is 'already_delivered' (in the ledger for its column), 'unresolved' (no single
    clear value), 'rejected' (token or value holds \\x01, CR or LF) or 'written'.
    """
    delivered = ledger_keys(ledger, policies).withColumn("_delivered", F.lit(True))
    t = tokens.join(delivered, ["column_name", *KEYS], "left")
    idx = index_for(vault, tokens).select(*KEYS, "value")
    t = t.join(idx, KEYS, "left")
    stage = (
        F.when(F.col("_delivered"), F.lit("already_delivered"))
        .when(F.col("value").isNull(), F.lit("unresolved"))
        .when(has_unwritable("token") | has_unwritable("value"), F.lit("rejected"))
        .otherwise(F.lit("written"))
    )
    return t.withColumn("stage", stage).drop("_delivered")


def new_pairs(tokens: DataFrame, vault: DataFrame, ledger: DataFrame, policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Tokens not yet delivered for their column, resolved: the ledger anti-join runs first."""
    delivered = ledger_keys(ledger, policies)
    fresh = materialize(tokens.join(delivered, ["column_name", *KEYS], "left_anti"))
    idx = index_for(vault, fresh, stored=True).select(*KEYS, "value")
    return fresh.join(idx, KEYS, "left")


@dataclass
class ExportPairs:
    """Pairs to deliver, pairs refused because they cannot be written, and both together."""

    accepted: DataFrame
    rejected: DataFrame


def export_pairs(tokens: DataFrame, vault: DataFrame, ledger: DataFrame,
                 policies: Sequence[ColumnPolicy]) -> ExportPairs:
    """Split the new, resolvable pairs into deliverable and unwritable ones.

    A token that resolves to no value is neither delivered nor recorded, so a later run
    tries it again once the vault can resolve it.
    """
    pairs = new_pairs(tokens, vault, ledger, policies).where(F.col("value").isNotNull())
    bad = has_unwritable("token") | has_unwritable("value")
    shape = [F.col("column_name"), F.col("value").alias("actual_data"), F.col("token").alias("tokenised_data")]
    extra = [c for c in ("first_seq", "rows") if c in tokens.columns]
    return ExportPairs(
        accepted=pairs.where(~bad).select(*shape, *extra),
        rejected=pairs.where(bad).select(
            *shape, *extra,
            F.when(has_unwritable("token"), F.lit("token")).otherwise(F.lit("value")).alias("reason"),
        ),
    )


def interleave(pairs: DataFrame, policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Number each column's pairs from 0 by first appearance, then alternate the columns.

    ``pairs`` needs column_name and first_seq (unique within a column).  Positions follow
    from the per-column counts in closed form, so only one distributed sort is needed:
    position(o, c) = sum_j min(N_j, o) + #{j before c : N_j > o}.
    """
    order = {p.column: i for i, p in enumerate(policies)}
    idx = F.lit(None).cast("int")
    for name, i in order.items():
        idx = F.when(F.col("column_name") == F.lit(name), F.lit(i)).otherwise(idx)
    tagged = pairs.withColumn("_ci", idx)
    numbered = number_rows(tagged, ["_ci", "first_seq", "tokenised_data"], name="_g")
    counts = {r["_ci"]: r["n"] for r in tagged.groupBy("_ci").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = [int(counts.get(i, 0)) for i in range(len(order))]
    start = [sum(n[:i]) for i in range(len(n))]
    ci = F.col("_ci")
    col_start = F.lit(0).cast("bigint")
    for i, s in enumerate(start):
        col_start = F.when(ci == F.lit(i), F.lit(s).cast("bigint")).otherwise(col_start)
    o = (F.col("_g") - col_start).alias("ordinal")
    with_o = numbered.select("*", o)
    pos = F.lit(0).cast("bigint")
    for j, nj in enumerate(n):
        pos = pos + F.least(F.lit(nj).cast("bigint"), F.col("ordinal"))
        pos = pos + F.when((ci > F.lit(j)) & (F.lit(nj).cast("bigint") > F.col("ordinal")), F.lit(1)).otherwise(F.lit(0))
    return with_o.select(
        pos.cast("bigint").alias("position"), F.col("ordinal").cast("bigint"), "column_name", "actual_data",
        "tokenised_data",
    )


def first_row_per_group(df: DataFrame, group_cols: Sequence[str], order_col: str, count_name: str) -> DataFrame:
    """The row with the smallest ``order_col`` of each group (nulls group together), plus group size.

    Written as an aggregation of ``min(struct(order_col, ...))`` rather than a window, so a
    hot group is reduced on the map side instead of being sorted in one task.
    """
    others = [c for c in df.columns if c != order_col]
    g = df.groupBy(*group_cols).agg(
        F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first"),
        F.count(F.lit(1)).alias(count_name),
    )
    return g.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns], count_name)


def page(df: DataFrame, order_by: Sequence[str], page_no: int, page_size: int, max_buckets: int = 10_000) -> DataFrame:
    """One page of rows in a total order, with each row's 0-based position.

    For a single numeric key the page is located without ordering the whole table: a
    histogram of the key over equal-width buckets (at most ``max_buckets`` counts reach the
    driver) gives each bucket's first position, and only the key range holding the page is
    read again, as a range filter the Parquet scan can prune on, and numbered.  Other orders
    number every row.
    """
    lo_pos, hi_pos = page_no * page_size, (page_no + 1) * page_size
    numeric = len(order_by) == 1 and df.schema[order_by[0]].dataType.typeName() in ("long", "integer", "short")
    if not numeric:
        numbered = number_rows(df, order_by)
        return numbered.where((F.col("position") >= lo_pos) & (F.col("position") < hi_pos))
    key = order_by[0]
    lo, hi, n = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if n == 0 or lo_pos >= n:
        return number_rows(df.limit(0), order_by)
    buckets = max(1, min(max_buckets, -(-n // max(page_size, 1)) * 4))
    width = -(-(hi - lo + 1) // buckets)
    b = F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("long")
    counts = dict(df.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("n")).select("b", "n").collect())
    start, first_b, last_b, offset = 0, None, None, 0
    for i in range(buckets):
        c = counts.get(i, 0)
        if first_b is None and start + c > lo_pos:
            first_b, offset = i, start
        if start < hi_pos:
            last_b = i
        start += c
    k_lo, k_hi = lo + first_b * width, lo + (last_b + 1) * width
    part = df.where((F.col(key) >= F.lit(k_lo)) & (F.col(key) < F.lit(k_hi)))
    numbered = number_rows(part, order_by).withColumn("position", F.col("position") + F.lit(offset))
    return numbered.where((F.col("position") >= lo_pos) & (F.col("position") < hi_pos))


def stage_counts(df: DataFrame, tokens_classified: DataFrame, policies: Sequence[ColumnPolicy]) -> DataFrame:
    """Per column: rows read, rows with a token, distinct tokens, and tokens per export stage."""
    aggs = [F.count(F.lit(1)).alias("rows_read")]
    for p in policies:
        aggs.append(F.count(p.column).alias(f"nn_{p.column}"))
    totals = df.agg(*aggs)
    per = tokens_classified.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_tokens"),
        *[F.count_if(F.col("stage") == F.lit(s)).alias(s)
          for s in ("already_delivered", "unresolved", "rejected", "written")],
    )
    stacked = F.array(*[
        F.struct(F.lit(p.column).alias("column_name"), F.col(f"nn_{p.column}").alias("non_null"))
        for p in policies
    ])
    base = totals.select("rows_read", F.inline(stacked))
    out = base.join(F.broadcast(per), "column_name", "left")
    return out.select(
        "column_name", F.col("rows_read").cast("bigint"), F.col("non_null").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("distinct_tokens", "already_delivered", "unresolved", "rejected", "written")],
    )
