"""Identifier profiling: frequent values, spelling variants, cardinality and record linkage.

Everything here is built from partial aggregations, so a placeholder value held by a third
of all records costs no more than any other value.  Record clusters are the connected
components of records that share a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.functions.normalize import normalize_value, strip_whitespace
from vaultline.functions.policy import ColumnPolicy
from vaultline.operators.components import connected_components
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from vaultline.sources.tables import materialize

PLACEHOLDER_WORDS = ("NA", "N/A", "NULL")


def stacked_values(df: DataFrame, policies: Sequence[ColumnPolicy], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, raw, value) for every non-null normalized identifier."""
    parts = []
    for p in policies:
        parts.append(df.select(
            *keep, F.lit(p.column).alias("column_name"), F.col(p.column).alias("raw"),
            normalize_value(p.column, p.dtype, p.width).alias("value"),
        ).where(F.col("value").isNotNull()))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def top_k_with_ties(counts: DataFrame, k: int, part: str = "column_name", measure: str = "records") -> DataFrame:
    """Rows whose rank (1 + rows of the same ``part`` with a larger measure) is at most k.

    Only the k largest measures per part are ranked globally (a bounded top-k); every row
    at or above the k-th largest measure is kept, so ties at the boundary all survive.
    """
    parts = [r[0] for r in counts.select(part).distinct().collect()]
    tops = None
    for p in parts:
        t = counts.where(F.col(part) == F.lit(p)).orderBy(F.col(measure).desc()).limit(k).select(part, measure)
        tops = t if tops is None else tops.unionByName(t)
    if tops is None:
        return counts.withColumn("rank", F.lit(None).cast("int")).limit(0)
    levels = tops.groupBy(part, measure).agg(F.count(F.lit(1)).alias("_n"))
    levels = levels.select(
        part, measure,
        (F.lit(1) + F.coalesce(F.sum("_n").over(
            Window.partitionBy(part).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0))).cast("int").alias("rank"),
    )
    kth = levels.groupBy(part).agg(F.min(measure).alias("_kth"))
    keep = counts.join(F.broadcast(kth), part, "inner").where(F.col(measure) >= F.col("_kth"))
    return keep.join(F.broadcast(levels.select(part, measure, "rank")), [part, measure], "inner")


def is_placeholder(column: str, raw: F.Column, value: F.Column) -> F.Column:
    """Values that must never link records: all-zero ids and NA / N/A / NULL in any case."""
    word = F.upper(strip_whitespace(raw)).isin(*PLACEHOLDER_WORDS)
    if column == "national_id":
        return word | value.rlike("^0+\\z")
    return word


def link_edges(df: DataFrame, policies: Sequence[ColumnPolicy], id_col: str) -> DataFrame:
    """Star edges (record, smallest record sharing the value) for every non-placeholder value."""
    parts = []
    for p in policies:
        raw = F.col(p.column)
        v = normalize_value(p.column, p.dtype, p.width)
        x = df.select(F.col(id_col).alias("node"), raw.alias("_raw"), v.alias("value"))
        x = x.where(F.col("value").isNotNull() & ~is_placeholder(p.column, F.col("_raw"), F.col("value")))
        parts.append(x.select(F.lit(p.column).alias("column_name"), "node", "value"))
    vals = parts[0]
    for x in parts[1:]:
        vals = vals.unionByName(x)
    hub = vals.groupBy("column_name", "value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
    j = lookup_join(vals, hub, ["column_name", "value"], weight="n", salt_by=["node"], max_broadcast_rows=MAX_BROADCAST_ROWS)
    return j.where(F.col("node") != F.col("hub")).select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct()


def clusters(df: DataFrame, policies: Sequence[ColumnPolicy], id_col: str) -> DataFrame:
    """Every record with its cluster (smallest linked record id) and the cluster's size."""
    labels = connected_components(link_edges(df, policies, id_col))
    rec = df.select(F.col(id_col).alias("node"))
    lab = rec.join(labels, "node", "left").select(
        F.col("node").alias(id_col), F.coalesce(F.col("label"), F.col("node")).alias("cluster_id")
    )
    sizes = lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = lookup_join(lab, sizes.withColumn("_w", F.col("cluster_size")), ["cluster_id"], weight="_w", salt_by=[id_col],
                        max_broadcast_rows=MAX_BROADCAST_ROWS)
    return sized.select(id_col, "cluster_id", F.col("cluster_size").cast("bigint"))

