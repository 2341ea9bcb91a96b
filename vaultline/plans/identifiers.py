"""Profiling jobs over the person table's identifiers: placeholders, spellings, sizes, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.policy import PERSON_POLICIES
from vaultline.operators import identifiers as idf
from vaultline.sources.tables import materialize, read_table

TOP_K = 10
MAX_LAG_DAYS = 30
# Frequent-value shares: every value at or above REPORT_SHARE of all records is listed.
REPORT_SHARE = 0.01
# The sketch misses no value above 1 / (0.75 * SKETCH_COUNTERS) of the records.
SKETCH_VALUES = 400
SKETCH_COUNTERS = 4096
DISTINCT_RSD = 0.01


def placeholder_identifiers(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent normalized values per column (ties kept), with their share of records."""
    records = read_table(spark, tables_dir, "person_records")
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = materialize(idf.stacked_values(records, PERSON_POLICIES).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records")))
    top = idf.top_k_with_ties(counts, k)
    return top.select("column_name", "value", F.col("records").cast("bigint"),
                      (F.col("records") / total).alias("share"), F.col("rank").cast("int"))


def identifier_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings that normalize to a value shared by at least two distinct spellings."""
    records = read_table(spark, tables_dir, "person_records")
    raws = idf.stacked_values(records, PERSON_POLICIES).groupBy("column_name", "raw", "value").agg(
        F.count(F.lit(1)).alias("records")
    )
    shared = raws.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_spellings")).where(
        F.col("_spellings") >= 2
    )
    return raws.join(shared, ["column_name", "value"], "left_semi").select(
        "column_name", F.col("value").alias("normalized"), "raw", F.col("records").cast("bigint")
    )


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per source system and column: exact non-null count and a HyperLogLog++ distinct estimate."""
    records = read_table(spark, tables_dir, "person_records")
    v = idf.stacked_values(records, PERSON_POLICIES, keep=["source_system"])
    return v.groupBy("source_system", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate")
    )


def approx_frequent_identifiers(spark: SparkSession, tables_dir: str, share: float = REPORT_SHARE) -> DataFrame:
    """Values that cover at least ``share`` of all records, with their exact counts.

    A frequency sketch names a bounded number of candidates per column, far more than can
    reach the share, and only those are counted.
    """
    records = read_table(spark, tables_dir, "person_records")
    total = records.count()
    v = idf.stacked_values(records, PERSON_POLICIES).select("column_name", "value")
    candidates = materialize(v.groupBy("column_name").agg(
        F.call_function("approx_top_k", F.col("value"), F.lit(SKETCH_VALUES), F.lit(SKETCH_COUNTERS)).alias("top")).select(
        "column_name", F.explode("top.item").alias("value")))
    exact = v.join(F.broadcast(candidates), ["column_name", "value"], "left_semi").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count_estimate"))
    return exact.where(F.col("count_estimate") >= total * F.lit(share))


def link_records_by_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of records sharing a non-placeholder national id or licence, through chains."""
    records = read_table(spark, tables_dir, "person_records").select("record_id", "national_id", "licence")
    return idf.clusters(records, PERSON_POLICIES, "record_id")


# A normalized national id is nine ASCII digits; a licence is a letter and 6 to 12 digits,
# padded to the policy width.
NATIONAL_ID_FORMAT = "^[0-9]{9}\\z"
LICENCE_FORMAT = "^[A-Za-z][0-9]{6,12} *\\z"


def identifier_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized identifiers that do not have their expected shape, per column and system.

    Such values still get tokens (normalization keeps them), so this report lets a data team
    find placeholders, typos and overlong values before they spread through the vault.
    """
    records = read_table(spark, tables_dir, "person_records")
    v = idf.stacked_values(records, PERSON_POLICIES, keep=["source_system"])
    ok = F.when(F.col("column_name") == "national_id", F.col("value").rlike(NATIONAL_ID_FORMAT)).otherwise(
        F.col("value").rlike(LICENCE_FORMAT))
    return v.where(~ok).groupBy("source_system", "column_name", "value").agg(
        F.count(F.lit(1)).alias("records"))


def late_person_records(spark: SparkSession, tables_dir: str, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Records that arrived more than ``max_lag_days`` after their change, per system and month."""
    records = read_table(spark, tables_dir, "person_records")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("loaded_at"))
    late = records.where(lag_us > F.lit(max_lag_days * 24 * 3600 * 1_000_000))
    return late.groupBy("source_system", F.trunc(F.col("updated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max(F.timestamp_diff("HOUR", F.col("updated_at"), F.col("loaded_at"))).cast("bigint").alias("max_lag_hours"),
    )
