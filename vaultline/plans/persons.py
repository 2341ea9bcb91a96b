"""Jobs about the persons behind the records, for when identifiers are missing or mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import normalize_value, rtrim_spaces, strip_whitespace
from vaultline.functions.policy import NATIONAL_ID, PERSON_POLICIES
from vaultline.operators.identifiers import is_placeholder
from vaultline.operators.joins import broadcast_if_small
from vaultline.operators.persons import birth_date, link_persons, one_typo_apart
from vaultline.sources.tables import materialize, read_table


def mistyped_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of identifiers that differ by one typing error and belong to the same name and birth date.

    Each value of such a pair would get a token of its own.  The counts tell which is likelier right.
    """
    records = read_table(spark, tables_dir, "person_records")
    name = F.lower(strip_whitespace("last_name"))
    values = None
    for p in PERSON_POLICIES:
        value = normalize_value(p.column, p.dtype, p.width)
        part = records.where(value.isNotNull() & ~is_placeholder(p.column, F.col(p.column), value)).select(
            F.lit(p.column).alias("column_name"), name.alias("last_name"), birth_date("birth_date").alias("birth"),
            (rtrim_spaces(value) if p.dtype == "str" else value).alias("value"))
        values = part if values is None else values.unionByName(part)
    values = materialize(values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("records")))
    known = values.where(F.col("last_name").isNotNull() & F.col("birth").isNotNull()).drop("records")
    pairs = materialize(one_typo_apart(known, ["column_name", "last_name", "birth"]).select("column_name", "value_a", "value_b").distinct())
    suspects = pairs.select("column_name", F.explode(F.array("value_a", "value_b")).alias("value")).distinct()
    counts = materialize(values.join(broadcast_if_small(suspects), ["column_name", "value"], "left_semi").groupBy(
        "column_name", "value").agg(F.sum("records").alias("records")))
    for side in "ab":
        pairs = pairs.join(counts.select("column_name", F.col("value").alias(f"value_{side}"), F.col("records").alias(f"records_{side}")),
                           ["column_name", f"value_{side}"])
    return pairs.select("column_name", "value_a", "value_b", "records_a", "records_b")


def link_persons_without_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person of each record, found by name, birth date and email alone."""
    return link_persons(read_table(spark, tables_dir, "person_records"))


def _with_national_ids(records: DataFrame, persons: DataFrame) -> DataFrame:
    value = normalize_value("national_id", NATIONAL_ID.dtype)
    usable = value.isNotNull() & ~is_placeholder("national_id", F.col("national_id"), value)
    return records.where(usable).select("record_id", value.alias("national_id")).join(persons, "record_id").groupBy(
        "person_id", "national_id").agg(F.count(F.lit(1)).alias("n"))


def person_link_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well linked persons agree with national ids, where records have one.

    ``precision`` is the share of linked pairs of records with equal national ids, ``recall``
    the share of pairs with equal national ids that are linked.
    """
    records = read_table(spark, tables_dir, "person_records")
    groups = materialize(_with_national_ids(records, link_persons(records)))

    def pairs(df: DataFrame) -> DataFrame:
        n = F.col("n").cast("double")
        return df.agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0)))

    both, linked, equal = (pairs(groups if key is None else groups.groupBy(key).agg(F.sum("n").alias("n"))).scalar()
                           for key in (None, "person_id", "national_id"))
    return spark.range(1).select(
        linked.alias("linked_pairs"), equal.alias("equal_pairs"),
        F.try_divide(both, linked).alias("precision"), F.try_divide(both, equal).alias("recall"))


def persons_with_several_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked persons whose records hold more than one national id, for review.

    The ids themselves are left out: the records name them.
    """
    records = read_table(spark, tables_dir, "person_records")
    return _with_national_ids(records, link_persons(records)).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("national_ids"), F.sum("n").alias("records")).where(F.col("national_ids") > 1)
