"""Release person records for analysis, just coarse enough that nobody stands out.

A released record shares its state, birth period and segment with at least ``MIN_PERSONS``
different persons.  The attributes are coarsened as little as that needs.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import normalize_value
from vaultline.functions.policy import NATIONAL_ID
from vaultline.operators.identifiers import is_placeholder
from vaultline.operators.joins import broadcast_if_small
from vaultline.operators.persons import birth_date
from vaultline.sinks.files import publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table

MIN_PERSONS = 10
MAX_WITHHELD_PERCENT = 1
HIDDEN = "*"
# Years in a birth period, by the number of steps; None hides it.
PERIODS = (1, 5, 10, None)
ATTRIBUTES = ["licence_state", "birth_period", "segment"]


class Coarsening(NamedTuple):
    """How many steps each attribute is coarsened."""

    birth: int
    licence_state: int
    segment: int

    def columns(self) -> list[Column]:
        """The coarsened attributes of a row with licence_state, birth_year and segment."""
        years = PERIODS[self.birth]
        period = F.lit(HIDDEN) if years is None else (F.col("birth_year") - F.col("birth_year") % years).cast("string")
        return [
            (F.lit(HIDDEN) if self.licence_state else F.col("licence_state")).alias("licence_state"), period.alias("birth_period"),
            (F.lit(HIDDEN) if self.segment else F.col("segment")).alias("segment")]


# From the least to the most coarse; among equals, birth and then the state are kept finer.
COARSENINGS = sorted((Coarsening(*steps) for steps in product(range(len(PERIODS)), range(2), range(2))), key=lambda c: (sum(c), c))


def group_evidence(records: DataFrame, min_persons: int = MIN_PERSONS) -> DataFrame:
    """What decides about groups of records, however they are merged.

    Rows have licence_state, birth_year and segment.  One row per group tells its number of
    ``records`` and whether it is ``safe``, having enough persons by itself.  Groups that are
    not have a further row per person, which are fewer than ``min_persons`` each.
    """
    keys = ["licence_state", "birth_year", "segment"]
    value = normalize_value("national_id", NATIONAL_ID.dtype)
    person = F.when(~is_placeholder("national_id", F.col("national_id"), value), value)
    persons = materialize(records.select("licence_state", F.year(birth_date("birth_date")).alias("birth_year"), "segment", person.alias("person"))
                          .groupBy(*keys, "person").agg(F.count(F.lit(1)).alias("records")))
    groups = materialize(persons.groupBy(*keys).agg(F.sum("records").alias("records"), (F.count("person") >= min_persons).alias("safe")))
    small = broadcast_if_small(groups.where(~F.col("safe")).select(*[F.col(k).alias(f"_{k}") for k in keys]))
    few = persons.where(F.col("person").isNotNull()).join(
        small, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")
    return groups.withColumn("person", F.lit(None).cast("string")).unionByName(
        few.select(*keys, "person", F.lit(0).cast("long").alias("records"), F.lit(False).alias("safe")))


def merged_groups(evidence: DataFrame, min_persons: int = MIN_PERSONS) -> DataFrame:
    """Each group under each coarsening: its attributes, records, and whether it may be released."""
    options = F.array(*[F.struct(F.lit(k).alias("option"), *c.columns()) for k, c in enumerate(COARSENINGS)])
    return evidence.select(F.inline(options), "person", "records", "safe").groupBy("option", *ATTRIBUTES).agg(
        F.sum("records").alias("records"), (F.bool_or("safe") | (F.count_distinct("person") >= min_persons)).alias("released"))


def coarsened_extract(records: DataFrame, min_persons: int = MIN_PERSONS,
                      max_withheld_percent: float = MAX_WITHHELD_PERCENT) -> tuple[DataFrame, Coarsening | None, int]:
    """The released records, the coarsening taken and the number of records withheld.

    The coarsening is None, and every record withheld, if each one would withhold more than
    ``max_withheld_percent`` of all records.
    """
    groups = materialize(merged_groups(materialize(group_evidence(records, min_persons)), min_persons))
    tried = sorted(groups.groupBy("option").agg(
        F.sum("records").alias("records"), F.sum(F.when(F.col("released"), 0).otherwise(F.col("records"))).alias("withheld")).collect())
    taken = next((t for t in tried if 100 * t.withheld <= max_withheld_percent * t.records), None)
    coarsening = COARSENINGS[taken.option if taken else 0]
    rows = records.select("record_id", "licence_state", F.year(birth_date("birth_date")).alias("birth_year"), "segment").select(
        "record_id", *coarsening.columns())
    if taken is None:
        return rows.limit(0), None, tried[0].records if tried else 0
    released = broadcast_if_small(groups.where((F.col("option") == taken.option) & F.col("released")).select(
        *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES]))
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in ATTRIBUTES])
    return rows.join(released, same, "left_semi"), coarsening, taken.withheld


def release_person_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records with state, birth period and segment, without those that stand out."""
    return coarsened_extract(read_table(spark, tables_dir, "person_records"))[0]


def run_release(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Write the extract and a report of the coarsening into the new ``out_dir``; return the report."""
    rows, coarsening, withheld = coarsened_extract(records)
    staged = staging_folder(out_dir)
    rows.write.parquet(os.path.join(staged, "records"))
    steps = tuple(coarsening) if coarsening else (None,) * len(Coarsening._fields)
    spark.createDataFrame([(*steps, withheld)], "birth_steps int, licence_state_steps int, segment_steps int, withheld long").coalesce(1) \
        .write.parquet(os.path.join(staged, "report"))
    publish_folder(spark, staged, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "report"))
