"""Find every place that holds an identifier, in clear or as a token.

Access and deletion requests name a person's identifiers.  The index built here lists each
identifier with all records, file lines and deliveries that hold it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import normalize_value, rtrim_spaces
from vaultline.functions.policy import PERSON_POLICIES, TOKEN_POLICIES
from vaultline.operators import feeds as fd
from vaultline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from vaultline.operators.vault import GROUP_KEYS
from vaultline.plans.tokenized_files import clear_identifier
from vaultline.sinks.files import SEP, publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table

IDENTIFIER = [*GROUP_KEYS, "value"]
PLACE = ["place", "reference"]


def _line() -> Column:
    return F.concat_ws(":", "file_name", "line_no").alias("reference")


def clear_places(records: DataFrame, feed_lines: DataFrame, specs: DataFrame, tokenized_lines: DataFrame) -> DataFrame:
    """Identifiers that stand in clear in records, received files and tokenized files."""
    values = F.array(*[F.struct(
        F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"),
        normalize_value(p.column, p.dtype, p.width).alias("value")) for p in PERSON_POLICIES])
    parsed = materialize(fd.parsed_lines(materialize(fd.distinct_lines(feed_lines)), specs))
    configured = fd.sensitive_fields(fd.well_formed(fd.with_width(parsed)), specs)

    def in_fields(lines: DataFrame, fields: Column, place: str) -> DataFrame:
        found = lines.select(_line(), F.explode(fields).alias("field")).select("reference", clear_identifier(F.col("field")).alias("found"))
        return found.select(F.lit(place).alias("place"), "reference", "found.*")

    return reduce(DataFrame.unionByName, [
        records.select(F.lit("person_records").alias("place"), F.col("record_id").cast("string").alias("reference"), F.inline(values)),
        configured.select(F.lit("feed_lines").alias("place"), _line(), *GROUP_KEYS, F.col("normalized").alias("value")),
        in_fields(parsed, F.col("fields"), "feed_lines"),
        in_fields(tokenized_lines, F.split("line", SEP, -1), "tokenized_feed_lines"),
    ]).where(F.col("value").isNotNull())


def token_places(tokenized: DataFrame, ledger: DataFrame, tokenized_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Where tokens are held: place, reference, the column's policy and the token.

    Fields of tokenized files may hold a token of any policy, so theirs is null.  ``expected``
    tells whether a token belongs there.
    """
    def policy(p) -> tuple[Column, Column]:
        return F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate")

    columns = F.array(*[F.struct(*policy(p), F.col(p.column).alias("token")) for p in TOKEN_POLICIES])
    positions = broadcast_if_small(specs.select("feed_name", "col_position"))
    fields = tokenized_lines.withColumn("feed_name", fd.feed_name("file_name")).join(positions, "feed_name", "left").select(
        _line(), "col_position", F.posexplode(F.split("line", SEP, -1)).alias("at", "token"))
    nothing = F.lit(None).cast("string")
    return reduce(DataFrame.unionByName, [
        tokenized.select(F.lit("tokenized_records").alias("place"), F.col("row_id").cast("string").alias("reference"), F.inline(columns),
                         ).withColumn("expected", F.lit(True)),
        *[ledger.where(F.col("column_name") == p.column).select(
            F.lit("delivery_ledger").alias("place"), F.col("run_id").cast("string").alias("reference"), *policy(p), "token",
            F.lit(True).alias("expected")) for p in TOKEN_POLICIES],
        fields.select(
            F.lit("tokenized_feed_lines").alias("place"), "reference", nothing.alias("tokengroup"), nothing.alias("tokentemplate"), "token",
            (F.coalesce(F.array_contains("col_position", F.col("at") + 1), F.lit(False)) & clear_identifier(F.col("token")).isNull()).alias("expected")),
    ]).where(F.col("token") != "")


def resolved_places(held: DataFrame, vault: DataFrame) -> DataFrame:
    """``held`` with ``identifiers``: what each token stands for under its policy, or under any.

    A token found in a tenth of all rows is looked up once, and its rows are not gathered.
    """
    used = held.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    known = vault.where(F.col("original_value").isNotNull()).select(
        rtrim_spaces("token").alias("token"), *GROUP_KEYS, F.col("original_value").alias("value")).distinct()
    stands_for = used.join(known, "token").groupBy("token", "uses").agg(F.collect_list(F.struct(*IDENTIFIER)).alias("identifiers"))
    found = lookup_join(held, stands_for, ["token"], weight="uses", salt_by=["reference"], max_broadcast_rows=MAX_BROADCAST_ROWS)
    fits = F.filter("identifiers", lambda x: F.col("tokengroup").isNull() | (
        (x["tokengroup"] == F.col("tokengroup")) & (x["tokentemplate"] == F.col("tokentemplate"))))
    return found.withColumn("identifiers", fits)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in (
        "person_records", "feed_lines", "feed_specs", "tokenized_records", "tokenized_feed_lines", "delivery_ledger", "vault_entries")}


def identifier_index(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Each identifier with every place that holds it, and the tokens per place with what they stand for."""
    specs, lines = tables["feed_specs"], tables["tokenized_feed_lines"].select("file_name", "line_no", "line")
    held = materialize(token_places(tables["tokenized_records"], tables["delivery_ledger"], lines, specs))
    resolved = materialize(resolved_places(held, tables["vault_entries"]))
    as_tokens = resolved.select(*PLACE, F.inline("identifiers"))
    in_clear = clear_places(tables["person_records"], tables["feed_lines"], specs, lines)
    return in_clear.unionByName(as_tokens).select(*IDENTIFIER, *PLACE).distinct(), resolved


def locate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identifier with the records, file lines and deliveries that hold it."""
    return identifier_index(_tables(spark, tables_dir))[0]


def run_locate_identifiers(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the index into the new ``out_dir``; return per place how many tokens stand for no value.

    The index is sorted by identifier, so a look-up reads only the parts that can hold it.
    """
    index, resolved = identifier_index(_tables(spark, tables_dir))
    staged = staging_folder(out_dir)
    order = [*IDENTIFIER, *PLACE]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(os.path.join(staged, "index"))
    unknown = F.coalesce(F.size("identifiers"), F.lit(0)) <= 0
    resolved.where("expected").groupBy("place").agg(
        F.count_distinct("token").alias("tokens"), F.count_distinct(F.when(unknown, F.col("token"))).alias("without_value")).write.parquet(
        os.path.join(staged, "report"))
    publish_folder(spark, staged, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "report"))


def places_of(spark: SparkSession, out_dir: str, tokengroup: str, tokentemplate: str, value: str) -> DataFrame:
    """The places of one identifier, given as its normalized value, from a written index."""
    return spark.read.parquet(os.path.join(out_dir, "index")).where(
        (F.col("tokengroup") == tokengroup) & (F.col("tokentemplate") == tokentemplate) & (F.col("value") == value)).select(*PLACE)
