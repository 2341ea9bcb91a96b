"""Jobs over files that earlier runs tokenized: restore their clear text, or repair them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.normalize import has_unwritable, normalize_value, strip_whitespace
from vaultline.functions.policy import PERSON_POLICIES
from vaultline.operators import feeds as fd
from vaultline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from vaultline.operators.tokenize import value_lookup
from vaultline.operators.vault import resolve_tokens, vault_rows
from vaultline.plans.person_tokens import mint_key
from vaultline.sinks.files import SEP, publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table


def restored_lines(lines: DataFrame, specs: DataFrame, vault: DataFrame) -> DataFrame:
    """Each distinct line of tokenized files in clear text, with its file's status.

    ``lines`` has file_name, line_no and line.  Adds ``reason`` for lines that cannot be
    written in the feed's format, and keeps the tokenized line beside the text.
    """
    rows = materialize(lines.select("file_name", "line_no", "line").distinct().select(
        "*", fd.feed_name("file_name").alias("feed_name"), F.split("line", SEP, -1).alias("fields")).withColumn(
        "field_count", F.size("fields")))
    widths = materialize(fd.feed_widths(rows))
    usable = broadcast_if_small(fd.usable_feeds(specs, widths).join(specs, "feed_name").select("feed_name", "delimiter"))
    known = rows.join(broadcast_if_small(widths.select("feed_name", "width")), "feed_name", "left").join(usable, "feed_name", "left")

    # A line is known by its text: one line number may hold several texts.
    slots = known.where(F.col("delimiter").isNotNull() & (F.col("field_count") == F.col("width"))).join(
        broadcast_if_small(fd.spec_slots(specs)), "feed_name").select(
        "file_name", "line_no", "line", "position", "tokengroup", "tokentemplate",
        F.get("fields", F.col("position") - 1).alias("token")).where(F.col("token") != "")
    used = slots.groupBy("tokengroup", "tokentemplate", "token").agg(F.count(F.lit(1)).alias("uses"))
    values = resolve_tokens(used, vault).select("tokengroup", "tokentemplate", "token", "value", "uses")
    found = lookup_join(slots, values, ["tokengroup", "tokentemplate", "token"], weight="uses", salt_by=["file_name", "line_no"],
                        max_broadcast_rows=MAX_BROADCAST_ROWS).groupBy("file_name", "line_no", "line").agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.coalesce("value", F.lit("")).alias("value")))).alias("clear"),
        F.count_if(F.col("value").isNull()).cast("int").alias("unresolved"))

    # Tokens stand where the clear text will; whatever is not in the map stays as it is.
    joined = known.join(found, ["file_name", "line_no", "line"], "left")
    fields = F.transform("fields", lambda x, i: F.coalesce(F.try_element_at("clear", i + 1), x))
    breaks = F.exists("restored", lambda x: x.contains(F.col("delimiter")) | x.rlike("[\\r\\n]"))
    reason = F.when(F.col("field_count") != F.col("width"), F.lit("field_count")).when(breaks, F.lit("unwritable"))
    judged = materialize(joined.withColumn("restored", fields).withColumn(
        "reason", F.when(F.col("delimiter").isNotNull(), reason)).select(
        "file_name", "line_no", "line", "reason", F.coalesce("unresolved", F.lit(0)).alias("unresolved"),
        F.col("delimiter").isNotNull().alias("usable"), F.call_function("array_join", F.col("restored"), F.col("delimiter")).alias("text")))
    files = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(~F.bool_and("usable"), F.lit("bad_spec"))
        .when(F.bool_or(F.col("reason").isNull() & (F.col("unresolved") > 0)), F.lit("unresolved"))
        .otherwise(F.lit("ok")).alias("file_status"))
    readable = F.col("usable") & F.col("reason").isNull()
    return lookup_join(judged, files, ["file_name"], weight="rows", salt_by=["line_no"], max_broadcast_rows=MAX_BROADCAST_ROWS).select(
        "file_name", "line_no", "file_status", F.when(readable, F.col("text")).alias("text"),
        F.when(readable, F.col("unresolved")).alias("unresolved"), "line", "reason")


def detokenize_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the tokenized files in clear text, for a consumer who may see it."""
    return restored_lines(read_table(spark, tables_dir, "tokenized_feed_lines"), read_table(spark, tables_dir, "feed_specs"),
                          read_table(spark, tables_dir, "vault_entries")).drop("line", "reason")


def run_detokenize_files(spark: SparkSession, lines: DataFrame, specs: DataFrame, vault: DataFrame, out_dir: str) -> DataFrame:
    """Write the restored files, the lines left out (still tokenized) and a report per file.

    ``out_dir`` is new and appears when all of it is written; its report is returned.
    """
    restored = materialize(restored_lines(lines, specs, vault))
    staged = staging_folder(out_dir)
    good = restored.where(F.col("text").isNotNull())
    (good.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", F.col("text").alias("value")).write.partitionBy("file_name").text(os.path.join(staged, "files")))
    restored.where(F.col("text").isNull()).select("file_name", "line_no", "reason", "line").write.parquet(os.path.join(staged, "quarantine"))
    report = restored.groupBy("file_name", "file_status").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("text").alias("rows_written"), F.count_if(F.col("text").isNull()).alias("rows_quarantined"))
    report.write.parquet(os.path.join(staged, "status"))
    if not good.isEmpty():
        lines_on_disk = spark.read.schema("value string, file_name string").text(os.path.join(staged, "files")).count()
        if lines_on_disk != good.count():
            raise RuntimeError("the lines written differ from the lines restored; nothing is published")
    publish_folder(spark, staged, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "status"))


def clear_identifier(field: Column) -> Column:
    """The policy and normalized value of a field that is an identifier in clear, or null."""
    national_id, licence = PERSON_POLICIES
    digits = normalize_value(field, national_id.dtype)

    def found(p, value):
        return F.struct(F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"), value.alias("value"))

    return F.when(digits.rlike("^[0-9]{9}\\z"), found(national_id, digits)).when(
        strip_whitespace(field).rlike("^[A-Za-z][0-9]{6,12}\\z"), found(licence, normalize_value(field, licence.dtype, licence.width)))


def repaired_lines(lines: DataFrame, vault: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Each distinct line with tokens in place of clear identifiers, and the tokens minted for it.

    Adds ``positions`` of the replaced fields and ``repaired``, which is null if a token
    cannot be written.  All other fields stay, whatever the length of the line.
    """
    rows = materialize(lines.select("file_name", "line_no", "line").distinct())
    fields = rows.select("*", F.posexplode(F.split("line", SEP, -1)).alias("at", "field")).select(
        "file_name", "line_no", "line", "at", clear_identifier(F.col("field")).alias("found")).where(F.col("found").isNotNull())
    slots = materialize(fields.select("file_name", "line_no", "line", "at", "found.*"))
    values = slots.groupBy("tokengroup", "tokentemplate", "value").agg(F.count(F.lit(1)).alias("records"))
    lookup, minted = value_lookup(values, vault, key)
    put_in = lookup_join(slots, lookup, ["tokengroup", "tokentemplate", "value"], weight="records", salt_by=["file_name", "line_no"],
                         max_broadcast_rows=MAX_BROADCAST_ROWS).groupBy("file_name", "line_no", "line").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "token"))).alias("tokens"),
        F.array_sort(F.collect_list((F.col("at") + 1).cast("int"))).alias("positions"), F.bool_or(has_unwritable("token")).alias("unwritable"))
    joined = rows.join(put_in, ["file_name", "line_no", "line"], "left")
    text = F.array_join(F.transform(F.split("line", SEP, -1), lambda x, i: F.coalesce(F.try_element_at("tokens", i), x)), SEP)
    return joined.select(
        "file_name", "line_no", "line", F.coalesce("positions", F.array().cast("array<int>")).alias("positions"),
        F.when(~F.coalesce("unwritable", F.lit(False)), text).alias("repaired")), minted


def repair_clear_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized lines without the identifiers that earlier runs left in clear."""
    lines, vault = read_table(spark, tables_dir, "tokenized_feed_lines"), read_table(spark, tables_dir, "vault_entries")
    return repaired_lines(lines, vault, mint_key(spark))[0].select(
        "file_name", "line_no", "positions", F.col("repaired").alias("line"))


def run_repair_files(spark: SparkSession, lines: DataFrame, vault_path: str, out_dir: str, key: str, load_ts: dt.datetime,
                     source: str = "repair") -> DataFrame:
    """Rewrite the files that held clear identifiers into the new ``out_dir``.

    New tokens are appended to the vault first.  Returns how many fields were replaced per
    file and position.  Lines with a token that cannot be written are only counted, as
    ``quarantined``; their text would still be in clear.
    """
    rows, minted = repaired_lines(lines, spark.read.parquet(vault_path), key)
    minted, rows = materialize(minted), materialize(rows)
    if not minted.isEmpty():
        vault_rows(minted, source, F.lit(load_ts)).write.mode("append").parquet(vault_path)
    staged = staging_folder(out_dir)
    touched = rows.where(F.size("positions") > 0).select("file_name").distinct()
    (rows.where(F.col("repaired").isNotNull()).join(broadcast_if_small(touched), "file_name", "left_semi")
     .repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", F.col("repaired").alias("value")).write.partitionBy("file_name").text(os.path.join(staged, "files")))
    rows.select("file_name", F.explode("positions").alias("position"), F.col("repaired").isNull().alias("_left")).groupBy(
        "file_name", "position").agg(F.count(F.lit(1)).alias("fields"), F.count_if("_left").alias("quarantined")).write.parquet(
        os.path.join(staged, "report"))
    publish_folder(spark, staged, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "report"))
