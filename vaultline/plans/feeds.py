"""Jobs over received delimited files: profile, parse, quarantine and tokenize them.

``run_tokenize_files`` is the end-to-end job: it decodes each file (UTF-8, else
Windows-1252), quarantines unsafe lines, tokenizes the configured fields through the vault
(minting and appending new values first), and writes each file as UTF-8 with the \\x01
separator.  The output appears at once, and only if every received line is accounted for.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import feeds as fd
from vaultline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from vaultline.operators.tokenize import value_lookup
from vaultline.operators.vault import vault_rows
from vaultline.plans.person_tokens import mint_key
from vaultline.sinks.files import SEP, folder_exists, publish_folder, staging_folder
from vaultline.sources.tables import materialize, read_table, run_folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received lines without repeated deliveries, read and sorted out once per job."""
    return materialize(fd.distinct_lines(read_table(spark, tables_dir, "feed_lines")))


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_specs")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(fd.parsed_lines(_lines(spark, tables_dir), _specs(spark, tables_dir)))


def _parsed_w(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.with_width(_parsed(spark, tables_dir))


def profile_feed_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: UTF-8 validity of its lines and the encoding it will be read with."""
    return fd.file_encodings(_lines(spark, tables_dir)).select(
        "file_name", "lines", "valid_utf8_lines", "non_ascii_lines", "valid_share", "encoding"
    )


def decode_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line as text, decoded with its file's encoding."""
    return fd.decoded_lines(_lines(spark, tables_dir)).select("file_name", "line_no", "encoding", "text")


def parse_feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line split into its fields by the feed's delimiter."""
    p = fd.parsed_lines(_lines(spark, tables_dir), _specs(spark, tables_dir))
    return p.select("file_name", "line_no", "feed_name", F.col("field_count").cast("int"), "fields")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with the wrong field count or a field holding \\x01, CR or LF, with the reason."""
    p = _parsed_w(spark, tables_dir)
    return p.withColumn("reason", fd.malformed_reason()).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("field_count").cast("int"), F.col("width").cast("int"), "reason"
    )


def check_feed_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec problems found against the files actually received."""
    widths = materialize(fd.feed_widths(_parsed(spark, tables_dir)))
    return fd.spec_problems(_specs(spark, tables_dir), widths).select(
        "feed_name", F.col("position").cast("int"), "problem"
    )


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, and whether the copies are byte-identical."""
    lines = read_table(spark, tables_dir, "feed_lines")
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("raw").alias("lo"), F.max("raw").alias("hi")
    )
    g = per_line.groupBy("file_name").agg(
        F.max("n").alias("copies"), F.count(F.lit(1)).alias("distinct_lines"),
        F.bool_and((F.col("n") == 1) | (F.col("lo") == F.col("hi"))).alias("identical"),
    )
    return g.where(F.col("copies") > 1)


def extract_sensitive_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured sensitive fields of every well-formed line, raw and normalized."""
    w = fd.well_formed(_parsed_w(spark, tables_dir))
    return fd.sensitive_fields(w, _specs(spark, tables_dir)).select(
        "file_name", "line_no", "position", "tokengroup", "tokentemplate", "raw_value", "normalized"
    )


def detect_sensitive_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field positions whose values look like national ids or licences, against the spec."""
    specs = _specs(spark, tables_dir)
    k = fd.detected_kinds(fd.well_formed(_parsed_w(spark, tables_dir)))
    conf = broadcast_if_small(specs.select("feed_name", "col_position"))
    return k.join(conf, "feed_name", "left").select(
        "feed_name", "position", "kind", "share",
        F.coalesce(F.array_contains("col_position", F.col("position")), F.lit(False)).alias("configured"),
    )


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and configured position: blank, placeholder and distinct normalized values."""
    w = fd.well_formed(_parsed_w(spark, tables_dir))
    f = fd.sensitive_fields(w, _specs(spark, tables_dir))
    blank = F.col("raw_value").isNull() | (fd.strip_whitespace("raw_value") == F.lit(""))
    return f.groupBy("file_name", "position", "dtype").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank"),
        F.count_if(F.coalesce(fd.null_like(F.col("raw_value")), F.lit(False))).alias("null_like"),
        F.count_distinct("normalized").alias("distinct_normalized"),
    )


def file_outcomes(parsed_w: DataFrame, specs: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Per distinct file: its status, lines in, lines written and lines quarantined.

    ``widths`` (feed_name, width) defaults to the widths of ``parsed_w`` itself.
    The status is 'ok', 'bad_spec' (also without a spec) or 'bad_encoding' (UTF-16).
    """
    usable = fd.usable_feeds(specs, fd.feed_widths(parsed_w) if widths is None else widths).withColumn("_ok", F.lit(True))
    per = parsed_w.withColumn("reason", fd.malformed_reason()).groupBy("file_name", "feed_name").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count("reason").alias("_q"),
        F.bool_and(F.col("encoding") != "utf-16").alias("_readable"),
    )
    j = per.join(broadcast_if_small(usable), "feed_name", "left")
    ok = F.col("_readable") & F.col("_ok").isNotNull()
    return j.select(
        "file_name", "feed_name",
        F.when(ok, F.lit("ok")).when(F.col("_readable"), F.lit("bad_spec")).otherwise(F.lit("bad_encoding")).alias("status"),
        F.col("rows_in").cast("bigint"),
        F.when(ok, F.col("rows_in") - F.col("_q")).otherwise(F.lit(0)).cast("bigint").alias("rows_out"),
        F.when(ok, F.col("_q")).otherwise(F.lit(0)).cast("bigint").alias("rows_quarantined"),
    )


def tokenize_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize every received file by its feed's spec; return each file's outcome.

    The files and the new vault rows go to a folder of this run beside the checkpoints.
    """
    run = run_folder(spark, "feed-files")
    return run_tokenize_files(
        spark, read_table(spark, tables_dir, "feed_lines"), _specs(spark, tables_dir),
        os.path.join(tables_dir, "vault_entries.parquet"), os.path.join(run, "out"), mint_key(spark), dt.datetime.now(),
        new_vault_path=os.path.join(run, "vault")).outcomes


# ----------------------------------------------------------------------------------------
# End-to-end job


@dataclass
class FeedRun:
    outcomes: DataFrame
    minted: int


def tokenized_lines(good: DataFrame, specs: DataFrame, vault: DataFrame, key: bytes | str) -> tuple[DataFrame, DataFrame]:
    """Well-formed lines of usable feeds with their sensitive fields replaced by tokens.

    Each configured slot is resolved through one lookup join, like a table column; the
    distinct values of all slots are resolved (or minted) once.  Returns (lines, minted).
    """
    fields = fd.sensitive_fields(good, specs)
    values = fields.where(F.col("normalized").isNotNull()).groupBy(
        "tokengroup", "tokentemplate", F.col("normalized").alias("value")
    ).agg(F.count(F.lit(1)).alias("records"))
    lookup, minted = value_lookup(values, vault, key)
    tokens = lookup_join(
        fields, lookup.select("tokengroup", "tokentemplate", F.col("value").alias("normalized"), "token", "records"),
        ["tokengroup", "tokentemplate", "normalized"], weight="records", salt_by=["file_name", "line_no", "slot"],
        max_broadcast_rows=MAX_BROADCAST_ROWS,
    )
    # At most one entry per configured position, so each line's map is bounded by its spec.
    per_line = tokens.groupBy("file_name", "line_no").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "token"))).alias("_tok")
    )
    j = good.join(per_line, ["file_name", "line_no"], "left")
    replaced = F.transform(
        "fields",
        lambda x, i: F.when(F.coalesce(F.map_contains_key(F.col("_tok"), i + 1), F.lit(False)),
                            F.element_at(F.col("_tok"), i + 1)).otherwise(x),
    )
    out = j.select("file_name", "line_no", "feed_name", replaced.alias("fields"))
    return out, minted


def run_tokenize_files(spark: SparkSession, lines: DataFrame, specs: DataFrame, vault_path: str, out_dir: str,
                       key: bytes | str, load_ts: dt.datetime, source: str = "feeds",
                       new_vault_path: str | None = None, earlier_counts: DataFrame | None = None) -> FeedRun:
    """Tokenize every received file into the new folder ``out_dir``.

    It gets the files, their quarantined lines, a status per file and, as ``counts``, the
    field counts per feed.  ``earlier_counts`` are those of earlier runs, which then help to
    decide how many fields a feed has.  New tokens are appended to the vault, or to
    ``new_vault_path`` where the vault itself must not change.
    """
    stored = materialize(fd.distinct_lines(lines))
    parsed = materialize(fd.parsed_lines(stored, specs))
    counts = materialize(fd.field_counts(parsed))
    widths = materialize(fd.common_widths(counts if earlier_counts is None else counts.unionByName(earlier_counts)))
    parsed_w = materialize(parsed.join(broadcast_if_small(widths.select("feed_name", "width")), "feed_name", "left").withColumn(
        "reason", fd.malformed_reason()))
    outcomes = materialize(file_outcomes(parsed_w, specs, widths))
    usable = outcomes.where(F.col("status") == "ok").select("file_name")
    known = parsed_w.join(broadcast_if_small(usable), "file_name", "left_semi")

    new_vault_path = new_vault_path or vault_path
    vault = spark.read.parquet(vault_path)
    if new_vault_path != vault_path and folder_exists(spark, new_vault_path):
        vault = vault.unionByName(spark.read.parquet(new_vault_path))
    out, minted = tokenized_lines(known.where(F.col("reason").isNull()), specs, vault, key)
    # New tokens reach the vault before any file that uses them is written.
    minted = materialize(minted)
    n_minted = minted.count()
    if n_minted:
        vault_rows(minted, source, F.lit(load_ts)).write.mode("append").parquet(new_vault_path)

    staged = staging_folder(out_dir)
    text = F.array_join(F.transform("fields", lambda x: F.coalesce(x, F.lit(""))), SEP).alias("value")
    (out.select("file_name", "line_no", text).repartitionByRange("file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "value")
     .write.partitionBy("file_name").text(os.path.join(staged, "files")))
    known.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "raw").write.parquet(
        os.path.join(staged, "quarantine"))
    outcomes.write.parquet(os.path.join(staged, "status"))
    counts.write.parquet(os.path.join(staged, "counts"))
    if outcomes.where(F.col("rows_out") > 0).count():
        written = spark.read.schema("value string, file_name string").text(os.path.join(staged, "files")).groupBy(
            "file_name").agg(F.count(F.lit(1)).alias("_written"))
        if not outcomes.join(written, "file_name", "left").where(
                F.coalesce("_written", F.lit(0)) != F.col("rows_out")).isEmpty():
            raise RuntimeError("the lines written differ from the lines received; nothing is published")
    publish_folder(spark, staged, out_dir)
    return FeedRun(outcomes=outcomes, minted=n_minted)
