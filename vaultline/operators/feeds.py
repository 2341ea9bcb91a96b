"""Received delimited files as Spark tables: decode, split, check and extract sensitive fields.

A received file arrives as rows of ``feed_lines`` (file_name, line_no, raw bytes).  Every
step is per line or per file aggregate; per-file facts (encoding, feed width) are joined
back with ``lookup_join`` weighted by line counts, so one huge file does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.charset import decode_as, has_non_ascii, is_valid_utf8
from vaultline.functions.normalize import normalize_by_dtype, strip_whitespace
from vaultline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join

FEED_OF_FILE = "^(.*)_[0-9]{8}_"


def feed_name(file_name: Column | str) -> Column:
    """The feed a file belongs to: its name up to the delivery date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, FEED_OF_FILE, 1)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a re-delivered line keeps its latest bytes."""
    g = lines.groupBy("file_name", "line_no").agg(F.max(F.struct("received_at", "raw")).alias("_l"))
    return g.select("file_name", "line_no", F.col("_l.received_at").alias("received_at"), F.col("_l.raw").alias("raw"))


def file_encodings(dlines: DataFrame) -> DataFrame:
    """Per file: line counts, valid UTF-8 and non-ASCII lines, and the encoding to read it with.

    A file that begins with a UTF-16 byte order mark is labelled 'utf-16'.  Its lines were cut
    inside characters, so it must not be read any further.
    """
    mark = F.hex(F.substring("raw", 1, 2))
    g = dlines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_valid_utf8("raw")).alias("valid_utf8_lines"),
        F.count_if(has_non_ascii("raw")).alias("non_ascii_lines"),
        F.count_if((F.col("line_no") == 1) & mark.isin("FFFE", "FEFF")).alias("_utf16"),
    )
    enc = (
        F.when(F.col("_utf16") > 0, F.lit("utf-16"))
        .when(F.col("non_ascii_lines") == 0, F.lit("ascii"))
        .when(F.col("valid_utf8_lines") == F.col("lines"), F.lit("utf-8"))
        .otherwise(F.lit("cp1252"))
    )
    return g.withColumn("valid_share", F.col("valid_utf8_lines") / F.col("lines")).withColumn("encoding", enc).drop("_utf16")


def decoded_lines(dlines: DataFrame) -> DataFrame:
    """Distinct lines with the file's encoding and the decoded text (nothing trimmed)."""
    enc = file_encodings(dlines).select("file_name", "encoding", "lines")
    j = lookup_join(dlines, enc, ["file_name"], weight="lines", salt_by=["file_name", "line_no"],
                    max_broadcast_rows=MAX_BROADCAST_ROWS)
    # ASCII is the part of UTF-8 that both encodings share; its lines are read as UTF-8.
    read_as = F.when(F.col("encoding") == "ascii", F.lit("utf-8")).otherwise(F.col("encoding"))
    return j.withColumn("text", decode_as("raw", "encoding")).withColumn("encoding", read_as)


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split on a literal delimiter (no quoting); empty fields become null."""
    parts = F.split(text, F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")), -1)
    return F.transform(parts, lambda x: F.nullif(x, F.lit("")))


def parsed_lines(dlines: DataFrame, specs: DataFrame) -> DataFrame:
    """Decoded lines split by their feed's delimiter, with field_count and fields."""
    d = decoded_lines(dlines).withColumn("feed_name", feed_name("file_name"))
    # A UTF-8 byte order mark is no part of the first field.
    d = d.withColumn("text", F.when(F.col("line_no") == 1, F.regexp_replace("text", "^\ufeff", "")).otherwise(F.col("text")))
    s = broadcast_if_small(specs.select("feed_name", "delimiter"))
    j = d.join(s, "feed_name", "left")
    fields = split_fields(F.col("text"), F.col("delimiter"))
    return j.withColumn("fields", fields).withColumn("field_count", F.size("fields"))


def field_counts(parsed: DataFrame) -> DataFrame:
    """Per feed and field count: how many lines have it."""
    return parsed.groupBy("feed_name", "field_count").agg(F.count(F.lit(1)).alias("n"))


def common_widths(counts: DataFrame) -> DataFrame:
    """Per feed: the most common field count (ties: the larger) and all its lines."""
    c = counts.groupBy("feed_name", "field_count").agg(F.sum("n").alias("n"))
    g = c.groupBy("feed_name").agg(F.max(F.struct("n", "field_count")).alias("_m"), F.sum("n").alias("lines"))
    return g.select("feed_name", F.col("_m.field_count").alias("width"), "lines")


def feed_widths(parsed: DataFrame) -> DataFrame:
    return common_widths(field_counts(parsed))


def with_width(parsed: DataFrame) -> DataFrame:
    w = feed_widths(parsed)
    return lookup_join(parsed, w, ["feed_name"], weight="lines", salt_by=["file_name", "line_no"],
                       max_broadcast_rows=MAX_BROADCAST_ROWS)


def malformed_reason() -> Column:
    """Why a line cannot be tokenized safely, or null: short, long, separator, line_break."""
    return (
        F.when(F.col("field_count") < F.col("width"), F.lit("short"))
        .when(F.col("field_count") > F.col("width"), F.lit("long"))
        .when(F.col("text").contains("\x01"), F.lit("separator"))
        .when(F.col("text").rlike("[\\r\\n]"), F.lit("line_break"))
    )


def spec_slots(specs: DataFrame) -> DataFrame:
    """One row per configured position of a feed: slot index, position, policy and dtype."""
    z = specs.select(
        "feed_name",
        F.posexplode("col_position").alias("slot", "position"),
        "tokengroup", "tokentemplate", "dtype",
    )
    return z.select(
        "feed_name", "slot", "position",
        F.get(F.col("tokengroup"), F.col("slot")).alias("tokengroup"),
        F.get(F.col("tokentemplate"), F.col("slot")).alias("tokentemplate"),
        F.get(F.col("dtype"), F.col("slot")).alias("dtype"),
    )


def spec_problems(specs: DataFrame, widths: DataFrame) -> DataFrame:
    """Spec rows that cannot be applied: out-of-range positions, uneven lists, unknown dtypes, no files."""
    s = specs.join(broadcast_if_small(widths.select("feed_name", "width")), "feed_name", "left")
    slots = spec_slots(specs).join(broadcast_if_small(widths.select("feed_name", "width")), "feed_name", "left")
    out_of_range = slots.where(
        F.col("width").isNotNull() & ((F.col("position") < 1) | (F.col("position") > F.col("width")))
    ).select("feed_name", "position", F.lit("position_out_of_range").alias("problem"))
    sizes = [F.size(c) for c in ("col_position", "tokengroup", "tokentemplate", "dtype")]
    uneven = F.lit(False)
    for x in sizes[1:]:
        uneven = uneven | (x != sizes[0])
    list_length = s.where(uneven).select("feed_name", F.lit(None).cast("int").alias("position"),
                                          F.lit("list_length").alias("problem"))
    unknown = slots.where(~F.coalesce(F.col("dtype").isin("int", "str"), F.lit(False))).select(
        "feed_name", "position", F.lit("unknown_dtype").alias("problem"))
    no_files = s.where(F.col("width").isNull()).select(
        "feed_name", F.lit(None).cast("int").alias("position"), F.lit("no_files").alias("problem"))
    return out_of_range.unionByName(list_length).unionByName(unknown).unionByName(no_files)


def usable_feeds(specs: DataFrame, widths: DataFrame) -> DataFrame:
    """Feeds whose spec can be applied: no problem, no position twice, and a delimiter.

    Files of all other feeds, and files without a spec, must not be tokenized: a token
    would go to the wrong field or a clear value would stay.
    """
    faulty = spec_problems(specs, widths).select("feed_name")
    unclear = specs.where(
        F.col("delimiter").isNull() | (F.size(F.array_distinct("col_position")) != F.size("col_position"))
        | F.exists(F.concat("tokengroup", "tokentemplate"), lambda x: x.isNull())).select("feed_name")
    return specs.select("feed_name").distinct().join(
        broadcast_if_small(faulty.unionByName(unclear).distinct()), "feed_name", "left_anti")


def well_formed(parsed_w: DataFrame) -> DataFrame:
    """Lines whose field count equals the feed width."""
    return parsed_w.where(F.col("field_count") == F.col("width"))


def sensitive_fields(lines_w: DataFrame, specs: DataFrame) -> DataFrame:
    """Per line and configured position within the width: raw field, policy and normalized value."""
    slots = broadcast_if_small(spec_slots(specs))
    j = lines_w.join(slots, "feed_name", "inner").where((F.col("position") >= 1) & (F.col("position") <= F.col("width")))
    raw = F.get(F.col("fields"), F.col("position") - 1)
    return j.select(
        "file_name", "line_no", "feed_name", "slot", F.col("position").cast("int").alias("position"),
        "tokengroup", "tokentemplate", "dtype", raw.alias("raw_value"),
        normalize_by_dtype(raw, F.col("dtype")).alias("normalized"),
    )


def detected_kinds(lines_w: DataFrame) -> DataFrame:
    """Per feed and field position: share of non-blank fields that look like ids or licences."""
    e = lines_w.select("feed_name", F.posexplode("fields").alias("pos0", "field"))
    s = strip_whitespace(F.col("field"))
    idn = F.replace(F.replace(s, F.lit("-"), F.lit("")), F.lit(".0"), F.lit("")).rlike("^[0-9]{9}\\z")
    lic = s.rlike("^[A-Za-z][0-9]{6,12}\\z")
    nonblank = F.col("field").isNotNull() & (s != F.lit(""))
    g = e.groupBy("feed_name", (F.col("pos0") + 1).cast("int").alias("position")).agg(
        F.count_if(nonblank).alias("_nb"),
        F.count_if(nonblank & idn).alias("_id"),
        F.count_if(nonblank & lic).alias("_lic"),
    )
    kinds = F.array(
        F.struct(F.lit("national_id").alias("kind"), (F.col("_id") / F.col("_nb")).alias("share")),
        F.struct(F.lit("licence").alias("kind"), (F.col("_lic") / F.col("_nb")).alias("share")),
    )
    return g.where(F.col("_nb") > 0).select("feed_name", "position", F.inline(kinds)).where(F.col("share") >= 0.5)


def null_like(c: Column) -> Column:
    return F.upper(strip_whitespace(c)).isin("NA", "N/A", "NULL", "-")
