"""Reading delimited files of any encoding as numbered text lines.

Spark's text reader splits large files across tasks, but it knows only line ends of one byte.
Files are therefore cut at every byte 0x0A, in pieces of known position.  In UTF-8 and
Windows-1252 each piece is a line.  In UTF-16 the byte may be half of another character, so
pieces become lines again: a line ends only where the byte lies on the right side of a
two-byte unit whose other half is zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.functions.charset import decode_as, is_valid_utf8
from vaultline.operators.joins import broadcast_if_small
from vaultline.sources.tables import materialize

BLOCK = ["path", "block"]
UTF16 = ("utf-16le", "utf-16be")


@dataclass
class TextFiles:
    """``lines``: file_name, line_no, encoding, text; ``files``: file_name, encoding, lines, status."""

    lines: DataFrame
    files: DataFrame


def read_text_files(spark: SparkSession, paths: str | list[str]) -> TextFiles:
    """The lines of all files, numbered from 1, and a report per file.

    A byte order mark decides a file's encoding and is no part of its text.  A file without
    one is UTF-8 if all its bytes are valid, else Windows-1252.  Only LF ends a line; CR stays
    in the text.  Empty files have no lines and are not reported.  A file whose bytes do not fit its mark has the status 'bad_encoding' and no
    lines, since its identifiers could be read wrongly.
    """
    pieces = materialize(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").cast("binary").alias("raw")))
    found = spark.read.format("binaryFile").load(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("size"))

    blocks = materialize(pieces.groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"), F.sum(F.octet_length("raw") + 1).alias("bytes"),
        F.bool_and(is_valid_utf8("raw")).alias("valid"), F.min_by(F.hex(F.substring("raw", 1, 2)), "seq").alias("mark")))
    files = materialize(found.join(blocks.groupBy("path").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.bool_and("valid").alias("valid"),
        F.min_by("mark", "block").alias("mark")), "path", "left").select("path", "file_name", "size", "n", "valid", _encoding(), _marked()))

    single = files.where(~F.col("encoding").isin(*UTF16))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A split's pieces have successive numbers, so its first number and the lines before it place them all.
    places = materialize(blocks.select(*BLOCK, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")).join(
        broadcast_if_small(single.where(F.col("valid") | ~F.col("marked")).select("path", "file_name", "encoding")), "path"))
    lines = pieces.join(broadcast_if_small(places), BLOCK).select(
        "path", "file_name", (F.col("seq") + F.col("shift")).alias("line_no"), "encoding", decode_as("raw", "encoding").alias("text"))
    report = single.select("path", "file_name", "encoding", F.coalesce("n", F.lit(0)).alias("lines"),
                           (F.coalesce("valid", F.lit(True)) | ~F.col("marked")).alias("fits"))

    double = files.where(F.col("encoding").isin(*UTF16))
    if not double.isEmpty():
        wide = materialize(_utf16_lines(pieces, double))
        counts = wide.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.bool_and("fits").alias("fits"))
        wide_report = materialize(double.join(counts, "path", "left").select(
            "path", "file_name", "encoding", F.coalesce("lines", F.lit(0)).alias("lines"),
            (F.coalesce("fits", F.lit(True)) & (F.col("size") % 2 == 0)).alias("fits")))
        lines = lines.unionByName(wide.join(
            broadcast_if_small(wide_report.where("fits").select("path")), "path", "left_semi").drop("fits"))
        report = report.unionByName(wide_report)
    return TextFiles(
        lines.select("file_name", "line_no", "encoding", "text"),
        report.select("file_name", "encoding", F.when(F.col("fits"), F.col("lines")).otherwise(0).alias("lines"),
                      F.when(F.col("fits"), F.lit("ok")).otherwise(F.lit("bad_encoding")).alias("status")))


def _marked() -> Column:
    """Whether a byte order mark opens the file.

    The reader swallows that of UTF-8, so the pieces and their line ends lack its three bytes;
    without a mark they lack none, or have one more than the file if its last line has no end.
    """
    return (F.coalesce(F.col("mark").isin("FFFE", "FEFF"), F.lit(False)) | (F.col("size") - F.coalesce("bytes", F.lit(0)) >= 2)).alias("marked")


def _encoding() -> Column:
    return (F.when(F.col("mark") == "FFFE", F.lit("utf-16le")).when(F.col("mark") == "FEFF", F.lit("utf-16be"))
            .when((F.col("size") - F.coalesce("bytes", F.lit(0)) >= 2) | F.coalesce("valid", F.lit(True)), F.lit("utf-8"))
            .otherwise(F.lit("cp1252")).alias("encoding"))


def _running_total(pieces: DataFrame, amount: Column, name: str) -> DataFrame:
    """``pieces`` with ``amount`` added up over each piece and those before it in its file.

    Each split is added up by itself, after one row per split has told what lies before it.
    """
    counted = pieces.withColumn(name, amount.cast("long"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(counted.groupBy(*BLOCK).agg(F.sum(name).alias("_n")).select(
        *BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = F.sum(name).over(Window.partitionBy(*BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn(name, inside).join(broadcast_if_small(before), BLOCK).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def _utf16_lines(pieces: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of UTF-16 files, and whether the bytes of each are valid."""
    little = F.col("encoding") == "utf-16le"
    length = F.octet_length("raw")
    placed = _running_total(pieces.join(broadcast_if_small(files.select("path", "file_name", "size", "encoding")), "path"), length + 1, "end")
    start, stop = F.col("end") - 1 - length, F.col("end") - 1  # stop is where the byte 0x0A lies, or the file's end
    # Little-endian: the zero half follows the byte and opens the next piece.  Big-endian: it closes this one.
    begins = (start % 2 == 1) & (F.substring("raw", 1, 1) == F.lit(b"\0"))
    ends = (stop % 2 == 1) & (F.substring("raw", -1, 1) == F.lit(b"\0")) & (stop < F.col("size"))
    placed = materialize(placed.withColumn("cut", F.when(little, begins).otherwise(ends).cast("long")))
    numbered = _running_total(placed, F.col("cut"), "line")

    # A file's last byte may be such a half, too; no piece follows it.
    half = F.when((stop == F.col("size") - 1) & (little | (F.col("cut") == 0)), F.lit("0A")).otherwise(F.lit(""))
    whole = numbered.groupBy("path", "file_name", "encoding", (F.col("line") - F.when(little, 0).otherwise(F.col("cut")) + 1).alias("line_no")).agg(
        F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("end", F.concat(F.hex("raw"), half).alias("raw")))), lambda x: x["raw"]), "0A")).alias("raw"),
        F.max("cut").alias("cut"), F.max(stop >= F.col("size")).alias("last"))
    # Off come the mark of the first line and the halves of line ends.
    head = F.when(F.col("line_no") == 1, 2).otherwise(F.when(little, 1).otherwise(0))
    tail = F.when(little, 0).otherwise(F.col("cut"))
    text = whole.withColumn("raw", F.substring(F.col("raw"), head + 1, F.octet_length("raw") - head - tail))
    # What follows the last line end is a line only if there is any text.
    text = text.where(~F.col("last") | (F.octet_length("raw") > 0)).withColumn("fits", _valid_utf16(F.col("raw"), little))
    return text.select("path", "file_name", "line_no", "encoding", "fits", F.when(F.col("fits"), F.when(
        little, F.decode("raw", "UTF-16LE")).otherwise(F.decode("raw", "UTF-16BE"))).alias("text"))


def _valid_utf16(raw: Column, little: Column) -> Column:
    """Whether the bytes are whole units and every surrogate has its partner."""
    units = F.regexp_replace(F.hex(raw), "(.{4})", "$1 ")

    def lone(high: str, low: str) -> Column:
        return units.rlike(f"{high} (?!{low} )|(?<!{high} ){low} ")

    alone = F.when(little, lone("[0-9A-F]{2}D[89AB]", "[0-9A-F]{2}D[C-F]")).otherwise(lone("D[89AB][0-9A-F]{2}", "D[C-F][0-9A-F]{2}"))
    return (F.octet_length(raw) % 2 == 0) & ~alone
