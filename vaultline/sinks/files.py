"""Byte-exact writers for delimited exports, exception files, ledgers and manifests.

Spark's CSV writer trims, quotes fields that start with '#' and wraps fields holding the
separator, so delimited files are written with the text writer from one pre-built line per
row.  Rows that cannot be written safely are rejected before these writers run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SEP = "\x01"


def delimited_line(cols: Sequence[Column | str], sep: str = SEP) -> Column:
    """One output line: fields joined by ``sep``, null written as the empty field."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols])


def escape_field(c: Column | str, specials: str = ",/\r\n", escape: str = "/") -> Column:
    """Put ``escape`` before every special character, so unquoted fields stay parseable."""
    col = F.col(c) if isinstance(c, str) else c
    cls = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in specials)
    return F.regexp_replace(col, f"([{cls}])", escape.replace("\\", "\\\\") + "$1")


def _header_adder(header: str):
    def add(batches):
        import pyarrow as pa

        # Every batch leaves with one schema, whatever nullability the input column had.
        target = pa.schema([pa.field("value", pa.string(), nullable=True)])
        first = True
        for b in batches:
            if b.num_rows == 0:
                continue
            if first:
                yield pa.RecordBatch.from_arrays([pa.array([header], pa.string())], schema=target)
                first = False
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.string())], schema=target)

    return add


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> int:
    """Write a one-column DataFrame of lines as UTF-8 text into a new folder; returns the data lines.

    With ``header`` every part file starts with that line, as a reader of any single part
    expects.  An empty result still gets one header-only part.  ``path`` must not exist:
    nothing is ever overwritten.
    """
    if header is not None and lines.isEmpty():
        lines.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.text(path)
        return 0
    obs = Observation("lines")
    df = lines.select(F.col(lines.columns[0]).cast("string").alias("value")).observe(
        obs, F.count(F.lit(1)).alias("n")
    )
    if header is not None:
        df = df.mapInArrow(_header_adder(header), "value string")
    df.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return int(obs.get.get("n", 0))


def count_written(spark, path: str, header: bool) -> DataFrame:
    """Data lines per written part file, read back from the files themselves."""
    df = spark.read.text(path).select(F.col("_metadata.file_name").alias("filename"))
    out = df.groupBy("filename").agg(F.count(F.lit(1)).alias("records"))
    if header:
        out = out.withColumn("records", F.col("records") - F.lit(1))
    return out.select("filename", F.col("records").cast("bigint"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def staging_folder(final: str) -> str:
    """A fresh hidden folder next to ``final``, for output that is not complete yet."""
    parent, name = os.path.split(final.rstrip("/"))
    return os.path.join(parent, f".{name}-{uuid.uuid4().hex}")


def publish_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Give a finished folder its final name, in one step and never over an existing one.

    Readers see all of the output or nothing.  A job that stops before this step leaves a
    hidden folder that no reader lists, and simply runs again.
    """
    if folder_exists(spark, final):
        raise FileExistsError(f"{final} is already published")
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(final).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(final).getParent())
    if not fs.rename(path(staged), path(final)):
        raise OSError(f"could not publish {final}")


def published_table(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """The Parquet tables at ``pattern`` (with * for run or batch folders), empty if there are none."""
    p = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[str(f.getPath()) for f in found])
