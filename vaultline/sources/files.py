"""Reading received delimited files from storage as ``feed_lines`` rows, bytes untouched.

Spark's text reader splits large files across tasks at line boundaries; casting each line
to binary keeps its bytes exactly as received (the reader does not re-encode them), so the
UTF-8 / Windows-1252 decision can be made later from the bytes themselves.  Line numbers
come from the read order inside each split, ordered by split offset, and are numbered by
the distributed ``number_rows``, never by collecting a file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.joins import broadcast_if_small, number_rows
from vaultline.sources.tables import materialize


def read_feed_files(spark: SparkSession, paths: str | list[str], line_sep: str | None = "\n") -> DataFrame:
    """(file_name, line_no, raw, received_at) for every line of the files at ``paths``.

    Lines end at ``line_sep``; the default keeps a stray CR inside a line, where the
    quarantine finds it.  ``None`` accepts \\n, \\r\\n and \\r.  ``received_at`` is the
    file's modification time.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("binary").alias("raw"),
    )
    # Read order within a split is the line order; store it once so it cannot change.
    ordered = materialize(raw.withColumn("_seq", F.monotonically_increasing_id()))
    numbered = number_rows(ordered, ["_path", "_block", "_seq"], name="_pos")
    # One row per file: joined back with a row-count check before any broadcast.
    first = numbered.groupBy("_path").agg(F.min("_pos").alias("_first"))
    j = numbered.join(broadcast_if_small(first), "_path", "inner")
    return j.select("file_name", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "raw", "received_at")
