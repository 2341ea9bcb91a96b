"""Reading the project's tables from a folder of Parquet files, one ``<name>.parquet`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table; Parquet gives column pruning and filter pushdown at the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of arriving Parquet files.

    The table is ``<name>.parquet``, one file or a folder of part files, and new deliveries
    (more parts or ``<name>-*.parquet`` drops) are picked up as they land.
    """
    path = os.path.join(tables_dir, f"{name}*.parquet")
    r = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stored intermediate tables and job state.

    This is ``spark.checkpoint.dir``, or the directory already set on the context.  Where
    neither is set it is a folder of this session inside ``spark.sql.warehouse.dir``, which
    every task of a session can reach, and which is removed when the session's JVM ends.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = _removed_at_exit(spark, f"{warehouse.rstrip('/')}/.session-{uuid.uuid4().hex}")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _removed_at_exit(spark: SparkSession, folder: str) -> str:
    """Create a new folder and have the file system delete it when the session's JVM ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for the state and output of one run, deleted when the session's JVM ends."""
    return _removed_at_exit(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table of the shared folder and read that copy.

    Used where a result feeds several branches of a plan (a lookup, a sorted numbering) or
    where an iteration has to cut its lineage.  The copy is independent of the executors
    that wrote it, and it is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "stored")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
