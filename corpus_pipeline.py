"""Prepare the documents of a corpus for training, stage by stage.

``run`` applies the stages in order to the ``documents`` table.  Each stage reads what the
one before it wrote, and all but the last return the columns of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.decontaminate import mark_contaminated
from vaultline.llm.line_dedup import drop_shared_lines, longest_line_sketch
from vaultline.llm.mixing import flattened_weights, mix_sources
from vaultline.llm.near_dedup import group_near_copies
from vaultline.llm.quality import apply_rules
from vaultline.sources.tables import materialize, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return apply_rules(docs).where(F.col("rejected_by").isNull()).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share.

    Lines that only copies of one text share are its own, and the next stage needs them to
    tell the copies.
    """
    rest = drop_shared_lines(docs, sketch=longest_line_sketch(F.col("text")))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = group_near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    marked = mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where(F.col("n_hit") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order, small sources first raised to the square root of their size."""
    return mix_sources(docs, flattened_weights(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table after all stages, in training order."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
