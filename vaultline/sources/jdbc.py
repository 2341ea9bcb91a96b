"""Reading source tables and reconcile queries from a relational database in parallel.

A whole-table read is split into key ranges: the key's bounds are fetched with one small
aggregate query, then Spark issues ``num_partitions`` range queries concurrently, each an
independent task that a lost executor simply re-runs.  There is no ordered paging loop and
no single connection that has to stay open for the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """The smallest and largest value of ``key`` in ``table``."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row["lo"], row["hi"]


def scan_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
               properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges of a numeric or date key."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=range_predicates(key, lo, hi, num_partitions), properties=props)


def range_predicates(key: str, low, high, parts: int) -> list[str]:
    """Conditions that split a numeric, date or timestamp key into ``parts`` ranges.

    Together they cover every row once, also those without a key and those that arrive
    beyond the bounds after these were read.
    """
    def literal(value) -> str:
        if isinstance(value, dt.datetime):
            return f"TIMESTAMP '{value}'"
        return f"DATE '{value}'" if isinstance(value, dt.date) else str(value)

    cuts = []
    for k in range(1, max(1, parts)):
        step = (high - low) * k
        cut = low + (step / parts if isinstance(step, dt.timedelta) else step // parts)
        if cut > (cuts[-1] if cuts else low):
            cuts.append(cut)
    edges = [None, *map(literal, cuts), None]
    out = []
    for a, b in zip(edges, edges[1:]):
        inside = " AND ".join(x for x in (a and f"{key} >= {a}", b and f"{key} < {b}") if x) or f"{key} IS NOT NULL"
        out.append(inside)
    return [*out[:-1], f"({out[-1]} OR {key} IS NULL)"]


def scan_query(spark: SparkSession, url: str, sql: str, key: str | None = None, num_partitions: int = 1,
               properties: dict | None = None) -> DataFrame:
    """Load a configured query; with a key it is wrapped as a subquery and read in ranges."""
    sub = f"({sql}) q"
    if key is None or num_partitions <= 1:
        return spark.read.jdbc(url, sub, properties=properties or {})
    return scan_table(spark, url, sub, key, num_partitions, properties)
