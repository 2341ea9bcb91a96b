"""What could be known at a given time: tokens as the vault stood then, and records of outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultline.functions.normalize import normalize_value, rtrim_spaces
from vaultline.functions.policy import PERSON_POLICIES, TOKEN_POLICIES, ColumnPolicy
from vaultline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from vaultline.operators.service import parse_reply
from vaultline.operators.vault import GROUP_KEYS
from vaultline.sources.tables import materialize, read_table

KEYS = [*GROUP_KEYS, "token"]


def known_since(vault: DataFrame) -> DataFrame:
    """Per token: its first value, when that was loaded, and when another value joined it.

    These two times tell for any moment whether a token had no value, one or several, so a
    token with many loads needs one row only.
    """
    values = materialize(vault.where(F.col("original_value").isNotNull()).groupBy(
        *GROUP_KEYS, rtrim_spaces("token").alias("token"), "original_value").agg(F.min("load_date").alias("load_date")))
    first = values.groupBy(*KEYS).agg(F.min(F.struct("load_date", "original_value")).alias("first"), F.count(F.lit(1)).alias("values"))
    other = values.join(first.where(F.col("values") > 1), KEYS).where(F.col("original_value") != F.col("first.original_value")).groupBy(
        *KEYS).agg(F.min("load_date").alias("ambiguous_from"))
    return first.join(other, KEYS, "left").select(
        *KEYS, F.col("first.original_value").alias("value"), F.col("first.load_date").alias("first_load"), "ambiguous_from")


def resolve_as_of(rows: DataFrame, vault: DataFrame, policies: Sequence[ColumnPolicy] = TOKEN_POLICIES,
                  row_key: str = "row_id", time: str = "changed_at") -> DataFrame:
    """One row per row and token column: the value that the vault gave for the token at the row's time."""
    tokens = None
    for p in policies:
        part = rows.where(F.col(p.column).isNotNull()).select(
            row_key, F.lit(p.column).alias("column_name"), F.col(p.column).alias("token"), time,
            F.lit(p.tokengroup).alias("tokengroup"), F.lit(p.tokentemplate).alias("tokentemplate"))
        tokens = part if tokens is None else tokens.unionByName(part)
    used = materialize(tokens.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")))
    wanted = broadcast_if_small(used.select(*KEYS))
    # Only the loads of tokens in use are looked at.
    entries = vault.withColumn("token", rtrim_spaces("token")).join(wanted, KEYS, "left_semi")
    lookup = used.join(known_since(entries), KEYS, "left")
    found = lookup_join(tokens, lookup, KEYS, weight="rows", salt_by=[row_key], max_broadcast_rows=MAX_BROADCAST_ROWS)
    status = (F.when(F.col("first_load").isNull(), F.lit("missing")).when(F.col("first_load") > F.col(time), F.lit("too_early"))
              .when(F.col("ambiguous_from") <= F.col(time), F.lit("ambiguous")).otherwise(F.lit("ok")))
    return found.withColumn("status", status).select(
        row_key, "column_name", "token", time, F.when(F.col("status") == "ok", F.col("value")).alias("value"), "first_load", "status")


def resolve_tokens_as_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token of the tokenized table with the clear value that could be read when its row changed."""
    rows = read_table(spark, tables_dir, "tokenized_records").select("row_id", "changed_at", *[p.column for p in TOKEN_POLICIES])
    return resolve_as_of(rows, read_table(spark, tables_dir, "vault_entries"))


def service_outages(calls: DataFrame) -> DataFrame:
    """(tokengroup, tokentemplate, outage_start, outage_end) of the service for new tokens.

    An outage starts at the first of successive calls that the service did not answer and ends
    at the next call that it did; an open one has no end.  Refused sign-ins tell nothing.
    Calls are ordered within days, and days among each other, so no policy's log is one task.
    """
    down = (F.col("http_status") != 200) | parse_reply("reply_body").isNull()
    at = F.struct("sent_at", "call_id")
    answers = materialize(calls.where((F.col("direction") == "tokenize") & (F.col("http_status") != 401)).select(
        *GROUP_KEYS, F.to_date("sent_at").alias("day"), "sent_at", at.alias("at"), down.alias("down")))
    days = answers.groupBy(*GROUP_KEYS, "day").agg(F.max_by("down", "at").alias("last"))
    before = materialize(days.select(*GROUP_KEYS, "day", F.lag("last").over(Window.partitionBy(*GROUP_KEYS).orderBy("day")).alias("before")))
    changes = answers.join(broadcast_if_small(before), [*GROUP_KEYS, "day"]).withColumn("was_down", F.coalesce(
        F.lag("down").over(Window.partitionBy(*GROUP_KEYS, "day").orderBy("at")), "before", F.lit(False))).where(F.col("down") != F.col("was_down"))
    # What is left are the starts and ends of outages, in turn.
    return changes.withColumn("outage_end", F.lead("sent_at").over(Window.partitionBy(*GROUP_KEYS).orderBy("at"))).where("down").select(
        *GROUP_KEYS, F.col("sent_at").alias("outage_start"), "outage_end")


def during_outages(records: DataFrame, outages: DataFrame, policies: Sequence[ColumnPolicy] = PERSON_POLICIES,
                   row_key: str = "record_id", time: str = "loaded_at") -> DataFrame:
    """Records that arrived in an outage of the service for one of their identifiers.

    Outages are dealt out to the days they touch, so records meet those of their own day only.
    """
    last_day = records.agg(F.max(F.to_date(time))).first()[0]
    ends = F.least(F.coalesce(F.to_date("outage_end"), F.lit(last_day)), F.lit(last_day))
    by_day = broadcast_if_small(materialize(outages.where(F.to_date("outage_start") <= ends).withColumn(
        "day", F.explode(F.sequence(F.to_date("outage_start"), ends)))))
    found = None
    for p in policies:
        arrived = records.where(normalize_value(p.column, p.dtype, p.width).isNotNull()).select(
            row_key, F.lit(p.column).alias("column_name"), time, F.to_date(time).alias("day"))
        own = by_day.where((F.col("tokengroup") == p.tokengroup) & (F.col("tokentemplate") == p.tokentemplate))
        part = arrived.join(own, "day").where((F.col(time) >= F.col("outage_start")) & (
            F.col("outage_end").isNull() | (F.col(time) < F.col("outage_end")))).select(
            row_key, "column_name", time, "outage_start", "outage_end")
        found = part if found is None else found.unionByName(part)
    return found


def records_during_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records that arrived while the token service was down: their tokens may be missing or late."""
    return during_outages(read_table(spark, tables_dir, "person_records"), service_outages(read_table(spark, tables_dir, "service_calls")))
