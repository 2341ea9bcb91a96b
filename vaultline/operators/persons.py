"""Persons behind the records: who belongs together, and whose identifiers are typing errors.

Both questions compare records with each other, but no step forms all pairs of a group.
Mistyped values meet under the text that is left when one character is deleted.  Records of
one person meet under combinations of attributes that are precise enough, which the data
themselves tell: how many pairs agree in which attributes follows from the sizes of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.normalize import strip_whitespace
from vaultline.operators.components import connected_components
from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join

ATTRIBUTES = ("first", "last", "birth", "mailbox")


def birth_date(text: Column | str) -> Column:
    """The date in a text like yyyy-mm-dd or mm/dd/yyyy; null for anything else."""
    c = F.col(text) if isinstance(text, str) else text
    iso = F.when(c.rlike(r"^\d{4}-\d\d-\d\d\z"), c).when(c.rlike(r"^\d\d/\d\d/\d{4}\z"), F.concat_ws(
        "-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2)))
    return F.try_to_date(iso, "yyyy-MM-dd")


# ----------------------------------------------------------------------------------------
# Mistyped identifiers


def deletions(value: Column) -> Column:
    """The value itself, and what is left of it without each of its characters in turn.

    ``at`` and ``char`` tell which character is missing; they are null for the value itself.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.struct(
        F.concat(F.substring(value, F.lit(1), at - 1), F.substring(value, at + 1, F.length(value))).alias("rest"),
        at.alias("at"), F.substring(value, at, F.lit(1)).alias("char")))
    whole = F.struct(value.alias("rest"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("char"))
    return F.concat(F.array(whole), cut)


def one_typo_apart(values: DataFrame, within: Sequence[str]) -> DataFrame:
    """(within..., value_a, value_b) for values that one typing error turns into each other.

    ``values`` has distinct rows of ``within`` and ``value``; only values that agree in all
    ``within`` columns are compared.  An error inserts, deletes or replaces a character or
    swaps two neighbours.  Values meet only if they are equal but for one character each, so
    no key has more rows than there are places and characters for one.
    """
    several = values.groupBy(*within).agg(F.min("value").alias("low"), F.max("value").alias("high")).where(
        F.col("low") < F.col("high")).select(*within)
    rests = values.join(several, list(within), "left_semi").select(*within, "value", F.inline(deletions(F.col("value"))))
    a, b = (rests.select(*within, "rest", *[F.col(c).alias(f"{c}_{side}") for c in ("value", "at", "char")]) for side in "ab")
    replaced = F.col("at_a") == F.col("at_b")
    swapped = (F.abs(F.col("at_a") - F.col("at_b")) == 1) & (F.col("char_a") == F.col("char_b"))
    inserted = F.col("at_a").isNull() != F.col("at_b").isNull()
    return a.join(b, [*within, "rest"]).where((F.col("value_a") < F.col("value_b")) & (
        inserted | F.coalesce(replaced | swapped, F.lit(False)))).select(*within, "value_a", "value_b").distinct()


# ----------------------------------------------------------------------------------------
# Records of one person


def person_attributes(records: DataFrame) -> DataFrame:
    """record_id and the attributes that are compared; blank ones are null.

    Case does not count, nor do letters that change with it, such as ß.  Of an email address
    only the mailbox counts, since people keep its name when they change the provider.
    """
    def plain(c: Column) -> Column:
        return F.nullif(F.upper(F.lower(strip_whitespace(c))), F.lit(""))

    return records.select(
        "record_id", plain(F.col("first_name")).alias("first"), plain(F.col("last_name")).alias("last"),
        birth_date(strip_whitespace("birth_date")).cast("string").alias("birth"),
        plain(F.substring_index("email", "@", 1)).alias("mailbox"))


def agreeing_pairs(people: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> dict[frozenset[str], int]:
    """For each set of attributes, how many pairs of complete records agree in exactly these.

    A group of n records that share some values holds n * (n - 1) / 2 pairs that agree in them,
    so counting groups is enough.
    """
    n = F.col("count").cast("decimal(19,0)")
    sizes = people.dropna(subset=list(attributes)).cube(*attributes).count().groupBy(
        *[F.col(a).isNotNull().alias(a) for a in attributes]).agg(F.sum(n * (n - 1) / 2).cast("decimal(38,0)").alias("pairs"))
    at_least = {frozenset(a for a in attributes if r[a]): int(r["pairs"]) for r in sizes.collect()}
    sets = [frozenset(s) for k in range(len(attributes) + 1) for s in combinations(attributes, k)]
    return {s: sum((-1) ** len(t - s) * at_least.get(t, 0) for t in sets if s <= t) for s in sets}


def precise_keys(pairs: dict[frozenset[str], int], precision: float = 0.99, rounds: int = 200) -> list[frozenset[str]]:
    """The smallest sets of attributes that only records of one person share, mostly.

    Expectation maximization splits the pairs into those of one person and all others, which
    agree in each attribute with a chance of their own.  A set is precise if at least the share
    ``precision`` of the pairs that agree in it are of one person.  All attributes always are.
    """
    attributes = sorted(frozenset().union(*pairs))
    everything = sum(pairs.values())
    if not everything:
        return [frozenset(attributes)]
    other = {a: sum(n for s, n in pairs.items() if a in s) / everything for a in attributes}
    same, share = dict.fromkeys(attributes, 0.9), max(pairs[frozenset(attributes)], 1) / everything

    def belief(agree: frozenset[str], also: Sequence[str]) -> float:
        """The chance that a pair is of one person if it agrees in a set and differs in ``also``."""
        odds = math.log(share) - math.log1p(-share)
        for chance, sign in ((same, 1), (other, -1)):
            odds += sign * sum(math.log(chance[a]) for a in agree) + sign * sum(math.log1p(-chance[a]) for a in also)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))

    def kept(x: float) -> float:
        return min(max(x, 1e-12), 1 - 1e-6)

    share, other = kept(share), {a: kept(x) for a, x in other.items()}
    for _ in range(rounds):
        one = {s: n * belief(s, [a for a in attributes if a not in s]) for s, n in pairs.items()}
        total = sum(one.values())
        same = {a: kept((sum(x for s, x in one.items() if a in s) + 0.01) / (total + 0.02)) for a in attributes}
        other = {a: kept(sum(pairs[s] - x for s, x in one.items() if a in s) / max(everything - total, 1)) for a in attributes}
        share = kept(total / everything)
    precise = [s for s in pairs if s and (belief(s, ()) >= precision or len(s) == len(attributes))]
    return sorted((s for s in precise if not any(t < s for t in precise)), key=sorted)


def link_persons(records: DataFrame, precision: float = 0.99) -> DataFrame:
    """(record_id, person_id): the smallest record id of each record's person.

    Records that share a precise set of attributes are one person, directly or through others.
    A missing attribute speaks neither for nor against a match.
    """
    people = person_attributes(records)
    edges = None
    for key in precise_keys(agreeing_pairs(people), precision):
        known = people.dropna(subset=list(key)).select("record_id", F.struct(*sorted(key)).alias("key"))
        hubs = known.groupBy("key").agg(F.min("record_id").alias("hub"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        star = lookup_join(known, hubs, ["key"], weight="n", how="inner", salt_by=["record_id"], max_broadcast_rows=MAX_BROADCAST_ROWS).where(
            F.col("record_id") != F.col("hub")).select(F.col("record_id").alias("u"), F.col("hub").alias("v"))
        edges = star if edges is None else edges.unionByName(star)
    labels = connected_components(edges).select(F.col("node").alias("record_id"), "label")
    return people.select("record_id").join(labels, "record_id", "left").select(
        "record_id", F.coalesce("label", "record_id").alias("person_id"))
