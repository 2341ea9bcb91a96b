"""Mistyped identifiers and linked persons against plain comparisons of all records."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from vaultline.operators.persons import link_persons, one_typo_apart
from vaultline.plans import persons
from vaultline.plans.person_tokens import normalize_identifiers
from vaultline.sources.tables import read_table


def one_error(a: str, b: str) -> bool:
    """Whether one inserted, deleted, replaced or swapped character turns a into b."""
    if len(a) == len(b):
        differ = [k for k in range(len(a)) if a[k] != b[k]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_typos_equal_brute_force(spark):
    r = random.Random(3)
    rows = {(str(r.randrange(3)), "".join(r.choice("01é") for _ in range(r.randint(1, 6)))) for _ in range(700)}
    got = one_typo_apart(spark.createDataFrame(sorted(rows), "who string, value string"), ["who"])
    want = {(w, a, b) for w, a in rows for v, b in rows if w == v and a < b and one_error(a, b)}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def birth(text):
    try:
        return date.fromisoformat(text) if len(text) == 10 and text[4] == "-" else date(int(text[6:]), int(text[:2]), int(text[3:5]))
    except (TypeError, ValueError):
        return None


def with_typos(df):
    """Person records where some identifiers are mistyped on purpose, made up for the test."""
    from pyspark.sql import functions as F

    return df.withColumn("national_id", F.when(F.col("record_id") % 17 == 0, F.regexp_replace("national_id", "(\\d)(\\d)(\\d\\D*)$", "$2$1$3"))
                         .when(F.col("record_id") % 19 == 0, F.concat("national_id", F.lit("7"))).otherwise(F.col("national_id")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mistyped_identifiers(spark, data_root, scratch, scale):
    with_typos(read_table(spark, os.path.join(data_root, scale), "person_records")).write.parquet(os.path.join(scratch, "person_records.parquet"))
    raw = {r.record_id: r for r in read_table(spark, scratch, "person_records").collect()}
    holders, counts = defaultdict(set), Counter()
    for r in normalize_identifiers(spark, scratch).collect():
        x = raw[r.record_id]
        for column, value, text in (("national_id", r.national_id_norm, x.national_id), ("licence", (r.licence_norm or "").rstrip(" "), x.licence)):
            if value and text.strip().upper() not in ("NA", "N/A", "NULL") and (column == "licence" or set(value) != {"0"}):
                counts[column, value] += 1
                if birth(x.birth_date):
                    holders[column, x.last_name.strip().lower(), birth(x.birth_date)].add(value)
    want = {(c, a, b, counts[c, a], counts[c, b]) for (c, *_), v in holders.items() for a in v for b in v if a < b and one_error(a, b)}
    got = persons.mistyped_identifiers(spark, scratch).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_persons_agree_with_national_ids(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    quality = persons.person_link_quality(spark, folder).first()
    assert quality.precision >= 0.95 and quality.recall >= 0.9
    people = dict(persons.link_persons_without_identifiers(spark, folder).collect())
    records = read_table(spark, folder, "person_records").collect()
    assert people.keys() == {r.record_id for r in records}
    members, alike = defaultdict(set), defaultdict(set)
    for r in records:
        members[people[r.record_id]].add(r.record_id)
        if r.email and birth(r.birth_date):
            alike[r.first_name.strip().lower(), r.last_name.strip().lower(), birth(r.birth_date), r.email.strip().lower()].add(people[r.record_id])
    assert all(min(m) == p for p, m in members.items())
    assert all(len(p) == 1 for p in alike.values())


def test_records_without_attributes_stay_alone(spark):
    rows = [(1, None, None, None, None), (2, " ", "", "x", None), (3, "Ann", "Weiß", "1980-02-01", "ann@a.example"),
            (4, "ann ", "WEISS", "02/01/1980", "ANN@b.example"), (5, None, None, None, None)]
    got = link_persons(spark.createDataFrame(rows, "record_id long, first_name string, last_name string, birth_date string, email string"))
    assert dict(got.collect()) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5}
