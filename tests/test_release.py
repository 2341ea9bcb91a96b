"""The extract for analysis, against a search over all coarsenings in plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import product

import pytest

from vaultline.plans import release
from vaultline.sources.tables import read_table

PEOPLE = "record_id long, national_id string, licence_state string, birth_date string, segment string"


def year_of(text):
    if text is None:
        return None
    return int(text[:4]) if text[4] == "-" else int(text[-4:])


def expected(rows, percent=1):
    best = None
    for birth, state, segment in product(range(4), range(2), range(2)):
        groups = defaultdict(list)
        for r in rows:
            year, years = year_of(r.birth_date), (1, 5, 10, 1)[birth]
            period = "*" if birth == 3 else None if year is None else str(year // years * years)
            groups["*" if state else r.licence_state, period, "*" if segment else r.segment].append(r)
        out = []
        for key, members in groups.items():
            ids = {(r.national_id or "").strip().replace("-", "").replace(".0", "") for r in members}
            if sum(bool(i.strip("0")) and i.upper() not in ("NA", "N/A", "NULL") for i in ids) >= 10:
                out += [(r.record_id, *key) for r in members]
        rank = (birth + state + segment, birth, state)
        if 100 * (len(rows) - len(out)) <= percent * len(rows) and (best is None or rank < best[0]):
            best = rank, out, (birth, state, segment)
    return (sorted(best[1], key=str), best[2]) if best else ([], None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_search_over_the_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want, _ = expected(read_table(spark, folder, "person_records").collect())
    assert want and sorted((tuple(r) for r in release.release_person_extract(spark, folder).collect()), key=str) == want


@pytest.mark.parametrize("seed,people,states,percent", [(1, 3000, 3, 1), (2, 900, 4, 5), (3, 400, 2, 30), (4, 60, 9, 1), (5, 9, 1, 1)])
def test_equals_search_over_made_up_people(spark, scratch, seed, people, states, percent):
    r = random.Random(seed)
    rows = [(k, r.choice([f"9{r.randrange(people // 2):08d}", "000-00-0000", " na", None]), r.choice([None, *"ABCDEFGHI"[:states]]),
             r.choice([f"{1980 + r.randrange(12)}-02-03", f"02/03/{1980 + r.randrange(12)}", None]), r.choice(["*", None, "gold"]))
            for k in range(people)]
    df = spark.createDataFrame(rows, PEOPLE)
    want, taken = expected(df.collect(), percent)
    got, coarsening, withheld = release.coarsened_extract(df, max_withheld_percent=percent)
    assert sorted((tuple(x) for x in got.collect()), key=str) == want
    assert (tuple(coarsening) if coarsening else None) == (taken and (taken[0], taken[1], taken[2])) and withheld == people - len(want)


def test_written_extract_holds_no_other_column(spark, sf0001, scratch):
    out = os.path.join(scratch, "extract")
    people = read_table(spark, sf0001, "person_records")
    report = release.run_release(spark, people, out).first()
    written = spark.read.parquet(os.path.join(out, "records"))
    assert written.columns == ["record_id", "licence_state", "birth_period", "segment"]
    assert written.count() == people.count() - report.withheld
    assert release.coarsened_extract(people.limit(0))[0].count() == 0
