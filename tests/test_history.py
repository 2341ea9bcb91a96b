"""Outages of the token service, and the records that arrived in them, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from vaultline.plans.history import during_outages, service_outages

START = dt.datetime(2026, 1, 1)


def test_outages_and_their_records(spark):
    r = random.Random(4)
    # Made-up calls: some refused, some in the wrong direction, several at the same moment.
    calls = [(k, r.choice(["tokenize"] * 4 + ["detokenize"]), *r.choice([("PX10", "DIGITS9"), ("PX20", "ALNUM20")]),
              START + dt.timedelta(hours=5 * r.randrange(120)), r.choice([200, 200, 503, 503, 401]), r.choice(["[]", "[]", None]))
             for k in range(250)]
    log = spark.createDataFrame(calls, "call_id long, direction string, tokengroup string, tokentemplate string, "
                                       "sent_at timestamp_ntz, http_status int, reply_body string")
    outages = []
    for policy in {c[2:4] for c in calls}:
        start = None
        for call in sorted((c for c in calls if c[2:4] == policy and c[1] == "tokenize" and c[5] != 401), key=lambda c: (c[4], c[0])):
            down = call[5] != 200 or call[6] is None
            if down and start is None:
                start = call[4]
            elif not down and start is not None:
                outages.append((*policy, start, call[4]))
                start = None
        if start is not None:
            outages.append((*policy, start, None))
    found = service_outages(log)
    assert len(outages) > 20
    assert sorted(map(tuple, found.collect()), key=str) == sorted(outages, key=str)

    records = [(k, r.choice(["900-12-3456", " ", None]), r.choice(["D0123456", None]), START + dt.timedelta(hours=r.randrange(700)))
               for k in range(400)]
    people = spark.createDataFrame(records, "record_id long, national_id string, licence string, loaded_at timestamp_ntz")
    want = [(k, column, at, start, end) for k, national_id, licence, at in records
            for column, value, group in (("national_id", national_id, "PX10"), ("licence", licence, "PX20")) if value and value.strip()
            for g, _, start, end in outages if g == group and start <= at and (end is None or at < end)]
    assert len(want) > 50
    assert sorted(map(tuple, during_outages(people, found).collect()), key=str) == sorted(want, key=str)
