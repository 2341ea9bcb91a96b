from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from vaultline.llm import mixing
from vaultline.llm.mixing import flattened_weights, mix_sources, schedule, slots_of


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, None: 2}, {str(i): 1 + i**2 for i in range(40)}, {"a": 10**6, "b": 1e-6, "c": 0}])
def test_schedule_stays_within_one_block(weights):
    slots = slots_of(weights)
    assert sum(slots.values()) == max(mixing.PERIOD, 10 * len(slots)) and set(slots) == {k for k, w in weights.items() if w > 0}
    done = Counter()
    for source, n, slot in schedule(slots):
        assert n == done[source]
        done[source] += 1
        assert all(abs(done[s] - Fraction((slot + 1) * k, sum(slots.values()))) < 1 for s, k in slots.items())


def test_text_follows_the_weights_until_a_source_runs_out(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRAND_ROWS", 100)
    r = random.Random(2)
    rows = [(i, r.choice(["big"] * 6 + ["small", None, "extra"]), "x" * r.randint(0, 60)) for i in range(2_000)] + [(5_000, "big", None), (0, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {"big": 2.0, "small": 1.0, None: 1.0}
    got = mix_sources(docs, weights, block_chars=200).collect()
    assert Counter((g.doc_id, g.source, g.text) for g in got) == Counter(rows)
    slots = [g.slot for g in got]
    assert slots == sorted(slots, key=lambda s: (s is None, s))
    assert {g.source for g in got if g.slot is None} == {"extra"}
    mixed = [g for g in got if g.in_mix]
    assert len(mixed) > 200
    chars, share = Counter(), {"big": 0.5, "small": 0.25, None: 0.25}
    for k, g in enumerate(mixed):
        chars[g.source] += len(g.text or "")
        if k + 1 < len(mixed) and mixed[k + 1].slot != g.slot:
            for s, w in share.items():  # a block, and a document that reaches over its end
                assert abs(chars[s] - w * (g.slot + 1) * 200) < 200 + 60


def test_empty_table_and_weights(spark):
    docs = spark.createDataFrame([(1, "a", "xxxx"), (2, "b", "x"), (3, None, None)], "doc_id long, source string, text string")
    assert flattened_weights(docs) == {"a": 2.0, "b": 1.0, None: 0.0}
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0
    assert mix_sources(docs, {}).where(F.col("slot").isNull() & ~F.col("in_mix")).count() == 3
