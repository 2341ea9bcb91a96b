from __future__ import annotations

import re
from collections import Counter

from made_up import documents

from vaultline.llm.quality import MEASURES, RULES, apply_rules, order_rules


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(spark):
    rows = documents()
    repeated = rows[5][1]
    rows += [(200, f"{repeated}\n{repeated}"), (201, "a#b | c\n\nd e\x85f\nc\nc\n"), (None, None), (5, repeated)]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string"), measures=MEASURES)
    assert sorted(((r.doc_id, *[r[m] for m in MEASURES]) for r in got.collect()), key=repr) == sorted(
        ((d, *measured(t)) for d, t in rows), key=repr)


def test_each_rule_rejects_its_kind_and_prose_stays(spark):
    prose = " ".join(f"word{i % 37} of text{i}," for i in range(60))
    # Made-up junk, one text for each rule.
    junk = {
        "few_words": "too short", "repeats_itself": f"{prose}\n{prose}", "word_length": " ".join("x" * 40 + str(i) for i in range(30)),
        "symbols": prose.replace(" ", "*** "), "repeated_lines": "\n".join(["buy this now"] * 9 + [f"line {i}" for i in range(9)]),
        "stutter": " ".join(f"w{i} w{i} w{i}" for i in range(30)), "capitals": prose.upper()}
    assert set(junk) == set(RULES)
    for name, text in junk.items():
        rows = spark.createDataFrame([("junk", text), ("prose", prose)], "doc_id string, text string")
        got = {r.doc_id: r.rejected_by for r in apply_rules(rows, rules={name: RULES[name]}).collect()}
        assert got == {"junk": name, "prose": None}
    both = spark.createDataFrame([*junk.items(), ("prose", prose)], "doc_id string, text string")
    assert [r.doc_id for r in apply_rules(both).collect() if r.rejected_by is None] == ["prose"]


def test_rules_that_reject_more_per_second_come_first(spark):
    docs = spark.createDataFrame([(str(i),) for i in range(50)], "text string")
    rules = {"never": lambda t: False, "slow": lambda t: sum(range(200_000)) > 0, "quick": lambda t: True}
    assert order_rules(docs, rules=rules) == ["quick", "slow", "never"]
    assert sorted(order_rules(docs.limit(0), rules=rules)) == sorted(rules)
    assert apply_rules(docs.limit(0), rules=rules).count() == 0
