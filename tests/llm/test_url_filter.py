from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from vaultline.llm.url_filter import ALPHABET, ORDER, PRIOR, RULES, filter_urls, score_addresses, train_ratio

PARTS = [
    (None, "", ""), ("", "", ""), ("no scheme.net/x", "", ""), ("http://A.Net", "a.net", ""), ("http://É.Net/P?q#f", "É.net".replace("É", "É"), "/P"),
    ("x://h?q/a", "h", ""), ("://h#/a", "h", ""), ("http://h/a://b?c", "h", "/a://b"), ("http:///only/path", "", "/only/path"),
]


@pytest.mark.parametrize("url,host,path", PARTS)
def test_host_and_path(spark, url, host, path):
    row = filter_urls(spark.createDataFrame([(url,)], "url string"), ()).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, None, "allow")


def test_longest_fitting_rule_wins(spark):
    cases = {
        "http://net/": ("net/", "block"), "http://a.b.NET/x": ("net/", "block"), "http://anet/": (None, "allow"), "http://a.net": (None, "allow"),
        "http://www.example.net/en/1": ("example.net/en/", "allow"), "http://example.net/EN/1": ("net/", "block"),
        "http://notexample.net/en/": ("net/", "block"), "http://example.com/de": (None, "allow"), "http://m.example.com/de/": ("example.com/de/", "block"),
        "http://x.org/fr/": ("org/fr/", "allow")}
    got = filter_urls(spark.createDataFrame([(u,) for u in cases], "url string"), RULES).collect()
    assert {r.url: r.rule for r in got} == {u: rule for u, (rule, _) in cases.items()}
    assert all(r.verdict == cases[r.url][1] for r in got if r.rule)


def test_models_learn_from_ruled_addresses(spark):
    # Made-up addresses: blocked ones share a vocabulary that also turns up where no rule fits.
    r = random.Random(1)
    bad, good = ["casino", "bets", "jackpot", "win"], ["garden", "physics", "library", "poems"]

    def page(words, top):
        return f"http://{r.choice(words)}{r.choice(words)}.{top}/{r.choice(words)}/{r.randrange(99)}"

    rows = [(page(bad, "bad"), 0, "") for _ in range(300)] + [(page(good, "good"), 0, "") for _ in range(300)]
    rows += [(page(bad, "eu"), 1, "block") for _ in range(60)] + [(page(good, "eu"), 1, "allow") for _ in range(60)]
    docs = spark.createDataFrame(rows + rows[-3:], "url string, open int, ratio string")
    got = filter_urls(docs, [("block", "bad/"), ("allow", "good/")])
    assert got.columns == ["url", "open", "ratio", "host", "path", "rule", "verdict"]
    judged = [x for x in got.collect() if x.open]
    assert len(judged) == 123
    assert sum(x.verdict == x.ratio for x in judged) >= 0.9 * len(judged)
    assert filter_urls(docs.limit(0), RULES).count() == 0


def test_ratio_equals_both_likelihoods(spark):
    r = random.Random(2)
    labelled = list({("".join(r.choice("abc/.") for _ in range(r.randrange(1, 9))), r.random() < 0.3) for _ in range(60)})
    asked = sorted({"".join(r.choice("abcd/.é") for _ in range(r.randrange(1, 12))) for _ in range(80)} | {"d", "a", "dddd"})

    def likelihood(text, kind):
        runs = Counter(t[e - n:e] for t, k in labelled if k == kind for e in range(1, len(t) + 1) for n in range(1, min(e, ORDER) + 1))
        contexts = Counter()
        for run, n in runs.items():
            contexts[run[:-1]] += n
        total = 0.0
        for e in range(1, len(text) + 1):
            p = 1 / ALPHABET
            for n in range(1, min(e, ORDER) + 1):
                run = text[e - n:e]
                p = (runs[run] + PRIOR * p) / (contexts[run[:-1]] + PRIOR)
            total += math.log(p)
        return total

    ratio = train_ratio(spark.createDataFrame(labelled, "address string, allowed boolean"))
    got = {x.address: x.ratio for x in score_addresses(spark.createDataFrame([(a,) for a in asked], "address string"), ratio).collect()}
    assert got == pytest.approx({a: (likelihood(a, True) - likelihood(a, False)) / len(a) for a in asked})
