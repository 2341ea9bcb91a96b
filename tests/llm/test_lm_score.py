from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from made_up import documents
from pyspark.sql import functions as F

from vaultline.llm import lm_score
from vaultline.llm.lm_score import count_filters, middle_counts, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("frequent", [2**20, 50])
def test_single_word_score_is_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "MAX_FREQUENT", frequent)
    rows = documents() + [(None, "one two"), (3, documents()[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trained = [r for r in rows if r[0] is not None and r[0] % 3]
    counts = Counter(t for _, text in trained for t in tokens(text))
    total = sum(counts.values())
    got = score_texts(docs, docs.where(F.col("doc_id") % 3 != 0)).collect()
    want = Counter((d, len(tokens(t)), sum(x in counts for x in tokens(t)), total,
                    round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens(t)), 6)) for d, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want


def test_pairs_help_on_held_out_text(spark):
    r = random.Random(3)
    follows = {i: [r.randrange(300) for _ in range(3)] for i in range(300)}

    def chain():
        at = r.randrange(300)
        return " ".join(f"w{(at := r.choice(follows[at]))}" for _ in range(400))

    docs = spark.createDataFrame([(i, chain()) for i in range(300)], "doc_id long, text string")
    got = score_texts(docs, docs.where("doc_id >= 40")).where("doc_id < 40").collect()
    assert sum(x.score for x in got) > 0.8 * sum(x.base_score for x in got)


def test_filter_returns_levels_and_few_false_counts(spark):
    rng = np.random.default_rng(1)
    entries, times = rng.integers(-2**63, 2**63, 60_000), rng.integers(1, 40, 60_000)
    held, = count_filters(spark.createDataFrame(list(zip(entries.tolist(), times.tolist())), "entry long, n long"))
    got = middle_counts(held.levels(entries.view(np.uint64)))
    low = 2.0**np.floor(np.log2(times))
    assert (got >= np.where(low > 1, 1.5 * low, 1)).all() and (got > 2 * low).mean() < 0.02
    assert (held.levels(rng.integers(0, 2**63, 50_000, np.uint64)) > 0).mean() < 0.02


def test_a_pair_seen_once_counts_in_a_large_training_text(spark):
    training = spark.range(340).select(F.repeat(F.lit("so on "), 50_000).alias("text")).union(
        spark.createDataFrame([("left right",), ("right x",), ("y left",)], "text string"))
    asked = spark.createDataFrame([(1, "left right"), (2, "right left")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(asked, training).collect()}
    assert got[1].train_tokens > 2**25 and got[1].base_score == got[2].base_score
    assert got[1].score > got[2].score + 1


def test_blocks_answer_like_one_filter(spark, monkeypatch):
    rows = documents()[60:76] + [(None, "one two"), (None, None), (61, documents()[61][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id % 3 = 0")
    monkeypatch.setattr(lm_score, "MAX_FREQUENT", 50)
    one = score_texts(docs, training).collect()
    monkeypatch.setattr(lm_score, "BITS_PER_ENTRY", 2**17)
    monkeypatch.setattr(lm_score, "MAX_SEGMENTS", 6)
    blocks = []
    monkeypatch.setattr(lm_score, "count_filters", lambda counts: (blocks.append(b) or b for b in count_filters(counts)))
    many = score_texts(docs, training).collect()
    assert len(blocks) > 2 and len(many) == len(rows)
    by_text = [sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in x), key=repr) for x in (one, many)]
    assert by_text[0] == by_text[1]
    # The small filter takes one absent entry in a hundred for present.
    near = [sorted(r.score / r.n_tokens for r in x) for x in (one, many)]
    assert np.allclose(*near, atol=0.05)


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in score_texts(docs, docs.limit(0)).collect()}
    assert got == {1: (3, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    assert score_texts(docs.limit(0), docs).count() == 0
