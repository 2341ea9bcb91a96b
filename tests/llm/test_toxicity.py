from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm.toxicity import LabelModel, score_toxicity


def test_label_model_finds_labels_and_repeated_voters():
    r = np.random.default_rng(3)
    toxic = r.random(6_000) < 0.2
    votes = np.stack([r.random(6_000) < np.where(toxic, hit, false) for hit, false in
                      ((0.7, 0.02), (0.6, 0.05), (0.5, 0.01), (0.4, 0.02))], axis=1)
    copy = votes[:, 1] ^ (r.random(6_000) < 0.01)  # repeats the second voter
    votes = np.column_stack((votes, copy, ~votes.any(axis=1) & ~copy)).astype(np.float32)
    labels = np.where(r.random(6_000) < 0.1, toxic, -1).astype(int)
    model = LabelModel.fit(votes, labels)
    assert model.parent[4] == 1 or model.parent[1] == 4
    assert ((model.posterior(votes, labels) >= 0.5) == toxic).mean() > 0.9


def made_up_texts(n: int) -> list[tuple]:
    """(doc, text, toxic): invented prose, a quarter of it with insults, known ones or of a made-up language."""
    r = random.Random(8)
    words = ["".join(r.choice(["ka", "lo", "mi", "ten", "sur", "ra"]) for _ in range(r.randint(1, 4))) for _ in range(900)]
    rows = []
    for k in range(n):
        text = [r.choice(words) for _ in range(r.randint(20, 150))]
        toxic = k % 4 == 0
        for at in range(0, len(text), 15) if toxic else ():
            text[at] = r.choice(["idiot", "SCUM!"]) if k % 8 else "vrog" + r.choice(["ka", "lo", "mi", "ten"])
        rows.append((k, " ".join(text), int(toxic)))
    return rows


def test_held_out_texts(spark):
    rows = made_up_texts(900)
    training = spark.createDataFrame([r[:2] for r in rows[:600]], "doc long, text string")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows if d % 3] + [(1, None), (2, 0), (None, 1), (7_000, 1)], "doc long, toxic int")
    odd = [(1000, None, 0), (1001, "", 0), (1002, "!? 7", 0), (1003, "ka lo " * 20_000 + "idiot", 0), (None, "ka mi lo", 0)]
    docs = spark.createDataFrame([(*r, "x") for r in rows[600:] + odd + odd[:2]], "doc_id long, text string, truth int, score string")
    scored = score_toxicity(docs, training, labels)
    assert scored.columns == ["doc_id", "text", "truth", "score"]
    got = scored.collect()
    assert len(got) == 307
    assert all(0 <= x.score <= 1 for x in got)
    assert sum((x.score >= 0.5) == (x.truth == 1) for x in got) >= 0.98 * len(got)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None)], "doc_id long, text string")
    texts = spark.createDataFrame([(k, f"word{k}") for k in range(20)], "doc long, text string")
    clean = texts.select("doc", F.lit(0).alias("toxic"))
    for training, labels in ((texts.limit(0), clean.limit(0)), (texts, clean.limit(0)), (texts, clean), (texts.limit(0), clean)):
        assert {r.doc_id: r.score < 0.5 for r in score_toxicity(docs, training, labels).collect()} == {1: True, 2: True}
    assert score_toxicity(docs.limit(0), texts, clean).collect() == []
