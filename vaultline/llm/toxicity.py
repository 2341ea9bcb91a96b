"""Score texts for toxicity with a linear classifier that learns from many weak voters.

Voters are single insults, patterns of writing, and word stems that stand out in texts which
people labelled toxic.  None of them is reliable alone.  A generative model with one hidden
label estimates how often each voter fires on toxic and on other texts, and how far it only
repeats another voter.  The labels that this model gives to a bounded sample of texts train the
classifier, which then scores every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import own_name
from vaultline.operators.joins import broadcast_if_small
from vaultline.sources.tables import materialize, read_table

# Common insults in English, French, German and Spanish.
INSULTS = """
clown coward creep disgusting dumb fool freak garbage idiot jerk loser moron pathetic pig scum stupid trash ugly worthless
abruti crétin débile imbécile minable ordure raclure salaud
abschaum arschloch blödmann depp dreckig dummkopf trottel widerlich
asqueroso basura cretino estúpido idiota imbécil inútil patético
""".split()
PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-ZÀ-Þ]{2,}\b\W+){5}"),
    "exclaiming": re.compile(r"[!?]{3,}"),
    "masked word": re.compile(r"\b\w[*#@$%]{2,}\w*\b"),
    "addressed": re.compile(r"\b(?:you|tu es|du|eres)\s+(?:are\s+)?(?:an?\s+|such\s+an?\s+)?(?:" + "|".join(INSULTS) + r")\b", re.IGNORECASE),
}
WORD = re.compile(r"[^\W\d_]+")
STEM_CHARS = range(3, 9)
# A stem counts once, and again for each of these shares of a text's words that have it.
SHARES = (0, 1 / 256, 1 / 128, 1 / 64)


class Stems(dict):
    """The stems of each word: itself, and its beginnings; only those of ``known`` signs, if any are given.

    Starts afresh when it holds very many words.
    """

    most = 500_000

    def __init__(self, known: Iterable[str] | None = None):
        super().__init__()
        self.known = None if known is None else {sign[:-1] for sign in known}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.most:
            self.clear()
        every = (f"{word}.", *[word[:n] for n in STEM_CHARS if n < len(word)])
        value = self[word] = every if self.known is None else tuple(s for s in every if s in self.known)
        return value


def signs(text: str | None, stems: Stems) -> list[str]:
    """What a text shows: patterns of writing, and stems with how large a share of the words has them."""
    words = Counter(WORD.findall((text or "").lower()))
    counts: dict[str, int] = {}
    for word, n in words.items():
        for stem in stems[word]:
            counts[stem] = counts.get(stem, 0) + n
    least = [share * words.total() for share in SHARES]
    return [f"{stem}{level}" for stem, n in counts.items() for level, few in enumerate(least) if n >= few] + [
        f"<{name}>" for name, pattern in PATTERNS.items() if pattern.search(text or "")]


def _sign_counts(known: set[str] | None):
    """Per batch, how many labelled toxic and other texts show a sign."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stems = Stems(known)
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic == 1].update(s for s in signs(text, stems) if known is None or s in known)
            every = sorted(counts[True].keys() | counts[False].keys())
            if every:
                yield pd.DataFrame({"sign": every, "toxic": [counts[True][s] for s in every], "other": [counts[False][s] for s in every]})

    return run


def _rows(number: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = Stems(number)
        for batch in batches:
            found = [sorted(number[s] for s in signs(t.as_py(), stems) if s in number) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "signs"])

    return run


def surprise(toxic: np.ndarray, other: np.ndarray, all_toxic: int, all_other: int) -> np.ndarray:
    """How much more often toxic texts show a sign than chance allows: the signed log-likelihood ratio."""
    share = (toxic + other) / (all_toxic + all_other)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(toxic * np.log(toxic / (all_toxic * share))) + np.nan_to_num(other * np.log(other / (all_other * share)))
    return np.where(toxic * all_other > other * all_toxic, ratio, -ratio)


@dataclass
class LabelModel:
    """A hidden label, and voters that each depend on it and on at most one other voter.

    A voter that does not fire says nothing; the last voter fires where no other one does.
    ``fires[v, y, p]`` is the chance that voter v fires when the label is y and its parent voter
    fired (p = 1) or did not (p = 0); ``people[y]`` the chance that people call such a text toxic.
    ``share`` is the share of toxic texts among those that people labelled, and stays as it is.
    """

    parent: np.ndarray
    fires: np.ndarray
    people: np.ndarray
    share: float

    @staticmethod
    def fit(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> LabelModel:
        """Learn from ``votes`` (text, voter) and the labels of people: 1, 0, or -1 where there is none."""
        labelled = labels >= 0
        share = float((labels[labelled].sum() + 1) / (labelled.sum() + 10))
        belief = np.where(labelled, 0.05 + 0.9 * labels, np.where(votes[:, -1] > 0, share / 2, share))
        size = votes.shape[1]
        model = LabelModel(np.full(size, -1), np.empty((size, 2, 2)), np.empty(2), share)
        for turn in range(rounds):
            if turn == rounds // 2:
                model.parent = repeated_voters(votes, belief)
            model._count(votes, labels, belief)
            belief = model.posterior(votes, labels)
        return model

    def _count(self, votes: np.ndarray, labels: np.ndarray, belief: np.ndarray) -> None:
        after = self._before(votes) * votes
        for y, weight in enumerate((1 - belief, belief)):
            weight = weight.astype(np.float32)
            fired, both = weight @ votes, weight @ after
            parent = np.where(self.parent >= 0, fired[self.parent], 0)
            # One text in a hundred is added to each side, so that rare voters are not trusted blindly.
            self.fires[:, y, 1] = (both + 0.5) / (parent + 1)
            self.fires[:, y, 0] = (fired - both + 0.5) / (weight.sum() - parent + 1)
            known = weight * (labels >= 0)
            self.people[y] = (known[labels == 1].sum() + 1) / (known.sum() + 2)

    def _before(self, votes: np.ndarray) -> np.ndarray:
        return np.where(self.parent >= 0, votes[:, self.parent], np.float32(0))

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic."""
        evidence = np.log(self.fires[:, 1] / self.fires[:, 0])  # by voter, and whether its parent fired
        after = self._before(votes) * votes
        odds = np.log(self.share / (1 - self.share)) + votes @ evidence[:, 0] + after @ (evidence[:, 1] - evidence[:, 0])
        odds += np.where(labels == 1, np.log(self.people[1] / self.people[0]), 0)
        odds += np.where(labels == 0, np.log((1 - self.people[1]) / (1 - self.people[0])), 0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def repeated_voters(votes: np.ndarray, belief: np.ndarray, least: float = 0.001) -> np.ndarray:
    """For each voter the one it depends on most when the label is known, or -1.

    These are the edges of the tree with the greatest mutual information, as far as they carry
    at least ``least`` nats.
    """
    size = votes.shape[1]
    shared = np.zeros((size, size))
    for weight in (1 - belief, belief):
        total = weight.sum() + 1e-9
        both = (votes * weight[:, None]).T @ votes / total
        one = np.diag(both)
        for a in (0, 1):
            for b in (0, 1):
                joint = (both if a and b else one[:, None] - both if a else one[None, :] - both if b else 1 - one[:, None] - one[None, :] + both).clip(1e-12)
                alone = np.outer(one if a else 1 - one, one if b else 1 - one).clip(1e-12)
                shared += total / len(belief) * joint * np.log(joint / alone)
    parent = np.full(size, -1)
    if size:
        best, source = shared[0].copy(), np.zeros(size, int)
        left = set(range(1, size))
        while left:
            new = max(left, key=lambda v: (best[v], -v))
            left.remove(new)
            parent[new] = source[new] if best[new] >= least else -1
            nearer = shared[new] > best
            best[nearer], source[nearer] = shared[new][nearer], new
    return parent


def train(signs_shown: list[np.ndarray], size: int, belief: np.ndarray, penalty: float = 1.0,
          rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on uncertain labels, by accelerated descent."""
    # Every text shows one more sign, which carries the offset.
    shown = np.concatenate([np.append(s, size) for s in signs_shown]).astype(int)
    length = np.array([len(s) + 1 for s in signs_shown])
    start = np.cumsum(length) - length

    def odds(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[shown], start)

    def back(errors: np.ndarray) -> np.ndarray:
        return np.bincount(shown, np.repeat(errors, length), size + 1)

    weights = ahead = np.zeros(size + 1)
    keep = np.append(np.full(size, penalty), 0)
    vector = np.ones(size + 1)
    for _ in range(20):  # the greatest curvature sets the step
        vector = back(odds(vector))
        curvature = np.linalg.norm(vector)
        vector /= curvature
    step = 1 / (0.3 * curvature + penalty)
    for turn in range(rounds):
        new = ahead - step * (back(1 / (1 + np.exp(-np.clip(odds(ahead), -30, 30))) - belief) + keep * ahead)
        ahead, weights = new + turn / (turn + 3) * (new - weights), new
    return weights[:-1], float(weights[-1])


def learn_weights(texts: DataFrame, labels: DataFrame, max_texts: int = 20_000, max_signs: int = 1_000, max_voters: int = 300,
                  least_right: float = 0.8) -> tuple[dict[str, float], float]:
    """Weights of signs, and an offset, from (doc, text) rows and the (doc, toxic) labels of some.

    At most about ``max_texts`` texts with a label and as many without one are used, drawn by a
    hash of their ids.  Signs that stand out in toxic texts, at most ``max_signs``, are what the
    classifier looks at; those right in at least the share ``least_right`` of the texts that show
    them vote on the labels, at most ``max_voters``.
    """
    labelled = F.col("toxic").isNotNull()
    # Only ids meet the labels; the sample drawn from them is small enough to go to the texts.
    known = materialize(texts.select("doc").join(labels, "doc", "left").groupBy("doc").agg(F.max("toxic").alias("toxic")))
    n = {r[0]: r[1] for r in known.groupBy(labelled).count().collect()}
    place = F.pmod(F.xxhash64("doc"), F.lit(2**30)) / 2**30
    drawn = materialize(known.where(place < F.when(labelled, max_texts / n.get(True, 1)).otherwise(max_texts / n.get(False, 1))))
    sample = materialize(texts.join(broadcast_if_small(drawn), "doc"))
    people = sample.where(labelled)
    all_toxic, all_other = people.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()

    def counts(rows: DataFrame, known: set[str] | None) -> DataFrame:
        return rows.select("text", "toxic").mapInPandas(_sign_counts(known), "sign string, toxic long, other long").groupBy("sign").agg(
            F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))

    frequent = counts(people.where(F.col("toxic") == 1), None).where(F.col("toxic") >= 3).orderBy(F.desc("toxic"), "sign")
    tried = {r.sign for r in frequent.limit(20 * max_signs).collect()}
    insults = [f"{w}.0" for w in INSULTS] + [f"<{name}>" for name in PATTERNS]
    found = counts(people, tried | set(insults)).orderBy("sign").toPandas()
    found["surprise"] = surprise(found["toxic"].to_numpy(float), found["other"].to_numpy(float), all_toxic, all_other)
    # So many signs were tried that less surprise than this is chance.
    found = found[found["surprise"] > np.log(len(tried) + 1)].sort_values(["surprise", "sign"], ascending=False)
    # Of the beginnings of one word that the same texts show, the longest stands for all.
    same = found["sign"].str[:3] + found["sign"].str[-1]
    telling = found[~found.assign(same=same).duplicated(["same", "toxic", "other"])].head(max_signs)
    reliable = telling[telling["toxic"] >= least_right * (telling["toxic"] + telling["other"])]["sign"].head(max_voters).tolist()
    number = {s: k for k, s in enumerate(dict.fromkeys([*telling["sign"], *insults]))}

    rows = sample.select("text", F.coalesce(F.col("toxic").cast("int"), F.lit(-1)).alias("toxic")).mapInArrow(
        _rows(number), "toxic int, signs array<int>").toPandas()
    rows = rows.iloc[sorted(range(len(rows)), key=lambda k: (rows["toxic"][k], list(rows["signs"][k])))]
    if rows.empty:
        return {}, -30.0
    judged = rows["toxic"].to_numpy()
    voters = {number[s]: k for k, s in enumerate(dict.fromkeys(reliable + insults))}
    votes = np.zeros((len(rows), len(voters) + 1), np.float32)
    for k, held in enumerate(rows["signs"]):
        fired = [voters[s] for s in held if s in voters]
        votes[k, fired or -1] = 1
    belief = LabelModel.fit(votes, judged).posterior(votes, judged)
    weights, offset = train(list(rows["signs"]), len(number), belief)
    return dict(zip(number, weights.tolist(), strict=True)), offset


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, text: str = "text", **bounds: int) -> DataFrame:
    """``docs`` with the ``score`` of each whole text: 0 to 1, higher where it is likelier toxic.

    The model learns from the (doc, text) rows of ``training`` and the (doc, toxic) rows of
    ``labels``, where toxic is 1 or 0; a text labelled both ways counts as toxic.  ``bounds`` are
    those of ``learn_weights``.  A null text counts as empty, and equal texts have equal scores.
    Without training texts all scores are near 0.
    """
    weights, offset = learn_weights(training, labels, **bounds)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        stems = Stems(weights)
        for batch in batches:
            odds = np.array([offset + sum(weights.get(s, 0.0) for s in signs(t, stems)) for t in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    result = own_name(docs, "_score")
    return docs.withColumn(result, score(F.col(text))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "score"], F.col(result).alias("score"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of them is held out and teaches the model nothing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("doc"), "toxic")
    training = docs.where(~held_out).select(F.col("doc_id").alias("doc"), "text")
    return score_toxicity(docs, training, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
