"""Reject low-quality documents with a cascade of text rules.

A rule says whether a text is to be rejected.  How long each rule takes and how much it
rejects is estimated on a sample, the rules are ordered by rejections per second, and each
text meets them in that order until one rejects it.  The order changes the running time and
which rule is named, never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.shingles import WordHashes, run_hashes
from vaultline.llm.text import own_name
from vaultline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BREAKS = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8
# Texts on which costs and rejections are estimated; they only decide the order of the rules.
SAMPLE_ROWS = 1_000


class TextMeasures:
    """What rules ask about one text, each computed when first asked for."""

    def __init__(self, text: str | None, known: WordHashes):
        self.text, self._known = text or "", known

    @cached_property
    def words(self) -> np.ndarray:
        return self._known.of(self.text.encode().split())

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BREAKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(BREAKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of eight words that the text holds more than once."""
        if self.n_words <= REPEAT_WINDOW:
            return 0
        _, run, times = np.unique(run_hashes(self.words, REPEAT_WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[run] > 1)
        inside = np.zeros(self.n_words, bool)
        for k in range(REPEAT_WINDOW):
            inside[starts + k] = True
        return int(inside.sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return int((self.words[1:] == self.words[:-1]).sum())


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RULES: dict[str, Callable[[TextMeasures], bool]] = {
    "few_words": lambda t: t.n_words < 20,
    "repeats_itself": lambda t: 100 * t.n_repeat_words > 30 * t.n_words,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 12 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "stutter": lambda t: 5 * t.n_stutters > t.n_words,
    "capitals": lambda t: 2 * sum(map(str.isupper, t.text)) > t.word_chars,
}


def order_rules(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of ``rules``, those first that reject the most texts per second on a sample."""
    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for name, rejects in rules.items():
                began = time.perf_counter()
                rejected = sum(bool(rejects(TextMeasures(x, known))) for x in batch["text"])
                yield pd.DataFrame({"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    share = min(1.0, 2 * sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=1).limit(sample_rows)
    trials = sample.mapInPandas(trial, "rule string, rejected long, seconds double").groupBy("rule").agg(
        (F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("gain")).collect()
    gain = {r.rule: r.gain for r in trials}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable] = RULES,
                measures: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``rejected_by``: a rule that rejects the text, or null if none does.

    ``measures`` names properties of ``TextMeasures`` to report as long columns for every
    row.  A null text counts as empty.  Every row comes back once.
    """
    order = order_rules(docs, text, rules, sample_rows)
    kinds = ", ".join(["rejected_by string", *(f"{m} long" for m in measures)])
    known: list[WordHashes] = []

    @F.pandas_udf(kinds)
    def judge(texts: pd.Series) -> pd.DataFrame:
        if not known:
            known.append(WordHashes())
        rows = []
        for x in texts:
            t = TextMeasures(x, known[0])
            rows.append((next((name for name in order if rules[name](t)), None), *(getattr(t, m) for m in measures)))
        return pd.DataFrame(rows, columns=["rejected_by", *measures])

    judged = own_name(docs, "_judged")
    new = ("rejected_by", *measures)
    return docs.withColumn(judged, judge(F.col(text))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new], *[F.col(f"{judged}.{c}").alias(c) for c in new])


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text measures and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return apply_rules(docs, measures=MEASURES).select(
        "doc_id", *MEASURES, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))
