"""The text queries over whole tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vaultline.llm import decontaminate, line_dedup, lm_score, near_dedup, quality
from vaultline.sources.tables import read_table

WHITE = " \t\n\x0b\x0c\r"
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(found, size):
    return [tuple(found[i:i + size]) for i in range(len(found) - size + 1)]


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}


def rows(df, *columns):
    got = [tuple(r) for r in df.select("doc_id", *columns).collect()]
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: r[1:] for r in got}


def test_contaminated_documents(spark, sf0001, texts):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))

    items = {}
    for r in read_table(spark, sf0001, "benchmark").collect():
        found = split(r.text)
        for w in windows(found, min(10, len(found))) if found else []:
            items.setdefault(w, set()).add(str(r.item_id))
    want = {}
    for doc, text in texts.items():
        found, hit, ids = split(text), set(), set()
        for size in {len(w) for w in items}:
            for i, w in enumerate(windows(found, size)):
                if w in items:
                    hit.update(range(i, i + size))
                    ids |= items[w]
        want[doc] = (len(found), len(hit), len(ids), sha(",".join(sorted(ids))), bool(hit))
    assert any(w[4] for w in want.values())
    assert rows(decontaminate.contaminated_documents(spark, sf0001), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_judged_documents(spark, sf0001, texts):
    want = {}
    for doc, text in texts.items():
        found, seen, repeated_lines = words(text), set(), 0
        for line in (text or "").split("\n"):
            repeated_lines += bool(words(line)) and line in seen
            seen.add(line)
        times = Counter(windows(found, 8))
        inside = {k for i, w in enumerate(windows(found, 8)) if times[w] > 1 for k in range(i, i + 8)}
        want[doc] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(inside),
                     len(found) < 20 or 100 * len(inside) > 30 * len(found))
    got = rows(quality.judged_documents(spark, sf0001),
               "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {doc: r[:-1] for doc, r in got.items()} == want
    assert not any(r[-1] and r[-2] for r in got.values()) and sum(r[-1] for r in got.values()) > len(got) / 2


def test_near_copies(spark, sf0001, texts):
    sets = {}
    for doc, text in texts.items():
        found = words((text or "").translate(UPPER_TO_LOWER))
        sets[doc] = set(windows(found, min(4, len(found)))) if found else set()
    first = {doc: doc for doc in texts}

    def root(doc):
        while first[doc] != doc:
            doc = first[doc]
        return doc

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                first[high] = low
    want = {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in texts}
    assert not all(w[2] for w in want.values())
    assert rows(near_dedup.near_copies(spark, sf0001), "n_shingles", "component_id", "kept") == want


def test_documents_without_shared_lines(spark, sf0001, texts):
    lines = {doc: [(line, line.strip(WHITE).translate(UPPER_TO_LOWER)) for line in (text or "").split("\n")] for doc, text in texts.items()}
    holders = Counter(key for found in lines.values() for key in {k for _, k in found if k})
    kept = {doc: [line for line, key in found if holders[key] < 10] for doc, found in lines.items()}
    want = {doc: (len(lines[doc]), len(lines[doc]) - len(kept[doc]), sha("\n".join(kept[doc]))) for doc in texts}
    assert any(w[1] for w in want.values())
    assert rows(line_dedup.documents_without_shared_lines(spark, sf0001), "n_lines", "n_dropped", "kept_sha256") == want


def test_scored_documents(spark, sf0001, texts):
    tokens = {doc: [*words((text or "").translate(UPPER_TO_LOWER)), "\n"] for doc, text in texts.items()}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    counts = Counter(t for doc, found in tokens.items() if not held_out[doc] for t in found)
    total = sum(counts.values())
    got = rows(lm_score.scored_documents(spark, sf0001), "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    assert {doc: r[:-1] for doc, r in got.items()} == {
        doc: (held_out[doc], len(found), sum(t in counts for t in found), total) for doc, found in tokens.items()}
    assert {doc: r[-1] for doc, r in got.items()} == pytest.approx({
        doc: sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found) for doc, found in tokens.items()})
