"""Hashes of words and word runs, for operators that scan whole texts in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


class WordHashes(dict):
    """The 64-bit hash of each word, computed once; starts afresh when it holds very many."""

    most = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ascii_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z lower-cased; none for a null."""
    return (text or "").encode().lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit spread over the whole word."""
    values = (values ^ (values >> _HALF)) * _ODD
    return values ^ (values >> _HALF)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words; of a shorter text one for the whole, of none none."""
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1 if length else 0, length, np.uint64)
    for k in range(length):
        runs = mixed(runs + words[k:k + len(runs)])
    return runs
