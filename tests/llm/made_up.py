"""Made-up documents for the text operators: random words, copies, near copies and odd rows."""

from __future__ import annotations

import random

LONG = 3_000


def documents(seed: int = 5, n: int = 60) -> list[tuple]:
    """(doc_id, text) rows: plain texts, copies, near copies, shared passages and odd texts."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeéß漢") for _ in range(r.randint(1, 7))) for _ in range(400)]

    def prose(words: int) -> str:
        return "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(words))

    passage, base = prose(70), prose(150)
    texts = [prose(r.randint(5, 200)) for _ in range(n)]
    texts += [f"{prose(40)}\n{passage}\n{prose(30)}" for _ in range(12)]
    for edits in (0, 0, 1, 2, 4, 6, 9, 14):
        words = base.split(" ")
        for _ in range(edits):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "\n\n", "one", "One two three", "one TWO three", "same " * 50, prose(LONG), base.upper()]
    return list(enumerate(texts))
