"""Texts for the corpus operators' tests; all are made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Made-up odd texts: null, empty, white space of several kinds, one long run, other scripts.
ODD_TEXTS = [None, "", "   ", "\n\t \x0b", "word", "a\xa0b c d", "x" * 50_000, "ж" * 300 + " 漢字 😀 end", "tab\tsep\r\nline " * 40]


@pytest.fixture(scope="session")
def invented_texts():
    """Texts over a small vocabulary with shared passages, copies and near copies."""
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocab) for _ in range(60)]
    texts: list[str | None] = list(ODD_TEXTS)
    for i in range(150):
        words = [rng.choice(vocab) for _ in range(rng.choice([3, 12, 13, 14, 40, 200]))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(20) : rng.randrange(30, 61)]
        if i % 5 == 0:
            words += words[:20] + words[:20]
        texts.append(" ".join(words))
        if i % 7 == 0:
            texts.append(texts[-1])
        if i % 4 == 0 and len(words) > 30:
            near = list(words)
            near[rng.randrange(len(near))] = "Edited"
            texts.append("  ".join(near))
    return texts
