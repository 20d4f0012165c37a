"""Token counts of every prefix against encoding each prefix with the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gradewell.llm import prefixes
from gradewell.llm.bpe import default_tokenizer, load_vocabulary
from gradewell.llm.prefixes import PrefixCounter, fitting_prefix, prefix_counts, token_counts, tokens_before


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def every_prefix(library, text: str | None) -> list[int]:
    cut = [(text or "")[:i] for i in range(1, len(text or "") + 1)]
    return [len(e.ids) for e in library.encode_batch(cut, add_special_tokens=False)]


def counted(counter: PrefixCounter, texts: list[str | None]) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for first, chars, counts, sizes, _ in counter.column_counts(pa.array(texts, pa.string())):
        for i, part in enumerate(np.split(counts, np.cumsum(sizes)[:-1])):
            assert len(out.setdefault(first + i, [])) == chars or len(sizes) > 1
            out[first + i] += part.tolist()
    return out


def made_up_texts(n: int, size: int) -> list[str]:
    """Random strings of the characters on which splitting depends."""
    rng = random.Random(3)
    parts = [*" '\n\t\r\x0b\x1c\x85\xa0　", *"stdmrevl" * 2, *"aB1٣²é漢!_-.\"", "<|endoftext|>", "  ", "'s", "'ll", "'re", "the", "ation", " an"]
    return ["".join(rng.choices(parts, k=rng.randrange(size))) for _ in range(n)]


def test_every_prefix_matches_the_library(library):
    texts = [*made_up_texts(600, 30), None, "", "x" * 300, "ab" * 200, " " * 200 + "a", "'l", "a" * 64, "a" * 65, "漢字" * 40]
    counter = PrefixCounter(load_vocabulary(default_tokenizer()))
    for _ in range(2):  # the second time from kept pieces
        assert counted(counter, texts) == {i: every_prefix(library, t) for i, t in enumerate(texts)}


def test_long_texts_are_cut_without_a_trace(library, monkeypatch):
    texts = made_up_texts(6, 600)
    monkeypatch.setattr(prefixes, "_PART", 64)
    got = counted(PrefixCounter(load_vocabulary(default_tokenizer())), texts)
    assert got == {i: every_prefix(library, t) for i, t in enumerate(texts)}


def test_truncation_and_budgets(spark, library):
    texts = [*made_up_texts(40, 60), None, "", "word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr("n", "text", "'kept' AS other", "n AS tokens")
    counts = prefix_counts(docs)
    assert counts.columns == ["first_char", "tokens", "last", "n", "other"]
    want = {i: [0, *every_prefix(library, t)] for i, t in enumerate(texts)}
    for chars in (0, 1, 7, 1000):
        assert {r.n: r.n_tokens for r in tokens_before(counts, chars).collect()} == {i: w[min(chars, len(w) - 1)] for i, w in want.items()}
    for budget in (0, 5, 1000):
        got = {r.n: r.n_chars for r in fitting_prefix(counts, ["n"], budget).collect()}
        assert got == {i: max(k for k, c in enumerate(w) if c <= budget) for i, w in want.items()}
    assert prefix_counts(docs.limit(0)).count() == 0


def test_questions_about_texts_in_parts(spark):
    """Two made-up rows of counts for one text, as a long text gives."""
    parts = spark.createDataFrame([(1, 0, [1, 1, 2], False), (1, 3, [3, 3], True)], "n int, first_char long, tokens array<int>, last boolean")
    for chars, tokens in ((0, 0), (1, 1), (3, 2), (4, 3), (9, 3)):
        assert [r.n_tokens for r in tokens_before(parts, chars).collect()] == [tokens]
    assert [fitting_prefix(parts, ["n"], b).first().n_chars for b in (0, 1, 2, 3)] == [0, 2, 3, 5]


def test_token_counts(spark, small_folder, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(spark, small_folder).collect()}
    sizes = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert got == {i: (len(t.encode()), sizes[i], sizes[i] > 1024) for i, t in texts.items()}
