"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gradewell.llm import lexical
from gradewell.llm.lexical import Lists, rank_documents, ranked_benchmark_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def brute_force(docs: list[tuple[int | None, str | None]], queries: list[tuple], k: int) -> set[tuple]:
    bags = [(i, Counter(words_of(t))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    asked: dict = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(words_of(text))
    out = set()
    for q, terms in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in terms}
        scored = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n // max(total, 1)
            score = sum(weights[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score and i is not None:
                scored.append((-score, i))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_benchmark_of_a_folder(spark, small_folder):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_folder}/benchmark.parquet").collect()]
    assert rows(ranked_benchmark_documents(spark, small_folder)) == brute_force(docs, items, 50)


@pytest.fixture
def odd_tables():
    """Made-up words with ties, copies, upper case, other scripts, digits, a null id and texts without words."""
    rng = random.Random(4)
    vocabulary = [*(f"w{i}" for i in range(30)), "Été", "ÉTÉ", "ABC", "abc", "漢字", "x_y", "7"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(12)))) for i in range(300)]
    docs += [(300 + i, docs[i % 7][1]) for i in range(60)] + [(None, "w1 w2"), (400, None), (401, ""), (402, "--"), (403, "w3 " * 5000)]
    queries = [(q, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 9)))) for q in range(12)]
    queries += [(0, "w5 w6"), (1, queries[1][1]), (None, "w7"), (20, None), (21, "!"), (22, "never met")]
    return docs, queries


@pytest.mark.parametrize("block_bytes", [lexical.BLOCK_BYTES, 1000])
def test_odd_rows(spark, odd_tables, block_bytes):
    docs, queries = odd_tables
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rank", "2 AS score", "'x' AS item_id").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = rank_documents(table, asked, k=5, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == brute_force(docs, queries, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    text = "".join(random.Random(5).choices("ab é.", k=3000))
    import pyarrow as pa

    got = [p.data[s:e].tobytes().decode() for p in lexical.word_parts(pa.array([text, None, "c"]), 64) for s, e in zip(p.starts, p.ends)]
    assert got == [*WORD.findall(text), "c"]


def test_search_stops_early():
    """A list whose impacts fall steeply is not read to its end, and loses no tie."""
    count = 5000
    impact = np.concatenate([np.full(8, 1000), np.arange(count - 8)[::-1] // 100])
    lists = Lists(np.zeros(count, np.int64), np.arange(count), impact, count)
    found, scores = lists.best(np.array([0]), 5, 0)
    assert set(range(8)) <= set(found.tolist()) and len(found) < 100
    assert (scores == impact[found]).all()
    assert len(lists.best(np.array([0]), 5, 1001)[0]) == 0
