"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradewell.llm import graph
from gradewell.llm.minhash import document_groups, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    root: dict[int, int] = {}
    for i in sorted(sets):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j in root:
                continue
            root[j] = i
            near = set().union(*(holders[x] for x in sets[j])) if sets[j] else set()
            todo += [k for k in near if k not in root and 100 * len(sets[j] & sets[k]) >= 75 * len(sets[j] | sets[k])]
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("block_rows", [2048, 4])
def test_groups_match_all_pairs(spark, monkeypatch, invented_texts, block_rows):
    monkeypatch.setattr(graph.block_pairs, "__defaults__", (block_rows,))
    words = invented_texts[-1].split() * 3
    chain = [" ".join(words[i : i + 100]) for i in range(0, 60, 6)]  # each links with the next, few with others
    rows = [((i * 31) % 997, t) for i, t in enumerate([*invented_texts, *chain, "One two", "one  TWO", "two one"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()} == brute(rows)


def test_groups_of_documents(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in document_groups(spark, folder).collect()} == brute(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "x y z"), (9, "x y z"), (7, "a b c"), (None, "a b c"), (8, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, None), (5, 5), (5, 5), (7, 5), (8, 8), (9, 5)]
    assert near_duplicates(docs.limit(0)).count() == 0
