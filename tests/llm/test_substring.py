"""Repeated word sequences against a plain search over all windows."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from gradewell.llm.substring import remove_repeats, remove_repeats_digest, repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = len(w), len(gone), kept
    return out


def test_matches_plain_search(spark, invented_texts):
    rows = [((i * 7919) % 1009, t) for i, t in enumerate(invented_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == brute(rows, 13)
    assert sum(r[1] for r in got.values()) > 1000


def test_spans_are_long_paths_to_their_source(spark):
    passage = " ".join(f"p{i}" for i in range(500))
    docs = spark.createDataFrame([(1, f"one two {passage}"), (5, f"{passage} tail"), (9, f"a b c {passage}")], "doc_id long, text string")
    spans = {r["_id"]: (r.starts, r.lengths, r.sources, r.source_starts) for r in repeated_spans(docs).collect()}
    assert spans == {5: ([0], [500], [1], [2]), 9: ([3], [500], [1], [2])}


def test_repeated_ids_null_ids_and_empty_table(spark):
    text = " ".join(f"t{i}" for i in range(20))
    docs = spark.createDataFrame([(3, text), (3, text), (3, "short"), (None, text), (4, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (3, 0), (4, 20)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_digest_over_documents(spark, small_folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in brute(rows, 13).items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats_digest(spark, small_folder).collect()}
    assert got == want
