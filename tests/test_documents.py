"""Document vectors added up in the row: against plain sums, for one and several blocks of the word table."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gradewell.operators import documents, embeddings
from gradewell.plans import features


@pytest.mark.parametrize("block_bytes", [documents.BLOCK_BYTES, 100])
def test_sums_and_means(spark, block_bytes):
    # Made-up words for the test.
    vectors = spark.createDataFrame([("go", [1.0, 2.0]), ("cat", [0.5, 0.0]), ("the", [9.0, 9.0]), ("none", [0.0, 0.0])], "word string, vector array<float>")
    lemmas = spark.createDataFrame([("went", "go"), ("cats", "cat"), ("none", "nothing"), ("thee", "the")], "form string, lemma string")
    stops = spark.createDataFrame([("The", "default"), ("go", "cloud"), ("a", "default")], "word string, scope string")
    essays = [(1, ["the", "cats", "went", "went", "zzz"]), (2, []), (3, None), (4, ["a", "thee"]), (5, ["none", "cat"]), (6, ["zzz"])]
    arrays = spark.createDataFrame([(i, t, "kept") for i, t in essays], "essay_id long, tokens array<string>, other string").repartition(3)
    sums = documents.document_sums(arrays, documents.token_table(vectors, lemmas), 2, block_bytes)
    assert {r.essay_id: (r.other, r.vector, r.n_tokens) for r in sums.collect()} == {
        1: ("kept", [11.5, 13.0], 5), 2: ("kept", [0.0, 0.0], 0), 3: ("kept", [0.0, 0.0], 0), 4: ("kept", [9.0, 9.0], 2), 5: ("kept", [0.5, 0.0], 2), 6: ("kept", [0.0, 0.0], 1),
    }
    means = documents.document_means(documents.document_sums(arrays, documents.token_table(vectors, lemmas, stops), 2, block_bytes))
    assert {r.essay_id: r.vector for r in means.collect()} == {1: [0.625, 1.0], 2: [0.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 0.0], 5: [0.25, 0.0], 6: [0.0, 0.0]}


def test_no_row_per_token_is_shuffled(spark, small_folder):
    plan = features.sum_document_vectors(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan


def test_texts_become_vectors_in_one_python_pass(spark, small_folder):
    corpus = spark.createDataFrame([(1, "The cat's hat."), (2, None)], "essay_id long, essay string")
    sums = features.pretrained_sums(spark, small_folder, corpus)
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sums.columns == ["essay_id", "vector"] and sums.count() == 2


def test_vectors_are_gathered_in_small_pieces():
    """Made-up words, 100,000 of them in the batch, whose vectors would take 20 MB at once."""
    table = pa.array([f"w{i}" for i in range(50)]), np.arange(51 * 50, dtype=np.float32).reshape(51, 50), np.zeros(51, bool)
    add = documents._add_block(SimpleNamespace(value=table), 50).start()
    tokens = pa.array([[f"w{i % 50}" for i in range(1000)]] * 100)
    tracemalloc.start()
    try:
        found = add({"tokens": tokens})
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["_sum"].to_pylist() == [(20 * table[1][:50].sum(0)).tolist()] * 100
    assert peak < 10_000_000, peak


def test_tokens_are_counted_inside_their_row(spark):
    # Made-up tokens for the test.
    essays = [(1, ["sea", None, "boat", "sea"]), (2, []), (3, None), (4, ["sea"])]
    counts = embeddings.token_counts(spark.createDataFrame(essays, "essay_id long, tokens array<string>").coalesce(1))
    assert sorted(map(tuple, counts.collect())) == [(1, "boat", 1), (1, "sea", 2), (4, "sea", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
