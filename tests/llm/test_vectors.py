"""Near duplicates and top-k search among vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gradewell.llm import graph
from gradewell.llm.graph import connected_components
from gradewell.llm.topk import nearest_embeddings, top_inner_products
from gradewell.llm.vectors import link_vectors, linked_embeddings


def usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def brute_links(rows):
    rows = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if usable(v) and any(v) and label is not None]
    links = {i: {j for j, w, m in rows if j != i and m == label and len(w) == len(v) and v @ w >= 0.98} for i, v, label in rows}
    root = {}
    for i in sorted(links):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += links[j]
    return {i: len(n) for i, n in links.items()}, root


def odd_vectors():
    """Made-up vectors: near copies, other lengths, nulls and values that are no numbers."""
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + rng.standard_normal(16) * 0.08).tolist(), 1) for i in range(0, 300, 3)]
    rows += [(i, rng.standard_normal(16).tolist(), i % 2) for i in range(1, 300, 3)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1), (504, [None] * 16, 1), (505, centre.tolist(), None)]
    rows += [(506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1), (508, [float("inf"), 1.0], 1), (-5, (centre * 7).tolist(), 1)]
    return rows


@pytest.mark.parametrize("block_rows", [2048, 30])
def test_links_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(graph.block_pairs, "__defaults__", (block_rows,))
    rows = odd_vectors()
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links, root = brute_links(rows)
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert 0.99 * sum(links.values()) <= found <= sum(links.values())
    for i, r in got.items():
        assert r.component_id == root.get(i, i)
        assert r.kept == (r.component_id == i)


def test_links_of_embeddings(spark, small_folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small_folder}/embeddings.parquet").collect()]
    links, root = brute_links(rows)
    got = linked_embeddings(spark, small_folder).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (links.get(i, 0), root.get(i, i)) for i, _, _ in rows}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
    assert connected_components(links.limit(0)).count() == 0


def brute_top(rows, queries, k):
    ints = {i: [math.floor(256 * x) for x in v] for i, v in rows if usable(v)}
    for q in queries:
        if q in ints:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q and len(v) == len(ints[q]))
            yield from ((q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1))


def test_top_k_matches_brute_force(spark, small_folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, small_folder).collect()} == set(brute_top(rows, [i for i, _ in rows if i % 50 == 0], 5))


def test_top_k_of_odd_vectors(spark):
    rows = [(i, v) for i, v, _ in odd_vectors()] + [(600 + i, [1.0] * 16) for i in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_inner_products(table, table, k=3).collect()}
    assert got == set(brute_top(rows, [i for i, _ in rows], 3))
    assert top_inner_products(table.limit(0), table).count() == 0


def test_search_sends_no_vectors_through_the_driver(spark):
    """Gathered vectors are few rows of any size, so a small row count must not make them a broadcast."""
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, rng.standard_normal(8).tolist()) for i in range(60)], "vec_id long, embedding array<double>")
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), k=3)
    assert found.count() == 6
    assert "BroadcastExchange" not in found._jdf.queryExecution().toString()
