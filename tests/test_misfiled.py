"""Suggested prompts against word counts in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from gradewell.plans.misfiled import find_misfiled_essays, likely_prompts, word_fits


def test_words_suggest_the_prompt(spark):
    """Made-up tokens: repeats, an unknown word, a tie, no words at all."""
    graded = [(1, ["sea", "boat", "sea"]), (1, ["wind"]), (4, ["bike", "road", "wind"]), (7, None), (7, ["sea", "boat", "sea", "wind"])]
    essays = {10: ["sea", "sea", "boat"], 11: ["bike", "never"], 12: ["never"], 13: [], 14: ["wind", "bike", "road", "bike"]}
    prompts, fits = word_fits(spark.createDataFrame(graded, "essay_set int, tokens array<string>"))
    table = spark.createDataFrame(list(essays.items()), "essay_id long, tokens array<string>")
    got = {r.essay_id: (r.likely_set, r.lead) for r in likely_prompts(table, prompts, fits).collect()}

    counts = {s: Counter(w for g, ws in graded if g == s for w in ws or []) for s in (1, 4, 7)}
    vocabulary = set().union(*counts.values())
    want = {}
    for i, words in essays.items():
        known = [w for w in words if w in vocabulary]
        if known:
            fit = sorted((-sum(math.log((c[w] + 1) / (c.total() + len(vocabulary))) for w in known), s) for s, c in counts.items())
            want[i] = fit[0][1], pytest.approx(fit[1][0] - fit[0][0], abs=1e-9)
    assert got == want and got[10][0] == 1 and got[11][0] == 4

    alone, fits = word_fits(spark.createDataFrame(graded[:2], "essay_set int, tokens array<string>"))
    assert {r.lead for r in likely_prompts(table, alone, fits).collect()} == {None}


def test_every_waiting_essay_has_a_row(spark, small_folder):
    rows = find_misfiled_essays(spark, small_folder).collect()
    waiting = {r.essay_id: r.essay_set for r in spark.read.parquet(f"{small_folder}/pending_essays.parquet").collect()}
    assert {r.essay_id: r.essay_set for r in rows if r.source == "pending"} == waiting
    assert len({(r.source, r.essay_id) for r in rows}) == len(rows)
    assert all(r.misfiled == (r.likely_set != r.essay_set) for r in rows if r.likely_set is not None)
    assert all(r.essay_set not in range(1, 9) for r in rows if r.source == "corpus")


def test_graded_texts_are_counted_in_one_pass(spark):
    """Made-up tokens; two tables of essays are judged by the same counts."""
    passed = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    kinds = "essay_set int, tokens array<string>"
    graded = spark.createDataFrame([(1, ["sea", "boat"]), (4, ["bike"]), (7, None)], kinds).mapInArrow(watch, kinds)
    prompts, fits = word_fits(graded)
    assert prompts == [1, 4, 7]
    for word, prompt in (("boat", 1), ("bike", 4)):
        essays = spark.createDataFrame([(10, [word])], "essay_id long, tokens array<string>")
        assert [r.likely_set for r in likely_prompts(essays, prompts, fits).collect()] == [prompt]
    assert passed.value == 3
