"""Held-out grades, growing training sets and left-out prompts against fits by NumPy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from comparing import rows_of_spark

from gradewell.operators import labels
from gradewell.plans import models, trust


def _hash(essay_id: int) -> int:
    return int(hashlib.md5(f"42:{essay_id}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def rows():
    """Made-up design rows: prompt 1 has many essays, 2 some, 3 one, 9 is unknown; the first feature is the prompt."""
    rng = np.random.default_rng(5)
    out = []
    for essay_id in range(1, 402):
        prompt = 3 if essay_id == 401 else 9 if essay_id > 395 else 2 if essay_id > 300 else 1
        x = [float(prompt), *map(float, rng.normal(size=3) * [1, 20, 0.1])]
        out.append((essay_id, prompt, "train" if essay_id % 4 else "test", x, x[1] + 0.02 * x[2] + float(rng.normal()) / 3))
    return out


@pytest.fixture(scope="module")
def matrix(spark, rows):
    return spark.createDataFrame(rows, "essay_id long, essay_set int, split string, features array<double>, score double").repartition(5)


def _fit(rows, first=0):
    x, y = np.array([r[3][first:] for r in rows]), np.array([r[4] for r in rows])
    w = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(x.shape[1]), (x - x.mean(0)).T @ (y - y.mean()))
    return lambda r: y.mean() + (np.array(r[3][first:]) - x.mean(0)) @ w


def _mse(model, rows):
    return float(np.mean([(model(r) - r[4]) ** 2 for r in rows]))


def test_no_essay_is_in_the_fit_that_judges_it(spark, rows, matrix):
    scales = spark.createDataFrame([(s, 5.0, 2.0, 1, 9) for s in (1, 2, 3)], "essay_set int, mean_grade double, sd_grade double, min_grade int, max_grade int")
    got = {r.essay_id: r.model_grade for r in trust.held_out_grades(matrix, scales).collect()}
    want = {}
    for prompt in (1, 2):
        own = [r for r in rows if r[1] == prompt]
        for fold in range(5):
            model = _fit([r for r in own if _hash(r[0]) % 5 != fold])
            want |= {r[0]: min(max(math.floor(5 + 2 * model(r) + 0.5), 1), 9) for r in own if _hash(r[0]) % 5 == fold}
    assert got == want


def test_training_sets_double_and_hold_the_smaller_ones(rows, matrix):
    got = {(p, n): (train, test) for p, n, train, test in trust.errors_of_sizes(matrix)}
    want = {}
    for prompt in (1, 2, 3):
        train = sorted((r for r in rows if r[1] == prompt and r[2] == "train"), key=lambda r: (_hash(r[0]), r[0]))
        test = [r for r in rows if r[1] == prompt and r[2] == "test"]
        for size in [s for s in (50, 100, 200, 400) if s < len(train)] + [len(train)]:
            model = _fit(train[:size])
            want[prompt, size] = _mse(model, train[:size]), _mse(model, test) if test else None
    assert got.keys() == want.keys() and {n for p, n in got if p == 1} == {50, 100, 200, 225}
    for key, errors in want.items():
        assert got[key] == pytest.approx(errors, abs=1e-9)


def test_a_prompt_never_influences_its_own_errors(rows, matrix):
    got = {r.essay_set: r for r in trust.errors_without_prompt(matrix).collect()}
    assert set(got) == {1, 2, 3}
    for prompt, r in got.items():
        own = [x for x in rows if x[1] == prompt]
        model = _fit([x for x in rows if x[1] in (1, 2, 3) and x[1] != prompt], first=1)
        assert r.n == len(own) and r.mse == pytest.approx(_mse(model, own))
        assert r.mae == pytest.approx(np.mean([abs(model(x) - x[4]) for x in own]))
        assert r.r is None if len(own) == 1 else r.r == pytest.approx(np.corrcoef([model(x) for x in own], [x[4] for x in own])[0, 1])


def test_one_prompt_alone_and_no_rows(matrix):
    assert trust.errors_without_prompt(matrix.filter("essay_set = 1")).count() == 0
    assert trust.errors_of_sizes(matrix.limit(0)) == []


def test_review_list_and_sizes_of_the_corpus(spark, small_folder):
    listed = rows_of_spark(trust.audit_grades(spark, small_folder))
    for prompt in {r[1] for r in listed}:
        own = sorted((r for r in listed if r[1] == prompt), key=lambda r: r[5])
        assert [r[5] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-abs(r[4]), r[0]))
    assert all(r[4] == r[3] - r[2] for r in listed)
    whole = {r.model: r for r in models.regression_errors(spark, small_folder).filter("split = 'train'").collect()}
    for prompt in {r.essay_set for r in trust.errors_by_training_size(spark, small_folder).collect()}:
        last = max((r for r in trust.errors_by_training_size(spark, small_folder).collect() if r.essay_set == prompt), key=lambda r: r.size)
        assert last.size == whole[f"LR_glove_{prompt}"].n
        assert last.train_error == pytest.approx(whole[f"LR_glove_{prompt}"].mse, abs=1e-6)
    assert trust.unseen_prompt_errors(spark, small_folder).count() > 1


def test_positions_follow_the_hash(spark):
    ids = spark.range(1, 500).selectExpr("id AS essay_id", "CAST(id % 2 AS int) AS essay_set")
    got = {r.essay_id: r.position for r in labels.hash_positions(ids, bucket_bits=3).collect()}
    for group in (0, 1):
        own = sorted((i for i in range(1, 500) if i % 2 == group), key=lambda i: (_hash(i), i))
        assert [got[i] for i in own] == list(range(1, len(own) + 1))
