"""Numerics against NumPy: moments, ridge, inflation factors, correlations and the SVR objective."""

from __future__ import annotations

import numpy as np
import pytest

from gradewell.operators import regression
from gradewell.operators.moments import moments


def _matrix(spark, x, y, groups=None):
    rows = [
        (int(groups[i]) if groups is not None else 0, [float(v) for v in x[i]], float(y[i]))
        for i in range(len(y))
    ]
    return spark.createDataFrame(rows, "essay_set int, features array<double>, score double")


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    n, p = 300, 5
    x = rng.normal(size=(n, p)) * [1, 10, 100, 0.1, 1] + [0, 5, 500, 0, 2]
    x[:, 4] = 2 * x[:, 0] + 3 * x[:, 1]  # an exact combination
    y = x[:, 0] - 0.01 * x[:, 2] + rng.normal(size=n)
    g = rng.integers(1, 4, size=n)
    return x, y, g


def test_ridge_matches_closed_form(spark, data):
    x, y, g = data
    m = moments(_matrix(spark, x, y), "features", "score")[0]
    fit = regression.ridge_from_moments(m, 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    assert np.allclose(fit.weights, w, atol=1e-9)
    assert abs(fit.intercept - (y.mean() - x.mean(0) @ w)) < 1e-9


def test_grouped_ridge_and_constant_feature(spark, data):
    x, y, g = data
    x = x.copy()
    x[:, 3] = 7.0  # constant: its weight must be 0
    per = moments(_matrix(spark, x, y, g), "features", "score", "essay_set")
    assert sorted(per) == [1, 2, 3]
    for s, m in per.items():
        fit = regression.ridge_from_moments(m, 1.0)
        assert fit.weights[3] == 0.0
        mask = g == s
        xs, ys = x[mask], y[mask]
        xc, yc = xs - xs.mean(0), ys - ys.mean()
        keep = [0, 1, 2, 4]
        w = np.linalg.solve(xc[:, keep].T @ xc[:, keep] + np.eye(4), xc[:, keep].T @ yc)
        assert np.allclose(fit.weights[keep], w, atol=1e-8)


def _irls(x, y, c, iters=3000):
    xt = np.column_stack([np.ones(len(y)), x])
    th = np.zeros(xt.shape[1])
    for _ in range(iters):
        w = 1 / np.maximum(np.abs(y - xt @ th), 1e-9)
        th = np.linalg.solve(np.eye(xt.shape[1]) + c * (xt * w[:, None]).T @ xt, c * (xt * w[:, None]).T @ y)
    return 0.5 * th @ th + c * np.abs(y - xt @ th).sum()


def test_svr_objective_near_minimum(spark, data):
    x, y, _g = data
    x = x[:, :4]
    fits = regression.fit_linear_svr(_matrix(spark, x, y), [0.01, 1.0, 100.0])
    xt = np.column_stack([np.ones(len(y)), x])
    for c, m in fits.items():
        th = np.concatenate([[m.intercept], m.weights])
        j = 0.5 * th @ th + c * np.abs(y - xt @ th).sum()
        assert abs(j - m.info["objective"]) / j < 1e-9
        assert j <= _irls(x, y, c) * 1.001
        assert m.info["converged"] and m.info["gap"] <= 1e-6


def test_two_level_vector_sum_matches_numpy(spark):
    from gradewell.operators.moments import sum_vectors

    # Made-up partial vectors for the test: two keys spread over ten partitions.
    rng = np.random.default_rng(4)
    rows = [(int(k), [float(x) for x in rng.normal(size=5)]) for k in rng.integers(0, 2, size=40)]
    partial = spark.createDataFrame(rows, "_g long, _v array<double>").repartition(10)
    for fan_in in (2, 64):
        got = {r["_g"]: np.asarray(r["_s"]) for r in sum_vectors(partial, ["_g"], 10, fan_in=fan_in).collect()}
        for k in (0, 1):
            want = np.sum([v for g, v in rows if g == k], axis=0)
            assert np.allclose(got[k], want, rtol=0, atol=1e-12)
    total = sum_vectors(partial, [], 10, fan_in=2).collect()[0]["_s"]
    assert np.allclose(total, np.sum([v for _g, v in rows], axis=0), rtol=0, atol=1e-12)


def test_experiments_fit_only_missing_models(spark, small_folder, monkeypatch):
    """The log keeps its rows, gets one row per missing model, and a second run fits nothing."""
    from gradewell.plans import models

    logged = {r.model for r in spark.read.parquet(f"{small_folder}/model_runs.parquet").collect()}
    for job, names in ((models.svr_experiments, {f"SVM_glove_{models.c_label(c)}" for c in models.SVR_CS}), (models.ridge_experiments, {"LR_glove", *(f"LR_glove_{s}" for s in range(1, 9))})):
        first = sorted(job(spark, small_folder).collect())
        assert {r.model for r in first} == logged | names
        with monkeypatch.context() as m:
            m.setattr(models, "fit_ridge_models", None)
            m.setattr(models.regression, "fit_linear_svr", None)
            assert sorted(job(spark, small_folder).collect()) == first
