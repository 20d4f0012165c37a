"""Reports, stored logs and curves, penalty tuning and agreement with raters, on small data."""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest

from gradewell.operators import labels
from gradewell.plans import models
from gradewell.plans.features import read_glove_matrix
from gradewell.plans.labels import read_graded


def test_penalties_against_plain_cross_validation(spark, small_folder):
    matrix = read_glove_matrix(spark, small_folder).withColumn("fold", labels.split_hash() % 5).filter("essay_set = 2")
    local = matrix.filter("split = 'train'").toPandas()
    x, y, fold = np.array(local.features.tolist()), local.score.to_numpy(), local.fold.to_numpy()
    want = 0.0
    for f in set(fold):
        a, b = x[fold != f], y[fold != f]
        w = np.linalg.solve((a - a.mean(0)).T @ (a - a.mean(0)) + 100 * np.eye(a.shape[1]), (a - a.mean(0)).T @ (b - b.mean()))
        want += ((y[fold == f] - b.mean() - (x[fold == f] - a.mean(0)) @ w) ** 2).sum() / len(y)
    rows = models.tune_ridge_penalty(spark, small_folder).filter("essay_set = 2").collect()
    assert math.isclose(next(r.cv_error for r in rows if r.alpha == 100), want, rel_tol=1e-6)
    least = min(r.cv_error for r in rows)
    assert [r.alpha for r in rows if r.chosen] == [max(r.alpha for r in rows if r.cv_error <= least + 1e-9)]
    errors = models.regression_errors(spark, small_folder).filter("model = 'LR_glove_2' AND split = 'test'").first()
    assert math.isclose(next(r.test_error for r in rows if r.alpha == 1), errors.mse, rel_tol=1e-6)
