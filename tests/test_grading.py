"""Grades of waiting essays against ridge fits by NumPy on the stored design matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewell.plans.features import read_glove_matrix
from gradewell.plans.labels import read_current
from gradewell.plans.models import grade_essays, prompt_models


def test_waiting_essays_are_graded_like_the_corpus(spark, small_folder):
    """Essays of the corpus, handed in again as waiting ones, get their own prompt's prediction."""
    rows = read_glove_matrix(spark, small_folder).collect()
    want = {}
    for prompt in {r.essay_set for r in rows}:
        own = [r for r in rows if r.essay_set == prompt]
        train = [r for r in own if r.split == "train"]
        if not train:
            continue
        x, y = np.array([r.features for r in train]), np.array([r.score for r in train])
        centred = x - x.mean(0)
        w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
        want |= {r.essay_id: float(y.mean() + (np.array(r.features) - x.mean(0)) @ w) for r in own}
    columns = ["essay_id", "essay_set", "essay", "received_at"]
    current = read_current(spark, small_folder, columns).select(columns)
    waiting = current.filter(F.col("essay_id").isin(list(want)))
    unknown = waiting.limit(1).withColumn("essay_id", F.lit(-1).cast("long")).withColumn("essay_set", F.lit(99))
    graded = grade_essays(spark, small_folder, prompt_models(spark, small_folder), waiting.unionByName(unknown)).collect()
    got = {r.essay_id: r.predicted_score for r in graded}
    assert len(graded) == len(want) + 1 and got.pop(-1) is None
    assert got == pytest.approx(want, abs=1e-6)
