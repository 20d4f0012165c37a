"""Plan shape: text features stay in the JVM, and no window runs over a whole prompt."""

from __future__ import annotations

from gradewell.operators import labels as lo
from gradewell.plans import labels as lj
from gradewell.plans import text as tj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_features_have_no_python(spark, small_folder):
    for job in (tj.count_features, tj.strip_placeholders, tj.tokenize, tj.normalize_tokens):
        plan = _plan(job(spark, small_folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_rows_combine_map_side(spark, small_folder):
    plan = _plan(lj.read_current(spark, small_folder))
    assert "partial_max" in plan


def test_rank_window_is_bucketed(spark, small_folder):
    plan = _plan(lo.percentile_rank(lj.read_graded(spark, small_folder)))
    assert "_bucket" in plan
    assert "CartesianProduct" not in plan


def test_label_jobs_read_the_stored_labels(spark, small_folder):
    plan = _plan(lj.percentile_rank(spark, small_folder))
    assert "Exchange" not in plan and "Window" not in plan
