"""Approximate summaries against their exact counterparts, within the stated bounds."""

from __future__ import annotations

from comparing import duck

from gradewell.plans import labels as lj
from gradewell.plans import text as tj


def test_approx_rank_within_bound(spark, folder):
    exact = {r.essay_id: r.rank for r in lj.percentile_rank(spark, folder).collect()}
    approx = lj.approx_rank_groups(spark, folder).collect()
    assert len(approx) == len(exact)
    assert max(abs(r.rank - exact[r.essay_id]) for r in approx) <= 0.01


def test_approx_quantiles_rank_error(spark, folder):
    graded = lj.read_graded(spark, folder).select("essay_set", "domain1_score").collect()
    for r in lj.approx_score_quantiles(spark, folder).collect():
        vals = [g.domain1_score for g in graded if g.essay_set == r.essay_set]
        n = len(vals)
        assert sum(v <= r.cut for v in vals) >= (r.q - 0.01) * n
        assert sum(v < r.cut for v in vals) <= (r.q + 0.01) * n


def test_approx_distinct_terms_within_five_percent(spark, folder):
    exact = {r[0]: r[1] for r in duck(folder).execute(tj.APPROX_DISTINCT_TERMS_SQL).fetchall()}
    for r in tj.approx_distinct_terms(spark, folder).collect():
        assert abs(r.n_terms - exact[r.essay_set]) <= 0.05 * exact[r.essay_set]
