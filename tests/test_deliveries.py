"""Rows left out of the labels keep their columns and name the reason."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from gradewell.operators import labels


def test_every_row_left_out_has_its_reason(spark, monkeypatch):
    """Made-up deliveries: later versions, copies over several blocks, unknown prompts, missing grades, ids and times."""
    monkeypatch.setattr(labels, "COPY_BLOCK", 2)
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [
        (1, 1, "a", 5, old), (1, 1, "b", 5, new), (1, 1, None, None, None),
        *[(2, 2, "c", 4, new)] * 5,
        (3, 9, "d", 4, old), (4, None, "e", 4, old), (5, 3, "f", None, old),
        *[(None, 1, "g", 2, None)] * 2,
    ]
    essays = spark.createDataFrame(rows, "essay_id long, essay_set int, essay string, domain1_score int, received_at timestamp")
    got = Counter((*r[:5], r.outcome) for r in labels.left_out_deliveries(essays).collect())
    assert got == Counter({
        (*rows[0], "superseded"): 1, (*rows[2], "superseded"): 1, (*rows[3], "repeat"): 4,
        (*rows[8], "unknown_prompt"): 1, (*rows[9], "unknown_prompt"): 1, (*rows[10], "ungraded"): 1, (*rows[11], "repeat"): 1,
    })
    assert labels.left_out_deliveries(essays.limit(0)).count() == 0
