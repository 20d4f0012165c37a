"""Round trips of the text formats and multi-batch streams against their batch results."""

from __future__ import annotations

import datetime
import os
import tempfile
from gradewell.sources.tables import ESSAY_SCHEMA


def _essays(spark):
    # Made-up deliveries for the test: curly quotes, tabs, CRLF, a repeat, a late older row.
    t = datetime.datetime
    rows = [
        (1, 1, "café “q” a\tb", 2, 2, None, 4, None, t(2026, 3, 1, 10, 0, 0, 123456)),
        (1, 1, "line1\r\nline2\n\nend", 2, 3, None, 5, None, t(2026, 4, 1)),
        (2, 2, "", None, None, None, None, None, t(2026, 3, 2)),
        (3, 9, None, 1, 1, None, 2, 1, t(2026, 3, 3)),
        (3, 9, None, 1, 1, None, 2, 1, t(2026, 3, 3)),
        (4, 1, 'He said ""hi"" —ok', 3, 3, 6, 6, None, t(2026, 2, 1)),
        (5, 3, "\n", 0, 1, None, 1, None, t(2026, 2, 2)),
        (6, 3, "  padded\u00a0 ", 1, 1, None, 1, None, t(2026, 2, 3)),
    ]
    return spark.createDataFrame(rows, ESSAY_SCHEMA)


def test_training_set_export_round_trip(spark, small_folder):
    from gradewell.plans import features as fj

    matrix = fj.glove_design_matrix(spark, small_folder)
    back = fj.export_training_sets(spark, small_folder, os.path.join(tempfile.mkdtemp(prefix="sets-"), "out"))
    assert back.exceptAll(matrix).count() == 0 and matrix.exceptAll(back).count() == 0
