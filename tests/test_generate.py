"""Texts drawn from a character model that is cut into blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradewell.operators.generate import char_model, generate_essays


@pytest.fixture(scope="module")
def model(spark):
    # Made-up texts for the test.
    return char_model(spark.createDataFrame([("the cat sat on the mat and the hat",), ("abc",), ("abcd",), ("",), (None,)], "essay string")).checkpoint()


def drawn(spark, model, **options) -> list[str]:
    rows = generate_essays(spark, model, 3, passages=2, passage_chars=6, **options).orderBy("essay_index").collect()
    assert [r.essay_index for r in rows] == [0, 1, 2]
    return [r.essay for r in rows]


def test_order_of_model_rows_is_ignored(spark, model):
    assert model.agg(F.sum("n")).first()[0] == 32
    assert drawn(spark, model) == drawn(spark, model.orderBy(F.desc("next_char")).repartition(5))


def test_every_step_is_in_the_model(spark, model):
    """Also when nearly every step leads to another block."""
    steps = {r.context + r.next_char for r in model.collect()}
    contexts = {s[:3] for s in steps}
    for essay in drawn(spark, model, block_rows=8):
        at = 0
        while at < len(essay):  # passages hold spaces themselves, so follow the steps
            size = 3
            assert essay[at : at + 3] in contexts
            while size < 9 and essay[at + size - 3 : at + size + 1] in steps:
                size += 1
            assert size == 9 or essay[at + size - 3 : at + size] not in contexts
            at += size + 1


def test_an_empty_model_gives_empty_texts(spark, model):
    assert drawn(spark, model.limit(0)) == ["", "", ""]
