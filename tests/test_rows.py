"""Words are looked up inside each text's row, whatever its key and however the tables are cut."""

from __future__ import annotations

from gradewell.operators import tokens


def test_prepared_tokens_are_those_of_the_joined_tables(spark):
    texts = [(1, "The Boats were  sailing, sailing!"), (2, None), (3, "were THE"), (4, "Élan boats-boats")]
    essays = spark.createDataFrame(texts, "essay_id long, essay string")
    lemmas = spark.createDataFrame([("boats", "boat"), ("were", "be"), ("sailing", "sail")], "form string, lemma string")
    stops = spark.createDataFrame([("the", "default"), ("Be", "default"), ("sail", "other")], "word string, scope string")
    got = {r.essay_id: r.tokens for r in tokens.prepare_tokens(essays, lemmas, stops).collect()}
    assert got == {1: ["boat", "sail", "sail"], 2: [], 3: [], 4: ["élan", "boatsboats"]}
    assert got == {r.essay_id: r.tokens for r in tokens.prepare_tokens(essays, lemmas, stops, table_limit=0).collect()}
