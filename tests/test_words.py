"""Words found in Python are those of the column expressions."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from gradewell.functions import text as tx
from gradewell.functions import words
from gradewell.operators.tokens import prompt_terms

#: Made-up texts with odd letters, marks, markers and white space.
TEXTS = [
    "", " ", "The CAT's hat, (well-known)!", "@PERSON1 met @@DR2 and a@b 'Élan' ΣΑΣ. x²y Ⅷ ½ 3rd", "a b c\x1cd​e\x0bf",
    "𝒜lpha 𐐀𐐁𐐂 naïve 漢字かな İstanbul ǅ été", "@CAPS@CAPS3 @MONTH@NUM", "“Recieve” teh [thing] / thing",
]


def test_words_match_the_column_expressions(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    t = F.col("t")
    got = df.select("t", tx.spelling_words(t), tx.normalize_tokens(tx.tokenize(tx.shrink_whitespace(t))), F.array(*tx.count_feature_columns(t).values())).collect()
    for text, spelled, tokens, counts in got:
        assert words.spelling_words(text) == spelled
        assert words.normalized_tokens(text) == tokens
        assert words.count_features(text) == counts


def test_fixes_keep_the_first_letters_case_and_all_else():
    assert words.apply_fixes("Teh @teh teh, TEH\n", {"teh": "the"}) == "The @teh the, The\n"


def test_words_of_a_batch_are_those_of_each_text():
    column = pa.array(["cut off", None, *TEXTS, "the  CAT's\thats"])[1:]
    found = words.words_of_chunks(column, words.normalized_tokens)
    assert found.to_pylist() == [words.normalized_tokens(text or "") for text in column.to_pylist()]
    assert words.words_of_chunks(column, words.written_words).to_pylist() == [words.written_words(text or "") for text in column.to_pylist()]
    assert words.words_of_chunks(pa.array([], pa.string()), words.written_words).to_pylist() == []


def test_terms_of_a_prompt_come_counted(spark):
    essays = [(i, i % 3 or None, text) for i, text in enumerate([*TEXTS, None, *TEXTS, "the THE The"])]
    df = spark.createDataFrame(essays, "essay_id long, essay_set int, essay string").coalesce(1)
    stops = spark.createDataFrame([("The", "default")], "word string, scope string")
    want = Counter((r[0], term) for r in df.select("essay_set", tx.letter_terms(F.col("essay"))).collect() for term in r[1] if len(term) > 1 and term != "the")
    got = prompt_terms(df, stops).collect()
    assert {(r.essay_set, r.term): r.n for r in got} == want and len(got) == len(want)
    assert prompt_terms(df.limit(0), stops).collect() == []
