"""Hand-written edge cases for the text expressions and label rules."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from gradewell.functions import text as tx
from gradewell.operators import labels
from gradewell.operators.rules import RuleIndex, apply_rules, load_rules


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_word_counts(spark):
    assert _one(spark, ["", " a  b ", "a b", None, "x　y z"], tx.nb_words) == [0, 2, 2, 0, 3]


def test_marker_counts(spark):
    cols = tx.count_feature_columns
    assert _one(spark, ["@PERSON1 @DRIVE @person"], lambda c: cols(c)["nb_person"]) == [2]
    assert _one(spark, ["@PERCENT1 of @NUM1"], lambda c: cols(c)["nb_percent"]) == [2]
    assert _one(spark, ["@LOCATION1/@CITY1 [@STATE1]"], lambda c: cols(c)["nb_location"]) == [3]


def test_blank_brackets(spark):
    assert _one(spark, ["a/(b)", "x\\y{z}[w]", None], tx.blank_brackets) == ["a  b ", "x y z  w ", None]


def test_strip_placeholders(spark):
    got = _one(
        spark,
        ["Dear @CAPS12, hi", "end @CAPS", "@EMAIL1", "@CAPS\nx", "@NUM@CAPS1x", "@CAPS\rx", None],
        tx.strip_placeholders,
    )
    assert got == ["Dear  2, hi", "end @CAPS", "@EMAIL1", "@CAPS\nx", " x", " x", None]


def test_shrink_whitespace(spark):
    assert _one(spark, ["  a \t\n b  c  ", ""], tx.shrink_whitespace) == ["a b c", ""]


def test_tokenize_and_normalize(spark):
    toks = _one(spark, ["(Hello), world!! -- it's @CAPS12, x2", None, "   "], tx.tokenize)
    assert toks[0] == ["(", "Hello", ")", ",", "world", "!", "!", "-", "-", "it's", "@", "CAPS12", ",", "x2"]
    assert toks[1] == [] and toks[2] == []
    norm = _one(spark, ["@CAPS12, 2 Ünïcode"], lambda c: tx.normalize_tokens(tx.tokenize(c)))
    assert norm == [["caps", "ünïcode"]]


def test_literal_rules_count_and_apply(spark):
    # Made-up rules for the test: a regex metacharacter and an overlapping pattern.
    rows = [("b_double", "  ", " "), ("a_dot", "a.", "A"), ("c_empty", "", "x")]
    table = spark.createDataFrame(rows, "rule string, pattern string, replacement string")
    texts = spark.createDataFrame([(1, "a.a.xa"), (2, "   "), (3, "ab"), (4, None)], "i int, essay string")
    got = apply_rules(texts, load_rules(table)).select("i", "hits", "ruled")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, "AAxa"), (2, 1, "  "), (3, 0, "ab"), (4, 0, None)]
    # One rule for each pass gives the same.
    assert sorted(apply_rules(texts, load_rules(table, 0)).collect()) == sorted(apply_rules(texts, load_rules(table)).collect())


def test_indexed_rules_equal_plain_replacement():
    """Made-up rules over few letters, so that replacements often make patterns of later rules."""
    rng = random.Random(2)

    def made_up(least: int, most: int) -> str:
        return "".join(rng.choices("ab é", k=rng.randint(least, most)))

    rules = [(made_up(1, 5), made_up(0, 4)) for _ in range(60)]
    texts = [made_up(0, 40) for _ in range(300)]
    ruled = list(texts)
    RuleIndex(rules).apply(ruled)
    assert RuleIndex(rules).count(texts).tolist() == [sum(t.count(p) for p, _ in rules) for t in texts]
    for pattern, replacement in rules:
        texts = [t.replace(pattern, replacement) for t in texts]
    assert ruled == texts


def test_normalize_scores_rules(spark):
    rows = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 3), (5, 2, 3), (6, 2, 3), (7, 3, 9)]
    df = spark.createDataFrame(rows, "essay_id long, essay_set int, domain1_score int")
    got = {r.essay_id: r.score for r in labels.normalize_scores(df).collect()}
    assert [got[i] for i in (1, 2, 3)] == [-1.0, 0.0, 1.0]
    assert [got[i] for i in (4, 5, 6, 7)] == [0.0, 0.0, 0.0, 0.0]


def test_rank_groups_seven_equal_grades(spark):
    df = spark.createDataFrame([(i, 1, 5) for i in range(1, 8)], "essay_id long, essay_set int, domain1_score int")
    got = [r.rank_group for r in labels.rank_groups(df, n_buckets=3).orderBy("essay_id").collect()]
    assert got == ["0", "1", "2", "2", "3", "4", "4"]


def test_ranks_exact_with_many_buckets(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.getrandbits(62), rnd.choice([1, 2]), rnd.randint(0, 4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "essay_id long, essay_set int, domain1_score int")
    got = {r.essay_id: r.rank for r in labels.percentile_rank(df, n_buckets=16).collect()}
    for s in (1, 2):
        grp = sorted((sc, i) for i, ss, sc in rows if ss == s)
        for k, (_sc, i) in enumerate(grp, 1):
            assert abs(got[i] - k / len(grp)) < 1e-12


def test_train_split_sizes(spark):
    for n, want in ((15, 10), (25, 18)):
        df = spark.createDataFrame([(i, 1, 1) for i in range(n)], "essay_id long, essay_set int, domain1_score int")
        assert labels.train_split(df).count() == want
        assert labels.holdout_split(df).count() == n - want


def test_current_essays_newest_wins_whole(spark):
    t0 = datetime.datetime(2026, 3, 1)
    t1 = datetime.datetime(2026, 4, 1)
    rows = [(1, 1, "old", 4, t0), (1, 1, "new", None, t1), (1, 1, "new", None, t1), (2, 9, None, 3, t0)]
    df = spark.createDataFrame(rows, "essay_id long, essay_set int, essay string, domain1_score int, received_at timestamp")
    got = {r.essay_id: (r.essay, r.domain1_score) for r in labels.current_essays(df).collect()}
    assert got == {1: ("new", None), 2: (None, 3)}
