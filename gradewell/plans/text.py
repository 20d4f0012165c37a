"""Text jobs: count features, cleaning, tokens, spelling, the corrected corpus and term reports.

The corrected corpus is the expensive stage (spelling correction over the
whole corpus); it is stored under the shared checkpoint folder and reused by
every later job while its inputs and parameters are unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.functions import text as tx
from gradewell.functions import words
from gradewell.operators import explore, labels, spelling, tokens
from gradewell.operators.passes import in_one_pass
from gradewell.operators.rules import load_rules, rule_steps
from gradewell.plans.labels import CURRENT_ESSAYS_SQL, GRADED_SQL, PREPARE_LABELS_SQL, read_current, read_labels
from gradewell.session import checkpoint_root
from gradewell.sources.stages import stored_stage
from gradewell.sources.tables import Tables

# Whitespace as a DuckDB (RE2) character class, the same set as the Spark one.
DUCK_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TEXT_COLUMNS = ["essay_set", "essay"]
DUCK_CURRENT_TEXT = f"SELECT essay_id, essay FROM ({CURRENT_ESSAYS_SQL}) c"


def _duck_literal_count(col: str, lit: str) -> str:
    q = lit.replace("'", "''")
    return f"CAST((length({col}) - length(replace({col}, '{q}', ''))) / length('{q}') AS INTEGER)"


def count_features(spark: SparkSession, folder: str) -> DataFrame:
    """Word count and the eight marker counts of every current essay's raw text."""
    current = read_current(spark, folder, TEXT_COLUMNS)
    return current.select("essay_id", *[c.alias(n) for n, c in tx.count_feature_columns(F.col("essay")).items()])


def _count_features_sql(source: str) -> str:
    cols = [f"CAST(len(regexp_extract_all(t, '[^{DUCK_WS}]+')) AS INTEGER) AS nb_words"]
    for name, markers in tx.MARKER_FEATURES.items():
        cols.append(" + ".join(_duck_literal_count("t", m) for m in markers) + f" AS {name}")
    return f"SELECT essay_id, {', '.join(cols)} FROM (SELECT essay_id, coalesce(essay, '') AS t FROM ({source}) c)"


COUNT_FEATURES_SQL = _count_features_sql(CURRENT_ESSAYS_SQL)


def blank_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Brackets, slashes and backslashes of every current essay replaced by spaces."""
    return read_current(spark, folder, TEXT_COLUMNS).select("essay_id", tx.blank_brackets(F.col("essay")).alias("essay"))


BLANK_BRACKETS_SQL = f"""
SELECT essay_id, translate(essay, '\\/()[]{{}}', '        ') AS essay FROM ({DUCK_CURRENT_TEXT}) c
"""


def strip_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymisation markers (each with one following character) replaced by a space."""
    return read_current(spark, folder, TEXT_COLUMNS).select("essay_id", tx.strip_placeholders(F.col("essay")).alias("essay"))


def _strip_sql() -> str:
    expr = "essay"
    for m in tx.MARKERS:
        expr = f"regexp_replace({expr}, '{m}[^\\n]', ' ', 'g')"
    return f"SELECT essay_id, {expr} AS essay FROM ({DUCK_CURRENT_TEXT}) c"


STRIP_PLACEHOLDERS_SQL = _strip_sql()


def shrink_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace runs collapsed to one space, ends trimmed."""
    return read_current(spark, folder, TEXT_COLUMNS).select("essay_id", tx.shrink_whitespace(F.col("essay")).alias("essay"))


SHRINK_WHITESPACE_SQL = f"""
SELECT essay_id, trim(regexp_replace(essay, '[{DUCK_WS}]+', ' ', 'g'), ' ') AS essay FROM ({DUCK_CURRENT_TEXT}) c
"""


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text split into word tokens with punctuation detached."""
    return read_current(spark, folder, TEXT_COLUMNS).select("essay_id", tx.tokenize(F.col("essay")).alias("tokens"))


DUCK_TOKEN = f"[\\pL\\p{{Nd}}](?:[^{DUCK_WS}]*[\\pL\\p{{Nd}}])?|[^{DUCK_WS}]"


def _tokens_sql(source: str, text: str = "essay") -> str:
    return f"SELECT essay_id, regexp_extract_all(coalesce({text}, ''), '{DUCK_TOKEN}') AS tokens FROM ({source}) c"


def _normalized_sql(source: str, text: str = "essay") -> str:
    return f"""
SELECT essay_id,
       list_filter(list_transform(tokens, lambda t: regexp_replace(lower(t), '[^\\pL]', '', 'g')), lambda t: t <> '')
       AS tokens
FROM ({_tokens_sql(source, text)}) k
"""


def _lemma_long_sql(source: str, text: str = "essay") -> str:
    return f"""
WITH n AS ({_normalized_sql(source, text)}),
u AS (SELECT essay_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM n)
SELECT n.essay_id, u.pos, coalesce(l.lemma, u.token) AS token
FROM n LEFT JOIN u USING (essay_id) LEFT JOIN lemma_forms l ON l.form = u.token
"""


def _without_stopwords_sql(source: str, text: str = "essay") -> str:
    return f"""
SELECT essay_id,
       coalesce(list(token ORDER BY pos) FILTER (WHERE token IS NOT NULL AND lower(token) NOT IN
                (SELECT lower(word) FROM stop_words WHERE scope = 'default')), []) AS tokens
FROM ({_lemma_long_sql(source, text)}) x GROUP BY essay_id
"""


TOKENIZE_SQL = _tokens_sql(DUCK_CURRENT_TEXT)
NORMALIZE_TOKENS_SQL = _normalized_sql(DUCK_CURRENT_TEXT)


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens lower-cased, reduced to letters, empties dropped."""
    current = read_current(spark, folder, TEXT_COLUMNS)
    return tokens.normalized_token_arrays(current)


def _raw_lemmatized_long(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tokens.lemmatized_long(read_current(spark, folder, TEXT_COLUMNS), t.lemma_forms)


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised tokens replaced by their dictionary lemma."""
    return tokens.collect_tokens(_raw_lemmatized_long(spark, folder))


LEMMATIZE_SQL = f"""
SELECT essay_id, coalesce(list(token ORDER BY pos) FILTER (WHERE token IS NOT NULL), []) AS tokens
FROM ({_lemma_long_sql(DUCK_CURRENT_TEXT)}) x GROUP BY essay_id
"""


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatised tokens without default-scope stop words, repeats of others kept."""
    t = Tables(spark, folder)
    flagged = tokens.flag_stop_words(_raw_lemmatized_long(spark, folder), t.stop_words)
    return tokens.collect_tokens(flagged, ~F.col("is_stop"))


REMOVE_STOPWORDS_SQL = _without_stopwords_sql(DUCK_CURRENT_TEXT)


def count_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown-word occurrences plus correction-rule hits in every current essay's raw text."""
    t = Tables(spark, folder)
    rules = load_rules(t.correction_rules)
    return spelling.count_errors(read_current(spark, folder, TEXT_COLUMNS).select("essay_id", "essay"), t.lexicon, rules)


def _count_errors_sql(source: str) -> str:
    return f"""
WITH c AS (SELECT essay_id, essay FROM ({source}) s0),
w AS (SELECT essay_id, lower(unnest(regexp_extract_all(coalesce(essay, ''), '@?\\pL+'))) AS word FROM c),
u AS (SELECT essay_id, count(*) AS n FROM w
      WHERE word NOT LIKE '@%' AND length(word) >= 3 AND word NOT IN (SELECT word FROM lexicon) GROUP BY 1),
r AS (SELECT c.essay_id,
             coalesce(sum((length(coalesce(c.essay, '')) - length(replace(coalesce(c.essay, ''), k.pattern, '')))
                          // length(k.pattern)), 0) AS hits
      FROM c CROSS JOIN correction_rules k GROUP BY c.essay_id)
SELECT r.essay_id, CAST(r.hits + coalesce(u.n, 0) AS INTEGER) AS nb_orth_error
FROM r LEFT JOIN u USING (essay_id)
"""


COUNT_ERRORS_SQL = _count_errors_sql(CURRENT_ESSAYS_SQL)


def correct_text(spark: SparkSession, folder: str) -> DataFrame:
    """Literal rules, then nearest-lexicon-word corrections, on every current essay."""
    t = Tables(spark, folder)
    rules = load_rules(t.correction_rules)
    return spelling.correct_text(read_current(spark, folder, TEXT_COLUMNS).select("essay_id", "essay"), t.lexicon, rules)


# DuckDB's levenshtein counts bytes; mapping each Latin-1 letter to one distinct
# non-letter ASCII character first makes it count characters for these words.
LATIN1_LETTERS = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))


def _correct_text_sql(source: str) -> str:
    """Rules in rule-name order (a recursive CTE), then a brute-force nearest lexicon word."""
    return f"""
WITH RECURSIVE c AS (SELECT essay_id, essay FROM ({source}) s0),
rr AS (SELECT row_number() OVER (ORDER BY rule) AS i, pattern, replacement FROM correction_rules),
rec AS (SELECT essay_id, essay, 0 AS i FROM c
        UNION ALL
        SELECT rec.essay_id, replace(rec.essay, rr.pattern, rr.replacement), rec.i + 1
        FROM rec JOIN rr ON rr.i = rec.i + 1),
ruled AS (SELECT essay_id, essay FROM rec WHERE i = (SELECT count(*) FROM rr)),
segs AS (SELECT essay_id, unnest(regexp_extract_all(essay, '@\\pL+|\\pL+|[^@\\pL]+|@')) AS s,
                generate_subscripts(regexp_extract_all(essay, '@\\pL+|\\pL+|[^@\\pL]+|@'), 1) AS pos
         FROM ruled WHERE essay IS NOT NULL),
vocab AS (SELECT DISTINCT lower(s) AS word FROM segs
          WHERE regexp_full_match(s, '\\pL+') AND length(s) >= 3 AND lower(s) NOT IN (SELECT word FROM lexicon)),
cmap AS (SELECT string_agg(chr(CAST(i AS INTEGER)), '' ORDER BY i) AS tgt FROM range(1, 63) t(i)),
cand AS (SELECT v.word, l.word AS w, l.frequency AS f,
                levenshtein(translate(v.word, '{LATIN1_LETTERS}', cmap.tgt),
                            translate(l.word, '{LATIN1_LETTERS}', cmap.tgt)) AS d
         FROM vocab v JOIN lexicon l ON abs(length(v.word) - length(l.word)) <= 2 CROSS JOIN cmap),
best AS (SELECT word, arg_min(w, [d, -f]) AS fix0, min([d, -f]) AS k FROM cand WHERE d <= 2 GROUP BY word),
best2 AS (SELECT c.word, min(c.w) AS fix FROM cand c JOIN best b ON c.word = b.word AND [c.d, -c.f] = b.k
          GROUP BY c.word),
fixed AS (SELECT s.essay_id, s.pos,
                 CASE WHEN b.fix IS NOT NULL AND regexp_full_match(s.s, '\\pL+') AND length(s.s) >= 3 THEN
                      CASE WHEN substr(s.s, 1, 1) <> lower(substr(s.s, 1, 1))
                           THEN upper(substr(b.fix, 1, 1)) || substr(b.fix, 2) ELSE b.fix END
                      ELSE s.s END AS s2
          FROM segs s LEFT JOIN best2 b ON b.word = lower(s.s)),
agg AS (SELECT essay_id, string_agg(s2, '' ORDER BY pos) AS t FROM fixed GROUP BY essay_id)
SELECT r.essay_id, CASE WHEN r.essay IS NULL THEN NULL ELSE coalesce(a.t, '') END AS essay
FROM ruled r LEFT JOIN agg a USING (essay_id)
"""


CORRECT_TEXT_SQL = _correct_text_sql(DUCK_CURRENT_TEXT)


def _strip_expr(expr: str) -> str:
    for m in tx.MARKERS:
        expr = f"regexp_replace({expr}, '{m}[^\\n]', ' ', 'g')"
    return expr


BRACKETS_EXPR = "translate(ct.essay, '\\/()[]{}', '        ')"

CORRECTED_CORPUS_SQL = f"""
WITH g AS ({GRADED_SQL}),
f AS ({_count_features_sql(GRADED_SQL)}),
e AS ({_count_errors_sql(GRADED_SQL)}),
ct AS ({_correct_text_sql(GRADED_SQL)})
SELECT g.essay_id, g.essay_set, g.domain1_score,
       {_strip_expr(BRACKETS_EXPR)} AS essay,
       f.nb_words, f.nb_organization, f.nb_caps, f.nb_person, f.nb_location, f.nb_money, f.nb_time,
       f.nb_date, f.nb_percent, e.nb_orth_error
FROM g JOIN f USING (essay_id) JOIN e USING (essay_id) JOIN ct USING (essay_id)
"""

PREPARE_TOKENS_SQL = _without_stopwords_sql(
    f"SELECT essay_id, trim(regexp_replace(essay, '[{DUCK_WS}]+', ' ', 'g'), ' ') AS essay FROM ({CORRECTED_CORPUS_SQL}) cc"
)

TOP_TERMS_BY_PROMPT_SQL = f"""
WITH t AS (SELECT essay_set, lower(unnest(regexp_extract_all(coalesce(essay, ''), '\\pL+'))) AS term
           FROM ({CORRECTED_CORPUS_SQL}) cc),
k AS (SELECT essay_set, term, count(*) AS n FROM t
      WHERE length(term) >= 2 AND term NOT IN (SELECT lower(word) FROM stop_words) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY essay_set ORDER BY n DESC, term) AS rank FROM k)
SELECT essay_set, term, n, CAST(rank AS INTEGER) AS rank, n / max(n) OVER (PARTITION BY essay_set) AS weight
FROM r WHERE rank <= 200
"""


CORRECTED_COLUMNS = [
    "essay_id",
    "essay_set",
    "domain1_score",
    "essay",
    *tx.COUNT_FEATURES,
    "nb_orth_error",
]


def build_corrected_corpus(graded: DataFrame, lexicon: DataFrame, rules, max_distance: int = 2) -> DataFrame:
    """Counts and error count on the raw text; essay = strip(blank(correct(raw)))."""
    raw = graded.select("essay_id", "essay_set", "domain1_score", "essay")
    # The misspellings of the raw text are counted, those of the text after the rules corrected.
    first, *more = spelling.unknown_steps(lexicon, {"essay": "_raw", "ruled": "unknown"})
    columns = ["essay_id", "essay_set", "domain1_score", "ruled", *tx.COUNT_FEATURES, "hits", "_raw", "unknown"]
    found = in_one_pass(raw, [tokens.count_step(), *rule_steps(rules), first], columns)
    for step in more:  # a worker holds one block of the lexicon
        found = in_one_pass(found, [step], columns)
    errors = (F.col("hits") + F.size("_raw")).cast("int").alias("nb_orth_error")
    counted = found.select("essay_id", "essay_set", "domain1_score", F.col("ruled").alias("essay"), *tx.COUNT_FEATURES, errors, "unknown")
    return spelling.correct_unknown(counted, lexicon, "essay", max_distance, words.without_marks)


def read_corrected_corpus(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """The corrected corpus, built once per input version and reused from storage."""
    t = Tables(spark, folder)

    def build():
        rules = load_rules(t.correction_rules)
        raw = t.essay_texts.select("essay_id", "essay_set", "domain1_score", "essay", "received_at")
        graded = labels.graded_essays(labels.current_essays(raw))
        return build_corrected_corpus(graded, t.lexicon, rules, max_distance)

    inputs = [os.path.join(folder, f"{n}.parquet") for n in ("essay_texts", "lexicon", "correction_rules")]
    return stored_stage(spark, "corrected_corpus", build, {"max_distance": max_distance, "version": 1}, inputs)


def corrected_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Graded essays with their counts, error count and corrected, cleaned text."""
    return read_corrected_corpus(spark, folder).select(*CORRECTED_COLUMNS)


def prepare_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Final token lists of the corrected corpus."""
    t = Tables(spark, folder)
    return tokens.prepare_tokens(read_corrected_corpus(spark, folder), t.lemma_forms, t.stop_words)


def top_terms_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent non-stop terms of each prompt's corrected essays."""
    t = Tables(spark, folder)
    terms = tokens.prompt_terms(read_corrected_corpus(spark, folder), t.stop_words)
    return explore.top_terms(terms, 200)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """25 equal-width bins of word counts per prompt."""
    return explore.length_histogram(read_corrected_corpus(spark, folder))


# The histogram uses only raw-text word counts, so its SQL needs no correction.
LENGTH_HISTOGRAM_SQL = f"""
WITH g AS (SELECT essay_set, CAST(len(regexp_extract_all(coalesce(essay, ''), '[^{DUCK_WS}]+')) AS DOUBLE) AS x
           FROM ({GRADED_SQL}) q),
r0 AS (SELECT essay_set, min(x) AS lo0, max(x) AS hi0 FROM g GROUP BY 1),
r AS (SELECT essay_set, CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT g.essay_set, least(25, CAST(floor((x - lo) / ((hi - lo) / 25)) AS INTEGER) + 1) AS bin
      FROM g JOIN r USING (essay_set)),
c AS (SELECT essay_set, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT essay_set, lo, hi, unnest(range(1, 26)) AS bin FROM r)
SELECT grid.essay_set, grid.bin, lo + (grid.bin - 1) * (hi - lo) / 25 AS lower,
       CASE WHEN grid.bin = 25 THEN hi ELSE lo + grid.bin * (hi - lo) / 25 END AS upper,
       coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c USING (essay_set, bin) ORDER BY 1, 2
"""


def features_by_rank_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean words, caps, person markers and errors per prompt and rank group."""
    return explore.features_by_rank_group(read_corrected_corpus(spark, folder), read_labels(spark, folder))


def _features_by_rank_group_sql() -> str:
    return f"""
WITH e AS ({COUNT_ERRORS_SQL}), f AS ({COUNT_FEATURES_SQL}), l AS ({PREPARE_LABELS_SQL})
SELECT l.essay_set, l.rank_group, count(*) AS n, avg(f.nb_words) AS mean_words, avg(f.nb_caps) AS mean_caps,
       avg(f.nb_person) AS mean_person, avg(e.nb_orth_error) AS mean_errors
FROM l JOIN f USING (essay_id) JOIN e USING (essay_id)
GROUP BY 1, 2 ORDER BY 1, 2
"""


FEATURES_BY_RANK_GROUP_SQL = _features_by_rank_group_sql()


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct lower-case letter terms per prompt of the current raw texts."""
    from gradewell.operators.approx import distinct_terms

    current = read_current(spark, folder, TEXT_COLUMNS)
    # A prompt whose essays hold no terms keeps a row, with 0.
    terms = current.select("essay_set", F.explode_outer(tx.letter_terms(F.col("essay"))).alias("term"))
    return distinct_terms(terms)


def approx_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 most frequent non-stop terms per prompt of the corrected essays, with counts.

    Counts are combined map-side and ranked per term shard first, so the
    reported counts carry no error at all, inside the allowed bound.
    """
    t = Tables(spark, folder)
    terms = tokens.prompt_terms(read_corrected_corpus(spark, folder), t.stop_words)
    return explore.top_terms(terms, k).select("essay_set", "term", "n")


APPROX_DISTINCT_TERMS_SQL = f"""
WITH c AS ({CURRENT_ESSAYS_SQL}),
t AS (SELECT essay_set, lower(unnest(regexp_extract_all(coalesce(essay, ''), '\\pL+'))) AS term FROM c)
SELECT essay_set, CAST(count(DISTINCT term) AS DOUBLE) AS n_terms
FROM (SELECT DISTINCT essay_set FROM c) s LEFT JOIN t USING (essay_set)
GROUP BY 1
"""
