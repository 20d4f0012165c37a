"""Embedding jobs and the design matrices: document vectors, vocabularies and feature rows.

The pretrained-vector design matrix is stored as a reusable stage: every
diagnostic and model job reads it instead of re-running correction and
embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.functions import text as tx
from gradewell.operators import documents, embeddings, tokens
from gradewell.operators.rules import load_rules
from gradewell.plans.labels import read_labels
from gradewell.plans.text import (
    CORRECTED_CORPUS_SQL,
    DUCK_WS,
    _lemma_long_sql,
    build_corrected_corpus,
    read_corrected_corpus,
)
from gradewell.session import checkpoint_root
from gradewell.sources.stages import stored_stage
from gradewell.sources.tables import Tables

COUNT_NAMES = ["essay_set", *tx.COUNT_FEATURES, "nb_orth_error"]


def feature_names(width: int) -> list[str]:
    """Names of the design-matrix columns: prompt, ten counts, then vec_0 .. vec_{width-1}."""
    return COUNT_NAMES + [f"vec_{i}" for i in range(width)]


def _lemmatized_counts(spark: SparkSession, folder: str, corpus: DataFrame) -> DataFrame:
    t = Tables(spark, folder)
    return embeddings.token_counts(tokens.prepare_tokens(corpus, t.lemma_forms, t.stop_words.limit(0)))


def lookup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per essay and distinct lemmatised token: its count and its vector (zeros if unknown)."""
    t = Tables(spark, folder)
    width = embeddings.vector_width(t.word_vectors)
    counts = _lemmatized_counts(spark, folder, read_corrected_corpus(spark, folder))
    return embeddings.lookup_embeddings(counts, t.word_vectors, width)


def pretrained_sums(spark: SparkSession, folder: str, corpus: DataFrame) -> DataFrame:
    """Rows of the corpus with ``vector``, the summed pretrained vectors of their lemmatised tokens, in place of the text."""
    t = Tables(spark, folder)
    width = embeddings.vector_width(t.word_vectors)
    sums = documents.document_sums(corpus, documents.token_table(t.word_vectors, t.lemma_forms), width, text_col="essay")
    return sums.drop("n_tokens")


def prepared_means(spark: SparkSession, folder: str, corpus: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows of the corpus with ``vector``, the mean vector over their prepared tokens, in place of the text."""
    t = Tables(spark, folder)
    table = documents.token_table(vectors, t.lemma_forms, t.stop_words)
    return documents.document_means(documents.document_sums(corpus, table, embeddings.vector_width(vectors), text_col="essay"))


def sum_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per corrected essay: the sum of its lemmatised tokens' vectors, stop words kept."""
    return pretrained_sums(spark, folder, read_corrected_corpus(spark, folder).select("essay_id", "essay"))


def mean_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per corrected essay: the mean vector over all its prepared tokens (stop words removed)."""
    corpus = read_corrected_corpus(spark, folder).select("essay_id", "essay")
    return prepared_means(spark, folder, corpus, Tables(spark, folder).word_vectors)


def expand_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The summed document vector spread over columns vec_0 .. vec_{width-1}."""
    t = Tables(spark, folder)
    width = embeddings.vector_width(t.word_vectors)
    vecs = sum_document_vectors(spark, folder)
    return vecs.select("essay_id", *[F.col("vector")[i].alias(f"vec_{i}") for i in range(width)])


def find_synonyms(spark: SparkSession, folder: str, word: str = "library", k: int = 5) -> DataFrame:
    """The five nearest words to 'library' by cosine similarity."""
    return embeddings.find_synonyms(Tables(spark, folder).word_vectors, word, k)


FIND_SYNONYMS_SQL = """
WITH q AS (SELECT vector FROM word_vectors WHERE word = 'library'),
s AS (SELECT w.word, list_dot_product(CAST(w.vector AS DOUBLE[]), CAST(q.vector AS DOUBLE[]))
               / (sqrt(list_dot_product(CAST(w.vector AS DOUBLE[]), CAST(w.vector AS DOUBLE[])))
                  * sqrt(list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(q.vector AS DOUBLE[])))) AS similarity
      FROM word_vectors w, q
      WHERE w.word <> 'library' AND list_dot_product(CAST(w.vector AS DOUBLE[]), CAST(w.vector AS DOUBLE[])) > 0)
SELECT word, similarity, CAST(row_number() OVER (ORDER BY similarity DESC, word) AS INTEGER) AS rank
FROM s ORDER BY similarity DESC, word LIMIT 5
"""


def word2vec_vocabulary(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Prepared tokens seen at least ``min_count`` times over all graded essays."""
    t = Tables(spark, folder)
    long = tokens.prepared_long(read_corrected_corpus(spark, folder), t.lemma_forms, t.stop_words)
    kept = long.filter(F.col("token").isNotNull() & ~F.col("is_stop"))
    return kept.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


_SHRUNK_CORPUS = f"SELECT essay_id, trim(regexp_replace(essay, '[{DUCK_WS}]+', ' ', 'g'), ' ') AS essay FROM ({CORRECTED_CORPUS_SQL}) cc"

WORD2VEC_VOCABULARY_SQL = f"""
WITH l AS ({_lemma_long_sql(_SHRUNK_CORPUS)})
SELECT token AS word, count(*) AS n FROM l
WHERE token IS NOT NULL AND lower(token) NOT IN (SELECT lower(word) FROM stop_words WHERE scope = 'default')
GROUP BY 1 HAVING count(*) >= 5
"""

LOOKUP_EMBEDDINGS_SQL = f"""
WITH l AS ({_lemma_long_sql(_SHRUNK_CORPUS)}),
c AS (SELECT essay_id, token, count(*) AS n FROM l WHERE token IS NOT NULL GROUP BY 1, 2),
w AS (SELECT max(len(vector)) AS width FROM word_vectors)
SELECT c.essay_id, c.token, c.n,
       coalesce(v.vector, list_transform(range(w.width), lambda i: CAST(0.0 AS FLOAT))) AS vector
FROM c LEFT JOIN word_vectors v ON v.word = c.token CROSS JOIN w
"""

SUM_DOCUMENT_VECTORS_SQL = f"""
WITH cc AS ({CORRECTED_CORPUS_SQL}),
l AS ({_lemma_long_sql(_SHRUNK_CORPUS)}),
c AS (SELECT essay_id, token, count(*) AS n FROM l WHERE token IS NOT NULL GROUP BY 1, 2),
w AS (SELECT max(len(vector)) AS width FROM word_vectors),
e AS (SELECT c.essay_id, c.n, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i
      FROM c JOIN word_vectors v ON v.word = c.token),
s AS (SELECT essay_id, i, sum(n * CAST(x AS DOUBLE)) AS x FROM e GROUP BY 1, 2),
a AS (SELECT essay_id, list(x ORDER BY i) AS vector FROM s GROUP BY 1)
SELECT cc.essay_id, coalesce(a.vector, list_transform(range(w.width), lambda i: 0.0)) AS vector
FROM cc LEFT JOIN a USING (essay_id) CROSS JOIN w
"""

EXPAND_VECTOR_SQL = f"""
SELECT essay_id, {", ".join(f"vector[{i + 1}] AS vec_{i}" for i in range(50))}
FROM ({SUM_DOCUMENT_VECTORS_SQL}) s
"""

MEAN_DOCUMENT_VECTORS_SQL = f"""
WITH cc AS ({CORRECTED_CORPUS_SQL}),
l AS ({_lemma_long_sql(_SHRUNK_CORPUS)}),
k AS (SELECT * FROM l WHERE token IS NOT NULL
      AND lower(token) NOT IN (SELECT lower(word) FROM stop_words WHERE scope = 'default')),
t AS (SELECT essay_id, count(*) AS t FROM k GROUP BY 1),
c AS (SELECT essay_id, token, count(*) AS n FROM k GROUP BY 1, 2),
w AS (SELECT max(len(vector)) AS width FROM word_vectors),
e AS (SELECT c.essay_id, c.n, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i
      FROM c JOIN word_vectors v ON v.word = c.token),
s AS (SELECT essay_id, i, sum(n * CAST(x AS DOUBLE)) AS x FROM e GROUP BY 1, 2),
a AS (SELECT s.essay_id, list(s.x / t.t ORDER BY s.i) AS vector FROM s JOIN t USING (essay_id) GROUP BY 1)
SELECT cc.essay_id, coalesce(a.vector, list_transform(range(w.width), lambda i: 0.0)) AS vector
FROM cc LEFT JOIN a USING (essay_id) CROSS JOIN w
"""


def feature_rows(vectors: DataFrame) -> DataFrame:
    """(essay_id, essay_set, features): prompt and ten counts as doubles, then the document vector of the same row."""
    counts = F.array(*[F.col(c).cast("double") for c in COUNT_NAMES])
    return vectors.select("essay_id", "essay_set", F.concat(counts, "vector").alias("features"))


def embed_essays(spark: SparkSession, folder: str, corpus: DataFrame) -> DataFrame:
    """Feature rows of already corrected essays, with summed pretrained vectors."""
    return feature_rows(pretrained_sums(spark, folder, corpus))


def glove_inputs(folder: str) -> list[str]:
    """The files that the pretrained-vector design matrix is built from."""
    names = ("essay_texts", "lexicon", "correction_rules", "lemma_forms", "word_vectors")
    return [os.path.join(folder, f"{n}.parquet") for n in names]


def read_glove_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored design matrix: essay_id, essay_set, split, score, features."""

    def build():
        rows = embed_essays(spark, folder, read_corrected_corpus(spark, folder))
        lab = read_labels(spark, folder).select("essay_id", "split", "score")
        return rows.join(lab, "essay_id").select("essay_id", "essay_set", "split", "score", "features")

    return stored_stage(spark, "glove_design_matrix", build, {"version": 1}, glove_inputs(folder))


def glove_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every graded essay with their z-score and split."""
    return read_glove_matrix(spark, folder).select("essay_id", "split", "score", "features")


def export_training_sets(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the design matrix's train and test rows as gzip CSV and return them as read back.

    The files serve tools outside Spark; one column per feature, one folder
    per split.  Without ``out_path`` the export goes under the checkpoint
    folder, named by the inputs' fingerprint.
    """
    from gradewell.sources import exports
    from gradewell.sources.stages import fingerprint

    matrix = read_glove_matrix(spark, folder)
    width = int(matrix.select(F.size("features")).first()[0])
    names = feature_names(width - len(COUNT_NAMES))
    if out_path is None:
        inputs = [os.path.join(folder, f"{n}.parquet") for n in ("essay_texts", "lexicon", "correction_rules", "lemma_forms", "word_vectors")]
        out_path = f"{checkpoint_root(spark).rstrip('/')}/exports/training_sets/{fingerprint(spark, 'training_sets', {}, inputs)}"
    exports.write_training_sets(matrix, out_path, names)
    return exports.read_training_sets(spark, out_path, names)


def corrected_pending(spark: SparkSession, folder: str, pending: DataFrame | None = None) -> DataFrame:
    """Pending essays run through the same counting and correction as the training corpus."""
    t = Tables(spark, folder)
    rules = load_rules(t.correction_rules)
    pending = (pending if pending is not None else t.pending_essays).select(
        "essay_id", "essay_set", F.lit(None).cast("int").alias("domain1_score"), "essay"
    )
    # The counts, the vectors and the final rows each read the corrected texts.
    checkpoint_root(spark)
    return build_corrected_corpus(pending, t.lexicon, rules).checkpoint()


def pending_feature_rows(spark: SparkSession, folder: str, pending: DataFrame | None = None) -> DataFrame:
    return embed_essays(spark, folder, corrected_pending(spark, folder, pending))
