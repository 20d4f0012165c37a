"""Vectors of single tokens, and nearest words.

Token occurrences are counted per (essay, token) before any vector is
joined, so a vector is attached once per distinct token of an essay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewell.operators.joins import lookup_join


def vector_width(vectors: DataFrame) -> int:
    """Width of a word-vector table (its longest vector); a single small aggregate."""
    w = vectors.agg(F.max(F.size("vector"))).first()[0]
    return int(w or 0)


def zero_vector(width: int, dtype: str = "double"):
    return F.array_repeat(F.lit(0.0).cast(dtype), width)


def token_counts(arrays: DataFrame) -> DataFrame:
    """(essay_id, token, n): how often each row's ``tokens`` hold a token, nulls dropped.

    An essay is counted inside its row, so no token is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            named = lists.flatten().dictionary_encode()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            known = named.indices.is_valid().to_numpy(zero_copy_only=False)
            pairs, times = np.unique((row * len(named.dictionary) + named.indices.fill_null(0).to_numpy())[known], return_counts=True)
            row, token = np.divmod(pairs, max(len(named.dictionary), 1))
            columns = [batch["essay_id"].take(pa.array(row)), named.dictionary.take(pa.array(token)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, names=["essay_id", "token", "n"])

    kind = arrays.schema["essay_id"].dataType.simpleString()
    return arrays.select("essay_id", "tokens").mapInArrow(count, f"essay_id {kind}, token string, n long")


def lookup_embeddings(counts: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """(essay_id, token, n, vector): the word's vector, or zeros when it has none."""
    table = vectors.select(F.col("word").alias("token"), F.col("vector").alias("_vec"))
    joined = lookup_join(counts, table, "token", "left", salt_by=F.xxhash64("essay_id"))
    return joined.select(
        "essay_id", "token", "n", F.coalesce(F.col("_vec"), zero_vector(width, "float")).alias("vector")
    )


def find_synonyms(vectors: DataFrame, word: str, k: int = 5) -> DataFrame:
    """The ``k`` words whose vectors have the highest cosine similarity to ``word``'s.

    The query vector is one row, attached as a scalar subquery; the scan of
    the table is a plain projection plus a top-k.  An unknown query word
    raises, since it has no vector to compare with.
    """
    query = vectors.filter(F.col("word") == word)
    if query.limit(1).count() == 0:
        raise KeyError(f"{word!r} has no vector")
    qvec = query.select(F.col("vector")).limit(1).scalar()
    cand = vectors.filter(F.col("word") != word).withColumn("_q", qvec)
    dot = F.aggregate(F.zip_with("vector", "_q", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda acc, x: acc + x)
    norm_v = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    norm_q = F.sqrt(F.aggregate("_q", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    scored = cand.select("word", norm_v.alias("_nv"), F.try_divide(dot, norm_v * norm_q).alias("similarity")).filter(
        F.col("_nv") > 0
    )
    w = Window.orderBy(F.col("similarity").desc(), F.col("word"))
    top = scored.orderBy(F.col("similarity").desc(), F.col("word")).limit(k)
    return top.select("word", "similarity", F.row_number().over(w).cast("int").alias("rank"))
