"""Schemas and readers for the corpus and its lookup tables.

Every table is read with an explicit schema, so a file with extra columns or a
different column order still yields the same DataFrame, and no inference job
runs.  Paths are always given by the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ESSAY_SCHEMA = T.StructType(
    [
        T.StructField("essay_id", T.LongType()),
        T.StructField("essay_set", T.IntegerType()),
        T.StructField("essay", T.StringType()),
        T.StructField("rater1_domain1", T.IntegerType()),
        T.StructField("rater2_domain1", T.IntegerType()),
        T.StructField("rater3_domain1", T.IntegerType()),
        T.StructField("domain1_score", T.IntegerType()),
        T.StructField("domain2_score", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("essay_id", T.LongType()),
        T.StructField("essay_set", T.IntegerType()),
        T.StructField("essay", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())]
)

LEMMA_SCHEMA = T.StructType(
    [T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]
)

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]
)

STOP_WORD_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("scope", T.StringType())]
)

MODEL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("train_error", T.DoubleType()),
        T.StructField("test_error", T.DoubleType()),
    ]
)

SCHEMAS = {
    "essay_texts": ESSAY_SCHEMA,
    "pending_essays": PENDING_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
    "word_vectors": VECTOR_SCHEMA,
    "correction_rules": RULE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "model_runs": MODEL_LOG_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).essay_texts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
