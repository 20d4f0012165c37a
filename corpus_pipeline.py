"""From raw documents to packed training windows.

Each stage takes the documents that the one before left, and returns documents
again; the last returns the pieces of packed windows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.llm.language import UNKNOWN, fit_on_training_fold, identify_languages
from gradewell.llm.minhash import near_duplicates
from gradewell.llm.packing import pack_documents
from gradewell.llm.pii import redact
from gradewell.llm.substring import remove_repeats
from gradewell.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the predicted one; drop documents without any."""
    found = identify_languages(docs, *fit_on_training_fold(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near duplicates of a document with a smaller id."""
    dropped = near_duplicates(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)  # a null id matches none, so its row stays


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that hold nothing else."""
    cut = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(docs, cut.withColumn("text", text))


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(docs, redact(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training windows, similar documents together."""
    return pack_documents(docs)


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", blank_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each stored before the next begins."""
    store = f"{checkpoint_root(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{i}")
        docs = spark.read.parquet(f"{store}/{i}")
    return docs
