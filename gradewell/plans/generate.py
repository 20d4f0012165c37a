"""Generation jobs: learn a character model from top-graded essays, draw essays, grade them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.operators import generate, labels
from gradewell.plans.labels import read_current
from gradewell.plans.models import grade_essays, prompt_models
from gradewell.sources.stages import stored_stage


def read_text_model(spark: SparkSession, folder: str, prompt: int = 1, min_score: int = 10, context: int = 3) -> DataFrame:
    """The stored character model of the exemplar essays (rebuilt when inputs change)."""

    def build():
        return generate.char_model(labels.select_exemplars(read_current(spark, folder, ["essay_set", "domain1_score", "essay"]), prompt, min_score), context)

    params = {"prompt": prompt, "min_score": min_score, "context": context}
    return stored_stage(spark, "text_model", build, params, [os.path.join(folder, "essay_texts.parquet")])


def fit_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each character following each three-character context in the exemplars."""
    return read_text_model(spark, folder)


def generate_essays(spark: SparkSession, folder: str, n_essays: int = 100) -> DataFrame:
    """Essays drawn from the character model at temperature 0.5, ten passages each."""
    return generate.generate_essays(spark, read_text_model(spark, folder), n_essays)


def generate_and_grade(spark: SparkSession, folder: str, n_essays: int = 1) -> DataFrame:
    """Generated prompt-1 essays graded by the prompt-1 ridge model (z-scores)."""
    drafts = generate.generate_essays(spark, read_text_model(spark, folder), n_essays)
    pending = drafts.select(
        (-(F.col("essay_index") + 1)).alias("essay_id"), F.lit(1).alias("essay_set"), "essay",
        F.lit(None).cast("timestamp").alias("received_at"),
    )
    graded = grade_essays(spark, folder, prompt_models(spark, folder), pending)
    return graded.join(pending.select("essay_id", "essay"), "essay_id")




FIT_TEXT_MODEL_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) AS rn
                          FROM essay_texts) WHERE rn = 1),
e AS (SELECT essay FROM c WHERE essay_set = 1 AND domain1_score > 10 AND essay IS NOT NULL),
p AS (SELECT essay, unnest(range(4, length(essay) + 1)) AS i FROM e)
SELECT substring(essay, i - 3, 3) AS context, substring(essay, i, 1) AS next_char, count(*) AS n FROM p GROUP BY 1, 2
"""
