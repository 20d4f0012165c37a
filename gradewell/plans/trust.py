"""How far a model's grades can be trusted: doubtful human grades, new prompts, and the number of grades needed.

Every fit here comes from sums of moment matrices, gathered in one scan of the
design matrix, so leaving out a fold or a prompt costs no further scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.operators import labels, regression
from gradewell.operators.labels import PROMPTS, split_hash
from gradewell.operators.moments import Moments, combine
from gradewell.plans.features import glove_inputs, read_glove_matrix
from gradewell.plans.labels import read_graded, read_labels
from gradewell.plans.models import design_moments
from gradewell.session import checkpoint_root
from gradewell.sources.stages import stored_stage

#: The smallest training set; each further one is twice as large.
FIRST_SIZE = 50


def _known_prompts(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("essay_set").isin(PROMPTS))


def _fits_without(parts: dict[int, Moments], alpha: float) -> dict[int, regression.LinearModel]:
    """For each part the ridge model of all other parts; none if there is no other."""
    if len(parts) < 2:
        return {}
    return {k: regression.ridge_from_moments(combine([m for i, m in parts.items() if i != k]), alpha) for k in parts}


def held_out_grades(matrix: DataFrame, scales: DataFrame, alpha: float = 1.0, folds: int = 5) -> DataFrame:
    """(essay_id, essay_set, model_grade): each essay graded by its prompt's model of all other folds.

    ``scales`` holds the prompts' grade scales.  A prompt whose essays share one fold has no rows.
    """
    matrix = _known_prompts(matrix).withColumn("part", (F.col("essay_set") * folds + split_hash() % folds).cast("int"))
    parts = design_moments(matrix, "part", "score")
    models = {}
    for prompt in PROMPTS:
        models |= _fits_without({p: m for p, m in parts.items() if p // folds == prompt}, alpha)
    graded = regression.predict_with_table(matrix, regression.model_table(matrix.sparkSession, models), F.col("part"))
    graded = graded.filter("prediction IS NOT NULL").join(F.broadcast(scales), "essay_set")  # one row per prompt
    return graded.select("essay_id", "essay_set", labels.to_grade(F.col("prediction")).alias("model_grade"))


def audit_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Review list of human grades that a model which never saw them disputes, the largest gap of a prompt first.

    The list is stored in the order of prompt and place.
    """

    def build():
        checkpoint_root(spark)
        held_out = held_out_grades(read_glove_matrix(spark, folder), labels.grade_scales(read_graded(spark, folder)))
        both = held_out.join(read_labels(spark, folder).select("essay_id", "domain1_score"), "essay_id")
        gaps = both.withColumn("gap", F.col("model_grade") - F.col("domain1_score")).withColumn("_agreement", -F.abs("gap")).checkpoint()
        placed = labels.prompt_positions(gaps, order="_agreement").withColumn("place", F.col("k").cast("long"))
        columns = ["essay_id", "essay_set", "domain1_score", "model_grade", "gap", "place"]
        return placed.select(columns).repartitionByRange("essay_set", "place").sortWithinPartitions("essay_set", "place")

    return stored_stage(spark, "grade_audit", build, {"version": 1}, glove_inputs(folder))


def errors_of_sizes(matrix: DataFrame, alpha: float = 1.0) -> list[tuple[int, int, float, float | None]]:
    """(prompt, size, train error, test error) for training sets of 50, 100, 200, .. essays and for all of them.

    A prompt's sets grow in the order of the split hash, so each holds all
    smaller ones.  Errors are mean squares; the test error is null without test rows.
    """
    matrix = _known_prompts(matrix)
    placed = labels.hash_positions(matrix.filter("split = 'train'"))
    # Doublings of the first size that a set needs to hold the row: the binary digits of the full first sizes before it.
    blocks = F.floor((F.col("position") - 1) / FIRST_SIZE).cast("long")
    step = F.when(blocks == 0, 0).otherwise(F.length(F.bin(blocks)))
    train = design_moments(placed.withColumn("part", F.col("essay_set") * 64 + step), "part", "score")
    test = design_moments(matrix.filter("split = 'test'"), "essay_set", "score")
    rows = []
    for prompt in PROMPTS:
        seen = None
        for part in sorted(p for p in train if p // 64 == prompt):
            seen = combine([seen, train[part]]) if seen else train[part]
            model = regression.ridge_from_moments(seen, alpha)
            test_error = regression.mean_squared_error(model, test[prompt]) if prompt in test else None
            rows.append((prompt, seen.n, regression.mean_squared_error(model, seen), test_error))
    return rows


def errors_by_training_size(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test error of each prompt's model for growing training sets: how many grades it takes."""
    rows = errors_of_sizes(read_glove_matrix(spark, folder))
    return spark.createDataFrame(rows, "essay_set int, size bigint, train_error double, test_error double")


def errors_without_prompt(matrix: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Errors on each prompt of the model of all other prompts, and the correlation of grade and prediction.

    The first feature, the prompt's number, is left out: it says nothing about
    a new prompt.  The correlation is null where either side is constant.
    """
    matrix = _known_prompts(matrix).withColumn("features", F.expr("slice(features, 2, size(features) - 1)"))
    models = _fits_without(design_moments(matrix, "essay_set", "score"), alpha)
    graded = regression.predict_with_table(matrix, regression.model_table(matrix.sparkSession, models), F.col("essay_set"))
    varies = (F.min("score") < F.max("score")) & (F.min("prediction") < F.max("prediction"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("score", "prediction")))
    errors = regression.error_summary(graded.filter("prediction IS NOT NULL"), ["essay_set"])
    spread = graded.filter("prediction IS NOT NULL").groupBy("essay_set").agg(F.when(varies, r).alias("r"))
    return errors.join(spread, "essay_set")


def unseen_prompt_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How well essays of a prompt are graded before anybody has graded one of them."""
    return errors_without_prompt(read_glove_matrix(spark, folder)).select("essay_set", "n", "mse", "mae", "r")
