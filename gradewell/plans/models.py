"""Diagnostics and model jobs over the stored design matrix, and the experiment log.

Model names follow LR_<vec>, LR_<vec>_<set>, SVM_<vec>_<C> and
NN_<vec>_<l1>_<l2>.  Logged models are never refitted: a job anti-joins its
grid with the log first and appends only new results.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewell.operators import diagnostics, modellog, regression
from gradewell.operators.moments import combine, moments
from gradewell.plans.features import feature_names, glove_inputs, pending_feature_rows, read_glove_matrix
from gradewell.operators.labels import PROMPTS, split_hash
from gradewell.session import checkpoint_root
from gradewell.sources.experiment_log import ExperimentLog
from gradewell.sources.stages import fingerprint, stored_stage
from gradewell.sources.tables import Tables

RIDGE_PENALTIES = tuple(10.0**i for i in range(10))
SVR_CS = [1e-05, 0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0]


_log = logging.getLogger(__name__)


def report_fits(info: dict) -> None:
    """Log how each support-vector fit ended; one that did not converge is a warning."""
    for name, fit in info.items():
        level = logging.INFO if fit["converged"] else logging.WARNING
        _log.log(level, "%s: %d iterations, objective %.6g, relative gap %.2g", name, fit["iterations"], fit["objective"], fit["gap"])


def c_label(c: float) -> str:
    """C as written in model names: 1e-05, 0.0001, .., 0.1, 1, 10, .., 10000."""
    return str(int(c)) if c >= 1 else repr(c)


def _width(matrix: DataFrame) -> int:
    return int(matrix.select(F.size("features")).first()[0])


def _names(spark, folder, matrix) -> list[str]:
    return feature_names(_width(matrix) - 11)


def design_moments(matrix: DataFrame, group: str | None = None, target: str | None = None):
    return moments(matrix, "features", target, group)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of design-matrix features."""
    matrix = read_glove_matrix(spark, folder)
    m = design_moments(matrix)[0]
    return diagnostics.correlation_table(spark, _names(spark, folder, matrix), diagnostics.correlation_matrix(m))


def correlated_share(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Share of off-diagonal feature pairs with |r| >= threshold."""
    m = design_moments(read_glove_matrix(spark, folder))[0]
    pairs, hits, share = diagnostics.correlated_share(diagnostics.correlation_matrix(m), threshold)
    return spark.createDataFrame([(pairs, hits, share)], "n_pairs bigint, n_correlated bigint, share double")


def _uncentered(spark: SparkSession, folder: str):
    matrix = read_glove_matrix(spark, folder)
    m = design_moments(matrix)[0]
    return _names(spark, folder, matrix), m, diagnostics.uncentered_vif(m)


def collinearity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred inflation per feature, saved as CSV and read back.

    The shares of strongly correlated pairs and of highly inflated features
    are saved beside it (``collinearity_shares``) and logged.
    """

    def build():
        names, _m, vif = _uncentered(spark, folder)
        return diagnostics.vif_table(spark, names, vif)

    shares = collinearity_shares(spark, folder).first()
    _log.info("correlated pairs: %.4f, high inflation: %.4f", shares.correlated_share, shares.high_vif_share)
    return stored_stage(spark, "collinearity", build, {}, glove_inputs(folder), "variable string, vif double")


def collinearity_shares(spark: SparkSession, folder: str) -> DataFrame:
    """One row, saved as CSV: the correlated-pair share and the high-inflation share."""
    schema = "correlated_share double, high_vif_share double"

    def build():
        _names_, m, vif = _uncentered(spark, folder)
        pairs = diagnostics.correlated_share(diagnostics.correlation_matrix(m))
        return spark.createDataFrame([(pairs[2], diagnostics.high_vif_share(vif)[2])], schema)

    return stored_stage(spark, "collinearity_shares", build, {}, glove_inputs(folder), schema)


def high_vif_share(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Share of features with uncentred inflation >= threshold."""
    _names_, _m, vif = _uncentered(spark, folder)
    n, hits, share = diagnostics.high_vif_share(vif, threshold)
    return spark.createDataFrame([(n, hits, share)], "n_features bigint, n_high bigint, share double")


def centered_variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook (centred, with intercept) inflation per feature."""
    matrix = read_glove_matrix(spark, folder)
    m = design_moments(matrix)[0]
    return diagnostics.vif_table(spark, _names(spark, folder, matrix), diagnostics.centered_vif(m))


def fit_ridge_models(matrix: DataFrame, alpha: float = 1.0, pool: bool = True, prompts: list[int] | None = None) -> dict:
    """Pooled ridge (key 'pooled', with ``pool``) and one ridge per prompt (key = prompt) on the train rows."""
    prompts = list(PROMPTS) if prompts is None else prompts
    train = matrix.filter(F.col("split") == "train")
    pooled = design_moments(train, None, "score") if pool else {}
    per_prompt = design_moments(train.filter(F.col("essay_set").isin(prompts)), "essay_set", "score") if prompts else {}
    models = {}
    if 0 in pooled:
        models["pooled"] = regression.ridge_from_moments(pooled[0], alpha)
    for s, mm in sorted(per_prompt.items()):
        models[s] = regression.ridge_from_moments(mm, alpha)
    return models


def _coef_rows(names: list[str], model) -> list[tuple[str, float]]:
    return [(n, float(w)) for n, w in zip(names, model.weights)] + [("intercept", float(model.intercept))]


def fit_ridge(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Coefficients of the pooled ridge regression on the training split."""
    matrix = read_glove_matrix(spark, folder)
    names = _names(spark, folder, matrix)
    train = matrix.filter(F.col("split") == "train")
    model = regression.ridge_from_moments(design_moments(train, None, "score")[0], alpha)
    return spark.createDataFrame(_coef_rows(names, model), "feature string, weight double")


def fit_ridge_by_prompt(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Coefficients of one ridge regression per prompt."""
    matrix = read_glove_matrix(spark, folder)
    names = _names(spark, folder, matrix)
    train = matrix.filter((F.col("split") == "train") & F.col("essay_set").isin(PROMPTS))
    rows = []
    for s, mm in sorted(design_moments(train, "essay_set", "score").items()):
        model = regression.ridge_from_moments(mm, alpha)
        rows += [(int(s), n, w) for n, w in _coef_rows(names, model)]
    return spark.createDataFrame(rows, "essay_set int, feature string, weight double")


def _prompt_model_table(spark: SparkSession, models: dict) -> DataFrame:
    return regression.model_table(spark, {k: v for k, v in models.items() if k != "pooled"})


def predict_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Per graded essay: the prediction of its prompt's ridge model."""
    matrix = read_glove_matrix(spark, folder)
    table = _prompt_model_table(spark, fit_ridge_models(matrix))
    pred = regression.predict_with_table(matrix, table, F.col("essay_set"))
    return pred.select("essay_id", "essay_set", "split", "prediction")


def ridge_predictions(spark: SparkSession, matrix: DataFrame, models: dict, vec: str = "glove") -> DataFrame:
    """(model, split, score, prediction) for the ridge models given, pooled or by prompt."""
    table = _prompt_model_table(spark, models)
    per = regression.predict_with_table(matrix, table, F.col("essay_set")).filter(F.col("prediction").isNotNull())
    per = per.select(F.concat(F.lit(f"LR_{vec}_"), F.col("essay_set").cast("string")).alias("model"), "split", "score", "prediction")
    if "pooled" not in models:
        return per
    pooled = models["pooled"]
    pooled_pred = matrix.select(
        F.lit(f"LR_{vec}").alias("model"), "split", "score",
        regression.dot_column(F.col("features"), pooled.weights, pooled.intercept).alias("prediction"),
    )
    return pooled_pred.unionByName(per)


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    """n, MSE and MAE of the pooled and per-prompt ridge models on train and test."""
    matrix = read_glove_matrix(spark, folder)
    preds = ridge_predictions(spark, matrix, fit_ridge_models(matrix))
    return regression.error_summary(preds, ["model", "split"])


def _ridge_results(spark: SparkSession, folder: str, skip: set[str], vec: str = "glove", matrix: DataFrame | None = None) -> DataFrame:
    pool, prompts = f"LR_{vec}" not in skip, [s for s in PROMPTS if f"LR_{vec}_{s}" not in skip]
    if not pool and not prompts:
        return modellog.empty_results(spark)
    matrix = matrix if matrix is not None else read_glove_matrix(spark, folder)
    preds = ridge_predictions(spark, matrix, fit_ridge_models(matrix, pool=pool, prompts=prompts), vec)
    errs = regression.error_summary(preds, ["model", "split"])
    return modellog.errors_to_results(errs)


def ridge_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored experiment log after fitting the ridge models missing from it; a rerun fits none."""
    return run_experiments(spark, folder, experiment_log_path(spark, folder, "ridge"), ("ridge",))


def _svr_results(spark: SparkSession, folder: str, skip: set[str], vec: str = "glove", matrix: DataFrame | None = None) -> tuple[DataFrame, dict]:
    todo = [c for c in SVR_CS if f"SVM_{vec}_{c_label(c)}" not in skip]
    if not todo:
        return modellog.empty_results(spark), {}
    matrix = matrix if matrix is not None else read_glove_matrix(spark, folder)
    train = matrix.filter(F.col("split") == "train")
    fits = regression.fit_linear_svr(train, todo)
    table = regression.model_table(spark, {f"SVM_{vec}_{c_label(c)}": m for c, m in fits.items()})
    # All models meet each row in one scan of the matrix; there is one per penalty.
    rows = matrix.select("features", "split", "score", F.explode(F.array(*(F.lit(f"SVM_{vec}_{c_label(c)}") for c in fits))).alias("model"))
    preds = regression.predict_with_table(rows, table, F.col("model"))
    errs = regression.error_summary(preds, ["model", "split"])
    info = {f"SVM_{vec}_{c_label(c)}": m.info for c, m in fits.items()}
    return modellog.errors_to_results(errs), info


def svr_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored experiment log after the support-vector sweep over ten penalty values; a rerun fits none."""
    return run_experiments(spark, folder, experiment_log_path(spark, folder, "svr"), ("svr",))


def fit_linear_svr(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """One linear SVR fit: its penalty, objective, train and test MSE.  Its convergence is logged."""
    matrix = read_glove_matrix(spark, folder)
    train = matrix.filter(F.col("split") == "train")
    model = regression.fit_linear_svr(train, [c])[c]
    pred = matrix.select("split", "score", regression.dot_column(F.col("features"), model.weights, model.intercept).alias("prediction"))
    errs = {r["split"]: r["mse"] for r in regression.error_summary(pred, ["split"]).collect()}
    info = model.info
    report_fits({f"SVM_{c_label(c)}": info})
    row = (float(c), info["objective"], errs.get("train"), errs.get("test"))
    return spark.createDataFrame([row], "c double, objective double, train_error double, test_error double")


def prompt_models(spark: SparkSession, folder: str) -> DataFrame:
    """The per-prompt ridge models fitted on the training split, as a model table."""
    return _prompt_model_table(spark, fit_ridge_models(read_glove_matrix(spark, folder)))


def grade_essays(spark: SparkSession, folder: str, models: DataFrame, pending: DataFrame | None = None) -> DataFrame:
    """Featurise essays like the training corpus and apply their prompt's model."""
    rows = pending_feature_rows(spark, folder, pending)
    if pending is None:
        pending = Tables(spark, folder).pending_essays
    pred = regression.predict_with_table(rows, models, F.col("essay_set"))
    graded = pending.select("essay_id", "essay_set").join(pred.select("essay_id", "prediction"), "essay_id", "left")
    return graded.select("essay_id", "essay_set", F.col("prediction").alias("predicted_score"))


def grade_pending_essays(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending essay graded by its prompt's ridge model (a z-score), stored; null without a model."""

    def build():
        return grade_essays(spark, folder, prompt_models(spark, folder))

    return stored_stage(spark, "graded", build, {"version": 1}, [*glove_inputs(folder), f"{folder}/pending_essays.parquet"])


def tune_ridge_penalty(
    spark: SparkSession, folder: str, alphas: tuple[float, ...] = RIDGE_PENALTIES, folds: int = 5
) -> DataFrame:
    """Cross-validated error of every ridge penalty per prompt, the best one marked.

    One scan gathers the moments of each prompt's folds; every fit comes from
    sums of them.  A second scan predicts each train row with the fits that
    left its fold out, and each test row with the fits on all train rows.
    """
    matrix = read_glove_matrix(spark, folder).filter(F.col("essay_set").isin(PROMPTS))
    matrix = matrix.withColumn("fold", (split_hash() % folds).cast("int"))
    part = F.col("essay_set") * folds + F.col("fold")
    parts = design_moments(matrix.filter("split = 'train'").withColumn("part", part), "part", "score")
    models = {}
    for prompt in PROMPTS:
        own = {p % folds: m for p, m in parts.items() if p // folds == prompt}
        if len(own) < 2:
            continue
        rest = {str(f): combine([m for g, m in own.items() if g != f]) for f in own} | {"test": combine(list(own.values()))}
        for fold, m in rest.items():
            models |= {f"{prompt}/{fold}/{i}": regression.ridge_from_moments(m, a) for i, a in enumerate(alphas)}
    penalties = F.posexplode(F.array(*map(F.lit, alphas))).alias("i", "alpha")
    rows = matrix.select("essay_set", "split", "fold", "score", "features", penalties)
    left_out = F.when(F.col("split") == "train", F.col("fold").cast("string")).otherwise("test")
    key = F.concat_ws("/", "essay_set", left_out, "i")
    pred = regression.predict_with_table(rows, regression.model_table(spark, models), key).filter("prediction IS NOT NULL")
    squared = (F.col("score") - F.col("prediction")) ** 2
    errors = pred.groupBy("essay_set", "alpha").agg(
        F.avg(F.when(F.col("split") == "train", squared)).alias("cv_error"),
        F.avg(F.when(F.col("split") == "test", squared)).alias("test_error"),
    )
    # One row per prompt and penalty from here on.
    prompt = Window.partitionBy("essay_set")
    good = F.col("cv_error") <= F.min("cv_error").over(prompt) + 1e-9
    best = errors.withColumn("_good", F.when(good, F.col("alpha")))
    return best.withColumn("chosen", F.col("alpha").eqNullSafe(F.max("_good").over(prompt))).drop("_good")


def best_model_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-test-error model per family and embedding in the experiment log."""
    return modellog.best_model_by_family(Tables(spark, folder).model_runs)


BEST_MODEL_BY_FAMILY_SQL = """
WITH d AS (SELECT DISTINCT model, train_error, test_error FROM model_runs WHERE test_error IS NOT NULL),
t AS (SELECT *,
        CASE WHEN regexp_full_match(model, 'LR_[A-Za-z0-9]+') THEN 'ridge'
             WHEN regexp_full_match(model, 'LR_[A-Za-z0-9]+_[0-9]+') THEN 'ridge_by_prompt'
             WHEN regexp_full_match(model, 'SVM_[A-Za-z0-9]+_[^_]+') THEN 'svr'
             WHEN regexp_full_match(model, 'NN_[A-Za-z0-9]+_[0-9]+_[0-9]+') THEN 'network' END AS family,
        regexp_extract(model, '^[A-Z]+_([A-Za-z0-9]+)', 1) AS vec
      FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY family, vec ORDER BY test_error, model) AS rn
      FROM t WHERE family IS NOT NULL)
SELECT family, vec, model, train_error, test_error FROM r WHERE rn = 1
"""


def experiment_log_path(spark: SparkSession, folder: str, name: str = "experiments") -> str:
    """Shared location of the stored log for the tables of ``folder``."""
    names = ("essay_texts", "lexicon", "correction_rules", "lemma_forms", "word_vectors", "stop_words", "model_runs")
    fp = fingerprint(spark, name, {}, [f"{folder}/{n}.parquet" for n in names])
    return f"{checkpoint_root(spark).rstrip('/')}/logs/{name}/{fp}"


def open_log(spark: SparkSession, folder: str, log_root: str) -> tuple[ExperimentLog, DataFrame]:
    """The stored log and its rows; a new one starts from the distinct rows of ``model_runs``."""
    log = ExperimentLog(spark, log_root)
    current = log.read()
    if current is None:
        current = log.update(lambda other: modellog.read_log(Tables(spark, folder).model_runs) if other is None else other)
    return log, current


def run_experiments(
    spark: SparkSession, folder: str, log_root: str, stages: tuple[str, ...] = ("ridge", "svr"),
    vec: str = "glove", matrix: DataFrame | None = None,
) -> DataFrame:
    """The modelling job: each stage fits only models missing from the stored log.

    After each stage the merged log is written as a new version, so a rerun
    after any stop resumes from the last complete version and refits nothing
    already logged.
    """
    log, current = open_log(spark, folder, log_root)
    for stage in stages:
        logged = modellog.logged_names(current)
        if stage == "ridge":
            results = _ridge_results(spark, folder, logged, vec, matrix)
        elif stage == "svr":
            results, info = _svr_results(spark, folder, logged, vec, matrix)
            report_fits(info)
        else:
            raise ValueError(f"unknown stage {stage!r}")
        if results.limit(1).count() > 0:
            current = log.update(lambda logged: modellog.merge(logged, results))
    return current


def resume_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the ridge and SVR job against its stored log: the final log, each model once."""
    root = experiment_log_path(spark, folder)
    run_experiments(spark, folder, root, ("ridge",))
    return run_experiments(spark, folder, root)


def update_model_log(batch: DataFrame, model_runs: DataFrame, log_root: str | None = None) -> DataFrame:
    """Merge a results batch into the log: logged rows kept, unseen names appended, source tagged.

    With ``log_root`` the merged log is stored there; what other jobs logged at
    that place meanwhile is kept.
    """
    if log_root is None:
        return modellog.merge_with_source(modellog.read_log(model_runs), batch)
    return ExperimentLog(batch.sparkSession, log_root).update(
        lambda logged: modellog.merge_with_source(modellog.read_log(model_runs if logged is None else logged), batch)
    )
