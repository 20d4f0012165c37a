"""Linear models over a distributed design matrix: ridge, linear SVR, prediction and errors.

Ridge is solved exactly from the grouped moment matrices (one scan for every
group).  The linear support-vector regressor (absolute loss, penalised
intercept) is fitted by Newton steps on a smoothed loss: each step is one scan
that, for every penalty value at once, sums the curvature, the objective and a
lower bound of its minimum.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewell.operators.moments import Moments, sum_vectors
from gradewell.session import ship_package


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float
    info: dict = field(default_factory=dict)


def ridge_from_moments(m: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise sum((y - b - x.w)^2) + alpha |w|^2 with a free intercept, features unscaled.

    Centring removes the intercept: w = (Cxx + alpha I)^-1 cxy and
    b = mean(y) - mean(x).w.  A feature constant in the rows has a zero
    centred column, so its weight is exactly 0.
    """
    p = m.c.shape[0] - 1
    cxx = m.c[:p, :p]
    cxy = m.c[:p, p]
    const = np.diag(cxx) <= 1e-14 * np.maximum(np.diag(m.gram())[:p], 1e-300)
    cxx = cxx.copy()
    cxy = cxy.copy()
    cxx[const, :] = 0.0
    cxx[:, const] = 0.0
    cxy[const] = 0.0
    w = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    w[const] = 0.0
    b = float(m.mean[p] - m.mean[:p] @ w)
    return LinearModel(weights=w, intercept=b)


def mean_squared_error(model: LinearModel, m: Moments) -> float:
    """Mean squared error of a linear model over the rows that ``m`` sums up, without reading them again."""
    v = np.append(-model.weights, 1.0)
    return float((v @ m.mean - model.intercept) ** 2 + max(v @ m.c @ v, 0.0) / m.n)


def dot_column(features: Column, weights: np.ndarray, intercept: float) -> Column:
    """b + x.w as a built-in expression; the weights are a bounded literal array."""
    wlit = F.array(*[F.lit(float(v)) for v in weights])
    prod = F.zip_with(features, wlit, lambda a, b: a.cast("double") * b)
    return F.aggregate(prod, F.lit(float(intercept)), lambda acc, x: acc + x)


def model_table(spark: SparkSession, models: dict) -> DataFrame:
    """(key, weights, intercept) rows, one per fitted model."""
    schema = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
        ]
    )
    rows = [(str(k), [float(x) for x in m.weights], float(m.intercept)) for k, m in models.items()]
    return spark.createDataFrame(rows, schema)


def predict_with_table(df: DataFrame, models: DataFrame, key: Column, features: str = "features") -> DataFrame:
    """Adds ``prediction`` = b + x.w using the model whose key matches; null when none does.

    The model table has one row per model (bounded by the model grid), so it is broadcast.
    """
    keyed = df.withColumn("_key", key.cast("string"))
    joined = keyed.join(F.broadcast(models.withColumnRenamed("key", "_key")), "_key", "left")
    prod = F.zip_with(F.col(features), F.col("weights"), lambda a, b: a.cast("double") * b)
    pred = F.when(F.col("weights").isNull(), F.lit(None).cast("double")).otherwise(
        F.aggregate(prod, F.col("intercept"), lambda acc, x: acc + x)
    )
    return joined.withColumn("prediction", pred).drop("_key", "weights", "intercept")


def error_summary(pred: DataFrame, group_cols: list[str], target: str = "score") -> DataFrame:
    """n, mean squared and mean absolute error of ``prediction`` per group."""
    e = F.col(target) - F.col("prediction")
    return pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")
    )


#: Shares of the Newton step tried at each scan; 0 measures the point itself.
_TRIED_STEPS = np.array([0.0, 1.0, 0.6, 0.3, 0.1, 0.03, 0.005])


def _slopes(r: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope a of the smoothed absolute loss, 1 - a^2, and the slope's own slope."""
    root = np.sqrt(width * width + r * r)
    a, inside = r / (width + root), 2 * width / (width + root)
    return a, inside, inside**2 / (2 * width * (1 + a * a))


def _svr_kernel(p: int, tried: np.ndarray, widths: np.ndarray, before: list[tuple[np.ndarray, np.ndarray, float]]):
    """Per partition, model and tried point: the smoothed loss, sum|r|, X~^T a and the upper triangle of the curvature.

    ``before`` has each model's last point, step and width.  The slopes there,
    carried along the step, follow behind the points: their product with y, and how many leave [-1, 1].
    """
    import pyarrow as pa

    upper = np.triu_indices(p + 1)

    def kernel(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, p)
            y = batch.column("score").to_numpy(zero_copy_only=False).astype(np.float64)
            xt = np.column_stack([np.ones(len(y)), x])
            parts = []
            for points, width, (theta, step, last_width) in zip(tried, widths, before):
                for r in (y[:, None] - xt @ points.T).T:
                    a, inside, curve = _slopes(r, width)
                    loss = a @ r + width * np.log(inside).sum()
                    parts.append(np.concatenate([[loss, np.abs(r).sum()], a @ xt, ((xt * curve[:, None]).T @ xt)[upper]]))
                a, _, curve = _slopes(y - xt @ theta, last_width)
                a = a - curve * (xt @ step)
                parts.append(np.array([a @ y, (np.abs(a) > 1).sum()]))
            part = np.concatenate(parts)
            acc = part if acc is None else acc + part
        if acc is not None:
            values = pa.ListArray.from_arrays(pa.array([0, len(acc)], pa.int32()), pa.array(acc))
            yield pa.RecordBatch.from_arrays([values], ["_v"])

    return kernel


def fit_linear_svr(train: DataFrame, cs: list[float], tol: float = 1e-6, width: int | None = None) -> dict[float, LinearModel]:
    """Minimise J = 0.5 (|w|^2 + b^2) + C sum|y - b - x.w| for every C in ``cs`` in shared scans.

    The loss is smoothed by a logarithmic barrier whose width shrinks as Newton
    steps settle.  Each step also yields a feasible point of the dual problem,
    hence a lower bound of the minimum.  A fit ends when J is within ``tol`` of
    that bound (relative), which certifies it, or, unconverged, when the width
    falls below what doubles can tell apart.  ``info`` holds the number of
    scans, J, the relative gap and whether it met ``tol``.
    """
    ship_package(train.sparkSession)
    data = train.select(
        F.col("features").cast("array<double>").alias("features"), F.col("score").cast("double").alias("score")
    )
    # Every step scans the cached rows, so spread them over at least one
    # partition per core; the round-robin shuffle runs once, not per step.
    cores = train.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < cores:
        data = data.repartition(cores)
    data = data.persist()
    n_parts = data.rdd.getNumPartitions()
    try:
        stats = data.agg(F.avg(F.abs("score")).alias("a"), F.first(F.size("features")).alias("w"), F.count("*").alias("n")).first()
        p = int(width if width is not None else (stats["w"] or 0))
        q = p + 1
        scale = max(float(stats["a"] or 0.0), 1e-12)
        upper = np.triu_indices(q)
        points, seg = len(_TRIED_STEPS), 2 + q + len(upper[0])
        theta, step = np.zeros((len(cs), q)), np.zeros((len(cs), q))
        best, widths = theta.copy(), np.full(len(cs), scale)
        before = [(theta[k].copy(), step[k].copy(), scale) for k in range(len(cs))]
        state = [{"iterations": 0, "objective": float("inf"), "gap": float("inf"), "converged": False} for _ in cs]
        bound = np.zeros(len(cs))
        active = list(range(len(cs))) if stats["n"] else []
        while active:
            tried = np.stack([theta[k] + _TRIED_STEPS[:, None] * step[k] for k in active])
            part = data.mapInArrow(_svr_kernel(p, tried, widths[active], [before[k] for k in active]), "_v array<double>")
            sums = sum_vectors(part, [], n_parts).toArrow().column(0)[0].values.to_numpy().reshape(len(active), -1)
            still = []
            for k, found, at_points in zip(active, sums, tried):
                c, st = float(cs[k]), state[k]
                dual, outside = found[-2:]
                found = found[:-2].reshape(points, seg)
                squares = 0.5 * (at_points**2).sum(1)
                objectives = squares + c * found[:, 1]
                least = int(objectives.argmin())
                if objectives[least] < st["objective"]:
                    st["objective"], best[k] = float(objectives[least]), at_points[least]
                if st["iterations"] and not outside:
                    last, moved, _ = before[k]
                    bound[k] = max(bound[k], c * dual - 0.5 * ((last + moved) ** 2).sum())
                st["iterations"] += 1
                st["gap"] = float((st["objective"] - bound[k]) / max(st["objective"], 1e-300))
                st["converged"] = st["gap"] <= tol
                if st["converged"] or widths[k] < 1e-13 * scale:
                    continue
                at = int((squares + c * found[:, 0]).argmin())
                stuck = at == 0 and widths[k] == before[k][2] and st["iterations"] > 1
                theta[k] = at_points[at]
                curve = np.zeros((q, q))
                curve[upper] = found[at, 2 + q :]
                curve += np.triu(curve, 1).T
                slope = theta[k] - c * found[at, 2 : 2 + q]
                step[k] = -np.linalg.solve(np.eye(q) + c * curve, slope)
                before[k] = theta[k].copy(), step[k].copy(), float(widths[k])
                if -slope @ step[k] <= 3 * c * widths[k] or stuck:  # settled at this width
                    widths[k] /= 8
                still.append(k)
            active = still
        return {c: LinearModel(weights=best[k][1:].copy(), intercept=float(best[k][0]), info=dict(state[k])) for k, c in enumerate(cs)}
    finally:
        data.unpersist()
