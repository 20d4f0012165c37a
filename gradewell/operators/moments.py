"""Moment matrices: the one aggregate behind correlations, inflation factors and linear fits.

Per group, the moments of z = [x_1 .. x_p, y] are n, the mean of z and the
centred cross-product matrix C = sum((z - mean)(z - mean)^T).  Each Arrow
batch contributes a partial matrix computed with NumPy (one matrix product
per batch, around the group's mean from a first cheap pass, for precision);
Spark sums the partial matrices with ``Summarizer.sum``, which combines
map-side.  Only (p + 1)^2 numbers per group ever reach the driver, however
many rows there are.
"""

from __future__ import annotations

import math

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.session import ship_package


@dataclass
class Moments:
    """Moments of one group: ``n`` rows, ``mean`` of z, centred cross products ``c``."""

    n: int
    mean: np.ndarray
    c: np.ndarray

    def gram(self) -> np.ndarray:
        """Uncentred cross products sum(z z^T)."""
        return self.c + self.n * np.outer(self.mean, self.mean)


def combine(parts: list[Moments]) -> Moments:
    """Moments of the union of disjoint groups of rows."""
    n = sum(m.n for m in parts)
    mean = sum(m.n * m.mean for m in parts) / n
    return Moments(n, mean, sum(m.c + m.n * np.outer(m.mean - mean, m.mean - mean) for m in parts))


def _flatten_features(batch, features: str, p: int) -> np.ndarray:
    col = batch.column(features)
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(-1, p) if p else np.zeros((batch.num_rows, 0))


def _moment_kernel(features: str, target: str | None, p: int, shifts: dict):
    import pyarrow as pa

    width = p + (1 if target else 0)

    def kernel(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _flatten_features(batch, features, p)
            if target:
                y = batch.column(target).to_numpy(zero_copy_only=False).astype(np.float64)
                z = np.column_stack([x, y])
            else:
                z = x
            groups = batch.column("_g").to_numpy(zero_copy_only=False)
            for g in np.unique(groups):
                zg = z[groups == g] - shifts.get(int(g), np.zeros(width))
                n0, s0, m0 = acc.get(int(g), (0, np.zeros(width), np.zeros((width, width))))
                acc[int(g)] = (n0 + zg.shape[0], s0 + zg.sum(axis=0), m0 + zg.T @ zg)
        if acc:
            keys = list(acc)
            vecs = [np.concatenate([[acc[k][0]], acc[k][1], acc[k][2].ravel()]).tolist() for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(vecs, pa.list_(pa.float64()))], ["_g", "_v"]
            )

    return kernel


def _group_means(df: DataFrame, features: str, target: str | None) -> dict:
    cols = F.concat(F.col(features).cast("array<double>"), F.array(F.col(target).cast("double"))) if target else F.col(features).cast("array<double>")
    agg = df.select("_g", array_to_vector(cols).alias("_z")).groupBy("_g").agg(
        Summarizer.mean(F.col("_z")).alias("_m")
    )
    return {int(r["_g"]): np.asarray(r["_m"].toArray()) for r in agg.collect()}


def sum_vectors(partial: DataFrame, keys: list[str], n_partials: int, value: str = "_v", fan_in: int = 64) -> DataFrame:
    """Sum the array column ``value`` per ``keys``, each task merging a bounded number of rows.

    ``partial`` holds one row per task and key, as the Arrow kernels emit.  Up
    to ``fan_in`` tasks one aggregation suffices; beyond that the rows are
    first summed within about sqrt(n) buckets of tasks, so neither level
    merges more than about sqrt(n) vectors into one task.
    """
    vec = partial.select(*keys, array_to_vector(value).alias("_v"))
    if n_partials > fan_in:
        buckets = int(math.ceil(math.sqrt(n_partials)))
        vec = (
            vec.withColumn("_b", F.pmod(F.spark_partition_id(), F.lit(buckets)))
            .groupBy(*keys, "_b")
            .agg(Summarizer.sum(F.col("_v")).alias("_v"))
        )
    return vec.groupBy(*keys).agg(Summarizer.sum(F.col("_v")).alias("_s")).select(*keys, vector_to_array("_s").alias("_s"))


def moments(
    df: DataFrame,
    features: str = "features",
    target: str | None = "score",
    group: str | None = None,
    width: int | None = None,
) -> dict[int, Moments]:
    """Moments of [features, target] per value of the integer column ``group``.

    ``width`` is the number of features; it is read from one row when not given.
    """
    ship_package(df.sparkSession)
    gcol = F.col(group).cast("long") if group else F.lit(0).cast("long")
    data = df.select(gcol.alias("_g"), F.col(features).cast("array<double>").alias(features), *([F.col(target).cast("double").alias(target)] if target else []))
    data = data.filter(F.col(features).isNotNull() & (F.col(target).isNotNull() if target else F.lit(True)))
    if width is None:
        first = data.select(F.size(features)).limit(1).collect()
        width = int(first[0][0]) if first else 0
    shifts = _group_means(data, features, target)
    if not shifts:
        return {}
    kernel = _moment_kernel(features, target, width, shifts)
    partial = data.mapInArrow(kernel, "_g long, _v array<double>")
    summed = sum_vectors(partial, ["_g"], data.rdd.getNumPartitions())
    w = width + (1 if target else 0)
    out = {}
    for row in summed.collect():
        g = int(row["_g"])
        v = np.asarray(row["_s"], dtype=np.float64)
        n = int(round(v[0]))
        s = v[1 : 1 + w]
        m = v[1 + w :].reshape(w, w)
        local_mean = s / n
        c = m - n * np.outer(local_mean, local_mean)
        out[g] = Moments(n=n, mean=shifts[g] + local_mean, c=c)
    return out
