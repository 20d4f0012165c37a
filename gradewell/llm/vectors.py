"""Near duplicates among embeddings: Euclidean hashing proposes pairs, exact cosines decide.

Normalised vectors are projected on random directions, shifted and cut into
steps.  Vectors at a small distance share all the steps of a table with high
probability, so pairs that share a bucket in any of several tables are compared
exactly.  With the given parameters a pair at cosine 0.98 shares a bucket in one
of the tables with probability above 0.999, a closer pair more often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.graph import block_pairs, connected_components, local_components, meeting_rows
from gradewell.llm.packed import runs
from gradewell.session import checkpoint_root, ship_package

LEAST_COSINE = 0.98
TABLES, PROJECTIONS, STEP = 26, 8, 1.0
#: Buckets are dealt to so many tasks at least.
_PARTS = 96


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(b.as_buffer(), np.float64) for b in column]) if len(column) else np.zeros((0, 0))


def _hash_vectors(tables: int, projections: int, step: float):
    def run(batches):
        for batch in batches:
            column = batch["_vector"]
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = values[(ends[rows] - size)[:, None] + np.arange(size)]
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares can't overflow
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                random = np.random.default_rng(int(size))
                directions = random.standard_normal((size, tables * projections))
                steps = np.floor((vectors @ directions + random.uniform(0, step, tables * projections)) / step).astype(np.int64)
                odd = random.integers(1, 2**62, projections) * 2 + 1
                with np.errstate(over="ignore"):
                    codes = (steps.reshape(len(rows), tables, projections) * odd).sum(2)
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(take), batch["_label"].take(take), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    names=["_id", "_label", "_vector", "_codes"],
                )

    return run


def _compare(least: float):
    """Links of all the buckets in one part: a row per vector that has any."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_group")
        groups = table["_group"].to_numpy()
        ids, sides, tables_ = (table[c].to_numpy() for c in ("_id", "_side", "_table"))
        out_ids, out_links, out_roots = [], [], []
        cuts = runs(groups)
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = table.slice(a, b - a)
            vectors = _matrix(part["_vector"].combine_chunks())
            codes = np.array(part["_codes"].to_pylist())
            one, two = meeting_rows(sides[a:b])
            left, right = np.nonzero(vectors[one] @ vectors[two].T >= least)
            left, right = one[left], two[right]
            pairs = left < right if one is two or (sides[a:b] == 0).all() else np.ones(len(left), bool)
            left, right = left[pairs], right[pairs]
            # A pair counts in the first table whose bucket it shares.
            first = (codes[left] == codes[right]).argmax(1) == tables_[a] if len(left) else np.zeros(0, bool)
            left, right = left[first], right[first]
            n = b - a
            links = np.bincount(left, minlength=n) + np.bincount(right, minlength=n)
            own = ids[a:b]
            rank = np.argsort(np.argsort(own))
            root = np.sort(own)[local_components(rank[left], rank[right], n)[rank]]
            some = np.flatnonzero(links)
            out_ids.append(own[some])
            out_links.append(links[some])
            out_roots.append(root[some])
        return pa.table({"_id": np.concatenate(out_ids), "n": np.concatenate(out_links).astype(np.int64), "root": np.concatenate(out_roots)})

    return run


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = LEAST_COSINE, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal labels and lengths are linked at a cosine of ``least`` or
    more, in double precision.  Null, empty or zero vectors, those with null or
    non-finite components and those without label or id link with nothing.  A
    component is named by its smallest id; ``kept`` marks that vector.  Ids
    identify vectors: of rows that share one, the first in the order of their
    components counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("string").alias("_label"), F.col(vector_col).cast("array<double>").alias("_vector"))
    sound = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("_vector", lambda x: x != 0)
    usable = rows.where(F.col("_id").isNotNull() & F.col("_label").isNotNull() & sound).groupBy("_id").agg(F.min_by(F.struct("_label", "_vector"), F.struct("_vector", "_label")).alias("v"))
    hashed = usable.select("_id", "v.*").mapInArrow(_hash_vectors(tables, projections, step), "_id long, _label string, _vector binary, _codes array<long>").checkpoint()
    members = hashed.select("_id", F.posexplode("_codes").alias("_table", "_code"), "_label", F.octet_length("_vector").alias("_size"))
    members = members.select("_id", "_table", F.xxhash64("_table", "_code", "_label", "_size").alias("_bucket"))
    placed = block_pairs(members, "_bucket", "_id").drop("_bucket").join(hashed.drop("_label"), "_id")
    parts = max(_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = placed.withColumn("_part", F.pmod("_group", F.lit(parts))).groupBy("_part").applyInArrow(_compare(least), "_id long, n long, root long").checkpoint()
    counts = found.groupBy("_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("_id").alias("src"), F.col("root").alias("dst")))
    linked = counts.join(components.withColumnRenamed("node", "_id"), "_id", "left")
    out = vectors.select(F.col(id_col), F.col(id_col).cast("long").alias("_id")).join(linked, "_id", "left")
    component = F.coalesce("component", "_id")
    return out.select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.98."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
