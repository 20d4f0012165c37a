"""Exact top-k search by inner product over an impact-ordered index.

Components are quantised to integers.  Each shard of vectors keeps its postings
in segments of falling impact: those of 128 or more, of 64 to 127, and so on.  A
search adds up one segment after the other.  What the segments left out can add
to a score is at most the query's length times that of the vector's rest, so
after each segment every vector has a lower and an upper bound.  Vectors whose
upper bound lies below the k-th best lower bound are proven out.  When few
enough are left, or nothing is left to add, the possible members are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewell.session import ship_package

TOP = 5
SCALE = 256
SHARD_ROWS, LEAST_SHARDS = 8192, 48
#: Queries that travel together, and those of them scored at once.
BLOCK_ROWS, QUERY_ROWS = 16384, 512
#: Possible members per query at which exact scoring is cheaper than another segment.
_FEW = 32


def _pack(ids: np.ndarray, values: np.ndarray) -> pa.Table:
    """Ids and components as bytes, the components in the smallest integers that hold them."""
    values = values.astype(f"i{np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1).itemsize}")
    return pa.table({"ids": pa.array([ids.tobytes()], pa.binary()), "parts": pa.array([values.tobytes()], pa.binary())})


def _unpack(parts: bytes, rows: int, size: int) -> np.ndarray:
    return np.frombuffer(parts, f"i{len(parts) // (rows * size)}").astype(np.int64).reshape(rows, size)


def _gather(key: str):
    """The vectors of one shard or query block as one row."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("_id")
        size = len(table["_vector"][0])
        values = pa.chunked_array(table["_vector"]).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        packed = _pack(table["_id"].to_numpy(), values.astype(np.int64))
        return packed.add_column(0, "size", pa.array([size], pa.int32())).add_column(0, key, table[key][:1].cast(pa.int32()))

    return run


def segments(values: np.ndarray):
    """(postings of one impact range, length of what each vector has below it), by falling impact."""
    size = np.abs(values)
    bits = int(size.max(initial=0)).bit_length()
    for b in range(bits - 1, -1, -1):
        yield np.where(size >> b == 1, values, 0).astype(np.float64), np.sqrt((np.where(size < 1 << b, values, 0).astype(np.float64) ** 2).sum(1))


def search(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's row, vector's row, score) of each query's k best vectors other than itself."""
    own = query_ids[:, None] == ids[None, :]
    scores = np.zeros(own.shape)
    possible = ~own
    reach = np.linalg.norm(queries.astype(np.float64), axis=1)[:, None] * (1 + 1e-9)
    exact = queries.astype(np.float64)
    for postings, rest in segments(values):
        scores += exact @ postings.T
        slack = reach * rest[None, :] + 1e-6 * np.abs(scores)
        if len(ids) > k:
            lower = np.where(own, -np.inf, scores - slack)
            bar = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k][:, None]
            possible = ~own & (scores + slack >= bar)
            if possible.sum() <= _FEW * len(queries):
                break
    at, of = np.nonzero(possible)
    found = np.concatenate([(queries[at[i : i + 100_000]] * values[of[i : i + 100_000]]).sum(1) for i in range(0, len(at), 100_000)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[of], -found, at))
    at, of, found = at[order], of[order], found[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return at[rank < k], of[rank < k], found[rank < k]


def _search_pairs(k: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                values, queries = _unpack(row["parts"], len(ids), row["size"]), _unpack(row["query_parts"], len(query_ids), row["size"])
                for i in range(0, len(query_ids), QUERY_ROWS):
                    asked = query_ids[i : i + QUERY_ROWS]
                    at, of, score = search(queries[i : i + QUERY_ROWS], asked, values, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(asked[at]), pa.array(ids[of]), pa.array(score)], names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = TOP, scale: int = SCALE) -> DataFrame:
    """For each query its ``k`` best vectors: query_id, rank (from 1), vec_id, score.

    Components become floor(scale * x); scores are integer inner products, ties
    go to the smaller id.  A query is never its own result; vectors only meet
    queries of their length.  Rows whose id or vector is null, and vectors that
    are empty or hold null or non-finite components, take no part.  Of rows that
    share an id, the one with the smallest components counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector")).where("_id IS NOT NULL AND size(_vector) > 0")
        rows = rows.where(F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
        return rows.groupBy("_id").agg(F.min("_vector").alias("_vector")).select("_id", F.transform("_vector", lambda x: F.floor(x * scale)).alias("_vector"))

    rows, asked = usable(vectors), usable(queries)
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    dealt = lambda df, key, n: df.withColumn(key, F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")).groupBy(key, F.size("_vector")).applyInArrow(_gather(key), f"{key} int, size int, ids binary, parts binary")
    index = dealt(rows, "shard", shards).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    questions = dealt(asked, "block", blocks).toDF("block", "size", "query_ids", "query_parts").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # Few rows hold all vectors, so their number says little about their size: neither side may go through the driver.
    found = index.join(questions.hint("merge"), ["shard", "block", "size"]).mapInArrow(_search_pairs(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
