"""Document vectors, added up inside each document's own row.

A word-vector table is cut by hash into blocks of bounded size.  Every task gets
a block and looks up the tokens of its rows in it, so no row per token is ever
made or shuffled.  A table of several blocks takes one pass over the documents for
each, and every pass adds to the sums of the one before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.operators.joins import table_bytes
from gradewell.operators.passes import Columns, Step, in_one_pass
from gradewell.operators.tokens import token_step
from gradewell.session import checkpoint_root

#: Size of a block of the table; every Python worker holds one.
BLOCK_BYTES = 128 * 1024 * 1024
#: Numbers gathered at once, so that they stay in a core's cache.
_GATHERED = 100_000


def token_table(vectors: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame | None = None, scope: str = "default") -> DataFrame:
    """(token, vector, stop): what each written form stands for, through its lemma.

    A form without a listed lemma stands for itself.  Stop words have no vector.
    """
    forms = lemma_forms.select(F.col("form").alias("token"), "lemma")
    own = vectors.select(F.col("word").alias("lemma"), "vector")
    no_stops = vectors.sparkSession.createDataFrame([], "_stop string")
    stops = no_stops if stop_words is None else stop_words.where(F.col("scope") == scope).select(F.lower("word").alias("_stop")).distinct()
    plain = own.select("lemma").union(stops).distinct().select(F.col("lemma").alias("token"), "lemma")
    lemmas = forms.unionByName(plain.join(forms, "token", "left_anti"))
    known = lemmas.join(own, "lemma", "left").join(stops, F.lower("lemma") == F.col("_stop"), "left")
    stop = F.col("_stop").isNotNull()
    return known.select("token", F.when(~stop, F.col("vector")).alias("vector"), stop.alias("stop")).where("stop OR vector IS NOT NULL")


def _block(part: pa.Table, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a block, their vectors (zeros for none), and which are stop words."""
    part = part.combine_chunks()
    tokens = pa.concat_arrays(part["token"].chunks) if part.num_rows else pa.array([], pa.string())
    matrix = np.zeros((len(tokens) + 1, width), dtype=np.float32)  # the last row is for unknown tokens
    if len(tokens):
        lists = pa.concat_arrays(part["vector"].chunks)
        has = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)[has]
        rows, places = np.repeat(has, sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        matrix[rows, places] = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    stops = np.append(part["stop"].to_numpy(), False) if len(tokens) else np.zeros(1, bool)
    return tokens, matrix, stops


def _add_block(block: Broadcast, width: int) -> Step:
    """Add the vectors of the block's tokens to ``vector`` and take its stop words off ``n_tokens``, once these exist."""

    def add(held: Columns) -> Columns:
        words, matrix, stops = block.value
        lists = held["tokens"]
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        named = lists.flatten().dictionary_encode()
        entry = pc.index_in(named.dictionary, value_set=words).fill_null(len(words)).to_numpy(zero_copy_only=False)
        which = entry[named.indices.to_numpy()] if len(named) else np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        stopped = np.concatenate([[0], np.cumsum(stops[which])])
        if "_sum" in held:
            sums, counts = held["_sum"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width).copy(), held["_count"].to_numpy()
        else:
            sums, counts = np.zeros((len(lists), width)), sizes.astype(np.int64)
        known = np.flatnonzero(which < len(words))
        rows = np.searchsorted(ends, known, side="right")
        step = max(1, _GATHERED // max(width, 1))
        for at in range(0, len(known), step):
            row = rows[at : at + step]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            sums[row[first]] += np.add.reduceat(matrix[which[known[at : at + step]]], first, axis=0, dtype=np.float64)
        vector = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * width, pa.array(sums.ravel()))
        return {"_sum": vector, "_count": pa.array(counts - (stopped[ends] - stopped[ends - sizes]))}

    return Step(lambda: add, {"_sum": "array<double>", "_count": "long"})


def document_sums(rows: DataFrame, table: DataFrame, width: int, block_bytes: int = BLOCK_BYTES, text_col: str | None = None) -> DataFrame:
    """Replace each row's ``tokens`` by ``vector``, the sum of their vectors, and ``n_tokens``, how many are no stop words.

    Null tokens count as none.  Unknown tokens add nothing to the sum but are
    counted.  All other columns stay.  With ``text_col`` the tokens are made from that
    text, which is dropped, in the same pass, so that they never leave the worker.
    """
    spark = rows.sparkSession
    blocks = 1 + table_bytes(table) // block_bytes
    others = [c for c in rows.columns if c not in ("tokens", "vector", "n_tokens", text_col)]
    if blocks > 1:
        checkpoint_root(spark)
        table = table.checkpoint()
    for i in range(blocks):
        part = table.where(F.pmod(F.xxhash64("token"), F.lit(blocks)) == i) if blocks > 1 else table
        block = spark.sparkContext.broadcast(_block(part.toArrow(), width))
        steps = [token_step(text_col)] if text_col and i == 0 else []
        last = i == blocks - 1
        rows = in_one_pass(rows, [*steps, _add_block(block, width)], [*others, "_sum", "_count", *([] if last else ["tokens"])])
        if not last:  # one block at a time in the workers
            rows = rows.checkpoint()
    return rows.select(*others, F.col("_sum").alias("vector"), F.col("_count").alias("n_tokens"))


def document_means(sums: DataFrame) -> DataFrame:
    """Divide each sum by the number of tokens; a document without any keeps zeros."""
    count = F.greatest("n_tokens", F.lit(1))
    return sums.withColumn("vector", F.transform("vector", lambda x: x / count)).drop("n_tokens")
