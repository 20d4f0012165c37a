"""A character-level text model and essay generation from it.

The model is a count table (context of k characters, next character, n),
built with ``explode`` and a grouped count.  Generation draws each next
character with weight n ** (1 / temperature).  The model stays in blocks of
contexts, dealt by hash.  All passages walk at once: each is joined with the
block of its current context and goes on there until it needs a context of
another block, round after round.  A model of one block takes one round.  Draws
come from a stream of each passage's own, so the output doesn't depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.session import checkpoint_root, ship_package

#: Rows of a block of the model, and passages that walk through a block together.
BLOCK_ROWS, GROUP_PASSAGES = 1_000_000, 10_000


def char_model(texts: DataFrame, context: int = 3, text_col: str = "essay") -> DataFrame:
    """(context, next_char, n) over every position i >= context of every text (code points)."""
    chars = texts.select(F.split(text_col, "").alias("_c"))
    last = F.size("_c") - context

    def pair(i):
        before = F.array_join(F.slice("_c", i, context), "")
        return F.struct(before.alias("context"), F.get("_c", i + (context - 1)).alias("next_char"))

    # The pairs are cut inside the row; only they are spread over rows, never the text.
    pairs = F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), pair))
    grams = chars.select(F.explode(pairs).alias("_g")).select("_g.context", "_g.next_char")
    return grams.groupBy("context", "next_char").agg(F.count(F.lit(1)).alias("n"))


def model_blocks(model: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """(block, contexts, nexts, counts) with one row per block, and how many blocks there are."""
    blocks = max(1, -(-model.count() // block_rows))

    def pack(part: pa.Table) -> pa.Table:
        part = part.sort_by([("context", "ascending"), ("next_char", "ascending")]).combine_chunks()
        lists = {n: pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays(part[c].chunks)) for n, c in (("contexts", "context"), ("nexts", "next_char"), ("counts", "n"))}
        return pa.table({"block": part["block"][:1], **lists})

    dealt = model.withColumn("block", _block_of(F.col("context"), blocks))
    return dealt.groupBy("block").applyInArrow(pack, "block int, contexts array<string>, nexts array<string>, counts array<long>"), blocks


def _block_of(context: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(context), F.lit(blocks)).cast("int")


def _read_block(row: dict, temperature: float) -> tuple[dict[str, tuple[list[str], np.ndarray]], list[str], np.ndarray]:
    """Next characters and cumulative weights by context, the contexts in order, and their cumulative counts."""
    contexts, nexts, counts = row["contexts"] or [], row["nexts"], np.array(row["counts"] or [], dtype=np.int64)
    cuts = [i for i, c in enumerate(contexts) if not i or c != contexts[i - 1]]
    table = {}
    for a, b in zip(cuts, [*cuts[1:], len(contexts)]):
        weight = np.cumsum((counts[a:b] / counts[a:b].max()) ** (1 / temperature))
        table[contexts[a]] = nexts[a:b], weight / weight[-1]
    return table, list(table), np.cumsum(np.add.reduceat(counts, cuts)) if cuts else counts


def _walk(size: int, temperature: float, passage_chars: int, seed: int):
    """Walks groups of passages through the block that each was joined with; contexts have ``size`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["block"][i].as_py() != held:
                    held = batch["block"][i].as_py()
                    table, order, counts = _read_block({c: batch[c][i].as_py() for c in ("contexts", "nexts", "counts")}, temperature)
                out = []
                for walker in batch["walkers"][i].as_py():
                    text = walker["text"] or order[int(np.searchsorted(counts, walker["start"], side="right"))]
                    chars = list(text)
                    draws = np.random.default_rng([seed, walker["essay_index"], walker["passage"]]).random(passage_chars)
                    while len(chars) < passage_chars + size and (entry := table.get("".join(chars[-size:]))):
                        chars.append(entry[0][int(np.searchsorted(entry[1], draws[len(chars) - size], side="right"))])
                    # Without a step here, no block knows the context.
                    ended = len(chars) in (len(text), passage_chars + size)
                    out.append((walker["essay_index"], walker["passage"], "".join(chars), ended))
                kinds = (pa.int64(), pa.int32(), pa.string(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["essay_index", "passage", "text", "ended"])

    return run


def generate_essays(
    spark: SparkSession,
    model: DataFrame,
    n_essays: int,
    temperature: float = 0.5,
    passages: int = 10,
    passage_chars: int = 300,
    seed: int = 42,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``n_essays`` essays of ``passages`` passages joined by spaces: essay_index, essay.

    A passage starts with a context drawn by its frequency.  It ends after
    ``passage_chars`` further characters, or where the model knows no next one.
    An empty model gives empty essays.
    """
    ship_package(spark)
    checkpoint_root(spark)
    packed, blocks = model_blocks(model, block_rows)
    packed = packed.checkpoint()
    count = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = packed.select("block", count.alias("n"), F.length(F.get("contexts", F.lit(0))).alias("size")).collect()
    passages_of = F.explode(F.sequence(F.lit(0), F.lit(passages - 1))).alias("passage")
    walkers = spark.range(n_essays).select(F.col("id").alias("essay_index"), passages_of)
    if not totals:
        return walkers.select("essay_index", F.lit("").alias("essay")).distinct()
    size, by_block = totals[0]["size"], {r["block"]: r["n"] for r in totals}
    bounds = np.cumsum([by_block.get(b, 0) for b in range(blocks)])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = zip(batch["essay_index"].to_pylist(), batch["passage"].to_pylist())
            at = np.array([np.random.default_rng([seed, i, p, 1]).integers(bounds[-1]) for i, p in ids], dtype=np.int64)
            block = np.searchsorted(bounds, at, side="right")
            own = [pa.array(at - np.append(0, bounds)[block]), pa.array(block.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], names=["essay_index", "passage", "start", "block"])

    waiting = walkers.mapInArrow(start, "essay_index long, passage int, start long, block int").withColumn("text", F.lit(None).cast("string"))
    group = F.pmod(F.xxhash64("essay_index", "passage"), F.lit(max(1, n_essays * passages // GROUP_PASSAGES)))
    step = _walk(size, temperature, passage_chars, seed)
    done = None
    while True:
        walker = F.collect_list(F.struct("essay_index", "passage", "start", "text")).alias("walkers")
        met = waiting.groupBy("block", group.alias("_group")).agg(walker).join(packed, "block", "left")
        walked = met.select("block", "walkers", "contexts", "nexts", "counts").mapInArrow(step, "essay_index long, passage int, text string, ended boolean")
        state = (walked if done is None else walked.unionByName(done)).checkpoint()
        done = state.where("ended")
        waiting = state.where("NOT ended").select(
            "essay_index", "passage", F.lit(0).cast("long").alias("start"), "text", _block_of(F.substring("text", -size, size), blocks).alias("block")
        )
        if waiting.isEmpty():
            break
    parts = F.transform(F.sort_array(F.collect_list(F.struct("passage", "text"))), lambda p: p["text"])
    return done.groupBy("essay_index").agg(F.array_join(parts, " ").alias("essay"))
