"""Ranked lexical search: the best documents of every query, by the Best Position Algorithm.

One pass over the texts keeps, for each document, how often it holds each word
that any query asks for.  A second pass turns these counts into impacts, sorts
each word's list by falling impact, and searches the lists of some thousand
documents at a time.  Whenever a list gives a document, a direct access gets all
its other impacts and also their positions.  Down to its best position every entry of a
list is known, so the entries just below these positions bound all documents not
seen yet.  The search ends when that bound lies strictly below the k-th score;
with a tie a smaller id could still follow.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewell.llm.bpe import flat_index
from gradewell.llm.packed import pack, runs, unpack
from gradewell.llm.wordhash import SLICE_BYTES, Slice, row_slices, string_buffers
from gradewell.session import checkpoint_root, ship_package

TOP = 50
#: Documents searched together.
SHARD_ROWS = 8192
#: Queries are answered in blocks whose words take at most so many bytes, since every task gets them.
BLOCK_BYTES = 16 << 20
#: A word is a run of letters and digits; all signs beyond ASCII count as letters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_parts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The words of a text column, in slices of about ``limit`` bytes; a longer text is cut between words."""
    offsets, data = string_buffers(column)
    for a, b in row_slices(offsets, limit):
        at, end = int(offsets[a]), int(offsets[b])
        while True:
            to = end
            if b == a + 1:
                size = limit
                while at + size < end:
                    gaps = np.flatnonzero(~_IN_WORD[data[at : at + size]])
                    if len(gaps):
                        to = at + int(gaps[-1]) + 1
                        break
                    size *= 2
            part = data[at:to]
            bounds = np.clip(offsets[a : b + 1], at, to) - at
            inside = np.zeros(len(part) + 2, dtype=bool)
            inside[1:-1] = _IN_WORD[part]
            begins = inside[1:] & ~inside[:-1]
            begins[bounds] = inside[1:][bounds]
            ends = inside[:-1] & ~inside[1:]
            ends[bounds] |= inside[:-1][bounds]
            starts = np.flatnonzero(begins)
            yield Slice(a, part, bounds[1:], np.searchsorted(starts, bounds), starts, np.flatnonzero(ends))
            at = to
            if at == end:
                break


@dataclass
class Words:
    """The distinct words that queries ask for, sorted by hash, with their bytes to tell true matches."""

    hashes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def find(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """(place in the part, number of the word) of every word of a part that is asked for."""
        hashes = part.word_hashes(lower=True)
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        sizes = part.ends - part.starts
        at = np.flatnonzero((self.hashes[word] == hashes) & (np.diff(self.offsets)[word] == sizes))
        word, sizes = word[at], sizes[at]
        if len(at):
            same = _LOWER[part.data[flat_index(part.starts[at], sizes)]] == self.data[flat_index(self.offsets[word], sizes)]
            true = np.logical_and.reduceat(same, np.cumsum(sizes) - sizes)
            at, word = at[true], word[true]
        return at, word


def hashed_words(listed: list[str]) -> tuple[Words, np.ndarray]:
    """The distinct lower-case words ``listed``, and each one's place among the sorted hashes."""
    parts = list(word_parts(pa.array(listed, pa.string())))
    hashes = np.concatenate([p.word_hashes() for p in parts]) if parts else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    raw = [listed[i].encode() for i in order]
    words = Words(hashes[order], np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in raw], dtype=np.int64)]))
    return words, np.argsort(order)


def _count_words(words: Words, id_col: str, text_col: str):
    """Shards of documents: their ids and lengths, and how often each holds each word asked for."""

    def pack_shard(ids: list, sizes: list, keys: list, counts: list) -> pa.RecordBatch:
        size = np.concatenate(sizes)
        key, which = np.unique(np.concatenate(keys), return_inverse=True)  # a long text comes in parts
        count = np.bincount(which, np.concatenate(counts)).astype(np.int64)
        word = key // SHARD_ROWS
        cuts = runs(word)
        present = word[cuts[:-1]] if len(word) else word
        blobs = [pack(size), pack(key), pack(count), pack(present), pack(np.diff(cuts))]
        numbers = [pa.array([int((size > 0).sum())]), pa.array([int(size.sum())])]
        own = pa.ListArray.from_arrays(pa.array([0, len(size)], pa.int32()), pa.concat_arrays(ids))
        return pa.RecordBatch.from_arrays([own, *(pa.array([b], pa.binary()) for b in blobs), *numbers], names=["ids", "sizes", "keys", "counts", "words", "holding", "filled", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, keys, counts, rows = [], [], [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_ROWS // 8):
                piece = batch.slice(first, SHARD_ROWS // 8)
                if rows + piece.num_rows > SHARD_ROWS:
                    yield pack_shard(ids, sizes, keys, counts)
                    ids, sizes, keys, counts, rows = [], [], [], [], 0
                size = np.zeros(piece.num_rows, dtype=np.int64)
                for part in word_parts(piece[text_col]):
                    size[part.first : part.first + part.rows] += np.diff(part.row_words)
                    at, word = words.find(part)
                    row = rows + part.first + np.searchsorted(part.row_words, at, side="right") - 1
                    key, count = np.unique(word * SHARD_ROWS + row, return_counts=True)
                    keys.append(key)
                    counts.append(count)
                ids.append(piece[id_col])
                sizes.append(size)
                rows += piece.num_rows
        if rows:
            yield pack_shard(ids, sizes, keys, counts)

    return run


def word_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)


def impacts(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each word adds to its document's score, in whole numbers."""
    if int(sizes.max(initial=0)) * 50 * documents < 1 << 63:
        share = 50 * sizes * documents // max(total, 1)
    else:
        share = np.array([50 * int(n) * documents // total for n in sizes], dtype=np.int64)
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * (50 + share)))


class Lists:
    """The impact lists of one shard, and the way from a document to its entries in them."""

    def __init__(self, word: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((doc, -impact, word))
        self.word, self.doc, self.impact = word[order], doc[order], impact[order]
        self.documents = documents
        self.by_doc = np.argsort(self.doc, kind="stable")  # positions of each document's entries
        self.doc_bounds = np.searchsorted(self.doc[self.by_doc], np.arange(documents + 1))

    def best(self, asked: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best for the ``asked`` words, with their scores.

        ``bar`` is the k-th score of the documents searched before.  None of the
        documents left out reaches the k-th score over both.
        """
        begins, ends = np.searchsorted(self.word, asked), np.searchsorted(self.word, asked, side="right")
        begins, ends = begins[begins < ends], ends[begins < ends]
        wanted = np.zeros(len(self.word) + 1, dtype=bool)
        wanted[flat_index(begins, ends - begins)] = True
        seen = np.zeros(len(self.word) + 1, dtype=bool)
        met = np.zeros(self.documents, dtype=bool)
        scores = np.zeros(self.documents, dtype=np.int64)
        best = begins.copy()  # the first position of each list that isn't seen
        step = k
        while True:
            open_ = best < ends
            if not open_.any():
                break
            bound = int(self.impact[best[open_]].sum())
            if bound < bar or bound == 0:
                break
            to = np.minimum(best + step, ends)
            new = np.unique(self.doc[flat_index(best[open_], (to - best)[open_])])
            new = new[~met[new]]
            met[new] = True
            sizes = self.doc_bounds[new + 1] - self.doc_bounds[new]
            entries = self.by_doc[flat_index(self.doc_bounds[new], sizes)]
            entries = entries[wanted[entries]]
            seen[entries] = True
            scores += np.bincount(self.doc[entries], self.impact[entries], self.documents).astype(np.int64)
            if met.sum() >= k:
                bar = max(bar, int(np.partition(scores[met], -k)[-k]))
            for i in np.flatnonzero(open_):
                rest = seen[best[i] : ends[i]]
                gap = int(rest.argmin())
                best[i] = ends[i] if rest[gap] else best[i] + gap
            step *= 2
        found = np.flatnonzero(scores > 0)
        return found, scores[found]


def _search(rows: np.ndarray, asked: np.ndarray, weights: np.ndarray, documents: int, total: int, k: int, queries: int):
    """The k best documents of each query among a task's shards."""
    bounds = np.searchsorted(rows, np.arange(queries + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch["ids"].slice(i, 1).flatten()
                size, key, count = (unpack(batch[c][i].as_buffer(), np.int64) for c in ("sizes", "keys", "counts"))
                word, doc = key // SHARD_ROWS, key % SHARD_ROWS
                named = ids.is_valid().to_numpy(zero_copy_only=False)[doc]  # a document without an id can't be returned
                word, doc, count = word[named], doc[named], count[named]
                lists = Lists(word, doc, impacts(weights[word], count, size[doc], documents, total), len(ids))
                ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
                for q in range(queries):
                    held_ids, held = top[q]
                    bar = int(held[-1]) if len(held) == k else 0
                    at, scores = lists.best(asked[bounds[q] : bounds[q + 1]], k, bar)
                    held_ids, held = np.concatenate([held_ids, ids[at]]), np.concatenate([held, scores])
                    order = np.lexsort((held_ids, -held))[:k]
                    top[q] = held_ids[order], held[order]
        if queries:
            row = np.repeat(np.arange(queries), [len(s) for _, s in top])
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.concatenate([i for i, _ in top])), pa.array(np.concatenate([s for _, s in top]))], names=["_row", "doc_id", "score"])

    return run


def _counted_totals(index: DataFrame, words: int) -> tuple[int, int, np.ndarray]:
    """Documents with any word, words in all, and the documents that hold each word asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(words, dtype=np.int64)
        for batch in batches:
            for present, n in zip(batch["words"], batch["holding"]):
                holding[unpack(present.as_buffer(), np.int64)] += unpack(n.as_buffer(), np.int64)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], names=["word", "n"])

    filled, total = index.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    sums = index.select("words", "holding").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(words, dtype=np.int64)
    holding[sums["word"].to_numpy()] = sums["n"].to_numpy()
    return filled, total, holding


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: the query's id, ``rank`` (from 1), ``doc_id`` and ``score``.

    Words are lower-cased in ASCII.  Each distinct word of a query counts once,
    by its weight (rare words more) and by how often the document holds it for
    its length.  Only scores above zero are returned, equal ones by ascending
    document id.  Null and empty texts hold no words.  Query rows of one id,
    null included, are one query with the words of all.  Documents without an id
    count for the weights and are not returned; rows that share an id are
    documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    lower = F.translate(F.col(query_text_col), string.ascii_uppercase, string.ascii_lowercase)
    held = F.explode_outer(F.array_distinct(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))))
    asked = queries.select(F.col(query_col).alias("_query"), held.alias("_word")).where("_word IS NOT NULL").distinct().checkpoint()
    # Every task holds the block's words, and the best documents of its queries.
    size = asked.agg(F.coalesce(F.sum(F.octet_length("_word") + 16), F.lit(0)) + 16 * k * F.count_distinct("_query")).first()[0]
    blocks = 1 + size // block_bytes
    kind = queries.schema[query_col].dataType
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == block).toArrow().combine_chunks()
        distinct, named = (part[c].combine_chunks().dictionary_encode("encode") if part.num_rows else pa.array([], part[c].type).dictionary_encode() for c in ("_word", "_query"))
        words, place = hashed_words(distinct.dictionary.to_pylist())
        rows, wanted = named.indices.to_numpy(), place[distinct.indices.to_numpy()]
        order = np.lexsort((wanted, rows))
        rows, wanted = rows[order], wanted[order]
        ids = named.dictionary.to_pylist()
        index = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
            _count_words(words, "_id", "_text"), "ids array<long>, sizes binary, keys binary, counts binary, words binary, holding binary, filled long, total long"
        ).checkpoint()
        documents, total, holding = _counted_totals(index, len(words.hashes))
        search = _search(rows, wanted, word_weights(documents, holding), documents, total, k, len(ids))
        best = index.select("ids", "sizes", "keys", "counts").mapInArrow(search, "_row long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(ids)), f"_row long, `{query_col}` {kind.simpleString()}")
        order = Window.partitionBy("_row").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "_row").select(query_col, "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def ranked_benchmark_documents(spark, folder: str) -> DataFrame:
    """The fifty documents most like each benchmark item, by the words they share."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
