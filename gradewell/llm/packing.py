"""Pack documents into training windows, each seed document followed by its nearest unused neighbours.

The corpus is cut into shards of some thousand documents as it is read, and each
shard is stored as one compressed row.  Each shard gets a BM25 inverted index
whose document frequencies and mean length come from the whole corpus: tasks add
up the frequencies by range of the words' hashes, and send each shard those of
its own words only, so no task holds the whole vocabulary.  A window starts with a
seed document; the index returns the unused documents most like it, which fill
the window in that order.  A document that does not fit is cut, and its rest is
the seed of the next window.  What is left at a shard's end is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.bpe import default_tokenizer, encoder_for, flat_index, load_vocabulary
from gradewell.llm.packed import pack, runs, unpack_all
from gradewell.llm.wordhash import Slice, word_slices
from gradewell.session import checkpoint_root, ship_package

WINDOW_TOKENS = 2048
END_ID = 1
#: A shard is closed at so many documents or bytes of text.
SHARD_DOCS, SHARD_BYTES = 8192, 32 << 20
#: Hash ranges at least; beyond, as many as there are shuffle partitions.
MIN_RANGES = 16
#: Terms that more than one document in so many holds have a full row of weights.
COMMON_SHARE = 8
K1, B = 1.2, 0.75


_STORED = "shard long, documents long, words long, texts binary, ranges array<struct<part:int,hashes:binary,held:binary>>"
_PARTS = "shard long, part int, data binary"


def _terms(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash of the whole word, occurrences) of each distinct word of each row, in that order."""
    rows, hashes = np.repeat(np.arange(s.rows), np.diff(s.row_words)), s.word_hashes()
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    heads = np.flatnonzero(new)
    return rows[heads], hashes[heads], np.diff(np.append(heads, len(rows)))


def _shard_terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for all documents of a shard."""
    found, n = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for chunk in texts.chunks:
        for s in word_slices(chunk):
            rows, hashes, times = _terms(s)
            found.append((rows + n + s.first, hashes, times))
        n += len(chunk)
    rows, hashes, times = map(np.concatenate, zip(*found))
    return rows, hashes, times


def _cut(parts: int):
    """Documents to shards, each with the number of its documents that hold each word, by hash range."""

    def stored(held: list[pa.RecordBatch], first: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        _, hashes, times = _shard_terms(table["text"])
        hashes = np.sort(hashes)
        cuts = runs(hashes)
        hashes, counts = hashes[cuts[:-1]], np.diff(cuts)
        bounds = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        ranges = [{"part": p, "hashes": pack(hashes[a:b]), "held": pack(counts[a:b])} for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        kinds = pa.list_(pa.struct([("part", pa.int32()), ("hashes", pa.binary()), ("held", pa.binary())]))
        columns = {"shard": [first], "documents": [table.num_rows], "words": [int(times.sum())], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "ranges": pa.array([ranges], kinds)}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is named by its first sequence; it has no more of them than bytes and documents.
        first = TaskContext.get().partitionId() << 36
        held: list[pa.RecordBatch] = []
        n = size = 0
        for batch in batches:
            step = max(1, min(SHARD_DOCS, int(batch.num_rows * SHARD_BYTES / max(1, batch.nbytes))))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                held.append(part)
                n, size = n + part.num_rows, size + part.nbytes
                if n >= SHARD_DOCS or size >= SHARD_BYTES:
                    yield stored(held, first)
                    first, held, n, size = first + n + size, [], 0, 0
        if n:
            yield stored(held, first)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The corpus's document frequencies of one hash range, for the words that several documents of a shard hold."""
    hashes, held = unpack_all(table["hashes"], np.uint64), unpack_all(table["held"], np.int64)
    order = np.argsort(hashes)
    cuts = runs(hashes[order])
    total = np.empty(len(hashes), dtype=np.int64)
    total[order] = np.repeat(np.add.reduceat(held[order], cuts[:-1]), np.diff(cuts))
    ends = np.cumsum([len(b.as_buffer()) // 8 for b in table["hashes"]])
    data = [pack(t[h > 1]) for t, h in zip(np.split(total, ends[:-1]), np.split(held, ends[:-1]))]
    return pa.table({"shard": table["shard"], "part": table["part"], "data": pa.array(data, pa.binary())})


class ShardIndex:
    """Inverted index of one shard; returns the unused document most like a seed."""

    def __init__(self, rows, terms, counts, n: int, idf: np.ndarray, mean_words: float):
        """``idf`` has the terms that several documents of the shard hold, in order."""
        words = np.bincount(rows, weights=counts, minlength=n)
        weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * words[rows] / mean_words))
        order = np.argsort(terms, kind="stable")
        sizes = np.diff(runs(terms[order]))
        order = order[np.repeat(sizes > 1, sizes)]  # terms of one document connect nothing
        sizes = sizes[sizes > 1]
        slots = np.repeat(np.arange(len(sizes)), sizes)
        self.docs, self.weights = rows[order], (weights[order] * idf[slots]).astype(np.float32)
        self.heads, self.sizes = np.cumsum(sizes) - sizes, sizes
        common = np.flatnonzero(sizes > n // COMMON_SHARE)
        self.common_row = np.full(len(sizes), -1)
        self.common_row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), n), dtype=np.float32)
        at = np.flatnonzero(self.common_row[slots] >= 0)
        self.common[self.common_row[slots[at]], self.docs[at]] = self.weights[at]
        by_doc = np.argsort(self.docs, kind="stable")
        self.asked, self.asked_bounds = slots[by_doc], np.searchsorted(self.docs[by_doc], np.arange(n + 1))
        self.unused = np.ones(n, dtype=bool)
        self.next = 0
        self.seed, self.ranked = -1, np.zeros(0)

    def take(self, doc: int) -> int:
        self.unused[doc] = False
        return doc

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all terms of the seed."""
        slots = self.asked[self.asked_bounds[seed] : self.asked_bounds[seed + 1]]
        row = self.common_row[slots]
        rare = slots[row < 0]
        at = flat_index(self.heads[rare], self.sizes[rare])
        return self.common[row[row >= 0]].sum(0) + np.bincount(self.docs[at], weights=self.weights[at], minlength=len(self.unused))

    def neighbour(self, seed: int) -> int:
        """The best unused document by BM25; the next in order if none shares a term; -1 at the end."""
        if seed != self.seed:
            self.seed, self.ranked = seed, self.scores(seed) * self.unused
        best = int(self.ranked.argmax())
        if self.ranked[best] > 0:
            self.ranked[best] = 0
            return self.take(best)
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.take(self.next) if self.next < len(self.unused) else -1


def _fill(index: ShardIndex, sizes: np.ndarray, window: int) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) of a shard's windows."""
    pieces, sequence, offset = [], 0, 0
    seed = doc = index.take(0) if len(sizes) else -1
    left = int(sizes.sum())
    room = window
    while doc >= 0:
        start, size = 0, int(sizes[doc])
        while start < size:
            if offset == 0:
                seed = doc
                # The last tokens go into full sequences of a power of two each.
                room = window if left >= window else 1 << (left.bit_length() - 1)
            n = min(size - start, room - offset)
            pieces.append((doc, start, n, sequence, offset))
            start, offset, left = start + n, offset + n, left - n
            if offset == room:
                sequence, offset = sequence + 1, 0
        doc = index.neighbour(seed)
    return np.array(pieces, dtype=np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, window: int = WINDOW_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pieces of documents, packed into sequences of at most ``window`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text has
    only that.  Every id lies in exactly one piece.  Columns: the id column,
    ``start`` and ``length`` in the document, ``ids`` (with ``with_ids``),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Each row of
    ``docs`` is a document of its own, also where ids repeat or are null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    vocabulary = load_vocabulary(tokenizer or default_tokenizer())
    names = [id_col, "start", "length", *["ids"] * with_ids, "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def windows(table: pa.Table) -> pa.Table:
        """One shard's texts (part -1) and its words' frequencies to pieces."""
        table = table.sort_by("part")
        first = table["shard"][0].as_py()
        texts = pa.ipc.open_stream(table["data"][0].as_buffer()).read_all()
        held = unpack_all(table["data"][1:], np.int64)
        tokens, counts = [], []
        encoder = encoder_for(vocabulary)
        for chunk in texts["text"].chunks:
            for _, ids, by_row in encoder.encode_column(chunk):
                tokens.append(ids)
                counts.append(by_row)
        sizes = np.concatenate(counts) + 1
        ends = np.cumsum(sizes)
        ids = np.full(ends[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(ids), dtype=bool)
        inside[ends - 1] = False
        ids[inside] = np.concatenate(tokens)
        idf = np.log1p((total - held + 0.5) / (held + 0.5))
        index = ShardIndex(*_shard_terms(texts["text"]), len(sizes), idf, mean_words)
        doc, start, length, sequence, offset = _fill(index, sizes, window).T
        begin = (ends - sizes)[doc] + start
        raw = memoryview(ids.view(np.uint8))
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
        columns = {id_col: texts["id"].take(pa.array(doc)).combine_chunks(), "start": start, "length": length, "ids_crc32": np.array(crc, np.int64), "doc_tokens": sizes[doc], "sequence_id": sequence + first, "offset": offset}
        if with_ids:
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[flat_index(begin, length)].view(np.int32)))
        arrays = [columns[n] if isinstance(columns[n], pa.Array) else pa.array(columns[n]) for n in names]
        return pa.Table.from_arrays(arrays, names=names)

    key = docs.schema[id_col].dataType.simpleString()
    kinds = ", ".join(f"`{n}` {key if n == id_col else 'array<int>' if n == 'ids' else 'long'}" for n in names)
    # Shards are cut once and stored, so that a repeated task can't cut them elsewhere.
    parts = max(MIN_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_cut(parts), _STORED).checkpoint()
    total, words = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    mean_words = max(1.0, words / max(1, total))
    frequencies = shards.select("shard", F.inline("ranges")).groupBy("part").applyInArrow(_add_up, _PARTS)
    texts = shards.select("shard", F.lit(-1).alias("part"), F.col("texts").alias("data"))
    return texts.unionByName(frequencies).groupBy("shard").applyInArrow(windows, kinds)


def packed_pieces(spark, folder: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, one row per piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, with_ids=False)
