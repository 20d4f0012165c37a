"""Remove word sequences that an earlier document already holds.

The corpus is read as a De Bruijn graph.  Every window of ``size`` words is an
edge from its first ``size - 1`` words to its last ``size - 1``.  An edge that
starts in several documents is repeated; the document with the smallest id
owns it and is its source.

1. ``edges``: each task cuts its texts into edges.  Edges that repeat inside the
   task are settled there, so one common passage never floods a shuffle; of the
   rest only the smallest document's go on, packed by hash range.
2. ``repeated edges``: one task per hash range finds the edges of several
   documents and notes the source coordinates (document and word position).
3. ``paths``: repeated edges meet again by document.  Edge and next edge belong to
   one unbranched path as long as their source coordinates advance in step, so
   a passage of thousands of edges becomes one span.  An edge out of step begins a
   span of its own, which goes as well: one equal 64-bit hash is enough to remove
   a window's words, and the texts themselves are not compared.
4. The spans are joined to the texts, and the words that they cover go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.packed import pack, runs, unpack_all
from gradewell.llm.wordhash import word_slices
from gradewell.session import ship_package

WINDOW_WORDS = 13
#: Edges that a task holds before it settles and ships them.
TASK_EDGES = 3_000_000
#: Hash ranges at least; beyond, as many as there are shuffle partitions.
MIN_RANGES = 48

_EDGES = "part int, hashes binary, ids binary, versions binary, counts binary, places binary"
_HITS = "part int, ids binary, versions binary, places binary, sources binary, source_places binary"
_SPANS = "_id long, _version int, starts array<int>, lengths array<int>, sources array<long>, source_starts array<int>"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(n, kinds[k]) for n, k in (c.split(" ") for c in ddl.split(", "))])


def _hit_rows(parts: int, ids, versions, places, sources, source_places) -> Iterator[pa.RecordBatch]:
    """Repeated edges, packed for the part that their document belongs to."""
    if not len(ids):
        return
    part = ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts
    order = np.lexsort((places, ids, part))
    part = part[order]
    columns = [x[order] for x in (ids, versions, places, sources, source_places)]
    cuts = runs(part)
    blobs = [[pack(c[a:b]) for a, b in zip(cuts[:-1], cuts[1:])] for c in columns]
    yield pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)], schema=_schema("part int, " + _HITS.split(", ", 1)[1])
    )


def _owners(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash; with it each edge's smallest document, and that document's entry."""
    order = np.argsort(hashes, kind="stable")
    cuts = runs(hashes[order])
    shared = np.flatnonzero(np.diff(cuts) > 1)  # groups of more than one edge
    owner, source = ids.copy(), np.arange(len(ids))
    if len(shared):
        sizes = np.diff(cuts)[shared]
        at = np.repeat(cuts[shared], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        members = order[at]
        heads = np.cumsum(sizes) - sizes
        least = np.repeat(np.minimum.reduceat(ids[members], heads), sizes)
        first = np.where(ids[members] == least, members, len(ids))
        owner[members] = least
        source[members] = np.repeat(np.minimum.reduceat(first, heads), sizes)
    return order, owner, source


def _edges(size: int, parts: int):
    """Texts to (unsettled edges, edges already known to repeat), as one packed row type."""

    def settle(hashes, rows, places, ids, versions) -> Iterator[pa.RecordBatch]:
        hashes, rows, places = map(np.concatenate, (hashes, rows, places))
        ids, versions = np.concatenate(ids), np.concatenate(versions)
        of = ids[rows]
        _, owner, source = _owners(hashes, of)
        late = np.flatnonzero(of > owner)
        for b in _hit_rows(parts, of[late], versions[rows[late]], places[late], owner[late], places[source[late]]):
            nothing = pa.nulls(b.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([1] * b.num_rows, pa.int32()), b["part"], nothing, b["ids"], b["versions"], nothing, b["places"], b["sources"], b["source_places"]], schema=_BOTH)
        own = np.flatnonzero(of == owner)
        part = ((hashes[own] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        own = own[np.argsort(part, kind="stable")]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        for p in np.flatnonzero(np.diff(cuts)):
            take = own[cuts[p] : cuts[p + 1]]
            r = runs(rows[take])
            heads = rows[take[r[:-1]]]
            steps = np.diff(places[take], prepend=0).astype(np.int32)
            row = [0, p, pack(hashes[take]), pack(ids[heads]), pack(versions[heads]), pack(np.diff(r)), pack(steps), None, None]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BOTH)], schema=_BOTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], [], [], []]
        n = n_rows = 0
        for batch in batches:
            held[3].append(batch["_id"].to_numpy(zero_copy_only=False))
            held[4].append(batch["_version"].to_numpy(zero_copy_only=False))
            for s in word_slices(batch["_text"]):
                hashes, whole = s.window_hashes(s.word_hashes(), size)
                row = np.repeat(np.arange(s.rows, dtype=np.int32), np.diff(s.row_words))[: len(hashes)]
                place = (np.arange(len(hashes)) - s.row_words[row]).astype(np.int32)
                keep = np.flatnonzero(whole)
                for to, x in zip(held, (hashes[keep], row[keep] + np.int32(n_rows + s.first), place[keep])):
                    to.append(x)
                n += len(keep)
            n_rows += batch.num_rows
            if n >= TASK_EDGES:
                yield from settle(*held)
                held, n, n_rows = [[], [], [], [], []], 0, 0
        if n:
            yield from settle(*held)

    return run


_BOTH_DDL = "kind int, part int, hashes binary, ids binary, versions binary, counts binary, places binary, sources binary, source_places binary"
_BOTH = _schema(_BOTH_DDL)


def _match(parts: int):
    """All unsettled edges of one hash range to those that repeat an earlier document."""

    def run(table: pa.Table) -> pa.Table:
        hashes = unpack_all(table["hashes"], np.uint64)
        counts = unpack_all(table["counts"], np.int64)
        ids = np.repeat(unpack_all(table["ids"], np.int64), counts)
        versions = np.repeat(unpack_all(table["versions"], np.int32), counts)
        places = np.concatenate([np.cumsum(unpack_all(pa.chunked_array([[b.as_py()]], pa.binary()), np.int32)) for b in table["places"]])
        _, owner, source = _owners(hashes, ids)
        late = np.flatnonzero(ids > owner)
        out = list(_hit_rows(parts, ids[late], versions[late], places[late].astype(np.int32), owner[late], places[source[late]].astype(np.int32)))
        return pa.Table.from_batches(out, schema=_schema(_HITS))

    return run


def _paths(size: int):
    """All repeated edges of some documents to one row of spans per document."""

    def run(table: pa.Table) -> pa.Table:
        ids, sources = (unpack_all(table[c], np.int64) for c in ("ids", "sources"))
        versions, places, source_places = (unpack_all(table[c], np.int32) for c in ("versions", "places", "source_places"))
        order = np.lexsort((places, versions, ids))
        ids, versions, places, sources, source_places = (x[order] for x in (ids, versions, places, sources, source_places))
        same = (ids[1:] == ids[:-1]) & (versions[1:] == versions[:-1])
        again = same & (places[1:] == places[:-1])  # a document delivered twice
        joined = same & (places[1:] == places[:-1] + 1) & (sources[1:] == sources[:-1]) & (source_places[1:] == source_places[:-1] + 1)
        heads = np.concatenate([[0], np.flatnonzero(~(joined | again)) + 1])
        tails = np.concatenate([heads[1:] - 1, [len(ids) - 1]])
        spans = places[heads], places[tails] - places[heads] + size, sources[heads], source_places[heads]
        changes = np.concatenate([[True], (ids[heads][1:] != ids[heads][:-1]) | (versions[heads][1:] != versions[heads][:-1])])
        docs = np.flatnonzero(changes)
        offsets = pa.array(np.concatenate([docs, [len(heads)]]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in spans]
        return pa.Table.from_arrays([pa.array(ids[heads[docs]]), pa.array(versions[heads[docs]]), *lists], schema=_schema(_SPANS))

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Spans of ``docs`` that repeat a document with a smaller id.

    One row per document with any: ``_id``, ``_version`` (hash of the text),
    and by span the first word, the number of words, and the source document
    and word.  Spans of one document may overlap.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = max(MIN_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.hash(text_col).alias("_version"), F.col(text_col).alias("_text"))
    both = texts.where("_id IS NOT NULL AND _text IS NOT NULL").mapInArrow(_edges(size, parts), _BOTH_DDL)
    # One exchange carries both kinds; range p of the hashes is group p, and settled edges wait in their document's group.
    grouped = both.groupBy("kind", "part").applyInArrow(_route(parts), _HITS)
    return grouped.groupBy("part").applyInArrow(_paths(size), _SPANS)


def _route(parts: int):
    match = _match(parts)

    def run(table: pa.Table) -> pa.Table:
        if table["kind"][0].as_py() == 0:
            return match(table)
        return table.select(_schema(_HITS).names)

    return run


def _rebuild(names: list[str]):
    """Join the kept words of each text by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, length = batch["starts"], batch["lengths"]
            n_words, n_removed, texts = [], [], []
            for s in word_slices(batch["_text"]):
                part = slice(s.first, s.first + s.rows)
                edge = np.zeros(len(s.starts) + 1, dtype=np.int32)
                b, w = begin[part], length[part]
                rows = np.repeat(np.arange(s.rows), b.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                at = s.row_words[rows] + b.flatten().to_numpy(zero_copy_only=False)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + w.flatten().to_numpy(zero_copy_only=False), -1)
                kept = np.cumsum(edge[:-1]) == 0
                row_of = np.repeat(np.arange(s.rows), np.diff(s.row_words))
                left = np.bincount(row_of[kept], minlength=s.rows)
                last = np.zeros(len(kept), dtype=bool)  # a row's last kept word has no space behind it
                chosen = np.flatnonzero(kept)
                last[chosen[np.cumsum(left)[left > 0] - 1]] = True
                step = np.zeros(len(s.data) + 2, dtype=np.int8)
                step[s.starts[kept]] += 1
                stop = s.ends[kept] + ~last[kept]
                np.subtract.at(step, stop, 1)
                mask = np.cumsum(step[: len(s.data)], dtype=np.int8).astype(bool)
                data = s.data.copy()
                data[s.ends[kept & ~last]] = 32
                sizes = np.bincount(row_of[kept], weights=(s.ends - s.starts)[kept], minlength=s.rows).astype(np.int64) + np.maximum(left - 1, 0)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                texts.append(pa.LargeStringArray.from_buffers(s.rows, pa.py_buffer(offsets), pa.py_buffer(data[mask])))
                n_words.append(np.diff(s.row_words))
                n_removed.append(np.diff(s.row_words) - left)
            if not texts:
                continue
            out = {"kept_text": pa.concat_arrays(texts).cast(pa.string()), "n_words": pa.array(np.concatenate(n_words), pa.int64()), "n_removed": pa.array(np.concatenate(n_removed), pa.int64())}
            yield pa.RecordBatch.from_arrays([out[n] if n in out else batch[n] for n in names], names=names)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS, keep_text: bool = True) -> DataFrame:
    """``docs`` without the word sequences that a document with a smaller id holds.

    Every column of ``docs`` stays (the old text only with ``keep_text``);
    ``kept_text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed`` are added, replacing columns of those names.  A word goes when
    any ``size``-word window over it also starts in a document with a smaller
    id, judged on the input.  A null text has no words and comes out empty.
    Rows that share an id never repeat each other, and each is judged on its own
    text; rows with a null id keep all their words.
    """
    spans = repeated_spans(docs, id_col, text_col, size).select("_id", "_version", "starts", "lengths")
    added = ["kept_text", "n_words", "n_removed"]
    others = [c for c in docs.columns if c not in [text_col, *added]]
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("_row"), F.col(id_col).cast("long").alias("_id"), F.hash(text_col).alias("_version"), F.col(text_col).alias("_text"))
    joined = texts.join(spans, ["_id", "_version"], "left").select("_row", "_text", "starts", "lengths")
    names = ["_row", *["_text"] * keep_text, *added]
    kinds = {"kept_text": "string", "n_words": "long", "n_removed": "long", "_text": "string", "_row": joined.schema["_row"].dataType.simpleString()}
    out = joined.mapInArrow(_rebuild(names), ", ".join(f"{n} {kinds[n]}" for n in names))
    kept = [F.col("_text").alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns if c not in added and (keep_text or c != text_col)]
    return out.select(*kept, *added)


def remove_repeats_digest(spark, folder: str) -> DataFrame:
    """Digest of each document after repeated 13-word sequences are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, keep_text=False).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
