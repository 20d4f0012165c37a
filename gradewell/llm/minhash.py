"""Near-duplicate documents: MinHash signatures, a Hamming join over them, exact overlap at the end.

1. Each text becomes the set of its word shingles and a signature of 60 symbols of 16 bits.
   Equal sets are one from here on, so thousands of copies cost as much as one.
2. Two signatures within DISTANCE symbols of each other differ by at most one
   symbol in one of 15 chunks of four (pigeonhole: 15 chunks with two errors each would
   be 30).  Leaving out each symbol of a chunk in turn gives four keys per chunk; such a
   pair shares one of the 60 keys for certain.  A pair at similarity 0.75 has
   a larger distance with a probability below 0.0001.
3. Signatures that share a key are compared, and those within DISTANCE form
   loose groups.
4. Within each loose group all shingle sets are compared in full, by products of
   set-by-shingle matrices, and pairs of the wanted similarity are linked.

Groups are handled as they are, never as lists of all their pairs; large ones are
cut into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.graph import block_pairs, connected_components, local_components, meeting_rows
from gradewell.llm.packed import pack, runs, unpack, unpack_all
from gradewell.llm.wordhash import SLICE_ROW_BITS, Slice, mix, word_slices
from gradewell.session import checkpoint_root, ship_package

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
SYMBOLS, CHUNK = 60, 4
DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
_STEPS = np.random.default_rng(60).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PARTS = 96


def shingles(s: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, row by row, and the bounds of each row's.

    ASCII letters count as lower case.  A row of fewer words has one shingle, all
    its words; one without words has none.
    """
    words = s.word_hashes(lower=True)
    hashes, whole = s.window_hashes(words, size)
    counts = np.diff(s.row_words)
    rows = np.repeat(np.arange(s.rows), counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes, rows = hashes[whole], rows[: len(whole)][whole]
    if len(short):
        at = np.arange(len(words)) - np.repeat(s.row_words[:-1], counts)
        mixed = mix(words + (at.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))
        hashes = np.concatenate([hashes, mix(np.add.reduceat(mixed, s.row_words[short]) if len(short) == s.rows else np.array([mixed[s.row_words[i] : s.row_words[i + 1]].sum() for i in short], np.uint64))])
        rows = np.concatenate([rows, short])
    # The row takes the place of a hash's highest bits, so one sort serves all rows.
    left, bits = np.uint64(64 - SLICE_ROW_BITS), np.uint64(SLICE_ROW_BITS)
    keyed = np.sort((rows.astype(np.uint64) << left) | (hashes >> bits))
    keyed = keyed[runs(keyed)[:-1]]
    return mix(keyed << bits), np.searchsorted(keyed >> left, np.arange(s.rows + 1))


def _sign(size: int):
    """Texts to number of shingles, digest of the set, and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in word_slices(batch["_text"]):
                values, bounds = shingles(s, size)
                full = np.flatnonzero(np.diff(bounds))
                signature = np.zeros((s.rows, SYMBOLS), dtype=np.uint16)
                digest = np.zeros((s.rows, 2), dtype=np.uint64)
                if len(full):
                    heads = bounds[full]
                    for i, step in enumerate(_STEPS):
                        signature[full, i] = mix(np.minimum.reduceat(values * step, heads)) >> np.uint64(48)
                    digest[full, 0] = np.add.reduceat(values, heads)
                    digest[full, 1] = np.add.reduceat(mix(values + np.uint64(0x632BE59BD9B4E019)), heads)
                rows = batch.slice(s.first, s.rows)
                yield pa.RecordBatch.from_arrays(
                    [rows["_id"], rows["_version"], pa.array(np.diff(bounds), pa.int64()), pa.array([d.tobytes() for d in digest], pa.binary()), pa.array([x.tobytes() for x in signature], pa.binary())],
                    names=["_id", "_version", "n_shingles", "digest", "signature"],
                )

    return run


def _keys(signatures: np.ndarray) -> np.ndarray:
    """The 60 keys of each signature: each chunk without each of its symbols."""
    chunks = signatures.reshape(len(signatures), -1, CHUNK).astype(np.uint64)
    out = []
    for gone in range(CHUNK):
        key = np.arange(chunks.shape[1], dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(gone)
        for i in range(CHUNK):
            if i != gone:
                key = mix((key + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + chunks[:, :, i])
        out.append(key)
    return np.concatenate(out, axis=1)


def _key_rows(parts: int):
    """All keys with their documents, packed by key range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = np.stack([np.frombuffer(b.as_buffer(), np.uint16) for b in batch["signature"]])
            keys = _keys(signatures)
            ids = np.repeat(batch["_id"].to_numpy(), keys.shape[1])
            keys = keys.ravel()
            order = np.lexsort((ids, keys % np.uint64(parts)))
            part = (keys[order] % np.uint64(parts)).astype(np.int64)
            cuts = runs(part)
            blobs = [[pack(x[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])] for x in (keys, ids)]
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)], names=["part", "keys", "ids"])

    return run


def _shared_keys(table: pa.Table) -> pa.Table:
    """(key, document) for the keys that several documents have."""
    keys, ids = unpack_all(table["keys"], np.uint64), unpack_all(table["ids"], np.int64)
    order = np.argsort(keys, kind="stable")
    sizes = np.diff(runs(keys[order]))
    keep = order[np.repeat(sizes > 1, sizes)]
    return pa.table({"key": keys[keep].view(np.int64), "_id": ids[keep]})


def _roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the given ones, at most one per id."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    root = local_components(rank[left], rank[right], len(ids))
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return ids[order[linked]], ids[order[root[linked]]]


def _link_groups(find):
    """Apply ``find`` (a group's table and sides, to pairs of rows) to every group of a part."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_group")
        ids, sides = table["_id"].to_numpy(), table["_side"].to_numpy()
        cuts = runs(table["_group"].to_numpy())
        payload = table["_payload"].combine_chunks()
        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            one, two = meeting_rows(sides[a:b])
            if not len(one) or not len(two):
                continue
            left, right = find(payload.slice(a, b - a), one, two)
            if len(left):
                more = _roots(ids[a:b], left, right)
                src.append(more[0])
                dst.append(more[1])
        links = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)], axis=1), axis=0)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    return run


def _near_signatures(payload: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    signatures = np.stack([np.frombuffer(b.as_buffer(), np.uint16) for b in payload])
    lefts, rights = [], []
    step = max(1, 100_000 // len(two))
    for at in range(0, len(one), step):
        rows = one[at : at + step]
        apart = np.zeros((len(rows), len(two)), dtype=np.uint8)
        for i in range(SYMBOLS):
            apart += signatures[rows, i][:, None] != signatures[two, i][None, :]
        left, right = np.nonzero(apart <= DISTANCE)
        lefts.append(rows[left])
        rights.append(two[right])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    return left[left != right], right[left != right]


def _similar_sets(percent: int):
    def find(payload: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = [unpack(b.as_buffer(), np.uint64) for b in payload]
        sizes = np.array([len(x) for x in sets])
        rows, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        rows, counts = rows[order], np.diff(runs(values[order]))
        shared = np.repeat(counts > 1, counts)  # shingles of one set are in no intersection
        rows = rows[shared]
        column = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
        common = np.zeros((len(one), len(two)), dtype=np.float32)
        width = max(64, 16_000_000 // len(sets))
        for at in range(0, len(counts), width):
            a, b = np.searchsorted(column, [at, at + width])
            if a == b:
                break
            held = np.zeros((len(sets), min(width, column[b - 1] - at + 1)), dtype=np.float32)
            held[rows[a:b], column[a:b] - at] = 1
            common += held[one] @ held[two].T
        union = sizes[one][:, None] + sizes[two][None, :] - common
        left, right = np.nonzero(100 * common >= percent * union)
        left, right = one[left], two[right]
        return left[left != right], right[left != right]

    return find


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in word_slices(batch["_text"]):
                values, bounds = shingles(s, size)
                sets = [pack(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                rows = batch.slice(s.first, s.rows)
                yield pa.RecordBatch.from_arrays([rows["_id"], rows["_cluster"], pa.array(sets, pa.binary())], names=["_id", "_cluster", "_payload"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when their shingle sets' intersection is at least
    ``percent`` of their union.  A component is named by its smallest id, and
    ``kept`` marks that document.  Null and blank texts link with nothing.  Rows
    that share an id are one document: what one of them links, all are linked
    with.  A row without id stays by itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    parts = max(_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text_col).alias("_version"), F.col(text_col).alias("_text"))
    signed = texts.mapInArrow(_sign(size), "_id long, _version long, n_shingles long, digest binary, signature binary").checkpoint()
    usable = signed.where("_id IS NOT NULL AND n_shingles > 0")
    sets = usable.groupBy("digest").agg(F.min(F.struct("_id", "_version")).alias("first"), F.first("signature").alias("signature"))
    # A set is known by a number of its own, as one id may come with several texts.
    sets = sets.select(F.xxhash64("digest").alias("_id"), "first", "signature").checkpoint()

    keys = sets.mapInArrow(_key_rows(parts), "part int, keys binary, ids binary").groupBy("part").applyInArrow(_shared_keys, "key long, _id long")
    met = block_pairs(keys.checkpoint(), "key", "_id").select("_id", "_group", "_side")
    met = met.join(sets.select("_id", F.col("signature").alias("_payload")), "_id")
    by_part = lambda df: df.withColumn("_part", F.pmod("_group", F.lit(parts))).groupBy("_part")
    loose = connected_components(by_part(met).applyInArrow(_link_groups(_near_signatures), "src long, dst long"))

    members = sets.join(loose.withColumnRenamed("node", "_id"), "_id").select("_id", F.col("component").alias("_cluster"), "first._id", "first._version").toDF("_set", "_cluster", "_id", "_version")
    members = texts.join(members, ["_id", "_version"]).dropDuplicates(["_set"]).select(F.col("_set").alias("_id"), "_cluster", "_text")
    full = members.mapInArrow(_sets(size), "_id long, _cluster long, _payload binary").checkpoint()
    met = block_pairs(full.select("_id", "_cluster"), "_cluster", "_id").select("_id", "_group", "_side").join(full.select("_id", "_payload"), "_id")
    links = by_part(met).applyInArrow(_link_groups(_similar_sets(percent)), "src long, dst long")

    # Sets to documents: each document is linked with its set's smallest document, and linked sets link those.
    first = sets.select("_id", F.col("first._id").alias("doc"))
    pairs = links.join(first.toDF("src", "a"), "src").join(first.toDF("dst", "b"), "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    copies = usable.select("_id", F.xxhash64("digest").alias("_set")).join(first.toDF("_set", "doc"), "_set").select("_id", "doc").where("_id <> doc")
    components = connected_components(pairs.union(copies))
    out = signed.select("_id", "n_shingles").join(components.toDF("_id", "component"), "_id", "left")
    component = F.coalesce("component", "_id")
    return out.select(F.col("_id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))


def document_groups(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 0.75 over five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
