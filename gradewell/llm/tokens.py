"""Encode texts to token ids and decode ids to texts, as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.bpe import Tokens, default_tokenizer, encoder_for, load_vocabulary
from gradewell.llm.wordhash import row_slices
from gradewell.session import ship_package

#: Ids decoded at once, about a megabyte of text.
DECODED_IDS = 1 << 18


def _others(df: DataFrame, *used: str) -> tuple[list[str], str]:
    """The columns that an operator hands on, and their DDL."""
    names = [c for c in df.columns if c not in used]
    return names, "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in names)


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Replace the text by ``ids``, its token ids (a null or empty text has none).

    ``tokenizer`` is the path of a byte-level BPE file; special tokens written
    out in a text get their single id.  Other columns stay, except one that is
    already named ``ids``.
    """
    ship_package(docs.sparkSession)
    vocabulary = load_vocabulary(tokenizer or default_tokenizer())
    names, ddl = _others(docs, text_col, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            for first, ids, counts in encoder.encode_column(batch[text_col]):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                rows = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([column, *(rows[n] for n in names)], names=["ids", *names])

    kept = docs.select(text_col, *(F.col(f"`{n}`") for n in names))
    return kept.mapInArrow(run, "ids array<int>" + ddl)


def decode_column(tokens: Tokens, column: pa.Array, limit: int = DECODED_IDS) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for slices of an id-list column of at most ``limit`` ids each, or of one longer row."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    ids = column.flatten().to_numpy(zero_copy_only=False)
    for a, b in row_slices(bounds, limit):
        data, offsets = tokens.decode(ids[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], limit)
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            yield a, raw.cast(pa.string())
        except pa.ArrowInvalid:
            yield a, pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


def decode_ids(encoded: DataFrame, ids_col: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids_col`` (null or no ids: empty), in place of a column of that name.

    Bytes that are no UTF-8, as a cut between tokens can leave, become U+FFFD.
    """
    ship_package(encoded.sparkSession)
    tokens = load_vocabulary(tokenizer or default_tokenizer()).tokens
    names, ddl = _others(encoded, "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in decode_column(tokens, batch[ids_col]):
                rows = batch.slice(first, len(text))
                yield pa.RecordBatch.from_arrays([text, *(rows[n] for n in names)], names=["decoded", *names])

    return encoded.mapInArrow(run, "decoded string" + ddl)


def token_digests(spark, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
