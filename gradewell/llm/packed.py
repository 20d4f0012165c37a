"""Packed rows: many small records travel through a shuffle as a few binary columns.

Each value array is stored plane by plane (all lowest bytes first, then the
next ones), so the zero bytes of small numbers compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCKS = 64


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Little-endian bytes of ``values`` by plane, the lowest ``width`` bytes of each."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize)
    return raw[:, : width or values.dtype.itemsize].T.tobytes()


def unpack(blob: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    width = width or size
    planes = np.frombuffer(blob, dtype=np.uint8).reshape(width, -1)
    raw = np.zeros((planes.shape[1], size), dtype=np.uint8)
    raw[:, :width] = planes.T
    return raw.reshape(-1).view(dtype)


def unpack_all(column: pa.ChunkedArray, dtype: type, width: int | None = None) -> np.ndarray:
    """The values of a binary column's rows, one after the other."""
    parts = [unpack(b.as_buffer(), dtype, width) for chunk in column.chunks for b in chunk]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, then the length."""
    if not len(values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def sum_of_tasks(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum of an array of ``size`` counts that ``count`` makes from each partition of ``df``.

    Blocks of the array are added up by separate tasks; only the sum, whose size
    does not depend on the data, reaches the driver.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [pack(p) for p in np.array_split(count(batches).astype(np.int64), _BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(blobs, pa.binary())], names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = unpack_all(table["counts"], np.int64).reshape(table.num_rows, -1).sum(0)
        return pa.table({"block": table["block"][:1], "counts": pa.array([pack(total)], pa.binary())})

    kinds = "block int, counts binary"
    rows = df.mapInArrow(parts, kinds).groupBy("block").applyInArrow(add, kinds).orderBy("block").toArrow()
    return unpack_all(rows["counts"], np.int64) if rows.num_rows else np.zeros(size, np.int64)
