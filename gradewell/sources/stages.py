"""Stored stages: write a DataFrame once, reuse it while its inputs and parameters match.

A stage lives under the shared checkpoint folder, in a sub-folder named by a
fingerprint of the stage name, its parameters and the size and modification
time of every input file.  A stage is reused only when its ``_SUCCESS``
marker exists; any change of input or parameter yields a new fingerprint, so
a stale stage is never read.  Writing the stage also cuts the lineage of
everything built on it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradewell.session import checkpoint_root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def input_signature(spark: SparkSession, paths: list[str]) -> list:
    """(path, total bytes, newest modification time) of each input file or folder."""
    out = []
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        if not fs.exists(hpath):
            out.append((p, None, None))
            continue
        it = fs.listFiles(hpath, True)
        size, mtime = 0, 0
        while it.hasNext():
            st = it.next()
            size += st.getLen()
            mtime = max(mtime, st.getModificationTime())
        out.append((p, size, mtime))
    return out


def fingerprint(spark: SparkSession, name: str, params: dict, inputs: list[str]) -> str:
    blob = json.dumps(
        {"stage": name, "params": params, "inputs": input_signature(spark, inputs)},
        sort_keys=True,
        default=str,
    )
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:24]


def stage_path(spark: SparkSession, name: str, params: dict, inputs: list[str]) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/stages/{name}/{fingerprint(spark, name, params, inputs)}"


def stored_stage(
    spark: SparkSession,
    name: str,
    build: Callable[[], DataFrame],
    params: dict,
    inputs: list[str],
    csv_schema: str | None = None,
) -> DataFrame:
    """The stage's stored table, building and writing it first when absent.

    With ``csv_schema`` the table is one CSV file with a header, for readers
    outside Spark, and is read back with that schema: for reports, whose size
    does not grow with the data.
    """
    path = stage_path(spark, name, params, inputs)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        out = build()
        if csv_schema:
            out.coalesce(1).write.mode("overwrite").csv(path, header=True)
        else:
            out.write.mode("overwrite").parquet(path)
    return spark.read.csv(path, schema=csv_schema, header=True) if csv_schema else spark.read.parquet(path)
