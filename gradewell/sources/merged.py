"""A table of current rows that takes in each delivered file once.

The store keeps a list of the files merged so far.  New files make a new layer:
those of their rows that are newer than the stored ones, found by reading keys
and versions only.  Older layers stay as they are, and a reader leaves out the
rows whose key a later layer holds.  When the later layers have grown to a
quarter of the first, or are many, all layers become one.  A changed or removed
file starts the table anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.sources.commits import CommitLog

MOST_LAYERS = 8
#: Later layers hold at most this share of the first layer's rows.
MOST_SHARE = 0.25


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """path, modificationTime and length of the files with content at ``source``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return files.select("path", "modificationTime", "length")


class MergedTable:
    """Current rows of the files at ``source``, one per ``key``, the greatest ``version`` winning.

    ``read`` reads files by their paths, and ``merge`` keeps one row per key.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: str, read: Callable[[list[str]], DataFrame],
        merge: Callable[[DataFrame], DataFrame], key: str, version: str,
    ):
        self.spark, self.source, self.read, self.merge, self.key, self.version = spark, source, read, merge, key, version
        self.commits = CommitLog(spark, root)

    def _layer(self, layer: dict, part: str = "rows") -> DataFrame:
        return self.spark.read.parquet(f"{self.commits.root}/{layer['name']}/{part}")

    def _write(self, rows: DataFrame, files: DataFrame) -> dict:
        name = f"layers/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.commits.root}/{name}/rows")
        files.write.parquet(f"{self.commits.root}/{name}/files")
        layer = {"name": name}
        return layer | {"rows": self._layer(layer).count()}

    def _current(self, layers: list[dict]) -> DataFrame:
        """All layers without the rows that later ones replace."""
        parts = []
        for i, layer in enumerate(layers):
            rows = self._layer(layer)
            if layers[i + 1 :]:
                later = reduce(DataFrame.unionByName, (self._layer(x).select(self.key) for x in layers[i + 1 :]))
                rows = rows.join(later, self.key, "left_anti")
            parts.append(rows)
        return reduce(DataFrame.unionByName, parts)

    def _merged_files(self, layers: list[dict]) -> DataFrame:
        return reduce(DataFrame.unionByName, (self._layer(x, "files") for x in layers))

    def _take_in(self, content: dict | None) -> dict | None:
        files = list_files(self.spark, self.source)
        layers = content["layers"] if content else []
        if layers:
            same = ["path", "modificationTime", "length"]
            known = self._merged_files(layers)
            # Only the files added since the last time reach the driver.
            both = files.withColumn("_new", F.lit(True)).join(known.withColumn("_old", F.lit(True)), same, "full_outer")
            gone, paths = both.agg(F.count_if(F.col("_new").isNull()), F.collect_list(F.when(F.col("_old").isNull(), F.col("path")))).first()
            if not gone and not paths:
                return None
            new = files.join(known, same, "left_anti")
            layers = [] if gone else layers
        if layers:
            rows = self.merge(self.read(paths))
            held = self._current(layers).select(self.key, F.col(self.version).alias("_held"))
            newer = rows.join(held, self.key, "left").where(F.col("_held").isNull() | (F.col(self.version) > F.col("_held"))).drop("_held")
            layers = [*layers, self._write(newer.select(rows.columns), new)]
        else:
            # A file that arrives between the listing and the scan is merged again later, which changes nothing.
            layers = [self._write(self.merge(self.read([self.source])), files)]
        if len(layers) > MOST_LAYERS or sum(x["rows"] for x in layers[1:]) > MOST_SHARE * layers[0]["rows"]:
            layers = [self._write(self._current(layers), self._merged_files(layers))]
        return {"layers": layers}

    def refresh(self) -> DataFrame:
        """Take in the files added since the last call and return the current rows."""
        return self._current(self.commits.update(self._take_in)["layers"])
