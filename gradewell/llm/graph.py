"""Groups of linked rows: large groups cut into pairs of blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.session import checkpoint_root

#: Rows of one group that are compared in one place.
BLOCK_ROWS = 2048


def block_pairs(members: DataFrame, key: str, row: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Spread the groups of ``members`` so that any two rows of a group meet in one place.

    Groups of one row go.  A group of up to ``block_rows`` rows stays whole, with
    ``_side`` 0.  A larger one is cut into blocks, and each pair of blocks meets
    under its own ``_group``, with ``_side`` 1 and 2; a block meets itself with
    ``_side`` 0.  So no task holds more than about two blocks of one group.
    """
    sizes = members.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int")
    spread = members.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", own)
    spread = spread.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(low == high, 0).when(F.col("_own") == low, 1).otherwise(2)
    group = F.when(F.col("_blocks") == 1, F.xxhash64(key)).otherwise(F.xxhash64(key, low, high))
    return spread.select(*members.columns, group.alias("_group"), side.alias("_side"))


def meeting_rows(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to compare with which: all with all, or one side with the other."""
    if (sides == 0).all():
        return np.arange(len(sides)), np.arange(len(sides))
    return np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)


def local_components(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that each of n rows is linked to, over any number of links."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        label = label[label]
        if (label == before).all():
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); a component is its smallest node.

    Each round points a node's larger neighbours, and then its smaller ones, at
    the smallest of them, until every component is a star.  Rounds grow with the
    logarithm of the longest path.  Stored checkpoints end the lineage of each.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least).distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
