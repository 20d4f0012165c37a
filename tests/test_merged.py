"""Stored tables that grow by deliveries, and logs that several jobs write."""

from __future__ import annotations

import os
import shutil
import threading

import pytest

from gradewell.operators import labels
from gradewell.plans import labels as jobs
from gradewell.sources import merged
from gradewell.sources.merged import MergedTable

SCHEMA = "essay_id long, essay string, received_at int"


@pytest.fixture
def deliveries(spark, tmp_path):
    """A folder to deliver to, its merged table, and the paths read for each refresh."""
    source = str(tmp_path / "deliveries")
    reads: list[list[str]] = []

    def read(paths: list[str]):
        reads.append([os.path.basename(os.path.dirname(p)) for p in paths])
        return spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)

    def deliver(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{source}/{name}")

    table = MergedTable(spark, str(tmp_path / "store"), source, read, labels.current_essays, "essay_id", "received_at")
    return deliver, table, reads, source


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_only_added_files_are_read(deliveries):
    """Made-up deliveries: a newer row, an older one that comes late, a new essay, a copy."""
    deliver, table, reads, _ = deliveries
    deliver("a", [(i, f"first {i}", 5) for i in range(20)] + [(1, "older", 4)])
    first = rows(table.refresh())
    assert first == [(i, f"first {i}", 5) for i in range(20)]
    deliver("b", [(1, None, 6), (2, "late", 4), (3, "first 3", 5), (30, "new", 1)])
    now = [(1, None, 6) if r[0] == 1 else r for r in first] + [(30, "new", 1)]
    assert rows(table.refresh()) == now
    assert reads[1:] == [["b"]]
    assert rows(table.refresh()) == now and len(reads) == 2
    # The two rows that won make a layer of their own.
    assert [x["rows"] for x in table.commits.latest()[1]["layers"]] == [20, 2]


def test_layers_are_joined_in_time(deliveries, monkeypatch):
    monkeypatch.setattr(merged, "MOST_LAYERS", 2)
    deliver, table, _, _ = deliveries
    deliver("a", [(i, "first", 0) for i in range(100)])
    table.refresh()
    for n in (1, 2):
        deliver(f"b{n}", [(n, "next", n), (0, "again", n)])
        now = rows(table.refresh())
    assert now == [(0, "again", 2), (1, "next", 1), (2, "next", 2), *((i, "first", 0) for i in range(3, 100))]
    assert len(table.commits.latest()[1]["layers"]) == 1
    deliver("c", [(i, "many", 50) for i in range(40)])
    assert sum(r[1] == "many" for r in rows(table.refresh())) == 40
    assert len(table.commits.latest()[1]["layers"]) == 1


def test_a_removed_file_starts_anew(deliveries):
    deliver, table, _, source = deliveries
    deliver("a", [(1, "a", 1)])
    deliver("b", [(1, "b", 2)])
    assert rows(table.refresh()) == [(1, "b", 2)]
    for name in os.listdir(f"{source}/b"):
        os.remove(f"{source}/b/{name}")
    assert rows(table.refresh()) == [(1, "a", 1)]
