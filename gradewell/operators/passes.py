"""Several steps over the texts of a table in one pass of Arrow batches.

Rows travel to a Python worker and back once, however many steps they take there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from gradewell.session import ship_package

Columns = dict[str, pa.Array]


@dataclass
class Step:
    """``start`` is called once in each task and gives a function from a batch's columns to new or changed ones.

    ``kinds`` holds the types of these columns.
    """

    start: Callable[[], Callable[[Columns], Columns]]
    kinds: dict[str, str]


def in_one_pass(rows: DataFrame, steps: list[Step], columns: list[str]) -> DataFrame:
    """Take every row through all steps in turn; ``columns`` names those of the result."""
    ship_package(rows.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    for step in steps:
        kinds |= step.kinds
    starts = [step.start for step in steps]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = [start() for start in starts]
        for batch in batches:
            held = dict(zip(batch.schema.names, batch.columns))
            for step in taken:
                held |= step(held)
            yield pa.RecordBatch.from_arrays([held[c] for c in columns], names=columns)

    return rows.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in columns))
