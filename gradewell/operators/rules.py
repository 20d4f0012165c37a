"""Literal correction rules, found by an index of short character runs.

Each rule is filed under three bytes of its pattern (or all, if it has fewer).  One
look through the texts of a batch then names the few rules that can match each
text, however many rules there are.  A replacement can make the pattern of a later
rule, so changed texts are looked through again.
"""

from __future__ import annotations

import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.operators.passes import Columns, Step, in_one_pass
from gradewell.session import ship_package

#: So many rules are faster tried one by one than found by the index.
FEW_RULES = 64
#: Rules beyond this size are applied in several passes, so that a task holds only so many at once.
BLOCK_BYTES = 32 * 1024 * 1024


class RuleIndex:
    """Rules in the order in which they apply, as (pattern, replacement)."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules

    @functools.cached_property
    def runs(self) -> dict[int, tuple[np.ndarray, dict[int, list[int]]]]:
        """By run length: which runs have rules, and the rules of each."""
        found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, (pattern, _) in enumerate(self.rules):
            raw = pattern.encode()
            size = min(3, len(raw))
            # White space is common, so take a run with little of it.
            at = min(range(len(raw) - size + 1), key=lambda n: raw[n : n + size].count(b" "))
            found[size][int.from_bytes(raw[at : at + size], "big")].append(i)
        marks = {size: np.zeros(256**size, dtype=bool) for size in found}
        for size, codes in found.items():
            marks[size][list(codes)] = True
        return {size: (marks[size], dict(codes)) for size, codes in found.items()}

    def candidates(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """The rows of a column without nulls that each rule can match, for rules with any."""
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        out: dict[int, np.ndarray] = {}
        for size, (marks, rules) in self.runs.items():
            codes = np.zeros(max(0, len(data) - size + 1), dtype=np.int32)
            for i in range(size):
                codes = (codes << 8) | data[i : i + len(codes)]
            hits = np.flatnonzero(marks[codes])
            rows = np.searchsorted(offsets, hits, side="right") - 1
            pairs = np.unique(codes[hits].astype(np.int64) * len(texts) + rows)
            named, cuts = np.unique(pairs // max(len(texts), 1), return_index=True)
            for code, of in zip(named.tolist(), np.split(pairs % max(len(texts), 1), cuts[1:])):
                out |= dict.fromkeys(rules[code], of)
        return out

    def count(self, raw: list[str]) -> np.ndarray:
        """Occurrences of all patterns in each text."""
        if len(self.rules) <= FEW_RULES:
            return np.array([sum(text.count(pattern) for pattern, _ in self.rules) for text in raw], dtype=np.int64)
        hits = np.zeros(len(raw), dtype=np.int64)
        for rule, rows in self.candidates(pa.array(raw, pa.string())).items():
            for row in rows.tolist():
                hits[row] += raw[row].count(self.rules[rule][0])
        return hits

    def apply(self, ruled: list[str]) -> None:
        """Let each rule in turn change the texts in place."""
        if len(self.rules) <= FEW_RULES:
            for pattern, replacement in self.rules:
                ruled[:] = [text.replace(pattern, replacement) for text in ruled]
            return
        waiting: dict[int, set[int]] = defaultdict(set)
        queue: list[int] = []

        def look_through(rows: np.ndarray, after: int) -> None:
            for rule, of in self.candidates(pa.array([ruled[r] for r in rows], pa.string())).items():
                if rule > after:
                    if rule not in waiting:
                        heapq.heappush(queue, rule)
                    waiting[rule].update(rows[of].tolist())

        look_through(np.arange(len(ruled)), -1)
        while queue:
            rule = heapq.heappop(queue)
            pattern, replacement = self.rules[rule]
            changed = [row for row in waiting.pop(rule) if pattern in ruled[row]]
            for row in changed:
                ruled[row] = ruled[row].replace(pattern, replacement)
            if changed:
                look_through(np.array(changed), rule)


def load_rules(rules: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Broadcast]:
    """The rules in ascending name, in blocks that tasks can hold."""
    spark = rules.sparkSession
    blocks, block, size = [], [], 0
    for r in rules.where(F.length("pattern") > 0).orderBy("rule").toLocalIterator():
        if size > block_bytes:
            blocks.append(spark.sparkContext.broadcast(RuleIndex(block)))
            block, size = [], 0
        block.append((r["pattern"], r["replacement"]))
        size += len(r["pattern"]) + len(r["replacement"]) + 100
    return [*blocks, spark.sparkContext.broadcast(RuleIndex(block))]


def rule_steps(rules: list[Broadcast], text_col: str = "essay") -> list[Step]:
    """Add ``hits``, the occurrences of all patterns in the text, and ``ruled``, the text after all rules in turn."""

    def applying(index: Broadcast, first: bool) -> Step:
        def apply(held: Columns) -> Columns:
            texts = held[text_col].fill_null("").to_pylist()
            hits = index.value.count(texts)
            ruled = texts if first else held["ruled"].fill_null("").to_pylist()
            index.value.apply(ruled)
            total = hits if first else held["hits"].to_numpy() + hits
            unknown = ~held[text_col].is_valid().to_numpy(zero_copy_only=False)
            return {"hits": pa.array(total.astype(np.int32)), "ruled": pa.array(ruled, pa.string(), mask=unknown)}

        return Step(lambda: apply, {"hits": "int", "ruled": "string"})

    return [applying(index, i == 0) for i, index in enumerate(rules)]


def apply_rules(essays: DataFrame, rules: list[Broadcast], text_col: str = "essay") -> DataFrame:
    """Add ``hits``, the occurrences of all patterns in the text, and ``ruled``, the text after all rules in turn.

    A null text has no hits and stays null.  Occurrences of one pattern don't overlap.
    """
    others = [c for c in essays.columns if c not in ("hits", "ruled")]
    return in_one_pass(essays, rule_steps(rules, text_col), [*others, "hits", "ruled"])


def count_hits(essays: DataFrame, rules: list[Broadcast], key: str = "essay_id", text_col: str = "essay") -> DataFrame:
    """(key, hits): the occurrences of all patterns in each text, without changing it."""
    ship_package(essays.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].fill_null("").to_pylist()
            hits = sum((index.value.count(texts) for index in rules), np.zeros(len(texts), np.int64))
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(hits.astype(np.int32))], names=[key, "hits"])

    return essays.select(key, text_col).mapInArrow(run, f"`{key}` {essays.schema[key].dataType.simpleString()}, hits int")
