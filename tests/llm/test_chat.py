"""Conversations rebuilt from event logs; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from gradewell.llm.chat import fold_events, format_digest, read_back, render

LOG = "conv_id long, message long, seq long, kind string, role string, text string"


def test_deltas_edits_and_regenerations(spark):
    events = spark.createDataFrame(
        [
            (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 2, 5, "delta", "assistant", "wrong"),
            (1, 2, 6, "regenerate", None, None), (1, 2, 8, "delta", None, " there"), (1, 2, 7, "delta", None, "Hi"),
            (1, 3, 9, "delta", "user", "a"), (1, 3, 10, "edit", None, "b"), (1, 3, 11, "delta", None, "c"), (2, 1, None, None, None, None),
        ], LOG).repartition(4)
    got = sorted(tuple(r) for r in fold_events(events).collect())
    assert got == [(1, 1, "user", "Hello"), (1, 2, "assistant", "Hi there"), (1, 3, "user", "bc"), (2, 1, "", "")]


def test_marks_in_texts_survive(spark):
    rng = random.Random(2)
    parts = ["<|im_start|>", "<|im_end|>", "<|", "<\\|", "\\", "<", "|", "\n", "漢😀", "assistant", ""]
    said = {c: [(rng.choice(["user", "assistant", "a\n<|b", ""]), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(rng.randrange(1, 7))] for c in range(300)}
    rows = [(c, m, 1, "delta", role, text) for c, turns in said.items() for m, (role, text) in enumerate(turns)]
    events = spark.createDataFrame(rows, LOG)
    for r in read_back(render(fold_events(events))).collect():
        assert [tuple(t) for t in r.turns] == said[r.conv_id]
        assert r.loss_texts == [t for role, t in said[r.conv_id] if role == "assistant"]
    for r in format_digest(events).collect():
        told = "".join(f"{role}\n{text}\n" for role, text in said[r.conv_id])
        learned = "".join(t for role, t in said[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said[r.conv_id]), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_digest(events.limit(0)).count() == 0
