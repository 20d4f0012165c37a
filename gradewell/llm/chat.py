"""Rebuild conversations from their event logs and render them for training.

An event belongs to one message of one conversation: a ``delta`` adds text, an
``edit`` replaces what the message says so far, a ``regenerate`` drops it so
that the following deltas say it anew.  Events are put in sequence within their
message, which never needs more than one message at a time; the messages are
then rendered in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without ``<|``: backslashes are doubled, then one parts each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of events (conv_id, message, seq, kind, role, text).

    A message's text is that of its last edit or regeneration and of the deltas
    behind it, by ``seq``; events without ``seq`` come first.  Null texts are
    empty.  The role is the last one that an event names, else empty.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", "kind", F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("log"),
        F.max(F.when(resets, F.coalesce("seq", F.lit(-(2**63))))).alias("reset"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.coalesce("seq", F.lit(-(2**63))))).alias("role"),
    )
    lasting = F.filter("log", lambda e: F.col("reset").isNull() | (F.coalesce(e["seq"], F.lit(-(2**63))) >= F.col("reset")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(lasting, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    Each message, by ``message``, is the start mark, the role, a line feed, the
    text, the end mark and a line feed.  Marks inside texts are escaped.  A loss
    span has the first character (from 1) and the length of an assistant's text.
    """
    said = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = messages.select("conv_id", "message", (F.col("role") == LEARNED_ROLE).alias("learned"), head.alias("head"), said.alias("said"))
    size = F.length("head") + F.length("said") + len(END) + 1
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1)
    turn = F.struct("message", "at", "learned", F.length("said").alias("size"), F.concat("head", "said", F.lit(END + "\n")).alias("text"))
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["at"].cast("int").alias("start"), t["size"].alias("length")))
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """``turns`` (role and text) and ``loss_texts``, parsed from rendered conversations alone."""
    marks = F.split("formatted", r"\Q" + START + r"\E")
    inner = F.transform(F.filter(marks, lambda part, i: i > 0), lambda part: F.substring_index(part, END, 1))
    turn = lambda part: F.struct(_unescape_role(F.substring_index(part, "\n", 1)).alias("role"), unescape(F.substr(part, F.instr(part, F.lit("\n")) + 1)).alias("text"))
    loss = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    return rendered.select("conv_id", "formatted", F.transform(inner, turn).alias("turns"), loss.alias("loss_texts"))


def format_digest(events: DataFrame) -> DataFrame:
    """What the formatted conversations of an event log say, read back from the format."""
    parsed = read_back(render(fold_events(events)))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
