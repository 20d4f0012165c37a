"""Find personal data: fixed formats first, then identifiers that stand where those stand.

E-mail addresses, network addresses, card and phone numbers have formats of
their own.  They are the seeds of a graph between contexts (the word before, or
the name before an equals sign) and the values found there.  A context is as
trustworthy as the values seen in it, a value as the best context that it
appears in; Spark scores both in turns.  Values of no known format in contexts
of high confidence are personal data too, such as keys and account codes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.wordhash import row_slices, string_buffers
from gradewell.session import checkpoint_root, ship_package

KINDS = ["email", "ip", "card", "phone"]
LEARNED = "id"
SCORING_ROUNDS = 3
#: A context is trusted from this score on, if it holds so many different seeds.
LEAST_CONFIDENCE, LEAST_SEEDS = 0.6, 3
#: Added to a context's number of values, so that few values can't make it certain.
CAUTION = 1.0
#: Longer words before a value count by their digest.
LONG_WORD = 64

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]++")
_NAMED = re.compile(r"([A-Za-z_]++[=:])(.++)")
_FOUND = "struct<start:int,end:int,kind:string>"
_SEEN = "struct<start:int,end:int,context:string,value:string,seed:boolean>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for around each @ so that long words cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all data of a known format, by start and then kind."""
    found = [(*span, "email") for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def _contexts(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str, bool]]:
    """The seeds, and words of at least 8 characters and 3 digits, each with its context.

    A seed behind a name and an equals sign or colon has two: the name and the word before.
    """
    seen, before, i, covered = [], "", 0, 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        word = m[0]
        seed = None
        while i < len(found) and found[i][0] < end:
            if seed is None and found[i][1] > covered:
                seed = found[i]
            covered = max(covered, found[i][1])
            i += 1
        if seed:
            value = text[seed[0] : seed[1]]
            seen.append((seed[0], seed[1], before, value, True))
            named = _NAMED.match(word)
            if named and seed[0] >= start + len(named[1]):
                seen.append((seed[0], seed[1], named[1].lower(), value, True))
        elif start >= covered and len(word) >= 8 and sum("0" <= c <= "9" for c in word) >= 3:
            named = _NAMED.match(word)
            context, value = (named[1].lower(), named[2]) if named else (before, word)
            core = value.strip("\"'.,;:!?()[]{}<>")
            if core:
                at = start + (len(named[1]) if named else 0) + value.index(core)
                seen.append((at, at + len(core), context, core, False))
        # A long word is told apart by the digest of all of it, so that contexts stay small.
        before = word.lower() if len(word) <= LONG_WORD else hashlib.sha256(word.lower().encode()).hexdigest()
    return seen


def _scan(names: list[str], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))]
        kinds.append(pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])))
        for batch in batches:
            offsets, data = string_buffers(batch[text_col])
            telling = np.zeros(batch.num_rows, dtype=bool)  # rows with a digit or an @
            for a, b in row_slices(offsets):
                part = data[offsets[a] : offsets[b]]
                at = np.flatnonzero(((part >= 48) & (part <= 57)) | (part == 64)) + offsets[a]
                telling[np.searchsorted(offsets, at, side="right") - 1] = True
            found, seen = [[]] * batch.num_rows, [[]] * batch.num_rows
            for i in np.flatnonzero(telling):
                text = batch[text_col][i].as_py()
                hits = fixed_formats(text)
                found[i] = [dict(zip(("start", "end", "kind"), f)) for f in hits]
                seen[i] = [dict(zip(("start", "end", "context", "value", "seed"), f)) for f in _contexts(text, hits)]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(found, kinds[0]), pa.array(seen, kinds[1])], names=[*names, "_found", "_seen"])

    return run


def trusted_contexts(seen: DataFrame) -> DataFrame:
    """Contexts of high confidence, from rows of (context, value, seed).

    Seeds keep the score 1.  A context's score is its values' mean score, kept
    down by CAUTION; another value takes the best score of its contexts.
    """
    links = seen.where("context <> ''").groupBy("context", F.xxhash64("value").alias("value")).agg(F.max(F.col("seed").cast("double")).alias("seed"))
    values = links.select("context", "value", "seed", F.col("seed").alias("score"))
    for step in range(SCORING_ROUNDS):
        scores = values.groupBy("context").agg((F.sum("score") / (F.count("*") + CAUTION)).alias("confidence"), F.sum("seed").alias("seeds"))
        if step + 1 < SCORING_ROUNDS:
            best = links.join(scores, "context").groupBy("value").agg(F.max("confidence").alias("best"))
            values = links.join(best, "value").select("context", "value", "seed", F.greatest("seed", "best").alias("score"))
    return scores.where((F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("seeds") >= LEAST_SEEDS)).select("context")


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans`` to the other columns of ``docs``, whose text goes.

    Each span has its first character, the one behind its last, and its kind:
    email, ip, card, phone, or id for what only its context gave away.  Spans are
    ordered by start, then kind.  A null or empty text has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    names = [c for c in docs.columns if c not in (text_col, "spans")]
    ddl = "".join(f"`{n}` {docs.schema[n].dataType.simpleString()}, " for n in names)
    rows = docs.select(text_col, *(F.col(f"`{n}`") for n in names)).mapInArrow(_scan(names, text_col), f"{ddl}_found array<{_FOUND}>, _seen array<{_SEEN}>")
    # Row numbers are made once and stored, so that a repeated task can't change them.
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    seen = rows.where(F.size("_seen") > 0).select("_row", F.inline("_seen"))
    learned = (
        seen.where("NOT seed").join(trusted_contexts(seen), "context").groupBy("_row")
        .agg(F.collect_list(F.struct("start", "end", F.lit(LEARNED).alias("kind"))).alias("_learned"))
    )
    order = {k: i for i, k in enumerate([*KINDS, LEARNED])}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    keyed = F.transform(F.concat("_found", F.coalesce("_learned", F.array().cast(f"array<{_FOUND}>"))), lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.join(learned, "_row", "left").select(*(F.col(f"`{n}`") for n in names), spans.alias("spans"))


def _blank(names: list[str], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].to_pylist()
            for i in np.flatnonzero(batch["_spans"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)):
                text, out, free = texts[i], [], 0
                for s in batch["_spans"][int(i)].as_py():
                    if s["end"] > free:
                        out += [text[free : max(s["start"], free)], f"[{s['kind'].upper()}]" if s["start"] >= free else ""]
                        free = s["end"]
                texts[i] = "".join([*out, text[free:]])
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text_col else batch[n] for n in names], names=names)

    return run


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets.

    Only rows with personal data change.  Rows that share id and text get the same spans.
    """
    keyed = docs.withColumn("_id", F.col(id_col)).withColumn("_version", F.xxhash64(text_col))
    found = find_personal_data(keyed.select("_id", "_version", text_col), text_col).where(F.size("spans") > 0)
    found = found.groupBy("_id", "_version").agg(F.first("spans").alias("_spans"))
    names = docs.columns
    on = keyed["_id"].eqNullSafe(found["_id"]) & (keyed["_version"] == found["_version"])
    joined = keyed.join(found, on, "left").select(*(F.col(f"`{n}`") for n in names), "_spans")
    return joined.mapInArrow(_blank(names, text_col), docs.schema)


def personal_data_digest(spark, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != LEARNED)
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
