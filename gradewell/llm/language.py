"""Which languages a text mixes, and in what proportions.

Every language has a model of three-byte sequences, learned from labelled
documents.  A word's likelihood under a language is the product over its
sequences.  Expectation-maximisation then estimates each document's language
proportions from its words, and a penalised likelihood decides how many
languages the document really holds: each further one must explain the words
better by more than its cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.packed import sum_of_tasks
from gradewell.llm.wordhash import Slice, word_slices
from gradewell.session import ship_package

UNKNOWN = "und"
#: Three-byte sequences are hashed to so many bits.
GRAM_BITS = 16
#: Rounds between two looks at which documents still move, and the largest move in a round that counts as none.
EM_ROUNDS, SETTLED = 8, 1e-4
#: Cost of each further language, times the logarithm of the number of words.
LANGUAGE_COST = 2.0
_SMOOTHING = 0.05


def _grams(s: Slice) -> np.ndarray:
    """Hashed sequence that starts at each byte; ASCII letters count as lower case."""
    data = s.data.astype(np.uint32)
    data[(data >= 65) & (data <= 90)] += 32
    data[(data >= 9) & (data <= 13)] = 32
    padded = np.concatenate([data, np.full(2, 32, np.uint32)])
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log probability of every sequence, from all labelled rows.

    Rows without text or language teach nothing.  The model's size depends only
    on the number of languages.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    languages = sorted(r[0] for r in labelled.select(F.col(lang_col).cast("string")).distinct().collect())
    size = len(languages) << GRAM_BITS
    values = pa.array(languages, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        held = np.zeros(size, dtype=np.int64)
        for batch in batches:
            of = np.searchsorted(np.array(languages, dtype=object), batch[lang_col].cast(pa.string()).to_numpy(zero_copy_only=False))
            for s in word_slices(batch[text_col]):
                grams = _grams(s)
                sizes = np.diff(np.concatenate([[0], s.row_bytes]))
                held += np.bincount((np.repeat(of[s.first : s.first + s.rows], sizes) << GRAM_BITS) + grams, minlength=size)
        return held

    if not languages:
        return [], np.zeros((0, 1 << GRAM_BITS), np.float32)
    counts = sum_of_tasks(labelled, count, size).reshape(len(values), -1) + _SMOOTHING
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between ``bounds``; an empty range gives 0."""
    out = np.zeros((len(bounds) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


def _mixture(likely: np.ndarray, rows: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages per document, once they have settled, and the log likelihood they reach."""
    share = allowed / allowed.sum(1, keepdims=True)
    moving, words, of, sizes = np.arange(len(share)), likely, rows, np.diff(bounds)
    while len(moving):
        now, usable = share[moving], allowed[moving] > 0
        cuts, n = np.concatenate([[0], np.cumsum(sizes)]), np.maximum(sizes, 1)[:, None]
        for _ in range(EM_ROUNDS):
            before = now
            joint = words * now[of]
            joint /= joint.sum(1, keepdims=True) + 1e-300
            now = np.where(usable, _row_sums(joint, cuts) / n + 1e-9, 0)
            now /= now.sum(1, keepdims=True)
        share[moving] = now
        # Only documents that have not settled go on.
        still = np.abs(now - before).max(1) > SETTLED
        kept = still[of]
        words, of = words[kept], (np.cumsum(still) - 1)[of[kept]]
        moving, sizes = moving[still], sizes[still]
    total = np.log((likely * share[rows]).sum(1, keepdims=True) + 1e-300)
    return share, _row_sums(total, bounds)[:, 0]


def mixtures(s: Slice, model: np.ndarray) -> np.ndarray:
    """Language proportions of each row; 0 for all where the row has no words."""
    sums = np.add.reduceat(model.T[_grams(s)], s.starts, axis=0, dtype=np.float64) if len(s.starts) else np.zeros((0, len(model)))
    likely = np.exp(np.maximum(sums - sums.max(1, keepdims=True), -60)) if len(sums) else sums
    rows = np.repeat(np.arange(s.rows), np.diff(s.row_words))
    share, _ = _mixture(likely, rows, s.row_words, np.ones((s.rows, len(model))))
    order = np.argsort(-share, axis=1, kind="stable")
    words = np.log(np.maximum(np.diff(s.row_words), 2))
    best, best_value = np.zeros_like(share), np.full(s.rows, -np.inf)
    open_rows = np.arange(s.rows)
    for k in range(1, len(model) + 1):  # the k strongest languages, as long as one more pays
        some = np.isin(rows, open_rows) if len(open_rows) < s.rows else slice(None)
        sizes = np.diff(s.row_words)[open_rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        allowed = np.zeros((len(open_rows), len(model)))
        np.put_along_axis(allowed, order[open_rows, :k], 1.0, axis=1)
        fitted, value = _mixture(likely[some], np.repeat(np.arange(len(open_rows)), sizes), bounds, allowed)
        value = value - k * LANGUAGE_COST * words[open_rows]
        better = value > best_value[open_rows]
        open_rows = open_rows[better]
        best[open_rows], best_value[open_rows] = fitted[better], value[better]
        if not len(open_rows):
            break
    best[np.diff(s.row_words) == 0] = 0
    return best


def _has_letter(s: Slice) -> np.ndarray:
    """Whether each row holds a letter of any script."""
    low = s.data | 32
    plain = np.concatenate([[0], np.cumsum((low >= 97) & (low <= 122))])
    edges = np.concatenate([[0], s.row_bytes])
    found = plain[edges[1:]] > plain[edges[:-1]]
    for i in np.flatnonzero(~found & (np.diff(edges) > 0)):
        found[i] = any(c.isalpha() for c in s.data[edges[i] : edges[i + 1]].tobytes().decode())
    return found


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to ``docs``, replacing columns of those names.

    ``lang_shares`` holds the proportion of each language that the text mixes,
    ``lang_pred`` the largest one's name and ``score`` its proportion.  Without
    text, letters or learned languages they are empty, ``und`` and 0.
    """
    ship_package(docs.sparkSession)
    added = ["lang_pred", "score", "lang_shares"]
    names = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for s in word_slices(batch[text_col]):
                share = mixtures(s, model) if languages else np.zeros((s.rows, 1))
                share[~_has_letter(s)] = 0
                score = share.max(1)
                best = np.where(score > 0, share.argmax(1), len(languages))
                at, which = np.nonzero(share)
                offsets = pa.array(np.searchsorted(at, np.arange(s.rows + 1)), pa.int32())
                shares = pa.MapArray.from_arrays(offsets, pa.array(labels[which], pa.string()), pa.array(share[at, which]))
                rows = batch.slice(s.first, s.rows)
                yield pa.RecordBatch.from_arrays(
                    [*(rows[n] for n in names), pa.array(labels[best], pa.string()), pa.array(np.minimum(score, 1.0)), shares], names=[*names, *added]
                )

    ddl = "".join(f"`{n}` {docs.schema[n].dataType.simpleString()}, " for n in names)
    return docs.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(run, ddl + "lang_pred string, score double, lang_shares map<string,double>")


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, kept from learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_training_fold(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    return fit_languages(docs.where(~held_out()))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document; the held-out fifth teaches nothing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), *fit_on_training_fold(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_shares")
