"""Token lists: tokenising, normalising, lemmatising and stop-word removal.

Row-local steps (whitespace, tokenising, normalising) need no shuffle.
Dictionary steps work on the long form (one row per token occurrence, with
its position) against size-checked lookup tables, and the arrays are rebuilt
in position order only where a caller asks for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.functions import text as tx
from gradewell.functions import words
from gradewell.operators.joins import lookup_join, table_bytes
from gradewell.operators.passes import Columns, Step, in_one_pass
from gradewell.session import ship_package

#: Dictionaries up to this size are held by every Python worker.
TABLE_BYTES = 64 * 1024 * 1024


def normalized_token_arrays(essays: DataFrame, text_col: str = "essay", shrink: bool = False) -> DataFrame:
    """(essay_id, tokens): tokenised and normalised text; null text gives []."""
    if shrink:
        return with_token_arrays(essays.select("essay_id", text_col), text_col)
    return essays.select("essay_id", tx.normalize_tokens(tx.tokenize(F.col(text_col))).alias("tokens"))


def token_step(text_col: str = "essay") -> Step:
    """Adds ``tokens``, the text tokenised and normalised; null text gives []."""
    return Step(lambda: lambda held: {"tokens": words.words_of_chunks(held[text_col], words.normalized_tokens)}, {"tokens": "array<string>"})


def with_token_arrays(essays: DataFrame, text_col: str = "essay") -> DataFrame:
    """Replace each row's text by ``tokens``, tokenised and normalised; null text gives []."""
    return in_one_pass(essays, [token_step(text_col)], [*(c for c in essays.columns if c not in (text_col, "tokens")), "tokens"])


def count_step(text_col: str = "essay") -> Step:
    """Adds the nine count features of the text; a null text counts as empty."""

    def count(held: Columns) -> Columns:
        counts = zip(*(words.count_features(text or "") for text in held[text_col].to_pylist()))
        columns = [pa.array(c, pa.int32()) for c in counts] or [pa.array([], pa.int32())] * len(tx.COUNT_FEATURES)
        return dict(zip(tx.COUNT_FEATURES, columns))

    return Step(lambda: count, dict.fromkeys(tx.COUNT_FEATURES, "int"))


def with_count_features(essays: DataFrame, text_col: str = "essay") -> DataFrame:
    """Add the nine count features of each row's text; a null text counts as empty."""
    return in_one_pass(essays, [count_step(text_col)], [*essays.columns, *tx.COUNT_FEATURES])


def explode_tokens(arrays: DataFrame) -> DataFrame:
    """Long form (essay_id, pos, token); essays without tokens are kept with null pos/token."""
    return arrays.select("essay_id", F.posexplode_outer("tokens").alias("pos", "token"))


def lemmatize_long(long: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Replace each token by its lemma when the form is listed; others pass through."""
    forms = lemma_forms.select(F.col("form").alias("token"), F.col("lemma").alias("_lemma"))
    joined = lookup_join(long, forms, "token", "left", salt_by=F.xxhash64("essay_id"))
    return joined.withColumn("token", F.coalesce(F.col("_lemma"), F.col("token"))).drop("_lemma")


def flag_stop_words(long: DataFrame, stop_words: DataFrame, scopes: list[str] = ("default",)) -> DataFrame:
    """Adds ``is_stop``: the token's lower-case form is a stop word of one of ``scopes``."""
    stops = (
        stop_words.filter(F.col("scope").isin(list(scopes)))
        .select(F.lower("word").alias("_lw"))
        .distinct()
        .withColumn("is_stop", F.lit(True))
    )
    keyed = long.withColumn("_lw", F.lower("token"))
    joined = lookup_join(keyed, stops, "_lw", "left", salt_by=F.xxhash64("essay_id"))
    return joined.withColumn("is_stop", F.coalesce(F.col("is_stop"), F.lit(False))).drop("_lw")


def collect_tokens(long: DataFrame, keep=None) -> DataFrame:
    """Rebuild (essay_id, tokens) in position order; essays left with nothing get []."""
    cond = F.col("token").isNotNull()
    if keep is not None:
        cond = cond & keep
    entry = F.when(cond, F.struct(F.col("pos"), F.col("token")))
    grouped = long.groupBy("essay_id").agg(F.sort_array(F.collect_list(entry)).alias("_t"))
    return grouped.select("essay_id", F.transform("_t", lambda s: s["token"]).alias("tokens"))


def lemmatized_long(essays: DataFrame, lemma_forms: DataFrame, text_col: str = "essay", shrink: bool = False) -> DataFrame:
    return lemmatize_long(explode_tokens(normalized_token_arrays(essays, text_col, shrink)), lemma_forms)


def prepared_long(
    essays: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame, text_col: str = "essay"
) -> DataFrame:
    """Long form of the final tokens: shrink, tokenise, normalise, lemmatise, flag stop words."""
    return flag_stop_words(lemmatized_long(essays, lemma_forms, text_col, shrink=True), stop_words)


def prepare_tokens(
    essays: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame, text_col: str = "essay", table_limit: int = TABLE_BYTES,
    others: tuple[str, ...] = (),
) -> DataFrame:
    """(essay_id, the columns ``others``, tokens) without stop words, in text order, repeats kept.

    Each text's tokens are looked up inside its row.  Dictionaries too large for a task are joined instead.
    """
    if table_bytes(lemma_forms) + table_bytes(stop_words) > table_limit:
        found = collect_tokens(prepared_long(essays, lemma_forms, stop_words, text_col), ~F.col("is_stop"))
        return essays.select("essay_id", *others).join(found, "essay_id") if others else found
    spark = essays.sparkSession
    ship_package(spark)
    forms = lemma_forms.where("form IS NOT NULL AND lemma IS NOT NULL").select("form", "lemma").toArrow()
    stops = stop_words.where("scope = 'default' AND word IS NOT NULL").select(F.lower("word").alias("word")).toArrow()
    tables = spark.sparkContext.broadcast((dict(zip(forms["form"].to_pylist(), forms["lemma"].to_pylist())), frozenset(stops["word"].to_pylist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = words.PreparedTokens(*tables.value)
        for batch in batches:
            found = words.words_of_chunks(batch[text_col], prepared.of)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), found], names=[*kept, "tokens"])

    kept = ["essay_id", *others]
    kinds = "".join(f"`{c}` {essays.schema[c].dataType.simpleString()}, " for c in kept)
    return essays.select(*kept, text_col).mapInArrow(run, f"{kinds}tokens array<string>")


def prompt_terms(corpus: DataFrame, stop_words: DataFrame, min_letters: int = 2) -> DataFrame:
    """(essay_set, term, n): how often each prompt's essays hold a lower-case letter run, stop words of any scope removed.

    Each batch of texts is counted before its terms leave the worker.
    """
    ship_package(corpus.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words.counts_of_chunks(batch["essay"], batch["essay_set"], words.letter_runs)
            yield pa.RecordBatch.from_arrays(list(found), names=["essay_set", "run", "times"])

    kind = corpus.schema["essay_set"].dataType.simpleString()
    runs = corpus.select("essay_set", "essay").mapInArrow(count, f"essay_set {kind}, run string, times long")
    terms = runs.groupBy("essay_set", F.lower("run").alias("term")).agg(F.sum("times").alias("n")).filter(F.length("term") >= min_letters)
    stops = stop_words.select(F.lower("word").alias("term")).distinct()
    return lookup_join(terms, stops, "term", "left_anti")
