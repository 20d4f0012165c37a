"""Corpus profiles and per-prompt summaries: counts, grade statistics, cross tables, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: its type, its non-null count and the row count.

    One aggregate computes every count in a single scan; ``stack`` then turns
    the one-row result into one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = []
    for i, c in enumerate(cols):
        parts += [f"{i}", f"'{c}'", f"'{types[c]}'", f"_nn_{i}"]
    stacked = counts.select(
        F.expr(
            f"stack({len(cols)}, {', '.join(parts)}) AS (position, column_name, data_type, non_null)"
        ),
        "_n_rows",
    )
    return stacked.orderBy("position").select(
        "column_name", "data_type", F.col("non_null").cast("long"), F.col("_n_rows").alias("n_rows")
    )


def count_by_prompt(current: DataFrame) -> DataFrame:
    """Essays with non-null text per prompt, every prompt value kept, ascending."""
    return (
        current.groupBy("essay_set")
        .agg(F.count("essay").alias("n_essays"))
        .orderBy("essay_set")
    )


def short_number(x):
    """A number with at most two decimals, half-even, trailing zeros dropped, no grouping."""
    return F.call_function("format_number", x, F.lit("#.##"))


def score_distribution(current: DataFrame, score: str = "domain1_score") -> DataFrame:
    """Per prompt: min, max, count, distinct count, mean and sample deviation of the grades."""
    agg = current.groupBy("essay_set").agg(
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.count(score).alias("n_scores"),
        F.count_distinct(score).alias("n_distinct"),
        F.avg(score).alias("mean_score"),
        F.stddev_samp(score).alias("stddev_score"),
    )
    return agg.select(
        "*",
        short_number(F.col("mean_score")).alias("mean_text"),
        short_number(F.col("stddev_score")).alias("stddev_text"),
    ).orderBy("essay_set")


def normalization_check(labels: DataFrame) -> DataFrame:
    """Pooled mean and sample deviation of the z-scores, rounded to three places."""
    return labels.agg(
        (F.round(F.avg("score"), 3) + F.lit(0.0)).alias("mean_score"),
        (F.round(F.stddev_samp("score"), 3) + F.lit(0.0)).alias("std_score"),
    )


def _cross_table(df: DataFrame, value) -> DataFrame:
    """Cube over (prompt, rank group) with 'All' margins computed from the rows themselves."""
    cubed = df.cube("essay_set", "rank_group").agg(
        F.grouping("essay_set").alias("_gs"), F.grouping("rank_group").alias("_gr"), value.alias("_v")
    )
    return cubed.select(
        F.when(F.col("_gs") == 1, F.lit("All")).otherwise(F.col("essay_set").cast("string")).alias("essay_set"),
        F.when(F.col("_gr") == 1, F.lit("All")).otherwise(F.col("rank_group")).alias("rank_group"),
        "_v",
    )


def quintile_counts(labels: DataFrame) -> DataFrame:
    """Essays per (prompt, rank group), with per-prompt, per-group and overall totals."""
    return _cross_table(labels, F.count(F.lit(1))).withColumnRenamed("_v", "n")


def quintile_means(labels: DataFrame) -> DataFrame:
    """Mean z-score per (prompt, rank group); margins average the essays, not the cells."""
    return _cross_table(labels, F.avg("score")).withColumnRenamed("_v", "mean_score")


def length_histogram(corpus: DataFrame, n_bins: int = 25, value: str = "nb_words") -> DataFrame:
    """Equal-width bins of ``value`` between each prompt's minimum and maximum.

    A prompt whose values are all equal gets the range value +- 0.5.  Every
    bin 1..n_bins is reported, empty ones with n = 0.
    """
    ranges = corpus.groupBy("essay_set").agg(
        F.min(value).cast("double").alias("_lo0"), F.max(value).cast("double").alias("_hi0")
    )
    ranges = ranges.select(
        "essay_set",
        F.when(F.col("_hi0") == F.col("_lo0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_hi0") == F.col("_lo0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    # One row per prompt value: the broadcast is bounded by the number of prompts.
    binned = corpus.join(F.broadcast(ranges), "essay_set").select(
        "essay_set",
        F.least(
            F.lit(n_bins), F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1
        ).alias("bin"),
    )
    counts = binned.groupBy("essay_set", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(
        "essay_set", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    return (
        grid.join(counts, ["essay_set", "bin"], "left")
        .select(
            "essay_set",
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == n_bins, F.col("_hi"))
            .otherwise(F.col("_lo") + F.col("bin") * width)
            .alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("essay_set", "bin")
    )


def features_by_rank_group(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean length, marker and error counts per prompt and rank group."""
    joined = corpus.select(
        "essay_id", "essay_set", "nb_words", "nb_caps", "nb_person", "nb_orth_error"
    ).join(labels.select("essay_id", "rank_group"), "essay_id")
    return (
        joined.groupBy("essay_set", "rank_group")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("nb_words").alias("mean_words"),
            F.avg("nb_caps").alias("mean_caps"),
            F.avg("nb_person").alias("mean_person"),
            F.avg("nb_orth_error").alias("mean_errors"),
        )
        .orderBy("essay_set", "rank_group")
    )


def top_terms(terms: DataFrame, k: int = 200, shards: int = 64) -> DataFrame:
    """The ``k`` most frequent terms per prompt, weight relative to the prompt's top term.

    ``terms`` holds one row per prompt and term, with its count ``n``.
    Ranking is two-level so no task holds a prompt's whole vocabulary: each
    term hash shard keeps its own top
    ``k``, and the final ranking sees at most ``shards * k`` rows per prompt.
    Every term lives in one shard, so the result is exact.
    """
    order = [F.col("n").desc(), F.col("term")]
    sharded = terms.withColumn("_shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    local = sharded.withColumn(
        "_r", F.row_number().over(Window.partitionBy("essay_set", "_shard").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("essay_set").orderBy(*order))
    ).filter(F.col("rank") <= k)
    top = Window.partitionBy("essay_set")
    return ranked.select(
        "essay_set",
        "term",
        "n",
        F.col("rank").cast("int"),
        (F.col("n") / F.max("n").over(top)).alias("weight"),
    ).orderBy("essay_set", "rank")
