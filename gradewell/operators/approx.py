"""Approximate summaries that avoid sorting whole prompts: quantiles, ranks, distinct counts.

Each uses a mergeable sketch (Greenwald-Khanna quantiles behind
``percentile_approx``, HyperLogLog++ behind ``approx_count_distinct``), so
every task summarises its rows and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_quantiles(graded: DataFrame, qs=(0.2, 0.4, 0.6, 0.8), rank_error: float = 0.01) -> DataFrame:
    """(essay_set, q, cut): a grade whose rank is within ``rank_error`` of q in its prompt."""
    accuracy = int(10 / rank_error)
    agg = graded.groupBy("essay_set").agg(
        F.percentile_approx("domain1_score", list(qs), accuracy).alias("_cuts")
    )
    return agg.select(
        "essay_set",
        F.posexplode("_cuts").alias("_i", "cut"),
    ).select(
        "essay_set",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("cut").cast("int").alias("cut"),
    )


def approx_ranks(graded: DataFrame, points: int = 200, rank_error: float = 0.01) -> DataFrame:
    """Percentile rank within the prompt, within ``rank_error``, with no window at all.

    Rows below a grade come from an exact count per (prompt, grade), a table
    bounded by the number of grade values.  Inside one grade, the position of
    an essay id is read off ``points`` approximate quantiles of the ids of
    that grade, so the error is at most about 1 / points of the prompt.
    """
    counts = graded.groupBy("essay_set", "domain1_score").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.percentile_approx(
            F.col("essay_id").cast("double"), [i / points for i in range(1, points)], int(20 / rank_error)
        ).alias("_q"),
    )
    # The count table has one row per (prompt, grade value), so this window is small.
    w = Window.partitionBy("essay_set").orderBy("domain1_score")
    stats = counts.select(
        "*",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"),
        F.sum("_cnt").over(Window.partitionBy("essay_set")).alias("_n"),
    )
    joined = graded.join(stats, ["essay_set", "domain1_score"])
    idv = F.col("essay_id").cast("double")
    # With c quantile points below the id, its position inside the grade is
    # about c * cnt / points + 1 (exact when the grade has few essays).
    below_id = F.size(F.filter("_q", lambda v: v < idv))
    within = F.least(below_id * F.col("_cnt") / F.lit(points) + F.lit(1.0), F.col("_cnt").cast("double"))
    rank = (F.col("_below") + within) / F.col("_n")
    return joined.select("essay_id", "essay_set", rank.alias("rank")).withColumn(
        "rank_group",
        F.when(F.col("rank") <= 0.2, "0")
        .when(F.col("rank") <= 0.4, "1")
        .when(F.col("rank") <= 0.6, "2")
        .when(F.col("rank") <= 0.8, "3")
        .otherwise("4"),
    )


def distinct_terms(terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(essay_set, n_terms): HyperLogLog++ estimate of distinct terms per prompt."""
    return terms.groupBy("essay_set").agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"))
