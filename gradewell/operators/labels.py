"""Current rows, graded essays, normalised grades, ranks and the train/test split.

Prompts are few and uneven (one may hold a third of the corpus), so nothing
here partitions a window by prompt alone.  Positions inside a prompt are
computed from small count tables plus windows over balanced buckets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROMPTS = list(range(1, 9))
COPY_BLOCK = 4096


def current_essays(essays: DataFrame, key: str = "essay_id", version: str = "received_at") -> DataFrame:
    """One row per key: the delivery with the greatest ``version``, all columns as delivered.

    A grouped ``max`` over a struct led by the version column; it combines
    map-side, so a key delivered many times never lands whole in one task.
    """
    others = [c for c in essays.columns if c not in (key, version)]
    latest = essays.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in essays.columns])


def left_out_deliveries(essays: DataFrame, key: str = "essay_id", version: str = "received_at", prompts: list[int] = PROMPTS) -> DataFrame:
    """Every delivered row that no label is built on, unchanged, with the reason in ``outcome``.

    The first reason that fits: ``superseded`` by a later delivery of the same
    essay, ``repeat`` of a row with the same key and version (one copy counts),
    ``unknown_prompt``, ``ungraded``.  A missing version is older than any other.
    Equal rows are counted before they meet the others, so an essay delivered
    many times is one row in the join.
    """
    columns = [F.col(f"`{c}`") for c in essays.columns]
    copies = essays.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = essays.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_latest"))
    rows = copies.join(latest, F.col(key).eqNullSafe(F.col("_key")))
    unknown = ~F.coalesce(F.col("essay_set").isin(prompts), F.lit(False))
    first = F.when(unknown, "unknown_prompt").when(F.col("domain1_score").isNull(), "ungraded")
    late = ~F.col(version).eqNullSafe(F.col("_latest"))
    # Copies are numbered in blocks, so that no row carries a long array.
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPY_BLOCK))).alias("_from")
    rows = rows.select(*columns, "_copies", late.alias("_late"), first.alias("_first"), block)
    within = F.explode(F.sequence("_from", F.least(F.col("_from") + COPY_BLOCK, F.col("_copies")) - 1)).alias("_copy")
    rows = rows.select(*columns, "_late", "_first", within)
    outcome = F.when(F.col("_late"), "superseded").when(F.col("_copy") > 0, "repeat").otherwise(F.col("_first"))
    return rows.select(*columns, outcome.alias("outcome")).filter("outcome IS NOT NULL")


def drop_unscored(current: DataFrame, score: str = "domain1_score") -> DataFrame:
    """Current essays that carry a grade."""
    return current.filter(F.col(score).isNotNull())


def graded_essays(current: DataFrame, prompts: list[int] = PROMPTS) -> DataFrame:
    """Current essays of a known prompt with a grade: the rows every label is built on."""
    return current.filter(F.col("essay_set").isin(prompts) & F.col("domain1_score").isNotNull())


def select_exemplars(current: DataFrame, prompt: int = 1, min_score: int = 10) -> DataFrame:
    """Raw texts of one prompt's essays graded above ``min_score``; null texts dropped."""
    return current.filter(
        (F.col("essay_set") == prompt)
        & (F.col("domain1_score") > min_score)
        & F.col("essay").isNotNull()
    ).select("essay_id", "essay")


def normalize_scores(graded: DataFrame) -> DataFrame:
    """z-score of the grade within its prompt; 0 when the prompt's deviation is 0 or undefined."""
    stats = graded.groupBy("essay_set").agg(
        F.avg("domain1_score").alias("_mean"), F.stddev_samp("domain1_score").alias("_sd")
    )
    # At most one row per prompt value, so the broadcast is bounded.
    joined = graded.join(F.broadcast(stats), "essay_set")
    score = (
        F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(0.0))
        .otherwise((F.col("domain1_score") - F.col("_mean")) / F.col("_sd"))
    )
    return joined.select("essay_id", "essay_set", "domain1_score", score.alias("score"))


def grade_scales(graded: DataFrame) -> DataFrame:
    """Per prompt: mean, sample deviation (0 if undefined), least and greatest grade."""
    grade = F.col("domain1_score")
    return graded.groupBy("essay_set").agg(
        F.avg(grade).alias("mean_grade"),
        F.coalesce(F.stddev_samp(grade), F.lit(0.0)).alias("sd_grade"),
        F.min(grade).alias("min_grade"),
        F.max(grade).alias("max_grade"),
    )


def to_grade(z):
    """A z-score as a whole grade on its prompt's scale (columns of ``grade_scales``), halves rounded up."""
    grade = F.floor(F.col("mean_grade") + F.col("sd_grade") * z + 0.5)
    clamped = F.least(F.greatest(grade, F.col("min_grade")), F.col("max_grade")).cast("int")
    return F.when(z.isNotNull() & F.col("mean_grade").isNotNull(), clamped)


def _bucket_bounds(df: DataFrame, column: str, n_buckets: int):
    """Approximate quantiles of ``column`` as a scalar-subquery Column.

    The array has ``n_buckets - 1`` entries whatever the row count; it is
    computed inside the same query, so no separate job or driver round trip.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return df.agg(
        F.percentile_approx(F.col(column).cast("double"), probs, 4 * n_buckets * 100).alias("_bounds")
    ).scalar()


def _bucket_index(value, bounds):
    """Index of the quantile range holding ``value``; monotone in the value."""
    return F.size(F.filter(bounds, lambda b: b < value))


def prompt_positions(
    graded: DataFrame,
    group: str = "essay_set",
    order: str = "domain1_score",
    tiebreak: str = "essay_id",
    n_buckets: int = 64,
) -> DataFrame:
    """Exact 1-based position ``k`` and group size ``n`` of each row.

    Rows are ordered by ``order`` then ``tiebreak`` inside each ``group``.
    Instead of one window per group (a prompt could be a third of the
    corpus), rows are cut into (group, order value, tiebreak range) buckets;
    a small count table gives each bucket's offset, and a window numbers the
    rows inside each bucket.
    """
    with_bucket = graded.withColumn("_bounds", _bucket_bounds(graded, tiebreak, n_buckets)).withColumn(
        "_bucket", _bucket_index(F.col(tiebreak).cast("double"), F.col("_bounds"))
    ).drop("_bounds")
    counts = with_bucket.groupBy(group, order, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w_run = Window.partitionBy(group).orderBy(order, "_bucket")
    offsets = counts.select(
        group,
        order,
        "_bucket",
        (F.sum("_cnt").over(w_run.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(group)).alias("_n"),
    ).fillna(0, subset=["_offset"])
    numbered = with_bucket.join(offsets, [group, order, "_bucket"]).withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(group, order, "_bucket").orderBy(tiebreak)),
    )
    return numbered.withColumn("k", F.col("_offset") + F.col("_rn")).withColumn(
        "n", F.col("_n")
    ).drop("_bucket", "_offset", "_rn", "_n")


def rank_group_expr(k, n):
    """Right-closed fifth of the rank k / n, as text '0'..'4'."""
    return F.floor((F.lit(5) * k - F.lit(1)) / n).cast("int").cast("string")


def percentile_rank(graded: DataFrame, n_buckets: int = 64) -> DataFrame:
    """rank = k / n, ties in grade ordered by essay id."""
    pos = prompt_positions(graded, n_buckets=n_buckets)
    return pos.select("essay_id", "essay_set", (F.col("k") / F.col("n")).alias("rank"))


def rank_groups(graded: DataFrame, n_buckets: int = 64) -> DataFrame:
    pos = prompt_positions(graded, n_buckets=n_buckets)
    return pos.select("essay_id", "essay_set", rank_group_expr(F.col("k"), F.col("n")).alias("rank_group"))


def split_hash(seed: int = 42, key: str = "essay_id"):
    """First 8 hex digits of md5('<seed>:<id>') read as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_positions(rows: DataFrame, group: str = "essay_set", seed: int = 42, bucket_bits: int = 12) -> DataFrame:
    """Adds ``position``: the 1-based place of each row of a group in the order of (split hash, essay id).

    The hash's top bits cut each group into balanced buckets, whose counts give
    every bucket's offset; a window orders rows only inside a bucket.
    """
    hashed = rows.withColumn("_h", split_hash(seed)).withColumn("_hb", F.shiftright(F.col("_h"), 32 - bucket_bits))
    before = Window.partitionBy(group).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2**bucket_bits rows per group.
    offsets = hashed.groupBy(group, "_hb").agg(F.count(F.lit(1)).alias("_cnt")).select(
        group, "_hb", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_hb").orderBy("_h", "essay_id"))
    return hashed.join(offsets, [group, "_hb"]).withColumn("position", F.col("_off") + inside).drop("_h", "_hb", "_off")


def train_flags(
    graded: DataFrame, fraction: float = 0.7, seed: int = 42, bucket_bits: int = 12
) -> DataFrame:
    """Adds ``is_train``: the round-half-even(fraction * N) rows with the smallest (hash, id).

    The sample's size is exactly ``fraction`` of the rows, rounded half to even.
    The hash is uniform, so its top bits cut the rows into balanced buckets;
    a count per bucket (a table of at most 2**bucket_bits rows) gives each
    bucket's offset, and a window orders rows only inside a bucket.
    """
    shift = 32 - bucket_bits
    hashed = graded.withColumn("_h", split_hash(seed)).withColumn(
        "_hb", F.shiftright(F.col("_h"), shift)
    )
    counts = hashed.groupBy("_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    w_all = Window.orderBy("_hb")
    # The count table has at most 2**bucket_bits rows, so this single-partition
    # window and the broadcast below are bounded.
    offsets = counts.select(
        "_hb",
        F.coalesce(F.sum("_cnt").over(w_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.bround(F.lit(Decimal(str(fraction))) * F.sum("_cnt").over(Window.partitionBy()).cast("decimal(18,0)"), 0).alias("_r"),
    )
    numbered = hashed.join(F.broadcast(offsets), "_hb").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_hb").orderBy("_h", "essay_id"))
    )
    return numbered.withColumn("is_train", (F.col("_off") + F.col("_rn")) <= F.col("_r")).drop(
        "_h", "_hb", "_off", "_r", "_rn"
    )


def train_split(graded: DataFrame, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    flagged = train_flags(graded.select("essay_id", "essay_set"), fraction, seed)
    return flagged.filter("is_train").select("essay_id", "essay_set")


def holdout_split(graded: DataFrame, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Graded essays not in the training sample (an anti-join of the sample)."""
    base = graded.select("essay_id", "essay_set")
    return base.join(train_split(graded, fraction, seed), "essay_id", "left_anti")


def prepare_labels(
    graded: DataFrame, fraction: float = 0.7, seed: int = 42, n_buckets: int = 64
) -> DataFrame:
    """Per graded essay: z-score, percentile rank, rank group and train/test split."""
    scored = normalize_scores(graded)
    pos = prompt_positions(scored, n_buckets=n_buckets)
    flagged = train_flags(pos, fraction, seed)
    return flagged.select(
        "essay_id",
        "essay_set",
        "score",
        (F.col("k") / F.col("n")).alias("rank"),
        rank_group_expr(F.col("k"), F.col("n")).alias("rank_group"),
        F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
