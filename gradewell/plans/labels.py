"""Jobs that read the raw corpus and produce current rows, labels and exploration tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame.  Beside each job sits the DuckDB SQL that states the same result
over the same tables; the tests compare the two.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.operators import explore, labels
from gradewell.session import checkpoint_root
from gradewell.sources.merged import MergedTable
from gradewell.sources.stages import stored_stage
from gradewell.sources.tables import ESSAY_SCHEMA, Tables

# Latest delivery per essay: the building block of the oracle SQL below.
CURRENT_ESSAYS_SQL = """
SELECT essay_id, essay_set, essay, rater1_domain1, rater2_domain1, rater3_domain1,
       domain1_score, domain2_score, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) AS rn
      FROM essay_texts)
WHERE rn = 1
"""

GRADED_SQL = f"""
SELECT * FROM ({CURRENT_ESSAYS_SQL}) c
WHERE essay_set BETWEEN 1 AND 8 AND domain1_score IS NOT NULL
"""


LABEL_COLUMNS = ["essay_set", "domain1_score"]


def read_current(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows, keeping only ``columns`` (plus key and version) when given.

    Rows sharing essay id and delivery time are identical, so narrowing the
    columns before the merge gives the same rows; it keeps the essay text
    out of the shuffle when a job does not need it, and lets the scan read
    only those columns.
    """
    essays = Tables(spark, folder).essay_texts
    if columns is not None:
        keep = ["essay_id", *[c for c in columns if c not in ("essay_id", "received_at")], "received_at"]
        essays = essays.select(*keep)
    return labels.current_essays(essays)


def read_graded(spark: SparkSession, folder: str, columns: list[str] | None = LABEL_COLUMNS) -> DataFrame:
    return labels.graded_essays(read_current(spark, folder, columns))


def read_labels(spark: SparkSession, folder: str, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """The stored labels table: essay_id, essay_set, domain1_score, score, rank, rank_group, split.

    Built once per version of the corpus and reused by every job that needs
    labels.  The narrow graded rows are checkpointed first, so the several
    passes over them (grade statistics, quantile buckets, split buckets) read
    that small checkpoint instead of re-merging the corpus each time.
    """

    def build():
        checkpoint_root(spark)
        base = read_graded(spark, folder).select("essay_id", "essay_set", "domain1_score").checkpoint()
        lab = labels.prepare_labels(base, fraction, seed)
        return lab.join(base, ["essay_id", "essay_set"])

    inputs = [os.path.join(folder, "essay_texts.parquet")]
    return stored_stage(spark, "labels", build, {"fraction": fraction, "seed": seed, "version": 1}, inputs)


def current_essays(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of current essays: one row per essay, the newest delivery winning whole.

    Files added to the corpus since the last call are merged into it; files
    merged before are not read again.
    """
    return current_essays_table(spark, os.path.join(folder, "essay_texts.parquet")).refresh()


def current_essays_table(spark: SparkSession, source: str) -> MergedTable:
    """The stored current rows of the delivery files at ``source``."""

    def read(paths: list[str]) -> DataFrame:
        return spark.read.schema(ESSAY_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)

    root = f"{checkpoint_root(spark).rstrip('/')}/merged/essays/{hashlib.sha256(source.encode()).hexdigest()[:24]}"
    return MergedTable(spark, root, source, read, labels.current_essays, "essay_id", "received_at")


def drop_unscored(spark: SparkSession, folder: str) -> DataFrame:
    """Current essays that carry a grade, any prompt."""
    return labels.drop_unscored(read_current(spark, folder))


DROP_UNSCORED_SQL = f"SELECT * FROM ({CURRENT_ESSAYS_SQL}) c WHERE domain1_score IS NOT NULL"


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-prompt z-score of each graded essay."""
    return read_labels(spark, folder).select("essay_id", "essay_set", "domain1_score", "score")


NORMALIZE_SCORES_SQL = f"""
WITH g AS ({GRADED_SQL}),
s AS (SELECT essay_set, avg(domain1_score) AS m, stddev_samp(domain1_score) AS sd FROM g GROUP BY 1)
SELECT essay_id, essay_set, domain1_score,
       CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (domain1_score - m) / sd END AS score
FROM g JOIN s USING (essay_set)
"""

POSITIONS_SQL = f"""
SELECT essay_id, essay_set, domain1_score,
       row_number() OVER (PARTITION BY essay_set ORDER BY domain1_score, essay_id) AS k,
       count(*) OVER (PARTITION BY essay_set) AS n
FROM ({GRADED_SQL}) g
"""


def percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """k / n within the prompt, ordered by grade then essay id."""
    return read_labels(spark, folder).select("essay_id", "essay_set", "rank")


PERCENTILE_RANK_SQL = f"SELECT essay_id, essay_set, k / n AS rank FROM ({POSITIONS_SQL}) p"


def rank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed fifths of the percentile rank."""
    return read_labels(spark, folder).select("essay_id", "essay_set", "rank_group")


RANK_GROUPS_SQL = f"""
SELECT essay_id, essay_set, CAST(CAST(floor((5 * k - 1) / n) AS INTEGER) AS VARCHAR) AS rank_group
FROM ({POSITIONS_SQL}) p
"""

SPLIT_SQL = f"""
WITH g AS ({GRADED_SQL}),
h AS (SELECT essay_id, essay_set,
             CAST(('0x' || substr(md5('42:' || CAST(essay_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
      FROM g),
o AS (SELECT *, row_number() OVER (ORDER BY h, essay_id) AS pos, count(*) OVER () AS total FROM h)
SELECT essay_id, essay_set,
       CASE WHEN pos <= round_even(0.7 * total, 0) THEN 'train' ELSE 'test' END AS split
FROM o
"""


def train_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 70 percent training sample, pooled over prompts."""
    return read_labels(spark, folder).filter("split = 'train'").select("essay_id", "essay_set")


TRAIN_SPLIT_SQL = f"SELECT essay_id, essay_set FROM ({SPLIT_SQL}) s WHERE split = 'train'"


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Graded essays outside the training sample."""
    return read_labels(spark, folder).filter("split = 'test'").select("essay_id", "essay_set")


HOLDOUT_SPLIT_SQL = f"SELECT essay_id, essay_set FROM ({SPLIT_SQL}) s WHERE split = 'test'"


def prepare_labels(spark: SparkSession, folder: str) -> DataFrame:
    """z-score, rank, rank group and split of every graded essay."""
    return read_labels(spark, folder).select("essay_id", "essay_set", "score", "rank", "rank_group", "split")


PREPARE_LABELS_SQL = f"""
WITH z AS ({NORMALIZE_SCORES_SQL}), p AS ({POSITIONS_SQL}), s AS ({SPLIT_SQL})
SELECT z.essay_id, z.essay_set, z.score, p.k / p.n AS rank,
       CAST(CAST(floor((5 * p.k - 1) / p.n) AS INTEGER) AS VARCHAR) AS rank_group, s.split
FROM z JOIN p USING (essay_id) JOIN s USING (essay_id)
"""


def _cross_sql(value: str, alias: str, where: str = "") -> str:
    return f"""
WITH l AS ({PREPARE_LABELS_SQL})
SELECT CASE WHEN grouping(essay_set) = 1 THEN 'All' ELSE CAST(essay_set AS VARCHAR) END AS essay_set,
       CASE WHEN grouping(rank_group) = 1 THEN 'All' ELSE rank_group END AS rank_group,
       {value} AS {alias}
FROM l {where}
GROUP BY CUBE (essay_set, rank_group)
"""


def quintile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Essays per prompt and rank group, with margins."""
    return explore.quintile_counts(read_labels(spark, folder))


QUINTILE_COUNTS_SQL = _cross_sql("count(*)", "n")


def quintile_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean z-score per prompt and rank group, with margins over essays."""
    return explore.quintile_means(read_labels(spark, folder))


QUINTILE_MEANS_SQL = _cross_sql("avg(score)", "mean_score")


def quintile_counts_train(spark: SparkSession, folder: str) -> DataFrame:
    """The cross count restricted to the training split."""
    return explore.quintile_counts(read_labels(spark, folder).filter("split = 'train'"))


QUINTILE_COUNTS_TRAIN_SQL = _cross_sql("count(*)", "n", "WHERE split = 'train'")


def normalization_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean and deviation of the z-scores, three decimals."""
    return explore.normalization_check(read_labels(spark, folder))


NORMALIZATION_CHECK_SQL = f"""
WITH l AS ({PREPARE_LABELS_SQL})
SELECT round(avg(score), 3) + 0.0 AS mean_score, round(stddev_samp(score), 3) + 0.0 AS std_score FROM l
"""


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every raw column."""
    return explore.profile_columns(Tables(spark, folder).essay_texts)


PROFILE_COLUMNS_SQL = """
WITH c AS (SELECT count(*) AS n_rows, count(essay_id) AS c0, count(essay_set) AS c1, count(essay) AS c2,
                  count(rater1_domain1) AS c3, count(rater2_domain1) AS c4, count(rater3_domain1) AS c5,
                  count(domain1_score) AS c6, count(domain2_score) AS c7, count(received_at) AS c8
           FROM essay_texts)
SELECT column_name, data_type, non_null, n_rows FROM (
  SELECT 0 AS pos, 'essay_id' AS column_name, 'bigint' AS data_type, c0 AS non_null, n_rows FROM c
  UNION ALL SELECT 1, 'essay_set', 'int', c1, n_rows FROM c
  UNION ALL SELECT 2, 'essay', 'string', c2, n_rows FROM c
  UNION ALL SELECT 3, 'rater1_domain1', 'int', c3, n_rows FROM c
  UNION ALL SELECT 4, 'rater2_domain1', 'int', c4, n_rows FROM c
  UNION ALL SELECT 5, 'rater3_domain1', 'int', c5, n_rows FROM c
  UNION ALL SELECT 6, 'domain1_score', 'int', c6, n_rows FROM c
  UNION ALL SELECT 7, 'domain2_score', 'int', c7, n_rows FROM c
  UNION ALL SELECT 8, 'received_at', 'timestamp', c8, n_rows FROM c
) ORDER BY pos
"""


def count_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Current essays with text per prompt."""
    return explore.count_by_prompt(read_current(spark, folder, ["essay_set", "essay"]))


COUNT_BY_PROMPT_SQL = f"""
SELECT essay_set, count(essay) AS n_essays FROM ({CURRENT_ESSAYS_SQL}) c GROUP BY 1 ORDER BY 1
"""


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Grade statistics per prompt, the mean and deviation also as short text."""
    return explore.score_distribution(read_current(spark, folder, LABEL_COLUMNS))


SCORE_DISTRIBUTION_SQL = f"""
WITH a AS (
  SELECT essay_set, min(domain1_score) AS min_score, max(domain1_score) AS max_score,
         count(domain1_score) AS n_scores, count(DISTINCT domain1_score) AS n_distinct,
         avg(domain1_score) AS mean_score, stddev_samp(domain1_score) AS stddev_score
  FROM ({CURRENT_ESSAYS_SQL}) c GROUP BY 1)
SELECT *,
  CASE WHEN mean_score IS NULL THEN NULL
       ELSE regexp_replace(regexp_replace(printf('%.2f', mean_score), '0+$', ''), '\\.$', '') END AS mean_text,
  CASE WHEN stddev_score IS NULL THEN NULL
       ELSE regexp_replace(regexp_replace(printf('%.2f', stddev_score), '0+$', ''), '\\.$', '') END AS stddev_text
FROM a ORDER BY essay_set
"""


def select_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Raw texts of prompt-1 essays graded above 10."""
    return labels.select_exemplars(read_current(spark, folder, ["essay_set", "domain1_score", "essay"]))


SELECT_EXEMPLARS_SQL = f"""
SELECT essay_id, essay FROM ({CURRENT_ESSAYS_SQL}) c
WHERE essay_set = 1 AND domain1_score > 10 AND essay IS NOT NULL
"""


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate grade quintile cuts per prompt (rank error 0.01), from quantile sketches."""
    from gradewell.operators.approx import score_quantiles

    return score_quantiles(read_graded(spark, folder))


def approx_rank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentile rank (within 0.01) and its fifth, without sorting prompts."""
    from gradewell.operators.approx import approx_ranks

    return approx_ranks(read_graded(spark, folder))


def read_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows that were delivered but not used, all columns unchanged, with their ``outcome``."""

    def build():
        return labels.left_out_deliveries(Tables(spark, folder).essay_texts)

    return stored_stage(spark, "left_out_deliveries", build, {"version": 1}, [os.path.join(folder, "essay_texts.parquet")])


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every delivered row by prompt: used for modelling, or left out and why."""
    left_out = read_left_out(spark, folder).groupBy("essay_set", "outcome").agg(F.count(F.lit(1)).alias("n"))
    delivered = Tables(spark, folder).essay_texts.groupBy("essay_set").agg(F.count(F.lit(1)).alias("n"))
    # What isn't left out is used.
    both = left_out.select("essay_set", (-F.col("n")).alias("n")).unionByName(delivered)
    used = both.groupBy("essay_set").agg(F.sum("n").alias("n")).filter("n > 0")
    return left_out.unionByName(used.withColumn("outcome", F.lit("used")))


RECONCILE_DELIVERIES_SQL = """
WITH r AS (SELECT *, max(received_at) OVER (PARTITION BY essay_id) AS latest,
                  row_number() OVER (PARTITION BY essay_id, received_at) AS copy
           FROM essay_texts)
SELECT essay_set,
       CASE WHEN received_at IS DISTINCT FROM latest THEN 'superseded'
            WHEN copy > 1 THEN 'repeat'
            WHEN essay_set IS NULL OR essay_set NOT BETWEEN 1 AND 8 THEN 'unknown_prompt'
            WHEN domain1_score IS NULL THEN 'ungraded'
            ELSE 'used' END AS outcome,
       count(*) AS n
FROM r GROUP BY 1, 2
"""
