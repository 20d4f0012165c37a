"""Essays filed under the wrong prompt, found by their words before the wrong model grades them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.operators import tokens
from gradewell.operators.joins import lookup_join
from gradewell.operators.labels import PROMPTS
from gradewell.plans.features import corrected_pending
from gradewell.plans.labels import read_current
from gradewell.plans.text import read_corrected_corpus
from gradewell.session import checkpoint_root
from gradewell.sources.tables import Tables


def word_fits(graded: DataFrame) -> tuple[list[int], DataFrame]:
    """The prompts of ``graded`` (essay_set, tokens), and per token its log probability in each of them.

    Every count is raised by one, so that a word new to a prompt doesn't rule it out.
    """
    checkpoint_root(graded.sparkSession)
    # Counting takes a pass over all texts, and everything below reads the counts.  A prompt without words keeps a row.
    words = graded.select("essay_set", F.explode_outer("tokens").alias("token")).groupBy("essay_set", "token").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    prompts = sorted(r[0] for r in words.select("essay_set").distinct().collect())
    in_prompt = (F.sum(F.when(F.col("essay_set") == s, F.col("n")).otherwise(0)).alias(f"n_{s}") for s in prompts)
    counts = words.where("token IS NOT NULL").groupBy("token").agg(*in_prompt)
    # One number per prompt and the size of the vocabulary.
    totals = counts.agg(F.count(F.lit(1)).alias("v"), *(F.coalesce(F.sum(f"n_{s}"), F.lit(0)).alias(f"n_{s}") for s in prompts)).first()
    logs = [F.log((F.col(f"n_{s}") + 1) / F.lit(float(max(totals[f"n_{s}"] + totals["v"], 1)))) for s in prompts]
    return prompts, counts.select("token", F.array(*logs).alias("logs"))


def likely_prompts(essays: DataFrame, prompts: list[int], fits: DataFrame) -> DataFrame:
    """(essay_id, likely_set, lead) of each essay (essay_id, tokens) with a known word.

    ``lead`` is the log likelihood that the likeliest prompt is ahead of the
    next; null with a single prompt.  The lowest prompt wins a tie.
    """
    words = essays.select("essay_id", F.explode("tokens").alias("token")).groupBy("essay_id", "token").agg(F.count(F.lit(1)).alias("times"))
    known = lookup_join(words, fits, "token", "inner", salt_by=F.xxhash64("essay_id"))
    summed = known.groupBy("essay_id").agg(F.array(*(F.sum(F.col("times") * F.col("logs")[i]) for i in range(len(prompts)))).alias("fits"))
    by_fit = F.reverse(F.array_sort(F.arrays_zip("fits", F.array(*(F.lit(-s) for s in prompts)).alias("prompt"))))
    ranked = summed.select("essay_id", by_fit.alias("ranked"))
    best, following = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    return ranked.select("essay_id", (-best["prompt"]).alias("likely_set"), (best["fits"] - following["fits"]).alias("lead"))


def find_misfiled_essays(spark: SparkSession, folder: str) -> DataFrame:
    """The prompt that each waiting essay's words fit best, and that of corpus essays with an unknown prompt.

    The words of graded essays alone are counted.  Essays without a known word get no suggestion.
    """
    t = Tables(spark, folder)
    corpus = read_corrected_corpus(spark, folder)
    prompts, fits = word_fits(tokens.prepare_tokens(corpus, t.lemma_forms, t.stop_words, others=("essay_set",)).select("essay_set", "tokens"))
    columns = ["essay_id", "essay_set", "essay"]
    known_prompt = F.coalesce(F.col("essay_set").isin(PROMPTS), F.lit(False))
    # Few essays have an unknown prompt, but finding them merges all deliveries.
    unknown = read_current(spark, folder, columns).select(columns).filter(~known_prompt).checkpoint()
    judged = {"pending": t.pending_essays.select(columns), "corpus": unknown}
    found = []
    for source, essays in judged.items():
        texts = tokens.prepare_tokens(corrected_pending(spark, folder, essays), t.lemma_forms, t.stop_words)
        likely = essays.select("essay_id", "essay_set").join(likely_prompts(texts, prompts, fits), "essay_id", "left")
        misfiled = F.when(F.col("likely_set").isNotNull(), ~F.col("likely_set").eqNullSafe(F.col("essay_set")))
        found.append(likely.select(F.lit(source).alias("source"), "essay_id", "essay_set", "likely_set", "lead", misfiled.alias("misfiled")))
    return found[0].unionByName(found[1])
