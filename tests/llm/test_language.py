"""Language proportions: held-out accuracy, mixed texts and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gradewell.llm.language import _mixture, document_languages, fit_languages, identify_languages


def test_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert len(rows) > 100
    assert right / len(rows) >= 0.98


def test_mixed_and_odd_texts(spark, folder, invented_texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    languages, model = fit_languages(docs)
    halves = docs.where("lang IN ('de', 'es') AND length(text) > 2000").groupBy("lang").agg(F.min_by("text", "doc_id").alias("t"))
    mixed = " ".join(r.t[:1500].rsplit(" ", 1)[0] for r in halves.collect())
    texts = [*invented_texts, mixed, "12 34 !?", "漢"]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("score", F.lit("clash"))
    got = {r.n: r for r in identify_languages(table, languages, model).collect()}
    assert len(got) == len(texts)
    shares = got[len(invented_texts)].lang_shares
    assert set(shares) == {"de", "es"} and min(shares.values()) > 0.35
    for n, t in enumerate(texts):
        assert (got[n].lang_pred == "und") == (not any(c.isalpha() for c in t or ""))
        assert 0 <= got[n].score <= 1
    assert identify_languages(table.limit(0), languages, model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    languages, model = fit_languages(docs)
    assert languages == []
    assert {r.lang_pred for r in identify_languages(docs, languages, model).collect()} == {"und"}


def test_proportions_settle():
    """Made-up likelihoods, clear and nearly equal ones, against expectation-maximisation over many rounds."""
    rng = np.random.default_rng(2)
    sizes = np.array([40, 0, 300, 1, 80])
    bounds, rows = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(5), sizes)
    likely = np.exp(rng.normal(size=(sizes.sum(), 3)) * np.array([3.0, 1, 0.3, 1, 0.6])[rows][:, None])
    allowed = np.ones((5, 3))
    allowed[4, 1] = 0
    got, _ = _mixture(likely, rows, bounds, allowed)
    for i in np.flatnonzero(sizes):
        share = allowed[i] / allowed[i].sum()
        for _ in range(5000):
            joint = likely[rows == i] * share
            share = (joint / joint.sum(1, keepdims=True)).mean(0)
        assert np.abs(got[i] - share).max() < 0.05
    assert np.allclose(got.sum(1), 1)
