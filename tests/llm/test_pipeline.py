"""The corpus pipeline from end to end, and what each stage may change."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from gradewell.llm.pii import fixed_formats


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unnamed = docs.orderBy("doc_id").limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.unionByName(unnamed).checkpoint()
    before = {r.doc_id: r.text for r in docs.collect()}
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == names
        after = {r.doc_id: r.text for r in docs.collect()}
        assert after.keys() <= before.keys()
        assert None in after
        if name == "language":
            assert len(after) == len(before)
        if name in ("language", "near duplicates"):
            assert all(before[i] == t for i, t in after.items())
        if name == "personal data":
            assert after.keys() == before.keys()
            assert not any(fixed_formats(t) for t in after.values())
            assert sum(before[i] != t for i, t in after.items()) == sum(bool(fixed_formats(t)) for t in before.values())
        before = after


def test_run_packs_every_document(spark, small_folder):
    pieces = corpus_pipeline.run(spark, small_folder).collect()
    assert len({r.doc_id for r in pieces}) > 100
    assert all(len(r.ids) == r.length for r in pieces)
