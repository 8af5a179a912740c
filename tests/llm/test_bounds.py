"""Steps of the text operators whose size must not follow the number of files or of rare passages."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm import documents, language_id, masked_lm, prefix_join


def test_networks_trained_at_once_follow_the_cores(spark):
    docs = spark.range(0, 500, 1, 300).selectExpr("cast(id as string) as text")
    texts = masked_lm.training_texts(docs)
    assert texts.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert texts.distinct().count() == 500


def test_networks_trained_at_once_follow_the_corpus(spark):
    docs = spark.range(0, 500, 1, 300).selectExpr("cast(id as string) as text")
    few = masked_lm.training_texts(docs, masked=2 * masked_lm.COPY_PLACES)
    assert few.rdd.getNumPartitions() == 3
    assert few.distinct().count() == 500


def test_only_marked_shingles_become_postings(spark):
    values = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 300, np.int64).tolist()
    rows = [(7, 120, values[:120]), (8, 0, []), (9, 180, values[120:])]
    groups = spark.createDataFrame(rows, "group long, size int, prefix array<long>").coalesce(1)
    marked = prefix_join.marks(spark.createDataFrame([(v,) for v in values[::3]], "shingle long"))
    found = {tuple(r) for r in prefix_join.marked_postings(groups, marked).collect()}
    assert found == {(g, n, p, v) for g, n, prefix in rows for p, v in enumerate(prefix) if v in values[::3]}


def test_batches_of_texts_are_bounded(spark):
    kept = spark.conf.get(documents.BATCH_BYTES)
    try:
        spark.conf.set(documents.BATCH_BYTES, "256m")
        documents.bound_batches(spark)
        assert spark.conf.get(documents.BATCH_BYTES) == f"{documents.SLICE_BYTES}b"
    finally:
        spark.conf.set(documents.BATCH_BYTES, kept)


def test_each_text_is_judged_once(spark, odd_documents):
    kept = language_id.keep_identified(documents.read_documents(spark, odd_documents))
    kept.collect()
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
