"""Scores from labelled examples: the search against all entries, and accuracy on rows kept back."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.nearest_examples import BLOCK, Examples, learn, nearest, score

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: two words, one of them in capitals, occur in the labelled kind only; odd texts at the end."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [WORDS[int(rng.random() ** 2 * 400)] for _ in range(rng.randrange(5, 60))]
        if i % 6 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["dreck", "MÜLL"]))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(600, None, 0), (601, "", 0), (602, "w1 " * 20000 + "dreck", 1), (603, "w7", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3).cache()


def test_rows_kept_back_are_told_apart(labelled):
    docs = labelled.withColumn("score", F.lit("own")).withColumn("evidence", F.lit(0))
    found = score(docs, learn(docs, labelled.filter("doc_id % 5 <> 0")), names=("chance", "reasons"))
    assert found.columns == ["doc_id", "toxic", "score", "evidence", "chance", "reasons"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == 604
    assert all((r["chance"] >= 0.5) == bool(r["toxic"]) for r in rows.values())
    assert rows[600]["chance"] == rows[601]["chance"] == rows[603]["chance"] < 0.1
    assert all(e["toxic"] == e["examples"] for e in rows[30]["reasons"]) and rows[30]["reasons"]


def test_copies_of_one_text_do_not_choose_the_terms(spark, labelled):
    text = " ".join(f"copied{i}" for i in range(80))
    copies = spark.range(1000, 1300).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{text} "), "id").alias("text"), F.lit(1).alias("toxic"))
    docs = labelled.union(copies)
    terms = learn(docs, docs).terms
    assert len(terms) < 10


def test_without_labels_all_scores_are_zero(spark, labelled):
    found = score(labelled, learn(labelled, labelled.limit(0)))
    assert {r["score"] for r in found.collect()} == {0.0}
    none = labelled.limit(0)
    assert score(none, learn(none, none)).count() == 0


def test_blocks_give_the_nearest_of_all_entries():
    rng = np.random.default_rng(2)
    entries, queries = (np.where(rng.random((n, 40)) < 0.1, rng.random((n, 40)), 0).astype(np.float32) for n in (BLOCK * 9, 200))
    known = Examples(*[None] * 2, entries, *[None] * 3, entries.reshape(-1, BLOCK, 40).max(1), 0.0, 0.0)
    _, likeness = nearest(queries, known, 7)
    assert np.allclose(likeness, np.sort(queries @ entries.T, axis=1)[:, ::-1][:, :7], atol=1e-5)
