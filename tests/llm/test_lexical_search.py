"""Ranked search against a plain scoring of every document."""

import collections
import math
import random
import re

import numpy as np
import pytest

from ledgerloom.llm import lexical_search
from ledgerloom.llm.lexical_search import best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, queries, k):
    held = {i: terms(text) for i, text in docs}
    length = {i: own.total() for i, own in held.items()}
    documents, total = sum(n > 0 for n in length.values()), sum(length.values())
    frequency = collections.Counter(t for own in held.values() for t in own)
    found = set()
    for query, text in queries:
        score = collections.Counter()
        for term, repeats in terms(text).items():
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[term] + 1)))
            for i, own in held.items():
                norm = 25 + 75 * length[i] * documents // max(total, 1)
                score[i] += repeats * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * norm))
        best = sorted(((i, s) for i, s in score.items() if s > 0), key=lambda p: (-p[1], p[0]))[:k]
        found |= {(query, rank, i, s) for rank, (i, s) in enumerate(best, 1)}
    return found


def made_up_texts(number, seed=3):
    """Texts of random words, some much more common than others, with repeats, nulls and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Élan", "漢字"]
    texts = [" ".join(words[min(int(rng.expovariate(0.12)), 61)] for _ in range(rng.randrange(1, 40))) for _ in range(number)]
    return [*texts, *texts[:20], None, "", " ,. ", "w3 " * 5000 + "w50"]


@pytest.mark.parametrize("query_bytes", [200, 1 << 20])
def test_search_matches_plain_scoring(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs = list(enumerate(made_up_texts(300)))
    queries = [(7, "w1 W2, w40!"), (8, "w0 w0 w0 w3 w58"), (9, None), (10, "unknown"), (11, "ÉLAN Élan 漢字 w5"), (12, "w50")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(queries, "item_id int, text string"), k=5)
    assert {tuple(r) for r in got.collect()} == plain_search(docs, queries, 5)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search(none, some, id_col="doc_id").count() == 0
    assert search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_reading_stops_before_the_lists_end():
    """A rare term settles the two best documents, so most of the common term's list stays unread."""
    common = np.arange(100_000)
    impacts = np.concatenate([np.sort(np.random.default_rng(1).integers(1, 1000, 100_000))[::-1], [900, 800]])
    members = np.concatenate([common, [3, 5]])
    starts, ends = np.array([0, 100_000]), np.array([100_000, 100_002])
    rows, scores = best_documents(starts, ends, np.array([1, 1000]), members, impacts, 100_000, 2)
    assert dict(zip(rows.tolist(), scores.tolist())) == {3: 900_000 + impacts[3], 5: 800_000 + impacts[5]}
    read = impacts.copy()
    read[5000:100_000] = -10**9  # entries that a full scan would trip over
    assert (best_documents(starts, ends, np.array([1, 1000]), members, read, 100_000, 2)[1] == scores).all()
