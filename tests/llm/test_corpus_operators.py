"""Operators that compare, mix and order documents, and the pipeline."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import prefix_join, shuffled_shards, source_mixing, stream_dedup
from ledgerloom.llm.documents import read_documents
from ledgerloom.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_copies_match_a_plain_grouping(spark, odd_documents, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {(i, max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own}
    assert {tuple(r) for r in stream_dedup.duplicate_documents(spark, odd_documents).collect()} == want


def test_texts_that_share_a_digest_stay_apart(spark, odd_documents, texts):
    weak = stream_dedup.deduplicate(read_documents(spark, odd_documents),
                                    lambda text: F.substring(stream_dedup.sha256(text), 1, 0))
    keep = {r["place"]["doc_id"]: r["keep"]["doc_id"] for r in weak.collect()}
    assert keep == {i: max(j for j in texts if texts[j] == texts[i]) for i in texts}


def test_state_outlives_a_delivery(spark, odd_documents, tmp_path):
    docs = read_documents(spark, odd_documents)
    for delivery in (docs.filter("doc_id < 8"), docs.filter("doc_id >= 8")):
        stream_dedup.land(delivery, f"{tmp_path}/inbox")
        stream_dedup.update_groups(spark, f"{tmp_path}/inbox", f"{tmp_path}/groups", f"{tmp_path}/state", files_at_once=1)
    groups = {r["place"]["doc_id"]: r["n"] for r in stream_dedup.read_groups(spark, f"{tmp_path}/groups").collect()}
    assert groups[8] == 2 and 7 not in groups


def brute_components(texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {(i, len(sets[i]), least[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, odd_documents, texts):
    assert {tuple(r) for r in prefix_join.near_duplicate_documents(spark, odd_documents).collect()} == brute_components(texts)


def test_near_duplicates_of_a_corpus(spark, sf_tiny):
    texts = {r["doc_id"]: r["text"] or "" for r in read_documents(spark, sf_tiny).collect()}
    assert {tuple(r) for r in prefix_join.near_duplicate_documents(spark, sf_tiny).collect()} == brute_components(texts)


def test_members_of_a_group_meet_without_their_leader(spark):
    """Two similar texts often agree in their first shingles with a text of a smaller id that is like neither.

    The words are random, so each family has another order of shingles; every other
    family also shares a shingle with a text outside it.
    """
    rng, texts = random.Random(1), {}
    for family in range(40):
        w = [f"{rng.getrandbits(40):x}" for _ in range(30)]
        members = [w[:11] + w[13:15], w[:13], w[:12] + w[15:16], w[3:8] + w[16:24]]
        for words in members[:3 + family % 2]:
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in prefix_join.near_duplicates(docs).collect()} == brute_components(texts)


@pytest.mark.parametrize("words", [200, 1500])
def test_texts_that_share_a_passage_are_not_compared(spark, monkeypatch, words):
    """Made-up texts: three at a time share a third of their words; one in each three has a near copy."""
    rng, texts, compared = random.Random(2), {}, []
    for _ in range(10):
        passage = [f"{rng.getrandbits(40):x}" for _ in range(words // 3)]
        for _ in range(3):
            texts[len(texts)] = " ".join(passage + [f"{rng.getrandbits(40):x}" for _ in range(words - len(passage))])
        texts[len(texts)] = texts[len(texts) - 1] + " and one more"
    verify = prefix_join.verify

    def counted(pairs, docs):
        compared.append(pairs.count())
        return verify(pairs, docs)

    monkeypatch.setattr(prefix_join, "verify", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in prefix_join.near_duplicates(docs).collect()} == brute_components(texts)
    assert sum(compared) == 10


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r["component"] for r in connected_components(links).filter("id < 50").collect()} == {0}


def test_mix_meets_its_targets(spark, sf_small):
    rows = source_mixing.mixed_documents(spark, sf_small).collect()
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * sum(r["size"] for r in rows)) < 1
    assert all(t <= 2 * s + 1e-6 for s, t in targets) and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) / sum(t for _, t in targets) - 1) < 0.1


def test_each_source_of_few_documents_comes_near_its_target(spark, sf_small):
    taken = {}
    for r in source_mixing.mixed_documents(spark, sf_small).collect():
        source = r["source_size"], r["target"]
        taken[source] = taken.get(source, 0) + r["taken"]
    assert len(taken) > 10
    assert all(abs(words - target) <= 0.05 * target for (_, target), words in taken.items())


def test_weights_follow_source_order_with_null_last(spark):
    made = spark.createDataFrame([(None, 5), ("b", 5), ("a", 5), ("B", 5)], "source string, source_size long")
    found = {r["source"]: r["weight"] for r in source_mixing.cyclic_weights(made, (3.0, 1.0, 2.0)).collect()}
    assert found == {"B": 3.0, "a": 1.0, "b": 2.0, None: 3.0}


def test_mixed_rows_keep_their_columns(spark, odd_documents):
    docs = read_documents(spark, odd_documents).withColumn("size", F.lit("mine")).withColumn("copies", F.lit(7))
    mixed = source_mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and {r["size"] for r in mixed.collect()} == {"mine"}


def test_shards_are_exact(spark, odd_documents, texts):
    rows = shuffled_shards.sharded_documents(spark, odd_documents).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    made = shuffled_shards.shuffle_into_shards(spark.range(1000).repartition(7), 6, slots_at_once=40).collect()
    slots = collections.defaultdict(list)
    for r in made:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [166, 166, 167, 167, 167, 167]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_the_documents_themselves(spark, odd_documents):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    dealt = shuffled_shards.sharded_documents(spark, odd_documents).select(*columns)
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, read_documents(spark, odd_documents).select(*columns).collect()))


def test_shards_keep_columns_of_any_name(spark):
    names = ["place", "_place", "_chance", "_block", "_row", "_begin", "part", "n"]
    made = spark.range(50).select("id", *(F.col("id").alias(n) for n in names), F.lit("old").alias("shard"))
    dealt = shuffled_shards.shuffle_into_shards(made, 3)
    assert dealt.columns == ["id", *names, "shard", "slot"]
    rows = dealt.collect()
    assert sorted(r["id"] for r in rows) == list(range(50)) and all(r[n] == r["id"] for r in rows for n in names)
    assert {r["shard"] for r in rows} == {0, 1, 2}


def test_large_draws_follow_the_same_distribution():
    rng = np.random.default_rng(4)
    small, large = ([shuffled_shards.draw_hypergeometric(rng, 300, 700, 100, limit) for _ in range(4000)] for limit in (10 ** 9, 1))
    assert abs(np.mean(small) - np.mean(large)) < 0.4 and abs(np.std(small) - np.std(large)) < 0.3


@pytest.mark.parametrize("job", [stream_dedup.duplicate_documents, prefix_join.near_duplicate_documents,
                                 source_mixing.mixed_documents, shuffled_shards.sharded_documents])
def test_no_documents(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []


def test_pipeline_keeps_columns_and_order_of_work(spark, odd_documents, tmp_path):
    docs = read_documents(spark, odd_documents)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, odd_documents).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns[:5] == columns
    kept = {r["doc_id"] for r in docs.collect()}
    assert not kept & {0, 1, 2, 12} and len(kept & {7, 8, 9}) <= 1
