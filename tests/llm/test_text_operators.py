"""Operators on single texts, compared with plain Python versions on odd documents."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import chunk_fingerprints, language_id, license_scan, masked_lm, token_orc, trie_bpe
from ledgerloom.llm.documents import read_documents, text_slices
from ledgerloom.llm.pretokens import piece_starts

PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def random_texts(n):
    rng = random.Random(1)
    parts = [" ", " ", "\n", "'", "s", "t", "re", "ll", "d", "é", "7", "漢", "😀", ".", "\x85", "a", "aaaa", "the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(n)] + [None, "a" * 3000]


def test_pieces_follow_the_pattern():
    texts = random_texts(3000)
    for rows in text_slices(pa.array(texts), 2000):
        starts = piece_starts(rows.data, rows.offsets)
        pieces = [p for t in texts[rows.first:rows.last] for p in PATTERN.findall(t or "")]
        assert np.diff(np.append(starts, len(rows.data))).tolist() == [len(p.encode()) for p in pieces]


def test_trie_encoding_equals_the_library():
    vocabulary = trie_bpe.Vocabulary(trie_bpe.default_vocabulary_path())
    library = Tokenizer.from_file(trie_bpe.default_vocabulary_path())
    texts = random_texts(3000)
    ids = trie_bpe.encode_column(pa.array(texts), vocabulary.encoder, vocabulary.special)
    assert ids.to_pylist() == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert trie_bpe.decode_column(ids, vocabulary.token_bytes).to_pylist() == [t or "" for t in texts]


def test_encoded_documents(spark, odd_documents, texts):
    library = Tokenizer.from_file(trie_bpe.default_vocabulary_path())
    rows = {r["doc_id"]: r for r in trie_bpe.encode_and_decode_documents(spark, odd_documents).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert rows[i][1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256(text.encode()).hexdigest())


def test_token_files_hold_the_corpus_in_order(spark, odd_documents, texts):
    library = Tokenizer.from_file(trie_bpe.default_vocabulary_path())
    rows = {r["doc_id"]: r for r in token_orc.stored_document_tokens(spark, odd_documents).collect()}
    start = 0
    for i, text in sorted(texts.items()):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert rows[i][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_sent_to_the_model_give_the_ids_of_whole_texts():
    path = trie_bpe.default_vocabulary_path()
    tokenizer, library = token_orc.LibraryTokenizer(path), Tokenizer.from_file(path)
    texts = random_texts(2000) + ["".join(map(chr, range(0x250)))]
    ids = trie_bpe.encode_column(pa.array(texts), tokenizer.encoder, tokenizer.special, 1000).to_pylist()
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_fingerprints_of_edited_documents(spark, odd_documents, texts):
    rows = {r["doc_id"]: r for r in chunk_fingerprints.edited_document_likeness(spark, odd_documents).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text)
    assert rows[7]["fingerprint"] == rows[8]["fingerprint"] and rows[7]["near_next"] == 1
    assert rows[8]["near_next"] > 0.7 and rows[11]["near_next"] == 0


def test_chunks_survive_an_insertion():
    rng = random.Random(2)
    text = " ".join(str(rng.random()) for _ in range(500))
    one, two = (chunk_fingerprints.chunk_set(t) for t in (text, text[:4000] + "inserted" + text[4000:]))
    assert 0.9 < chunk_fingerprints.likeness(one, two) < 1
    assert chunk_fingerprints.read_fingerprint(chunk_fingerprints.fingerprint(one)) == one


def test_languages(spark, sf_small, odd_documents, texts):
    docs = read_documents(spark, sf_small)
    rows = language_id.document_languages(spark, sf_small).join(docs.select("doc_id", "lang"), "doc_id").collect()
    own = [r for r in rows if r["held_out"] and r["lang_pred"] != "und"]
    assert len(rows) == 1000 and sum(r["lang"] == r["lang_pred"] for r in own) / len(own) > 0.97
    odd = {r["doc_id"]: r for r in language_id.document_languages(spark, odd_documents).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {0, 1, 2, 12}
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def made_up_texts(n):
    """Texts of simple sentences in three scripts, made up for the tests, and copies with shuffled words."""
    rng = random.Random(3)
    scripts = [
        (" ", ["the", "a", "every"], ["old", "small", "quiet", "green"], ["farmer", "river", "teacher", "window", "garden"],
         ["sees", "follows", "paints", "remembers"], "."),
        (" ", ["этот", "каждый", "наш"], ["старый", "тихий", "новый"], ["дом", "сад", "город", "учитель"],
         ["видит", "любит", "помнит"], "."),
        ("", ["这个", "每个"], ["小", "老", "新"], ["农夫", "老师", "花园"], ["看见", "记得", "喜欢"], "。")]
    for i in range(n):
        gap, article, quality, thing, action, stop = scripts[i % 3]
        words = [rng.choice(kind) for _ in range(8) for kind in (article, quality, thing, action, article, thing, [stop])]
        yield gap.join(words), gap.join(rng.sample(words, len(words)))


def test_shuffled_words_are_less_likely(spark):
    texts = list(made_up_texts(900))
    known = spark.createDataFrame([(t,) for t, _ in texts[:600]], "text string").repartition(3)
    vocabulary = masked_lm.gather_vocabulary(known)
    net = masked_lm.train(known, vocabulary)
    made = [(2 * i + k, t) for i, pair in enumerate(texts[600:]) for k, t in enumerate(pair)]
    scored = masked_lm.score(spark.createDataFrame(made, "doc_id int, text string"), vocabulary, net)
    mean = {r["doc_id"]: r["mean_log_likelihood"] for r in scored.collect()}
    for script in range(3):
        wins = [mean[2 * i] > mean[2 * i + 1] for i in range(script, 300, 3)]
        assert sum(wins) >= 0.95 * len(wins)


def test_word_probabilities_add_up(spark, odd_documents):
    docs = read_documents(spark, odd_documents)
    vocabulary = masked_lm.gather_vocabulary(docs)
    rows = next(text_slices(docs.select("text").toArrow().column(0).combine_chunks()))
    found = masked_lm.tokens(rows)
    assert vocabulary.places == len(found.words) and set(vocabulary.words) == set(found.words.tolist())
    total = np.bincount(vocabulary.classes, np.exp(vocabulary.shares), masked_lm.CLASSES)
    total[:masked_lm.GROUPS] += np.exp(vocabulary.others)  # the place kept for unknown words
    np.testing.assert_allclose(total[np.unique(vocabulary.classes)], 1)
    none, empty = masked_lm.document_likelihoods(spark, odd_documents).filter("doc_id < 2").orderBy("doc_id").collect()
    assert none[1:] == empty[1:] == (0, 0.0, None)


def test_gradients_follow_the_likelihood():
    rng = np.random.default_rng(1)
    net = {k: v.astype(np.float64) for k, v in masked_lm.new_network().items()}
    around, classes = rng.integers(0, 50, (6, 20)).astype(np.int16), rng.integers(0, 160, 20).astype(np.int16)
    found = masked_lm.gradients(net, around, classes)
    for name, place in (("outputs", (3, int(classes[0]))), ("bias", (int(classes[1]),)), ("hidden", (5,))):
        ends = []
        for change in (1e-3, -1e-3):
            other = {k: v.copy() for k, v in net.items()}
            other[name][place] += change
            ends.append(-masked_lm.log_probabilities(other, around, classes).astype(np.float64).sum())
        assert abs((ends[0] - ends[1]) / 2e-3 - found[name][place]) < 0.02


def test_licences(spark, odd_documents):
    found = {(r["doc_id"], r["license"], r["containment"]) for r in license_scan.document_licenses(spark, odd_documents).collect()}
    assert found == {(13, "MIT", 1.0), (14, "Apache-2.0", 1.0)}


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.scan(docs).collect()}
    return [{name for i, name in found if i == k} for k in range(len(texts))]


def test_sibling_licences_are_told_apart(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS "
           "PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    cases = {
        header.format("General Public License", "2"): "GPL-2.0-or-later",
        header.format("General Public License", "3"): "GPL-3.0-or-later",
        header.format("Affero General Public License", "3"): "AGPL-3.0-or-later",
        header.format("Lesser General Public License", "3"): "LGPL-3.0-or-later",
        header.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        bsd.format(""): "BSD-2-Clause", bsd.format(third): "BSD-3-Clause",
    }
    assert licences_of(spark, cases) == [{name} for name in cases.values()]


def test_common_licences_are_known(spark):
    cases = {
        "Licensed under the MIT License": "MIT",
        "The tool is distributed under the BSD 3-Clause License, see the file.": "BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "Made available under the Eclipse Public License 2.0 by its authors": "EPL-2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "All photos are licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    }
    assert licences_of(spark, cases) == [{name} for name in cases.values()]


@pytest.mark.parametrize("job", [
    trie_bpe.encode_and_decode_documents, token_orc.stored_document_tokens, chunk_fingerprints.edited_document_likeness,
    language_id.document_languages, masked_lm.document_likelihoods, license_scan.document_licenses])
def test_no_documents(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []


def test_documents_stay_when_nothing_is_labelled(spark, odd_documents):
    docs = read_documents(spark, odd_documents)
    lettered = {i for i in range(17)} - {0, 1, 2, 12}
    kept = language_id.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r["doc_id"] for r in kept} == lettered and {r["lang"] for r in kept} == {None}
    filled = language_id.keep_identified(docs).collect()
    assert {r["doc_id"] for r in filled} == lettered and {r["lang"] for r in filled} == {"en", "de"}


def test_licences_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.", "x", "y")], "doc_id long, text string, _found string, found string")
    assert [(r["license"], r["found"], r["_found"]) for r in license_scan.scan(docs).collect()] == [("MIT", "y", "x")]
