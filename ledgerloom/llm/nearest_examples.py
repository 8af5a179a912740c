"""Toxicity of documents by their nearest labelled examples.

Documents and examples are TF-IDF vectors over the terms that tell the labels apart;
likeness is the cosine of two vectors.  The nearest examples vote with their labels, each
by its likeness and by the number of examples that have its vector.  The share of
toxic votes, drawn towards the overall share while there are few votes, is the score, and
the examples that voted are its evidence.

Terms.  A term counts if the label is several times as frequent among the examples that hold
it and chance would hardly do that (log-likelihood ratio).  Examples that share their least shingle are mostly copies
of each other and count once, or else all words of an often copied text would pass.

Search.  Examples with equal vectors form one entry.  Similar entries lie side by side in
blocks of ``BLOCK``, and each term keeps its largest weight in every block.  These maxima give
an upper bound for the likeness of a document to any entry of a block.  Blocks are read in
falling order of their bound until the bound is below the least of the nearest entries found so
far, so the result is that of comparing all entries.

The model learns from at most ``EXAMPLES`` labelled documents, chosen by a hash of their id, and
scores every document.  Documents without any of the terms, null and empty ones included,
get the share of toxic examples among those without terms.  Without labelled examples all
scores are 0.  Rows are neither dropped nor added; a document labelled twice counts as toxic if either
label says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import read_documents, text_slices
from ledgerloom.llm.lexical_search import BETWEEN_TERMS, term_counts
from ledgerloom.llm.shingles import distinct, shingle_hashes, word_hashes

EXAMPLES = 20_000
TERMS = 500
SIGNIFICANCE = 25.0
TIMES_AS_TOXIC = 3.0
NEIGHBOURS = 10
BLOCK = 32
ROWS_AT_ONCE = 256
PRIOR_VOTES = 1.0
EVIDENCE = "array<struct<likeness:double,toxic:long,examples:long,example_id:long>>"


class Examples(NamedTuple):
    """The block-max index: one row of ``vectors`` and of the three columns after it for each entry."""

    terms: np.ndarray       # sorted hashes
    idf: np.ndarray
    vectors: np.ndarray     # entries by terms, of length 1; as many rows as fill all blocks
    toxic: np.ndarray       # toxic examples of each entry
    number: np.ndarray      # all examples of each entry
    first_id: np.ndarray
    largest: np.ndarray     # blocks by terms
    share: float            # toxic examples among all
    share_without: float    # toxic examples among those without terms


def choose_examples(labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """At most ``most`` rows ``doc_id, toxic`` of a table of labels."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    return (known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def _term_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms with its label and its least shingle."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for rows in text_slices(batch.column(0), 1 << 20):
            hashes, bounds = word_hashes(rows.data, rows.offsets, BETWEEN_TERMS)
            shingles, ends = shingle_hashes(rows.data, rows.offsets)
            sets = [distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            least = [int(shingles[a:b].min().view(np.int64)) if b > a else 0 for a, b in zip(ends[:-1], ends[1:])]
            offsets = pa.array(np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic[rows.first:rows.last].astype(np.int32)), pa.array(least, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))], ["toxic", "family", "terms"])


def telling_terms(examples: DataFrame) -> DataFrame:
    """``term, idf`` of the terms that go with the label, at most ``TERMS``."""
    families = (examples.select("text", "toxic").mapInArrow(_term_presence, "toxic int, family long, terms array<long>")
                .groupBy("family", "toxic").agg(F.first("terms").alias("terms"))).checkpoint()
    total = families.agg(F.count(F.lit(1)).alias("families"), F.sum("toxic").alias("families_toxic"))
    seen = (families.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic")).join(F.broadcast(total)))

    def information(part: Column, whole: Column, expected: Column) -> Column:
        return F.when(part > 0, part * F.log(part / (whole * expected))).otherwise(F.lit(0.0))

    n, toxic = F.col("n"), F.col("n_toxic")
    rest, rest_toxic = F.col("families") - n, F.col("families_toxic") - toxic
    share = F.col("families_toxic") / F.col("families")
    ratio = 2 * (information(toxic, n, share) + information(n - toxic, n, 1 - share)
                 + information(rest_toxic, rest, share) + information(rest - rest_toxic, rest, 1 - share))
    telling = (ratio > SIGNIFICANCE) & (toxic > TIMES_AS_TOXIC * share * n)
    return (seen.filter(telling).orderBy(F.desc(ratio), "term").limit(TERMS)
            .select("term", F.log((1 + F.col("families")) / (1 + n)).alias("idf")))


def vectors(column: pa.Array, terms: np.ndarray, idf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: their number, which of them hold terms, and the vectors of those, each of length 1."""
    for length, text, term, times in term_counts(column, terms):
        held, row = np.unique(text, return_inverse=True)
        found = np.zeros((len(held), len(terms)), np.float32)
        found[row, term] = (1 + np.log(times)) * idf[term]
        yield len(length), held, found / np.linalg.norm(found, axis=1, keepdims=True)


def learn(docs: DataFrame, labels: DataFrame) -> Examples:
    """The index over the labelled documents of ``doc_id, text``."""
    chosen = F.broadcast(choose_examples(labels))  # at most EXAMPLES short rows
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").checkpoint()
    found = sorted(map(tuple, telling_terms(examples).collect()), key=lambda row: np.int64(row[0]).view(np.uint64))
    terms = np.array([t for t, _ in found], np.int64).view(np.uint64)
    idf = np.array([w for _, w in found], np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((terms, idf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for size, held, found in vectors(batch.column(1), *shared.value):
                rows, own = np.nonzero(found)
                bounds = np.searchsorted(rows, np.searchsorted(held, np.arange(size + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + size], batch.column(2)[at:at + size].cast(pa.int32()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(own.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.round(found[rows, own], 4)))],
                    ["doc_id", "toxic", "own", "weights"])
                at += size

    entries = (examples.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, toxic int, own array<int>, weights array<float>")
               .groupBy("own", "weights").agg(F.sum("toxic"), F.count(F.lit(1)), F.min("doc_id")).collect())  # at most EXAMPLES
    number, toxic = sum(e[3] for e in entries), sum(e[2] for e in entries)
    without = [e for e in entries if not e[0]]
    # Entries are ordered by their weightiest terms, so that those of a block share them.
    rows = sorted((e for e in entries if e[0]), key=lambda e: ([t for _, t in sorted(zip(e[1], e[0]), reverse=True)], e[4]))
    table = np.zeros((-(-len(rows) // BLOCK) * BLOCK, len(terms)), np.float32)
    for i, (own, weights, *_) in enumerate(rows):
        table[i, own] = weights
    share = toxic / number if number else 0.0
    return Examples(terms, idf, table, *(np.array([e[k] for e in rows], np.int64) for k in (2, 3, 4)),
                    table.reshape(len(table) // BLOCK, BLOCK, len(terms)).max(1), share,
                    (without[0][2] + PRIOR_VOTES * share) / (without[0][3] + PRIOR_VOTES) if without else share)


def nearest(found: np.ndarray, examples: Examples, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest entries of each vector and their likeness; places without one have likeness 0."""
    entry = np.zeros((len(found), k), np.int64)
    likeness = np.zeros((len(found), k), np.float32)
    bounds = found @ examples.largest.T
    order = np.argsort(-bounds, axis=1)
    row = np.arange(len(found))
    for turn in range(bounds.shape[1]):
        block = order[row, turn]
        open_ = bounds[row, block] > likeness[row, -1]
        row, block = row[open_], block[open_]
        if not len(row):
            break
        members = block[:, None] * BLOCK + np.arange(BLOCK)
        now = np.einsum("rbt,rt->rb", examples.vectors[members], found[row])
        both, ids = np.hstack([likeness[row], now]), np.hstack([entry[row], members])
        best = np.argsort(-both, axis=1, kind="stable")[:, :k]
        likeness[row], entry[row] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
    return entry, likeness


def score(docs: DataFrame, examples: Examples, text_col: str = "text", names: tuple[str, str] = ("score", "evidence")) -> DataFrame:
    """``docs`` without its text, with a score from 0 to 1 and the nearest examples under the given names."""
    shared = docs.sparkSession.sparkContext.broadcast(examples)
    kept = [c for c in docs.columns if c not in (text_col, *names)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(names[0], T.DoubleType()),
                           T.StructField(names[1], T.DataType.fromDDL(EVIDENCE))])
    evidence = pa.list_(pa.struct([("likeness", pa.float64()), ("toxic", pa.int64()), ("examples", pa.int64()), ("example_id", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, reasons = np.full(batch.num_rows, known.share_without), [[] for _ in range(batch.num_rows)]
            at = 0
            for size, held, found in vectors(batch.column(batch.schema.get_field_index(text_col)), known.terms, known.idf):
                for first in range(0, len(held), ROWS_AT_ONCE):
                    rows = at + held[first:first + ROWS_AT_ONCE]
                    entry, likeness = nearest(found[first:first + ROWS_AT_ONCE], known)
                    entry = np.minimum(entry, len(known.number) - 1)  # places after the last entry have likeness 0
                    votes = likeness.astype(np.float64) ** 2
                    scores[rows] = (((votes * known.toxic[entry]).sum(1) + PRIOR_VOTES * known.share)
                                    / ((votes * known.number[entry]).sum(1) + PRIOR_VOTES))
                    for row, own, near in zip(rows, entry, likeness):
                        reasons[row] = [{"likeness": float(n), "toxic": known.toxic[e], "examples": known.number[e], "example_id": known.first_id[e]}
                                        for e, n in zip(own, near) if n > 0]
                at += size
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(scores), pa.array(reasons, evidence)], schema.names)

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from learning so that accuracy can be measured."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels of four fifths of the documents and score all."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score(docs.withColumn("held_out", held_out(F.col("doc_id"))), learn(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
