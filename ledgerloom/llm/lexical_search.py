"""Ranked lexical search: the best documents for each of many queries, by no-random-access reads.

A document's score is the sum over the query's terms of the term's weight times an
impact that grows with the term's occurrences and falls with the document's length
(the BM25 family, in whole numbers, so that every engine gets the same scores).

Index.  Each document keeps its length and its occurrences of the terms that any query
asks for.  Spark counts documents, lengths and document frequencies over the whole
table, which fixes all weights before anything is scored.

Search.  The documents of one batch form a block.  Within it, each term has a list of its
documents in falling order of impact.  A query reads its lists from the top, longer
stretches each time.  What a document has gained so far is the lower end of its score's
interval; the next unread impacts of the lists in which it has not been seen add up to the
upper end.  Documents whose upper end is below the k-th best lower end drop out.  Reading
goes on until the intervals of all others have closed, so places, ties and scores are exact.
The blocks' best documents then compete for the final places.

Queries are taken in groups of bounded text, so that the terms sent to tasks stay small
however many queries there are.  Documents and queries that are null or have no term get
no result.  Equal scores go to the smaller document id.  Repeated rows are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import read_documents, text_slices
from ledgerloom.llm.shingles import word_hashes
from ledgerloom.session import run_folder

BETWEEN_TERMS = np.arange(256) < 0x80
for _first, _last in ("09", "AZ", "az"):
    BETWEEN_TERMS[ord(_first):ord(_last) + 1] = False
BEST = 10
QUERY_BYTES = 4 << 20
FIRST_READ = 64
SLICE_BYTES = 1 << 20
IMPACT_BITS = 20  # impacts stay below 1,000,000


def term_counts(column: pa.Array, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: each text's number of terms, and (text, place in ``wanted``, occurrences)
    of the wanted terms.  ``wanted`` is sorted."""
    for rows in text_slices(column, SLICE_BYTES):
        hashes, bounds = word_hashes(rows.data, rows.offsets, BETWEEN_TERMS)
        length = np.diff(bounds)
        place = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
        found = wanted[place] == hashes if len(wanted) else np.zeros(len(hashes), bool)
        text = np.repeat(np.arange(len(length)), length)[found]
        pairs, times = np.unique(text * max(len(wanted), 1) + place[found], return_counts=True)
        yield length, *np.divmod(pairs, max(len(wanted), 1)), times


def index_documents(docs: DataFrame, wanted: np.ndarray, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, length, terms, times``: the wanted terms of each document by their place in ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for length, text, term, times in term_counts(batch.column(1), shared.value):
                bounds = pa.array(np.searchsorted(text, np.arange(len(length) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + len(length)], pa.array(length),
                     *(pa.ListArray.from_arrays(bounds, pa.array(a.astype(np.int32))) for a in (term, times))],
                    ["doc_id", "length", "terms", "times"])
                at += len(length)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, length long, terms array<int>, times array<int>")


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])


def term_weights(index: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each wanted term, the number of documents that have terms and their total length."""
    totals = index.filter("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    documents, length = totals[0], totals[1] or 0
    rows = index.select("terms").mapInArrow(_document_frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = dict(map(tuple, rows.collect()))  # at most one row for each wanted term
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(terms)]
    return np.array(weights, np.int64), documents, length


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def best_documents(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, members: np.ndarray, impacts: np.ndarray,
                   documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``k`` best of one query, with their exact scores.

    List i holds ``members[starts[i]:ends[i]]`` in falling order of impact and counts
    ``weights[i]`` times.
    """
    score, at, stretch = np.zeros(documents, np.int64), starts.copy(), FIRST_READ
    left = np.arange(documents)
    while True:
        sizes = np.minimum(stretch, ends - at)
        read = stretches(at, sizes)
        np.add.at(score, members[read], np.repeat(weights, sizes) * impacts[read])
        at, stretch = at + sizes, 4 * stretch
        more = np.flatnonzero(at < ends)
        following = weights[more] * impacts[at[more]]
        # A document gains no more from a list that has shown it already.
        known, seen = np.zeros(documents, np.int64), at[more] - starts[more]
        np.add.at(known, members[stretches(starts[more], seen)], np.repeat(following, seen))
        open_ = (following.sum() - known)[left]
        lower = score[left]
        least = max(1, np.partition(lower, -k)[-k]) if len(left) >= k else 1
        kept = lower + open_ >= least
        left = left[kept]
        if not open_[kept].any():
            return left, score[left]


def search_block(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int, queries: list[tuple[np.ndarray, np.ndarray]],
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query, rows of the batch, scores)`` of the best documents within one batch of the index."""
    length = batch.column(1).to_numpy()
    terms, times = batch.column(2).flatten().to_numpy().astype(np.int64), batch.column(3).flatten().to_numpy().astype(np.int64)
    member = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
    norm = 25 + 75 * length * documents // max(total, 1)
    impact = 1_000_000_000 * times // (1000 * times + 8 * norm[member])
    order = np.argsort((terms << IMPACT_BITS) - impact, kind="stable")
    members, impacts = member[order], impact[order]
    bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
    for query, (own, repeats) in enumerate(queries):
        used = own[(weights[own] > 0) & (bounds[own + 1] > bounds[own])]
        if not len(used):
            continue
        gain = weights[used] * repeats[np.searchsorted(own, used)]
        rows, scores = best_documents(bounds[used], bounds[used + 1], gain, members, impacts, batch.num_rows, k)
        first = np.lexsort((ids[rows], -scores))[:k]
        yield query, rows[first], scores[first]


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for a group of queries; ``query`` is the text's place."""
    spark = docs.sparkSession
    column = pa.array(texts, pa.string())
    rows = [(r.first, *word_hashes(r.data, r.offsets, BETWEEN_TERMS)) for r in text_slices(column)]
    each = [hashes[a:b] for _, hashes, bounds in rows for a, b in zip(bounds[:-1], bounds[1:])]
    wanted = np.unique(np.concatenate(each))
    queries = [np.unique(np.searchsorted(wanted, own), return_counts=True) for own in each]
    path = run_folder(spark, "lexical_search")
    index_documents(docs, wanted).write.parquet(path)
    index = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast((*term_weights(index, len(wanted)), queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, found, scores in search_block(batch, *shared.value, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query, np.int32)), batch.column(0).take(pa.array(found)), pa.array(scores)],
                    ["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (index.mapInArrow(run, "query int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def query_groups(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """All queries as lists of ``(id, text)`` with about ``QUERY_BYTES`` of text each."""
    group, size = [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        group.append(tuple(row))
        size += 100 + 4 * len(row[1] or "")
        if size >= QUERY_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``doc_id, text`` for each query: ``query_id, rank, doc_id, score``."""
    spark = docs.sparkSession
    id_type = queries.schema[id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"query_id {id_type}, rank int, doc_id long, score long")
    for group in query_groups(queries, id_col, text_col):
        ids = F.broadcast(spark.createDataFrame(  # the group's queries
            [(place, key) for place, (key, _) in enumerate(group)], f"query int, query_id {id_type}"))
        ranked = _search(docs, [text for _, text in group], k)
        found = found.union(ranked.join(ids, "query").select("query_id", "rank", "doc_id", "score"))
    return found


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that answer each benchmark item best, which shows where a corpus holds test material."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, folder), items).withColumnRenamed("query_id", "item_id")
