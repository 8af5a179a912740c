"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts: the counts of every symbol after
the two symbols, the one symbol and no symbol before it.  A symbol never seen
after a context costs that context's escape probability (distinct symbols /
(count + distinct symbols), method C) and is looked up after the shorter one,
down to a uniform choice.  A text's code length under a language is the sum of
its symbols' costs in bits; the language with the shortest code wins.

The counts cover every training text.  They are frozen before any text is
scored, so all code lengths together are one table of (context, symbol) by
language, 8 MB for each language however large the corpus is.

Symbols are bytes with ASCII letters in lower case; digits, other punctuation
and control characters count as one symbol each.

Texts that are null or hold no letter get ``und`` and score 0; equal code
lengths go to the first language in order.  Without any training text all
documents get ``und``.  Rows are neither dropped nor added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import free_name, read_documents, row_sums, text_slices
from ledgerloom.llm.pretokens import LETTER, character_classes

UNDETERMINED = "und"
BITS = 7
SYMBOLS = 1 << BITS
SLICE_BYTES = 1 << 20
VERDICT = "struct<lang:string,score:double,letters:boolean>"


def symbol_table() -> np.ndarray:
    """The symbol of each byte.  0 stands before a text; every other symbol is seen in texts."""
    table = np.full(256, 1, np.int32)                      # control characters
    table[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = 2        # white space
    table[0x21:0x7F] = 3                                   # punctuation
    table[ord("0"):ord("9") + 1] = 4
    table[[ord("'"), ord("-")]] = [5, 6]                   # marks inside words
    for case in (ord("A"), ord("a")):
        table[case:case + 26] = np.arange(7, 33)
    table[0x80:0xC0] = np.arange(33, 97)                   # bytes that continue a character
    table[0xC0:] = 97 + np.arange(64) % 31                 # bytes that start one
    return table


def windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the number made of its two predecessors' symbols and its own."""
    own = symbol_table()[data]
    key = own.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in (1, 2):
        shifted = np.zeros_like(own)
        shifted[back:] = own[:-back] if back < len(own) else 0
        for k in range(back):
            shifted[np.minimum(starts + k, len(own) - 1)[starts + k < len(own)]] = 0
        key |= shifted << (BITS * back)
    return key


def count_windows(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang, window, n`` over all texts of the languages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            names, codes = langs.dictionary, langs.indices.to_numpy()
            for rows in text_slices(batch.column(0), SLICE_BYTES):
                if not len(rows.data):
                    continue
                lang = np.repeat(codes[rows.first:rows.last], np.diff(rows.offsets)).astype(np.int64)
                key, n = np.unique(lang << 3 * BITS | windows(rows.data, rows.offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(key >> 3 * BITS)), pa.array((key & (1 << 3 * BITS) - 1).astype(np.int32)),
                     pa.array(n.astype(np.int64))], ["lang", "window", "n"])

    return (docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInArrow(run, "lang string, window int, n long")
            .groupBy("lang", "window").agg(F.sum("n").alias("n")))


def code_lengths(window: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits of every (two symbols before, symbol) under one language's counts."""
    counts = np.zeros(SYMBOLS ** 3)
    counts[window] = n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total, distinct = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        known = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, distinct / known, 1.0)
        shorter = np.where(seen > 0, seen / known, escape * shorter)
    return -np.log2(shorter).astype(np.float32).ravel()


class LanguageModel:
    """Code lengths by window (rows) and language (columns)."""

    def __init__(self, languages: list[str], bits: np.ndarray):
        self.languages, self.bits = languages, bits


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count all labelled texts and freeze the code lengths.

    At most 128^3 counts a language reach the driver.
    """
    rows = count_windows(docs, text_col, lang_col).toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    columns = [code_lengths(own["window"].to_numpy(), own["n"].to_numpy())
               for _, own in sorted(rows.groupby("lang"), key=lambda pair: pair[0])]
    return LanguageModel(languages, np.stack(columns, 1) if columns else np.zeros((1, 0), np.float32))


def _letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each row has a letter; only rows without ASCII letters need a closer look."""
    ascii_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) & (data < 0x80)
    found = row_sums(ascii_letter, offsets) > 0
    classes = character_classes()
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = bool((classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == LETTER).any())
    return found


def judge(model: LanguageModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A function of a text column: its language, the score of that and whether it has letters.

    Only these verdicts return from Python; the texts themselves stay where they are.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(VERDICT)
    def verdicts(texts: pa.Array) -> pa.Array:
        languages, bits = shared.value.languages, shared.value.bits
        best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
        known = np.zeros(len(texts), bool)
        for rows in text_slices(texts, SLICE_BYTES):
            own = slice(rows.first, rows.last)
            known[own] = _letters(rows.data, rows.offsets)
            if not languages or not len(rows.data):
                continue
            total = row_sums(bits[windows(rows.data, rows.offsets)], rows.offsets)
            size = np.diff(rows.offsets)
            gap = (total - total.min(1, keepdims=True)) / np.maximum(size, 1)[:, None]
            share = 1 / np.exp2(-gap * np.minimum(size, CONFIDENCE_BYTES)[:, None]).sum(1)
            best[own] = np.where(known[own], total.argmin(1), len(languages))
            score[own] = np.where(known[own], share, 0)
        return pa.StructArray.from_arrays([pa.array([*languages, UNDETERMINED]).take(pa.array(best)), pa.array(score), pa.array(known)],
                                          ["lang", "score", "letters"])

    # Otherwise Spark judges each text once for a filter on the verdict and again for its columns,
    # with twice as many Python processes.
    return verdicts.asNondeterministic()


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text",
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language and a score under the given names, the winner's share of probability if each
    language were judged by its mean code length over a few words (``CONFIDENCE_BYTES``)."""
    verdict = free_name(docs, "verdict")
    return docs.withColumn(verdict, judge(model, docs.sparkSession)(F.col(text_col))).select(
        *[c for c in docs.columns if c not in names], F.col(f"{verdict}.lang").alias(names[0]), F.col(f"{verdict}.score").alias(names[1]))


CONFIDENCE_BYTES = 30


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training so that accuracy can be measured."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the labelled documents and predict the language of all."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop documents without letters and name the language of the others where it is missing.

    The model learns from the labelled documents.  If there are none, no language is filled in
    and all texts with letters stay.
    """
    verdict = free_name(docs, "verdict")
    judged = docs.withColumn(verdict, judge(train(docs), docs.sparkSession)(F.col("text"))).filter(F.col(verdict)["letters"])
    predicted = F.nullif(F.col(verdict)["lang"], F.lit(UNDETERMINED))
    return judged.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)
