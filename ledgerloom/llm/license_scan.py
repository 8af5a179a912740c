"""Scan documents for licence notices.

Texts and notices are compared as sets of five-word shingles, words being runs of
letters and digits in lower case.

Retrieval.  A text is covered by windows of ``WINDOW`` shingles that start every
``STEP`` shingles, so any ``PIECE`` shingles in a row lie inside one window.  Each
window keeps its MinHash value for ``BANDS`` permutations, one value a band, and a
notice keeps those of its pieces.  A piece and the window around it are similar by
at least PIECE / WINDOW = 5/8, so they agree in some band with a probability of
1 - (3/8)^6 = 99.7%.  Notices too short for a whole piece are looked up in windows
of a single shingle, where the least value is the shingle itself.

Verification.  A retrieved notice matches if the text contains at least 80% of its
shingles.  Notices of sibling licences differ in a name or version only, so phrases in
braces are decisive: for each, the text must contain a shingle that holds all of it.
Of matches whose shared shingles lie within those of a larger match, only the larger
one is reported.

Null texts, empty texts and texts with fewer than five words match nothing.  A
notice that a text repeats counts once.  Repeated rows are each reported.
Everything runs on built-in functions and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import free_name, read_documents

WIDTH = 5
WINDOW, STEP = 8, 4
PIECE = WINDOW - STEP + 1
BANDS = 6
CONTAINED = 0.8
BETWEEN_WORDS = r"[^a-z0-9\x{80}-\x{10FFFF}]+"

NOTICES_FILE = Path(__file__).with_name("license_notices.tsv")


def read_notices(path: Path = NOTICES_FILE) -> list[tuple[str, str]]:
    """Notices by which texts state their licence: (SPDX identifier, words).

    Braces hold decisive phrases of up to five words.
    """
    return [tuple(line.split("\t")) for line in path.read_text("utf-8").splitlines() if line]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text: Column) -> Column:
    """Hashes of the text's five-word shingles in order; empty for fewer words."""
    def of(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH),
                           lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH))))
        return F.when(F.size(words) >= WIDTH, each).otherwise(F.array().cast("array<bigint>"))

    return _with(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), of)


def minima(hashes: Column, size: int, step: int) -> Column:
    """The least value of each window under each permutation, which flips a fixed set of bits."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(step))

    def of_band(k: int) -> Column:
        flip = F.xxhash64(F.lit(k))
        return _with(F.transform(hashes, lambda x: x.bitwiseXOR(flip)),
                     lambda flipped: F.transform(starts, lambda at: F.least(
                         *(F.get(flipped, at + i) for i in range(size)))))  # null beyond the end

    return F.concat(*(of_band(k) for k in range(BANDS)))


def phrase_places(words: str) -> tuple[str, list[list[int]]]:
    """The notice without braces, and for each phrase in them the shingles that hold all of it."""
    parts = [re.findall(r"[a-z0-9\x80-\U0010FFFF]+", part.lower()) for part in re.split("[{}]", words)]
    ends = [sum(map(len, parts[:k + 1])) for k in range(len(parts))]
    places = [list(range(max(0, ends[k] - WIDTH), min(ends[k - 1], ends[-1] - WIDTH) + 1)) for k in range(1, len(parts), 2)]
    return " ".join(word for part in parts for word in part), places


def prepare(spark: SparkSession, notices: list[tuple[str, str]]) -> list[tuple[str, list[int], list[int], list[list[int]]]]:
    """Each notice's licence, shingles, retrieval values and the shingles that hold each decisive phrase."""
    plain = [(k, name, *phrase_places(words)) for k, (name, words) in enumerate(notices)]
    table = spark.createDataFrame(plain, "k int, license string, words string, places array<array<int>>")
    hashed = table.select("k", "license", "places", shingles(F.col("words")).alias("shingles"))
    values = F.when(F.size("shingles") < PIECE, F.col("shingles")).otherwise(minima(F.col("shingles"), PIECE, 1))
    rows = hashed.filter(F.size("shingles") > 0).withColumn("values", values).orderBy("k").collect()
    return [(r["license"], r["shingles"], r["values"], [[r["shingles"][i] for i in own] for own in r["places"]]) for r in rows]


def _numbers(values: list[int]) -> Column:
    """A constant array, passed as one text since thousands of single constants are slow to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def scan(docs: DataFrame, notices: list[tuple[str, str]] | None = None, text_col: str = "text") -> DataFrame:
    """One row for each document and notice found in it: the columns of ``docs`` without the
    text, ``license``, ``notice`` (its number), ``containment`` and ``first_word``, the place of
    the first shared shingle."""
    known = prepare(docs.sparkSession, read_notices() if notices is None else notices)
    kept = [c for c in docs.columns if c not in (text_col, "license", "notice", "containment", "first_word")]
    table = F.array(*(F.struct(
        F.lit(k).alias("notice"), F.lit(name).alias("license"), _numbers(own).alias("shingles"), _numbers(values).alias("values"),
        (F.array(*map(_numbers, phrases)) if phrases else F.array().cast("array<array<bigint>>")).alias("phrases"))
        for k, (name, own, values, phrases) in enumerate(known)))
    wanted = _numbers(sorted({v for _, _, values, _ in known for v in values}))

    def matches(own: Column) -> Column:
        def compared(t: Column) -> Column:
            return _with(F.array_intersect(t["shingles"], own), lambda shared: F.struct(
                t["license"].alias("license"), t["notice"].alias("notice"),
                (F.size(shared) / F.size(F.array_distinct(t["shingles"]))).alias("containment"),
                F.array_min(F.transform(shared, lambda s: F.array_position(own, s))).alias("first_word"),
                shared.alias("shared"), F.forall(t["phrases"], lambda p: F.arrays_overlap(p, shared)).alias("decided")))

        def better(o: Column, m: Column) -> Column:
            order = [F.struct(F.size(x["shared"]), x["containment"], -x["notice"]) for x in (o, m)]
            return (order[0] > order[1]) & (F.size(F.array_except(m["shared"], o["shared"])) == 0)

        def verified(found: Column) -> Column:
            retrieved = F.filter(table, lambda t: F.arrays_overlap(t["values"], found))
            whole = F.filter(F.transform(retrieved, compared), lambda m: (m["containment"] >= CONTAINED) & m["decided"])
            best = _with(whole, lambda all_: F.filter(all_, lambda m: ~F.exists(all_, lambda o: better(o, m))))
            return F.transform(best, lambda m: F.struct(*(m[c].alias(c) for c in ("license", "notice", "containment", "first_word"))))

        values = F.concat(own, minima(own, WINDOW, STEP))
        return _with(values, lambda v: F.when(F.arrays_overlap(v, wanted), _with(F.array_intersect(wanted, v), verified)))

    name = free_name(docs, "found")
    found = docs.select(*kept, _with(shingles(F.col(text_col)), matches).alias(name))
    return found.select(*kept, F.inline_outer(name)).filter(F.col("license").isNotNull())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return scan(read_documents(spark, folder).select("doc_id", "text"))
