"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is cut, so an
insertion moves only the cuts near it and later chunks stay the same.  Cuts are
normalised: a strict condition holds before the usual chunk size and an easy one
after it, which keeps sizes close together.

A fingerprint is the set of the chunks' digests with their lengths, packed and
base64-encoded.  The likeness of one text to another is the share of its
bytes, chunk by chunk, whose digests the other one has.

Null texts count as empty.  The fingerprint of an empty text is an empty string:
it is wholly like another empty text and unlike any other.  Equal texts have
equal fingerprints.  Very long texts are fingerprinted whole.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import read_documents

SMALLEST, USUAL, LARGEST = 16, 48, 256
STRICT = np.uint32(0xFE000000)  # the high bits depend on the whole window
EASY = np.uint32(0xF0000000)
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
LENGTH_BITS = 16


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    easy = np.flatnonzero((rolling & EASY) == 0)
    strict = (easy[(rolling[easy] & STRICT) == 0] + 1).tolist()
    easy = (easy + 1).tolist()
    cuts, at, size = [], 0, len(data)
    while size - at > SMALLEST:
        for ends, least, most in ((strict, SMALLEST, USUAL - 1), (easy, USUAL, LARGEST)):
            k = bisect.bisect_left(ends, at + least)
            if k < len(ends) and ends[k] <= at + most:
                at = ends[k]
                break
        else:
            at = min(at + LARGEST, size)
        cuts.append(at)
    if at < size:
        cuts.append(size)
    return cuts


def chunk_set(text: str) -> frozenset[int]:
    """The digests of a text's chunks, each with the chunk's length in its low bits."""
    data, start, chunks = text.encode(), 0, set()
    for end in cut_points(data):
        chunks.add(xxhash.xxh3_64_intdigest(data[start:end]) >> LENGTH_BITS << LENGTH_BITS | (end - start))
        start = end
    return frozenset(chunks)


def fingerprint(chunks: frozenset[int]) -> str:
    return base64.b64encode(np.sort(np.fromiter(chunks, "<u8", len(chunks))).tobytes()).decode()


def read_fingerprint(text: str) -> frozenset[int]:
    return frozenset(np.frombuffer(base64.b64decode(text), "<u8").tolist())


def likeness(own: frozenset[int], other: frozenset[int]) -> float:
    """Share of ``own``'s length that ``other`` contains."""
    if not own:
        return float(not other)
    lengths = (1 << LENGTH_BITS) - 1
    return sum(c & lengths for c in own & other) / sum(c & lengths for c in own)


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col``."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: fingerprint(chunk_set(t)))

    return docs.withColumn(name, of(text_col))


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id, text`` out so that each task finds the document after each of its own.

    Ids are cut into ranges, several for each task.  The first document of a
    range is also sent, marked as ``ahead``, to the range before it, and that
    of the first range to the last one.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / (4 * tasks) for k in range(4 * tasks)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * tasks), F.min("doc_id")).first()
    begins = np.unique(np.array([*(found[0] or []), found[1] or 0], np.int64))

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        """Twice the number of the id's range, plus one if the range begins with it."""
        values = ids.to_numpy()
        k = np.searchsorted(begins, values, side="right") - 1
        return pd.Series(2 * k + (begins[k] == values))

    code = F.col("_code")
    own = F.struct(F.shiftright(code, 1).alias("range"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.shiftright(code, 1) - 1, F.lit(len(begins))).alias("range"), F.lit(True).alias("ahead"))
    return (docs.withColumn("_code", range_of(F.coalesce("doc_id", F.lit(int(begins[0])))))
            .select("doc_id", "text", F.explode(F.when(code % 2 == 1, F.array(own, before)).otherwise(F.array(own))).alias("_to"))
            .select("_to.range", "_to.ahead", "doc_id", "text")
            .repartition(tasks, "range").sortWithinPartitions("range", "ahead", "doc_id", "text"))


EDITED_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in EDITED_COLUMNS.split(", ")]
    held = None  # the last document, until its successor comes
    for batch in batches:
        rows = []
        for part, ahead, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            chunks = chunk_set(text)
            if held and held[0] == part:
                _, own_id, own_text, own = held
                half = len(own_text) // 2
                edited = own_text[:len(own_text) - half] + text[:half]
                changed = chunk_set(edited)
                rows.append((own_id, len(own_text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(own),
                             fingerprint(changed), likeness(own, changed), likeness(own, chunks)))
            held = None if ahead else (part, doc_id, text, chunks)
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names},
                                         schema=COMPARED)


COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                      ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                      ("near_edited", pa.float64()), ("near_next", pa.float64())])


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half is replaced by the start of the
    next document, and tell how much of it is found in that copy and in the next document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return with_successors(docs).mapInArrow(_compare, EDITED_COLUMNS)
