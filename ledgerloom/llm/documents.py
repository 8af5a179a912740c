"""The documents table and fast access to its texts inside Spark tasks.

Texts reach Python tasks as Arrow columns.  ``text_slices`` exposes their
UTF-8 bytes as numpy views without building Python strings, a few megabytes
at a time, so a task's memory does not follow the size of its batches.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import bound_setting

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])

SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder under its declared schema."""
    bound_batches(spark)
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder.rstrip('/')}/documents.parquet")


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch; row i's bytes are
    ``data[offsets[i]:offsets[i + 1]]``, with offsets counted from the slice's start."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows of about ``max_bytes``; null counts as empty."""
    if not len(column):
        return
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(len(texts), max(first + 1, last))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``, zero for an empty range."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a slice's size, whatever the length of the texts."""
    bound_setting(spark, BATCH_BYTES, SLICE_BYTES)


BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a side of a join for broadcast if it has few rows; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as keep it apart from the table's columns."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context Spark removes a job's shuffle files as soon as the job has ended.

    For operators that write or checkpoint the result of each step: otherwise the files of all
    steps stay on the executors' disks until the driver happens to collect garbage.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
