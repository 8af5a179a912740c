"""Token ids of a corpus as ORC files, for training jobs that read them back in parallel.

Documents are range-partitioned and sorted by id, so each file holds one run
of ids and the files together hold the corpus in order.  Token ids are an
array of integers, which ORC stores run-length encoded.  Row indexes hold the
smallest and largest document id of every few thousand rows and Bloom filters
answer "is this id here", so a reader that wants some documents skips whole
stripes, and any number of tasks read different stripes at once.

Each row stores its file's number and its start within that file.  The start in
the whole corpus follows from the files' totals, one small row per file.

Texts are cut into pieces first and the ``tokenizers`` library encodes each
distinct piece.  Null texts count as empty and hold only the end id.  Rows with
equal ids all stay, in an order fixed by their text.  An empty table gives
files without rows.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import read_documents
from ledgerloom.llm.trie_bpe import (ROWS_AT_ONCE, PieceCache, Vocabulary, byte_alphabet, default_vocabulary_path,
                                     encode_column)
from ledgerloom.session import run_folder

END_ID = 0
SLICE_BYTES = 8 << 20  # larger slices repeat less work on the same pieces
STORED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("part", T.IntegerType()),
    T.StructField("part_start", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
    "orc.row.index.stride": "5000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


class LibraryTokenizer:
    """The tokenizers library's encoder for one vocabulary file, built once in each Python worker."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()
        self.special = Vocabulary(path).special

    def __reduce__(self):
        return _restore, (self.spec, self.special)

    @functools.cached_property
    def encoder(self) -> PieceCache:
        from tokenizers import Tokenizer

        # Pieces need no further splitting, so they go to the library's BPE model at once, in its alphabet.
        model = Tokenizer.from_str(self.spec).model
        shown = {byte: character for character, byte in byte_alphabet().items()}
        return PieceCache(lambda pieces: ([token.id for token in model.tokenize(p.decode("latin-1").translate(shown))]
                                          for p in pieces))


def _restore(spec: str, special: dict[bytes, int]) -> LibraryTokenizer:
    made = LibraryTokenizer.__new__(LibraryTokenizer)
    made.spec, made.special = spec, special
    return made


def write_tokens(docs: DataFrame, tokenizer: LibraryTokenizer, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``doc_id, text``, each document closed by ``end_id``, to a new folder."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = encode_column(rows.column(1), shared.value.encoder, shared.value.special, SLICE_BYTES)
                bounds = ids.offsets.to_numpy().astype(np.int64)
                flat = np.insert(ids.values.to_numpy(), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(start + bounds[:-1]),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))], STORED.names)
                start += int(bounds[-1])

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, STORED).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every stored document; ``start`` counts all tokens before it."""
    rows = spark.read.schema(STORED).orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("token_ids")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "token_ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)
        raw = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
        ends = 4 * np.cumsum(sizes)
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends - 4 * sizes, ends)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the whole corpus as token files, then report each document's place and checksum from them."""
    path = run_folder(spark, "token_files")
    write_tokens(read_documents(spark, folder), LibraryTokenizer(vocabulary_path or default_vocabulary_path()), path)
    return read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
