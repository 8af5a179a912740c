"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pieces within which merges happen (``pretokens``); each
distinct piece of a few megabytes of text is encoded once.

Encoding uses one fact about BPE: the last token of a prefix's encoding
decides that whole encoding, since what stands before that token is the
encoding of the shorter prefix.  Sorted pieces are the depth-first order of
their trie, so the traversal keeps one stack with the last token of every
prefix on the path.  The next piece keeps the part of the stack that it
shares with the one before, and only new nodes are computed.  A token can end
a prefix if it is a suffix of it and no merge would reach across the border to
the token before.

Texts: null counts as empty and encodes to an empty list; strings of special
tokens in a text become those tokens.  Rows are neither dropped nor added, so
repeated rows stay, and all other columns pass through.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import bound_batches, read_documents, text_slices
from ledgerloom.llm.pretokens import piece_starts

PIECE_BYTES = 2 << 20
CACHED_PIECES = 700_000
TRIE_CACHED_PIECES = 300_000
NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable bytes of Latin-1 stand for themselves, the others for the code
    points from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        byte_of = byte_alphabet()
        ids = {name: i for name, i in spec["model"]["vocab"].items() if name.encode() not in self.special}
        self.tokens = {bytes(map(byte_of.__getitem__, name)): i for name, i in ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]

    @functools.cached_property
    def encoder(self) -> PieceCache:
        return PieceCache(PieceEncoder(self), TRIE_CACHED_PIECES)

    @functools.cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, by id."""
        by_id = {i: t for t, i in (self.tokens | self.special).items()}
        return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes pieces of text by a depth-first walk over the trie of their prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.longest = max(map(len, self.tokens))
        self.length = {i: len(t) for t, i in self.tokens.items()}
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {whole: (a, b, r) for r, (a, b, whole) in reversed(list(enumerate(vocabulary.merges)))}
        self.borders: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts at one edge of a token while it is built, each with the rank of the merge that ends it."""
        edge, end = [(token, NEVER)], NEVER
        while token in self.parts:
            end = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, end))
        return edge

    def border_holds(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes first."""
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self.rank.get((a, b), NEVER)
                # Of two merges of equal rank the one further left comes first.
                if rank < a_ends and rank <= b_ends and rank != NEVER:
                    return False
        return True

    def walk(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Token ids of each of the sorted pieces."""
        tokens, length, borders, longest = self.tokens, self.length, self.borders, self.longest
        last = [-1]  # last[i]: the last token of the first i bytes on the path
        before = b""
        for piece in pieces:
            shared = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(piece) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = tokens.get(piece[start:end])
                    if token is None:
                        continue
                    if start == 0:
                        break
                    key = last[start] << 32 | token
                    holds = borders.get(key)
                    if holds is None:
                        holds = borders[key] = self.border_holds(last[start], token)
                    if holds:
                        break
                last.append(token)
            ids, at = [], len(piece)
            while at:
                ids.append(last[at])
                at -= length[last[at]]
            ids.reverse()
            yield ids
            before = piece

    def __call__(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Token ids of distinct sorted pieces."""
        if len(self.borders) > CACHED_PIECES:
            self.borders.clear()
        return self.walk(pieces)


class PieceCache:
    """Token ids of pieces seen before, as packed 32-bit integers.

    At most ``most`` are kept beside those of the current call: the
    cache starts anew when it is full, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int]]], most: int = CACHED_PIECES):
        self.encode, self.most = encode, most
        self.known: dict[bytes, bytes] = {}

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        known = self.known
        if len(known) > self.most:
            known.clear()
        new = sorted(p for p in pieces if p not in known)
        known.update(zip(new, (array("i", ids).tobytes() for ids in self.encode(new))))
        return [known[p] for p in pieces]


def _special_spans(data: bytes, offsets: np.ndarray, names: Iterable[bytes]) -> list[tuple[int, int]]:
    spans = []
    for name in names:
        at = data.find(name)
        while at >= 0:
            end = at + len(name)
            if end <= offsets[np.searchsorted(offsets, at, side="right")]:
                spans.append((at, end))
            at = data.find(name, end)
    return spans


def encode_column(column: pa.Array, encode: Callable[[list[bytes]], list[bytes]],
                  special: dict[bytes, int], slice_bytes: int = PIECE_BYTES) -> pa.Array:
    """A list of token ids for each text.

    ``encode`` gets the distinct pieces of a slice of the column and returns
    the ids of each as packed 32-bit integers.
    """
    parts, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for rows in text_slices(column, slice_bytes):
        spans = _special_spans(rows.data.tobytes(), rows.offsets, special)
        starts = piece_starts(rows.data, np.unique(np.append(rows.offsets, [p for s in spans for p in s]).astype(np.int64)))
        for start, end in spans:
            starts = starts[(starts <= start) | (starts >= end)]
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(rows.data))), pa.py_buffer(rows.data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        ordinary = encode([p for p in distinct if p not in special])
        if len(ordinary) < len(distinct):
            rest = iter(ordinary)
            ordinary = [array("i", [special[p]]).tobytes() if p in special else next(rest) for p in distinct]
        packed = pa.array(ordinary, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1) // 4
        parts.append(np.frombuffer(packed.buffers()[2] or b"", np.int32, int(ends[-1])))
        # Tokens of a row: those of the pieces that start in it.
        lengths.append(np.diff(ends[np.searchsorted(starts, rows.offsets)]))
        pa.default_memory_pool().release_unused()
    bounds = np.cumsum(np.concatenate(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts)))


def decode_column(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """The text of each list of token ids; bytes that are no valid UTF-8 become U+FFFD."""
    flat = ids.flatten()
    data = token_bytes.take(flat.cast(pa.int64()))
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
    raw = memoryview(data.buffers()[2] or b"")
    return pa.array([str(raw[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType,
                 make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with column ``name`` made from the Arrow column ``source``, replacing one of that name."""
    bound_batches(df.sparkSession)
    kept = [c for c in df.columns if c != name]
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = make(part.column(part.schema.get_field_index(source)))
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in kept), made],
                                                 [*kept, name])

    return df.mapInArrow(run, schema)


ROWS_AT_ONCE = 2_000


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col``; an existing ``ids_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a few MB, whatever the corpus
    return _with_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()),
                        lambda texts: encode_column(texts, shared.value.encoder, shared.value.special))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _with_column(docs, ids_col, text_col, T.StringType(),
                        lambda ids: decode_column(ids, shared.value.token_bytes))


def encode_and_decode_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    vocabulary = Vocabulary(vocabulary_path or default_vocabulary_path())
    docs = read_documents(spark, folder).select("doc_id", "text")
    ids = encode(docs, vocabulary).drop("text")
    return decode(ids, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
