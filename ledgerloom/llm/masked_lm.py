"""Masked pseudo-likelihood of documents under a bidirectional window network.

Tokens are the words, numbers, marks and runs of white space of a text; scripts
written without spaces give one token a character.  A network sees the three
tokens before and the three after a masked one and gives the probability of
every class in its place.  The most frequent words are classes of their own, the
others are grouped by their ending and first letter; within its group a word has
its share of the corpus.  The sum of the logarithms over all places of a text is
its pseudo-log-likelihood: text in its usual order scores high, shuffled words
and noise score low.

Spark counts every distinct word of the corpus.  The ``WORDS`` most frequent ones
have inputs of their own in the network, the others share those of their group.
Every text trains the network: a pass masks one place in eight, chosen at random,
and predicts it from the places around it.  The texts are dealt out over the
rounds; in a round each task trains a copy in numpy on its texts, and Spark
averages the copies in steps, weighted by their places, before the next round.
In scoring every place is masked in turn.

Null and empty texts have no places: their log-likelihood is 0 and their mean is
null.  Rows are neither dropped nor added, and repeated rows get equal scores.
An empty table leaves the network untrained and gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import TextSlice, read_documents, row_sums, text_slices
from ledgerloom.llm.pretokens import piece_starts
from ledgerloom.session import checkpoint_root

SIDE = 3                       # tokens seen on either side
ENDINGS = 36                   # 26 letters, 8 for other scripts, digits, marks
GROUPS = 2 * ENDINGS           # each with and without a capital in front
CLASSES = 160
WORDS = 8_000
HIDDEN = 32
ROUNDS, BATCH, STEP = 4, 512, 0.05
LIMITS = {"outputs": 2, "bias": 10}   # keep the exponentials of scores finite
MASKED = 1 / 8                 # share of the places that a pass masks and predicts
LEAST_PLACES = 2_000_000       # smaller corpora are gone over several times, to mask about as many
MOST_PASSES = 200
MERGED = 8                     # copies averaged by one task
COPY_PLACES = 250_000          # masked places that are worth a further copy in a round
Parameters = dict[str, np.ndarray]


def ending_table() -> np.ndarray:
    """The kind of ending that each last byte stands for."""
    table = np.full(256, ENDINGS - 1, np.int16)
    for case in (ord("A"), ord("a")):
        table[case:case + 26] = np.arange(26)
    table[0x80:] = 26 + np.arange(128) % 8
    table[ord("0"):ord("9") + 1] = ENDINGS - 2
    return table


BYTE_VALUES = np.random.default_rng(0).integers(1, 2 ** 63, 256, np.uint64)
PLACE_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of some texts: row i holds those from ``bounds[i]`` to ``bounds[i + 1]``."""

    words: np.ndarray   # 64-bit hash
    groups: np.ndarray
    bounds: np.ndarray


def tokens(rows: TextSlice) -> Tokens:
    data = rows.data
    if not len(data):
        return Tokens(np.zeros(0, np.int64), np.zeros(0, np.int16), np.zeros(len(rows.offsets), np.int64))
    first = data >= 0xE3       # characters of scripts that don't set spaces
    first[piece_starts(data, rows.offsets)] = True
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(data)))
    spaced = (data[starts] == 0x20) & (sizes > 1)   # the space before a word isn't part of it
    begin = starts + spaced
    place = np.maximum(np.arange(len(data)) - np.repeat(begin, sizes), 0)
    values = BYTE_VALUES[data]
    values[starts[spaced]] = 0
    factors = np.cumprod(np.full(int(sizes.max()) + 1, PLACE_FACTOR))
    words = np.add.reduceat(values * factors[place], starts)
    words ^= words >> np.uint64(29)
    capital = (data[begin] >= ord("A")) & (data[begin] <= ord("Z"))
    groups = ending_table()[data[starts + sizes - 1]] + ENDINGS * capital
    return Tokens(words.view(np.int64), groups.astype(np.int16), np.searchsorted(starts, rows.offsets))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, word_group, n`` for every distinct word of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.column(0)):
                found = tokens(rows)
                words, at, n = np.unique(found.words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(found.groups[at].astype(np.int32)), pa.array(n.astype(np.int64))],
                    ["word", "word_group", "n"])

    return (docs.select(text_col).mapInArrow(run, "word long, word_group int, n long")
            .groupBy("word").agg(F.min("word_group").alias("word_group"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """The frequent words in order of their hash, and what stands for all others."""

    words: np.ndarray
    inputs: np.ndarray    # 0 stands for places outside the text, 1 to GROUPS for the groups
    classes: np.ndarray
    shares: np.ndarray    # logarithm of a word's share of its class
    others: np.ndarray    # the same for each word of a group that isn't listed
    places: int           # tokens in the corpus

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input, class and share of every token."""
        inputs, classes, shares = found.groups + np.int16(1), found.groups.copy(), self.others[found.groups]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, found.words), len(self.words) - 1)
            known = np.flatnonzero(self.words[at] == found.words)
            at = at[known]
            inputs[known], classes[known], shares[known] = self.inputs[at], self.classes[at], self.shares[at]
        return inputs, classes, shares


def gather_vocabulary(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count all words; the most frequent ones and the sums of the groups reach the driver."""
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs, text_col).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    word, group, n = (np.array([r[k] for r in top], np.int64) for k in range(3))
    sums = np.zeros((2, GROUPS), np.int64)   # places and distinct words
    for r in counts.groupBy("word_group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sums[:, r["word_group"]] = r["n"], r["words"]
    places = int(sums[0].sum())

    own = CLASSES - GROUPS                   # words with a class of their own leave their group
    np.subtract.at(sums[0], group[:own], n[:own])
    np.subtract.at(sums[1], group[:own], 1)
    left = sums.copy()
    np.subtract.at(left[0], group[own:], n[own:])
    np.subtract.at(left[1], group[own:], 1)
    # One more place in each group is kept for words that the corpus lacks.
    others = np.log((left[0] + 1) / (left[1] + 1) / (sums[0] + 1))
    classes, shares = group.copy(), np.log(n / (sums[0][group] + 1).clip(n))
    classes[:own], shares[:own] = GROUPS + np.arange(len(word[:own])), 0
    order = np.argsort(word)
    return Vocabulary(word[order], (GROUPS + 1 + order).astype(np.int16), classes[order].astype(np.int16),
                      shares[order], others, places)


def contexts(inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the inputs of the ``SIDE`` tokens before and after it, as rows of an array."""
    sizes = np.diff(bounds)
    line = np.zeros(len(inputs) + SIDE * (len(sizes) + 1), np.int16)   # empty places keep texts apart
    at = np.arange(len(inputs)) + np.repeat(SIDE * np.arange(1, len(sizes) + 1), sizes)
    line[at] = inputs
    return np.stack([line[at + k] for k in range(-SIDE, SIDE + 1) if k])


def new_network(seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)
    return {"inputs": rng.normal(0, 0.1, (2 * SIDE, 1 + GROUPS + WORDS, HIDDEN)).astype(np.float32),
            "hidden": np.zeros(HIDDEN, np.float32),
            "outputs": rng.normal(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32),
            "bias": np.zeros(CLASSES, np.float32)}


def forward(net: Parameters, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer and the score of every class for each context; the scores'
    exponentials, divided by their sum, are the probabilities."""
    hidden = net["inputs"][0].take(around[0], 0)
    for k in range(1, 2 * SIDE):
        hidden += net["inputs"][k].take(around[k], 0)
    hidden += net["hidden"]
    np.tanh(hidden, out=hidden)
    scores = hidden @ net["outputs"]
    scores += net["bias"]
    return hidden, scores


def log_probabilities(net: Parameters, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log-probability of each place's own class."""
    found = np.empty(len(classes), np.float32)
    for at in range(0, len(classes), BATCH):
        own = classes[at:at + BATCH]
        scores = forward(net, around[:, at:at + BATCH])[1]
        found[at:at + BATCH] = scores[np.arange(len(own)), own]
        found[at:at + BATCH] -= np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
    return found


def gradients(net: Parameters, around: np.ndarray, classes: np.ndarray) -> Parameters:
    """Gradients of the summed negative log-probability; ``context`` is that of each place's inputs."""
    hidden, error = forward(net, around)
    np.exp(error, out=error)
    error /= error.sum(1, keepdims=True)
    error[np.arange(len(classes)), classes] -= 1
    back = (error @ net["outputs"].T) * (1 - hidden ** 2)
    return {"context": back, "hidden": back.sum(0), "outputs": hidden.T @ error, "bias": error.sum(0)}


class Trainer:
    """Adagrad on a copy of the network; each input row has one rate."""

    def __init__(self, net: Parameters, step: float):
        self.net = {k: v.copy() for k, v in net.items()}
        self.squares = {k: np.full(v.shape[:2] if k == "inputs" else v.shape, 1e-2, np.float32) for k, v in net.items()}
        self.step, self.places = step, 0

    def fit(self, around: np.ndarray, classes: np.ndarray, rng: np.random.Generator) -> None:
        """Predict a share of the places, in random order."""
        masked = rng.permutation(len(classes))[:int(np.ceil(MASKED * len(classes)))]
        self.places += len(masked)
        for some in np.array_split(masked, -(-len(masked) // BATCH)):
            near = around[:, some]
            found = gradients(self.net, near, classes[some])
            back = found.pop("context")
            for k, g in found.items():
                self.squares[k] += g * g
                self.net[k] -= self.step * g / np.sqrt(self.squares[k])
            for k, most in LIMITS.items():
                np.clip(self.net[k], -most, most, out=self.net[k])
            for k, row in enumerate(near):
                order = np.argsort(row, kind="stable")
                own, first = np.unique(row[order], return_index=True)
                g = np.add.reduceat(back[order], first)
                self.squares["inputs"][k, own] += (g * g).mean(1)
                self.net["inputs"][k, own] -= self.step * g / np.sqrt(self.squares["inputs"][k, own])[:, None]


def _packed(places: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([places], pa.int64()), pa.array([values.tobytes()], pa.binary())],
                                      ["places", "net"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of the copies that reach a task, weighted by their places."""
    total, mean = 0, None
    for batch in batches:
        for places, net in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(net.as_buffer(), np.float32)
            total += places
            mean = values.copy() if mean is None else mean + (values - mean) * np.float32(places / total)
    if mean is not None:
        yield _packed(total, mean)


def training_texts(docs: DataFrame, text_col: str = "text", masked: int | None = None) -> DataFrame:
    """All texts, in two tasks a core at most, and in fewer if a round masks few places: each task
    shuffles a copy of the network, whatever the number of its texts."""
    most = 2 * docs.sparkSession.sparkContext.defaultParallelism
    if masked is not None:
        most = min(most, masked // COPY_PLACES + 1)
    return docs.select(F.col(text_col).alias("text")).coalesce(most)


def train(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = ROUNDS) -> Parameters:
    """Train on all texts; one averaged copy a round reaches the driver."""
    spark = docs.sparkSession
    net = new_network()
    shapes = {k: v.shape for k, v in net.items()}
    ends = np.cumsum([v.size for v in net.values()])[:-1]
    passes = min(MOST_PASSES, -(-LEAST_PLACES // (int(MASKED * vocabulary.places) + 1)))
    words = spark.sparkContext.broadcast(vocabulary)   # WORDS entries
    texts = training_texts(docs, text_col, int(MASKED * vocabulary.places * passes / rounds))
    for k in range(rounds):
        current = spark.sparkContext.broadcast(net)    # 6 MB, whatever the corpus

        def run(batches: Iterator[pa.RecordBatch], current=current, k=k) -> Iterator[pa.RecordBatch]:
            trainer, rng = None, np.random.default_rng(k)
            for batch in batches:
                for rows in text_slices(batch.column(0)):
                    found = tokens(rows)
                    if not len(found.words):
                        continue
                    trainer = trainer or Trainer(current.value, STEP / (1 + k))
                    inputs, classes, _ = words.value.look_up(found)
                    around = contexts(inputs, found.bounds)
                    for _ in range(passes):
                        trainer.fit(around, classes, rng)
            if trainer:
                yield _packed(trainer.places, np.concatenate([trainer.net[x].ravel() for x in shapes]))

        dealt = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)
        copies, n = dealt.mapInArrow(run, "places long, net binary"), dealt.rdd.getNumPartitions()
        while n > 1:
            n = -(-n // MERGED)
            copies = copies.repartition(n).mapInArrow(_merge, "places long, net binary")
        for r in copies.collect():
            parts = np.split(np.frombuffer(r["net"], np.float32), ends)
            net = {x: part.reshape(shape) for (x, shape), part in zip(shapes.items(), parts)}
    return net


def score(docs: DataFrame, vocabulary: Vocabulary, net: Parameters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_likelihood`` (natural logarithms) and ``mean_log_likelihood``."""
    added = ["n_tokens", "log_likelihood", "mean_log_likelihood"]
    kept = [c for c in docs.columns if c not in added]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(added[0], T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in added[1:])])
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, net = shared.value
        for batch in batches:
            size, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for rows in text_slices(batch.column(batch.schema.get_field_index(text_col))):
                found = tokens(rows)
                inputs, classes, logs = words.look_up(found)
                around = contexts(inputs, found.bounds)
                logs += log_probabilities(net, around, classes)
                size[rows.first:rows.last] = np.diff(found.bounds)
                total[rows.first:rows.last] = row_sums(logs, found.bounds)
            mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(size), pa.array(total), mean],
                schema.names)

    return docs.mapInArrow(run, schema)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the whole corpus, then score every whole document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    vocabulary = gather_vocabulary(docs)
    return score(docs, vocabulary, train(docs, vocabulary)).drop("text")
