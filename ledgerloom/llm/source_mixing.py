"""Mixing sources to target weights.

Each source gets a target number of words.  Its rate is the target over the
words that it has, and every document is emitted ``floor(rate)`` times plus one
copy with the remaining fraction as probability.  The chance of a document
comes from a hash of its id and a seed, so reruns agree.  In a source of few
documents one draw can miss the target by far.  So one pass adds up what each of
several seeds would take, and every source uses the seed that comes nearest.

Targets share a budget by weight.  A source never gives more than ``most``
times its words; what it can't give is shared among the others by weight, until
no target is above its limit.

Null sources form one source of their own, the last in order.  Null or wordless
texts have size 0.  Sources without words have target 0 and emit nothing.  Rows
with equal ids share one decision.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import broadcast_if_small, read_documents
from ledgerloom.operators.keys import sequential_keys
from ledgerloom.session import checkpoint_root

SEEDS_TRIED = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    ranked = sequential_keys(sources.withColumn("_unnamed", F.col("source").isNull()),
                             ["_unnamed", "source"], "_rank").drop("_unnamed")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).drop("_rank")


def target_words(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: ``budget`` times all words, shared by weight.

    A few sums over the sources settle the share of one unit of weight: sources
    at their limit leave the sharing, which raises the share of the rest.
    """
    limit, weight = most * F.col("source_size"), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = weight * share >= limit
        given, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(weight))).first()
        if not open_weight:
            return sources.withColumn("target", limit.cast("double"))
        raised = (budget * total - given) / open_weight
        if raised <= share * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, weight * share).cast("double"))
        share = raised


def extra_copy(seed: int | Column, fraction: Column) -> Column:
    """Whether a document gets one copy more, under a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / F.lit(float(1 << 53)) < fraction


def nearest_seeds(docs: DataFrame, targets: DataFrame, seed: int = 0, tried: int = SEEDS_TRIED) -> DataFrame:
    """Add ``rate`` and ``seed`` to the targets: of the seeds from ``seed`` on, the one whose words come nearest."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate"))
    fraction = F.col("rate") - F.floor("rate")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    plan = ["_source", "source_size", "target", "rate"]
    gap = F.abs(F.sum(F.when(extra_copy(F.col("seed"), fraction), F.col("size")).otherwise(0))
                - fraction * F.col("source_size"))
    return (docs.select("doc_id", "source", "size").join(broadcast_if_small(rated), same_source)
            .withColumn("seed", F.explode(F.sequence(F.lit(seed), F.lit(seed + tried - 1))))
            .groupBy(*plan, "seed").agg(gap.alias("gap"))
            .groupBy(*plan).agg(F.min(F.struct("gap", "seed"))["seed"].alias("seed")))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    plan = broadcast_if_small(nearest_seeds(docs, targets, seed).checkpoint())
    extra = extra_copy(F.col("seed"), F.col("rate") - F.floor("rate")).cast("int")
    return (docs.drop("source_size", "target", "copies", "rate", "seed")
            .join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.floor("rate") + extra).cast("int")).drop("_source", "rate", "seed"))


def mix(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), budget: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id, source, size``) with the copies that the mix takes of each."""
    checkpoint_root(docs.sparkSession)
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = cyclic_weights(sources, weights).checkpoint()  # read again for each step of the targets
    return with_copies(docs, target_words(weighed, budget, most), seed)


def emit_copies(docs: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return (docs.filter(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return emit_copies(mix(whole)).select("document.*")
