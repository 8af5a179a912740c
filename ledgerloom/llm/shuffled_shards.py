"""A uniform shuffle of a table into shards of exact size.

Every partition's rows are counted.  How many rows each partition sends to each
shard is then drawn as a whole, a matrix with the partitions' counts as row sums
and the shard sizes as column sums, in the probabilities that a shuffle of all
rows would give.  Each partition permutes its rows to decide which of them go
where, and each shard permutes what it receives.  Together this is a uniform
permutation in which shard sizes differ by one row at most.

The rows are written once with their place, so that a task that runs again
finds the same rows in the same places.  Only counts reach the driver: one for
each partition and shard.

Columns may hold nulls; repeated rows are rows of their own.  Tables with fewer
rows than shards leave the last shards empty.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import free_name, read_documents
from ledgerloom.session import run_folder

ROW_BITS = 33  # monotonically_increasing_id: the partition is above, the row below
SLOTS_AT_ONCE = 20_000
EXACT_BELOW = 10 ** 9


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int,
                        exact_below: int = EXACT_BELOW) -> int:
    """How many of ``taken`` rows are good.  Numbers beyond numpy's range come from the
    distribution function over all values within 12 standard deviations."""
    if max(good, bad) < exact_below:
        return int(rng.hypergeometric(good, bad, taken))
    total = good + bad
    middle = (taken + 1) * (good + 1) // (total + 2)
    spread = int(12 * math.sqrt(taken * (good / total) * (bad / total) * (total - taken) / total)) + 20
    k = np.arange(max(0, taken - bad, middle - spread), min(taken, good, middle + spread) + 1)
    steps = ((good - k[:-1]) / k[1:]) * ((taken - k[:-1]) / (bad - taken + k[1:]))
    weight = np.concatenate([[0.0], np.cumsum(np.log(steps))])
    share = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(share, rng.random() * share[-1])])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng([seed, 0])
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, left in enumerate(rows):
        open_room = sum(room)
        for s in range(shards):
            open_room -= room[s]
            sent = draw_hypergeometric(rng, room[s], open_room, left) if left else 0
            matrix[p, s] = sent
            room[s] -= sent
            left -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 0,
                        slots_at_once: int = SLOTS_AT_ONCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps)."""
    spark = df.sparkSession
    place, chance, block, row, begin = (free_name(df, n) for n in ("place", "chance", "block", "row", "begin"))
    path = run_folder(spark, "shuffled_shards")
    df.drop("shard", "slot").withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright(place, ROW_BITS)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    matrix = communication_matrix([r["n"] for r in counts], shards, seed)
    sent = spark.sparkContext.broadcast({r["part"]: row for r, row in zip(counts, matrix)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=2)
        def shard_of_row(p: int) -> np.ndarray:
            numbers = sent.value[p]
            return np.random.default_rng([seed, 1, p]).permutation(np.repeat(np.arange(len(numbers), dtype=np.int32), numbers))

        for batch in batches:
            places = batch.column(place).to_numpy()
            parts, shard = places >> ROW_BITS, np.empty(len(places), np.int32)
            for p in np.unique(parts):
                own = parts == p
                shard[own] = shard_of_row(int(p))[places[own] & (1 << ROW_BITS) - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

    # The second permutation sorts each shard by a random number.  Its leading part
    # cuts large shards into blocks, whose counts say where each block begins.
    total = sum(r["n"] for r in counts)
    blocks = max(1, math.ceil(total / shards / slots_at_once))

    def dealt(rows: DataFrame) -> DataFrame:
        schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType())])
        return rows.mapInArrow(run, schema).withColumn(chance, F.xxhash64(F.lit(seed), place)).withColumn(
            block, F.floor(F.shiftrightunsigned(chance, 11) / F.lit(float(1 << 53)) * blocks).cast("int"))

    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt(placed.select(place)).groupBy("shard", block).agg(F.count(F.lit(1)).alias("n")).select(
        "shard", block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(begin))
    within = Window.partitionBy("shard", block).orderBy(chance, place)
    return (dealt(placed).withColumn(row, F.row_number().over(within)).join(F.broadcast(begins), ["shard", block])
            .withColumn("slot", (F.col(begin) + F.col(row) - 1).cast("long"))
            .select(*(c for c in placed.columns if c != place), "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents, texts included, into 16 shards of equal row counts.

    Each row has the document's place, what tells whether it arrived whole, and the document itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_documents(spark, folder)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "text", "lang", "source", "n_chars")
