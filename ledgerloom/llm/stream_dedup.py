"""Exact deduplication with a stream whose state never expires.

Every delivery of documents lands as one narrow row each: the text's digest, the
document's id and where its content lies (file and row).  A stream reads what
landed and keeps, for each digest ever seen, the number of rows and the row that
stays, in RocksDB on the executors' disks with checkpoints in the shared folder.
A later delivery to the same folders is compared with all earlier ones.

A digest only proposes copies.  Texts of digests that occur more than once are
compared byte by byte: grouped by digest and whole text, so that copies collapse
before they are shuffled.  Different texts under one digest become groups of
their own.

Of equal texts the row with the largest id stays; of rows with equal ids too, the
last by file and row.  Null texts count as empty.  An empty table gives an empty
result.  Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.documents import broadcast_if_small, free_name, read_documents
from ledgerloom.session import run_folder

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise reserve megabytes each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("file", T.StringType()),
                      T.StructField("row", T.LongType())])
LANDED = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("place", PLACE)])
GROUPS = T.StructType([*LANDED.fields, T.StructField("n", T.LongType())])


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def place() -> Column:
    """The id of a document read from files, with the file and row of its content."""
    return F.struct("doc_id", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row")).alias("place")


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def land(docs: DataFrame, inbox: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append a delivery, documents as read from files, to the stream's inbox."""
    docs.select(digest(whole_text()).alias("digest"), place()).write.mode("append").parquet(inbox)


def update_groups(spark: SparkSession, inbox: str, groups: str, checkpoint: str,
                  files_at_once: int | None = None) -> None:
    """Run the stream over what has landed since the last run.

    ``groups`` receives the new count and place of every digest that a batch
    touches; a batch that is repeated after a failure repeats its rows.
    """
    reader = spark.readStream.schema(LANDED)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    state = reader.parquet(inbox).groupBy("digest").agg(F.max("place").alias("place"), F.count(F.lit(1)).alias("n"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(groups)).start())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()


def read_groups(spark: SparkSession, groups: str) -> DataFrame:
    """The latest ``digest, place, n``: counts only grow, so the largest is the latest."""
    try:
        rows = spark.read.schema(GROUPS).parquet(groups)
    except AnalysisException:  # nothing has landed yet
        return spark.createDataFrame([], GROUPS)
    return rows.groupBy("digest").agg(F.max(F.struct("n", "place")).alias("last")).select("digest", "last.place", "last.n")


def compare_texts(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``digest, text, place, n`` for each whole text under the digests that occur more than once."""
    hits = broadcast_if_small(groups.filter("n > 1").select("digest"))
    return (docs.select(digest(whole_text()).alias("digest"), whole_text().alias("text"), place())
            .join(hits, "digest", "left_semi")
            .groupBy("digest", "text").agg(F.max("place").alias("place"), F.count(F.lit(1)).alias("n")))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256, folder: str | None = None) -> DataFrame:
    """``place, digest, keep, n`` for every document: where it lies, where the copy that stays
    lies and how many copies there are.

    ``docs`` are documents as read from files.  Give a ``folder`` to go on from
    the state of earlier deliveries; they must then be part of ``docs`` too.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "stream_dedup")
    inbox, groups_path = f"{folder}/inbox", f"{folder}/groups"
    land(docs, inbox, digest)
    update_groups(spark, inbox, groups_path, f"{folder}/checkpoint")
    groups = read_groups(spark, groups_path)
    landed = spark.read.schema(LANDED).parquet(inbox)

    mixed = compare_texts(docs, groups, digest).groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    one_text = landed.join(groups.withColumnRenamed("place", "keep"), "digest")
    if mixed.isEmpty():
        return one_text.select("place", "digest", "keep", "n")
    # Different texts under one digest: their members are told apart by the text itself.
    mixed = mixed.select("digest")
    texts = compare_texts(docs, groups, digest).join(mixed, "digest", "left_semi").withColumnRenamed("place", "keep")
    apart = docs.select(digest(whole_text()).alias("digest"), whole_text().alias("text"), place()).join(
        texts, ["digest", "text"])
    return (one_text.join(mixed, "digest", "left_anti").select("place", "digest", "keep", "n")
            .unionByName(apart.select("place", "digest", "keep", "n")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its digest."""
    return deduplicate(read_documents(spark, folder)).select(
        F.col("place.doc_id").alias("doc_id"), F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs``, as read from files, without the copies that don't stay."""
    name = free_name(docs, "place")
    dropped = deduplicate(docs).filter(F.col("place") != F.col("keep")).select(F.col("place").alias(name))
    return docs.select("*", place().alias(name)).join(broadcast_if_small(dropped), name, "left_anti").select(*docs.columns)
