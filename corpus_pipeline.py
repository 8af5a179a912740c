"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet in between, so a failed run loses one stage at most:

1. drop documents whose language can't be determined,
2. keep one of all copies of a text,
3. keep one document of each family of near-duplicates,
4. take documents from each source as often as its target weight asks for,
5. encode the texts as token ids.

Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import language_id, prefix_join, source_mixing, stream_dedup, trie_bpe
from ledgerloom.llm.documents import read_documents
from ledgerloom.session import run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stream_dedup.distinct_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return prefix_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mixing.mixed_rows(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return trie_bpe.encode(docs, trie_bpe.Vocabulary(trie_bpe.default_vocabulary_path()))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_copies),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
