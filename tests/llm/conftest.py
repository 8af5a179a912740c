"""Small documents made up for the tests: nulls, empty, short, very long and repeated texts."""

import pytest

from ledgerloom.llm.documents import DOCUMENTS_SCHEMA

SENTENCE = "The quick brown fox jumps over the lazy dog while seven wizards mix potions. "
TEXTS = [
    (0, None), (1, ""), (2, "   \n\t"), (3, "one"), (4, "One"), (5, "a b c d"), (6, "a b c d e"),
    (7, SENTENCE * 3), (8, SENTENCE * 3), (9, SENTENCE * 3 + "Tail."), (10, SENTENCE * 2000),
    (11, "Größe über café naïve 漢字 😀 it's 'sup we'll <|endoftext|> x  y\n\n z"), (12, "12345 !!! ..."),
    (13, "Released under the MIT License."), (14, SENTENCE + "\nLicensed under the Apache License, Version 2.0.\n" + SENTENCE),
    (15, "The house is on the hill and the river runs by it."), (16, "Das Haus steht auf dem Hügel und der Fluss fließt."),
]


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """A folder whose documents table holds the texts above."""
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "de" if i == 16 else None if i == 3 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in TEXTS]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def texts():
    return {i: t or "" for i, t in TEXTS}
