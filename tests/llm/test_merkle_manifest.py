"""The manifest's digests and proofs against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.merkle_manifest import fold, read_proofs, row_digest, siblings, write_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``(digest, members)`` nodes and each member's siblings from the bottom up."""
    beside = {m: "" for _, members in nodes for m in members}
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    beside[m] += "".join(d for d, _ in run[:k] + run[k + 1:])
        nodes = [(sha("".join(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "b": 8, "é": 65}, {f"g{i:02}": 1 + i % 3 for i in range(20)}])
def test_manifest_matches_a_plain_tree(spark, tmp_path, sizes):
    rows = [(1000 * n + i, group) for n, (group, size) in enumerate(sizes.items()) for i in range(size)]
    table = spark.createDataFrame(rows[::-1], "doc_id long, lang string")
    write_manifest(table.withColumn("digest", row_digest(F.col("doc_id"), F.col("lang"))), f"{tmp_path}/manifest")
    got = read_proofs(spark, f"{tmp_path}/manifest").select(
        "doc_id", "digest", "subroot", "root", siblings(F.col("path")), fold(F.col("digest"), F.col("path"))).collect()

    leaf = {i: sha(f"{len(str(i))}:{i}" + ("-" if g is None else f"{len(g.encode())}:{g}")) for i, g in rows}
    roots, beside = [], {}
    for group in sizes:
        ids = [i for i, g in rows if g == group]
        root, own = plain_tree([(leaf[i], [i]) for i in ids])
        roots.append((root, ids))
        beside |= own
    root, above = plain_tree(roots)
    subroot = {i: digest for digest, ids in roots for i in ids}
    assert {tuple(r) for r in got} == {(i, leaf[i], subroot[i], root, beside[i] + above[i], root) for i in leaf}


def test_changed_rows_miss_the_root(spark, tmp_path):
    table = spark.range(30).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("lang"), F.lit("x").alias("path"))
    write_manifest(table.withColumn("digest", row_digest(F.col("doc_id"))), f"{tmp_path}/manifest")
    proofs = read_proofs(spark, f"{tmp_path}/manifest").toDF("doc_id", "lang", "note", "digest", "subroot", "root", "path")
    now = F.when(F.col("doc_id") == 7, row_digest(F.lit(8))).otherwise(F.col("digest"))
    assert [r["doc_id"] for r in proofs.filter(fold(now, F.col("path")) != F.col("root")).collect()] == [7]


def test_manifest_of_no_rows(spark, tmp_path):
    write_manifest(spark.createDataFrame([], "doc_id long, lang string, digest string"), f"{tmp_path}/manifest")
    assert read_proofs(spark, f"{tmp_path}/manifest").count() == 0
