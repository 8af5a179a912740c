"""A manifest that commits to every row of a table with one digest, and a short proof for each row.

Rows are the leaves of one hash tree for each group (such as a language), in the
order of a key.  Eight neighbours at a time become one node, whose digest is that of
their digests one after the other; the last run may hold fewer.  The groups' own roots,
in the order of the groups, are the leaves of one more tree, and its root stands for
the whole table.

Each level is one aggregation by parent: conditional aggregates spread the children
into the columns ``node0`` to ``node7``.  All columns together give the parent's digest.
All but a node's own give its siblings, which are the proof that the node belongs to
the root.  A tree that has shrunk to a single node passes it on unhashed, so trees of all
sizes grow together.  No parent has more than eight children, so no task depends on the
size of a group.

Rows may hold nulls anywhere and may repeat; equal keys are ordered by the digest and the
columns that travel along.  A table without rows has a manifest without rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import broadcast_if_small
from ledgerloom.operators.keys import sequential_keys

FANOUT = 8
NODES = [f"node{k}" for k in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text; null is a dash."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _runs(nodes: DataFrame) -> DataFrame:
    """One row for every run of eight nodes, with the digest of the node that they become."""
    slot = F.col("at") % FANOUT
    runs = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"), "size").agg(
        *[F.max(F.when(slot == k, F.col("node"))).alias(name) for k, name in enumerate(NODES)])
    together = F.sha2(F.concat_ws("", *[f"{name}.digest" for name in NODES]), 256)
    return runs.withColumn("digest", F.when(F.col("size") == 1, F.col("node0.digest")).otherwise(together))


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Write the levels of all trees below ``path`` until each is a single node; returns the last."""
    spark, size = nodes.sparkSession, nodes.agg(F.max("size")).first()[0] or 0
    level = 1
    while True:
        _runs(nodes).write.parquet(f"{path}/level-{level}")
        runs = spark.read.parquet(f"{path}/level-{level}")
        size = -(-size // FANOUT)
        if size <= 1:
            return runs
        nodes = runs.select("tree", "at", F.ceil(F.col("size") / FANOUT).alias("size"), F.struct("digest").alias("node"))
        level += 1


def write_manifest(leaves: DataFrame, path: str, group: str = "lang", key: str = "doc_id") -> None:
    """Write the trees over ``leaves`` to a new folder.

    ``leaves`` holds each row's ``digest`` beside its group and key.  Any other columns
    travel along and come back with the proofs.
    """
    spark = leaves.sparkSession
    (leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.struct("digest", F.struct("*").alias("row")).alias("node"))
     .write.parquet(f"{path}/leaves"))
    placed = sequential_keys(spark.read.parquet(f"{path}/leaves"), ["group", "key"], "place")
    # A group's first place names its tree, which keeps the trees in the order of their groups.
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    found = broadcast_if_small(trees.withColumnRenamed("group", "name"))
    nodes = placed.join(found, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", "node")
    roots = _grow(nodes, f"{path}/groups").select("tree", F.struct("digest", "tree").alias("node"))
    joined = sequential_keys(roots, ["tree"], "place").select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(roots.count()).alias("size"), "node")
    _grow(joined, f"{path}/top")


def _children(runs: DataFrame) -> DataFrame:
    """The nodes of each run, with their siblings put before the siblings of the run itself."""
    def digests(names: list[str]) -> Column:
        return F.concat_ws("", *[f"{name}.digest" for name in names])

    nodes = F.array(*[F.struct(F.lit(k).alias("slot"), F.col(name).alias("node"), F.struct(
        digests(NODES[:k]).alias("left"), digests(NODES[k + 1:]).alias("right")).alias("beside"))
        for k, name in enumerate(NODES)])
    kept = [c for c in ("root", "subroot") if c in runs.columns]
    opened = runs.select("tree", "at", "size", "path", *kept, F.explode(nodes).alias("child")).filter("child.node is not null")
    path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array("child.beside"), "path"))
    return opened.select("tree", (F.col("at") * FANOUT + F.col("child.slot")).alias("at"), path.alias("path"), *kept, "child.node")


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The written levels below ``path``, from the leaves up to the single nodes."""
    levels = []
    while not levels or (levels[-1].agg(F.max("size")).first()[0] or 0) > FANOUT:
        levels.append(spark.read.parquet(f"{path}/level-{len(levels) + 1}"))
    return levels


def _descend(levels: list[DataFrame], nodes: DataFrame) -> DataFrame:
    """The lowest nodes of all trees, with the siblings on their way to ``nodes``, the single ones."""
    for runs in reversed(levels):
        nodes = _children(runs.drop("digest").join(nodes.drop("node"), ["tree", "at"]))
    return nodes


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the table with its proof.

    The row's own columns come first, then ``subroot`` (its group's root), ``root`` and
    ``path``, which holds the digests to the ``left`` and ``right`` on each level.
    """
    top = _levels(spark, f"{path}/top")
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    joined = _descend(top, top[-1].select("tree", "at", F.col("digest").alias("root"), nothing.alias("path")))
    groups = joined.select("node.tree", F.lit(0).cast("long").alias("at"), "root", F.col("node.digest").alias("subroot"), "path")
    return _descend(_levels(spark, f"{path}/groups"), groups).select("node.row.*", "subroot", "root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to by way of its siblings; the table's own root if the row is intact."""
    return F.aggregate(path, digest, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, level by level."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")
