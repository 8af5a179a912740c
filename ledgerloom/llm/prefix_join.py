"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is 0.8
or more.  If all sets are sorted by one order, linked sets share one of their
first ``n - ceil(0.8 n) + 1`` shingles.  The order puts shingles that are frequent
in the corpus last, so that passages which many documents hold seldom bring
documents together.  Any order gives the same links; a better one only saves work.

1. Equal sets collapse to one set, sets with equal size and prefix to one group.
2. Groups meet at the shingles of their prefixes.  Each first meets one leader for
   every shingle and size class instead of every other member, so a large family
   of copies costs one comparison for each member.
3. Verified links join sets to components.  Where a shingle or a group still brings
   different components together, all pairs between them that can be similar enough
   are expanded to their members and verified too, so no link is lost.

Before texts are compared, sketches of the sets rule out pairs that share a passage
and little else.  A sketch notes for each of 512 parts of the hash range whether the set
has an odd number of shingles there.  Where two sketches differ, so do the sets, by one
shingle at least, so a pair whose sketches differ too often can't be linked.  Large
sets would differ in half of the bits anyway and have a second sketch of 4096 parts.

Documents with fewer than five words have one shingle, the whole sequence.
Documents that are null or have no words have no shingles and are linked with
nothing.  An id names one document, so rows that repeat an id repeat its text and
get equal results.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import broadcast_if_small, read_documents, shuffles_removed, text_slices
from ledgerloom.llm.shingles import mixed, shingle_sets
from ledgerloom.operators.components import connected_components
from ledgerloom.session import run_folder

PERCENT = 80
FREQUENT_SHINGLES = 500_000
SEEN_TOGETHER = 4
SHINGLED_BYTES = 1 << 20
STRETCH_SHINGLES = 2_000_000
MEMBERS_AT_ONCE = 500
SKETCH_BITS = 9     # of a shingle's hash, which name its part of the range
SKETCH_NUMBERS = (1 << SKETCH_BITS) // 64
WIDE_BITS, WIDE_ABOVE = 12, 800
MARK_BITS = 27      # of a shingle's hash, which name its mark
SIGNATURE = "doc_id long, n_shingles int, low long, high long, sketch array<long>, wide array<long>, prefix array<long>"


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Up to ``FREQUENT_SHINGLES`` shingles of the most documents, the most frequent last.

    A shingle counts where several documents of one stretch of rows hold it.
    Only the order of shingles depends on the outcome.
    """

    def count(sets: list[np.ndarray]) -> pa.RecordBatch:
        each = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        each.sort()
        often = each[SEEN_TOGETHER - 1:] == each[:max(0, len(each) - SEEN_TOGETHER + 1)]
        found, n = np.unique(each[SEEN_TOGETHER - 1:][often], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n + SEEN_TOGETHER - 1)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows in text_slices(batch.column(0), SHINGLED_BYTES):
                sets = shingle_sets(rows.data, rows.offsets)
                held, size = held + sets, size + sum(map(len, sets))
                if size >= STRETCH_SHINGLES:
                    yield count(held)
                    held, size = [], 0
        yield count(held)

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    return top.column("shingle").to_numpy()[::-1].view(np.uint64).copy()


def prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1 if n else 0


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """One bit for each of ``2 ** bits`` parts of the hash range: whether an odd number of the shingles is in it."""
    parts = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits((np.bincount(parts, minlength=1 << bits) & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each document's set size, a 128-bit digest of its set, the set's sketches and its prefix."""
    by_value = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            for rows in text_slices(batch.column(1), SHINGLED_BYTES):
                sets = shingle_sets(rows.data, rows.offsets)
                low = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
                high = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                sketches = np.concatenate([sketch(s) for s in sets])
                places = np.arange(0, len(sketches) + 1, SKETCH_NUMBERS, dtype=np.int32)
                wide = [sketch(s, WIDE_BITS) if len(s) > WIDE_ABOVE else None for s in sets]
                prefixes = []
                for s in sets:
                    size = prefix_length(len(s))
                    if len(known) and len(s):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        often = known[at] == s
                        rare = s[~often]
                        if len(rare) < size:
                            rare = np.append(rare, s[often][np.argsort(rank[at[often]])])
                        s = rare
                    prefixes.append(s[:size])
                bounds = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
                tokens = np.concatenate(prefixes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.first:rows.last], pa.array([len(s) for s in sets], pa.int32()),
                     pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(places), pa.array(sketches)), pa.array(wide, pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens))],
                    ["doc_id", "n_shingles", "low", "high", "sketch", "wide", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(run, SIGNATURE)


def marks(shingles: DataFrame) -> np.ndarray:
    """One bit for each of ``2 ** MARK_BITS`` parts of the hash range, set where one of the shingles is."""
    part = F.shiftrightunsigned("shingle", 64 - MARK_BITS)
    found = (shingles.select(F.shiftright(part, 6).alias("number"), F.element_at(
                F.array(*[F.lit(1 << i if i < 63 else -1 << 63) for i in range(64)]), (part % 64 + 1).cast("int")).alias("bit"))
             .groupBy("number").agg(F.bit_or("bit").alias("bits")).toArrow())   # 32 MB at most
    numbers = np.zeros(1 << MARK_BITS - 6, np.int64)
    numbers[found.column("number").to_numpy()] = found.column("bits").to_numpy()
    return numbers.view(np.uint64)


def marked_postings(groups: DataFrame, marked: np.ndarray) -> DataFrame:
    """``group, size, position, shingle`` for the shingles in the prefixes of ``group, size, prefix`` that have a mark."""
    shared = groups.sparkSession.sparkContext.broadcast(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(2)
            shingles = prefixes.flatten().to_numpy()
            part = shingles.view(np.uint64) >> np.uint64(64 - MARK_BITS)
            at = np.flatnonzero(shared.value[part >> np.uint64(6)] >> (part & np.uint64(63)) & np.uint64(1))
            sizes = prefixes.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array((at - (np.cumsum(sizes) - sizes)[row]).astype(np.int32)), pa.array(shingles[at])],
                ["group", "size", "position", "shingle"])

    return groups.select("group", "size", "prefix").mapInArrow(run, "group long, size int, position int, shingle long")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each leader, whose row comes first, to the members after it."""
    key = own = None
    for batch in batches:
        a, b = [], []
        for rows in text_slices(batch.column(3), SHINGLED_BYTES):
            for i, s in enumerate(shingle_sets(rows.data, rows.offsets), rows.first):
                leader, share, member = (batch.column(k)[i].as_py() for k in range(3))
                if member is None:
                    key, own = (leader, share), s
                elif key == (leader, share):
                    both = len(np.intersect1d(own, s, assume_unique=True))
                    if 100 * both >= PERCENT * (len(own) + len(s) - both):
                        a.append(leader)
                        b.append(member)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of document ids whose whole texts are similar enough.

    A leader's text is sent once for every ``MEMBERS_AT_ONCE`` of its members,
    which spreads the members of a popular leader over tasks.
    """
    pairs = pairs.checkpoint()
    members = F.count(F.lit(1)).alias("members")
    shares = F.ceil(F.col("members") / MEMBERS_AT_ONCE).cast("int")
    leaders = pairs.groupBy("a").agg(members).withColumn("shares", shares)
    ids = broadcast_if_small(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = texts.join(ids, "doc_id", "left_semi")
    spread = pairs.join(leaders, "a").select("a", F.pmod(F.xxhash64("b"), F.col("shares")).cast("int").alias("share"), "b")
    member_rows = spread.join(texts, spread["b"] == texts["doc_id"]).select("a", "share", "b", "text")
    leader_rows = (leaders.join(texts, leaders["a"] == texts["doc_id"])
                   .select("a", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                           F.lit(None).cast("long").alias("b"), "text"))
    return (leader_rows.union(member_rows).repartition("a", "share")
            .sortWithinPartitions("a", "share", F.asc_nulls_first("b")).mapInArrow(_overlaps, "a long, b long"))


def _can_link(size_a: str, rest_a: str, size_b: str, rest_b: str) -> Column:
    """Whether two sets that meet at their first common shingle can be similar enough.

    ``rest`` counts a set's shingles from that one on.  All common ones are among
    them, so both rests must reach the overlap that the sizes ask for.
    """
    overlap = PERCENT * (F.col(size_a) + F.col(size_b))
    return (((100 + PERCENT) * F.col(rest_a) >= overlap) & ((100 + PERCENT) * F.col(rest_b) >= overlap))


def _few(differences: Column, size_a: str, size_b: str) -> Column:
    """Whether sets with at least so many differences can be similar enough."""
    return (100 + PERCENT) * differences <= (100 - PERCENT) * (F.col(size_a) + F.col(size_b))


def _differences(all_a: str, any_a: str, all_b: str, any_b: str) -> Column:
    """In how many bits every sketch of one family differs from every sketch of another.

    ``all`` holds the bits that all sketches of a family have, ``any`` those that some have.
    A single set is a family with one sketch for both.
    """
    def apart(i: int) -> Column:
        every_a, some_a, every_b, some_b = (F.col(c)[i] for c in (all_a, any_a, all_b, any_b))
        return F.bit_count(every_a.bitwiseAND(F.bitwise_not(some_b)).bitwiseOR(every_b.bitwiseAND(F.bitwise_not(some_a))))

    return reduce(operator.add, map(apart, range(SKETCH_NUMBERS)))


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets whose sketches differ little enough for a link."""
    one, two = (sets.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"),
                            F.col("wide").alias(f"wide_{c}")) for c in ("a", "b"))
    wide = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), operator.add)
    return (pairs.join(one, "a").join(two, "b")
            .filter(_few(_differences("sketch_a", "sketch_a", "sketch_b", "sketch_b"), "size_a", "size_b"))
            .filter(F.coalesce(_few(wide, "size_a", "size_b"), F.lit(True))).select("a", "b"))


def _first_pairs(postings: DataFrame) -> DataFrame:
    """Each group with the leader that it shares most shingles with, and each leader with
    that of the size class below.

    The leader of a shingle is the set in which the fewest rarer shingles precede it:
    of a family of copies, the one with the fewest changes of its own.
    """
    leaders = (postings.groupBy("shingle", "size_class").agg(F.min(F.struct("position", "group", "size", "rest")).alias("first"))
               .select("shingle", "size_class", F.col("first.group").alias("leader"), F.col("first.size").alias("leader_size"),
                       F.col("first.rest").alias("leader_rest")))
    within = (postings.join(leaders, ["shingle", "size_class"]).filter("`group` <> leader")
              .filter(_can_link("size", "rest", "leader_size", "leader_rest"))
              .select("leader", F.col("group").alias("member")))
    below = leaders.select("shingle", (F.col("size_class") + 1).alias("size_class"), F.col("leader").alias("lower"),
                           F.col("leader_size").alias("lower_size"), F.col("leader_rest").alias("lower_rest"))
    across = (leaders.join(below, ["shingle", "size_class"])
              .filter(_can_link("leader_size", "leader_rest", "lower_size", "lower_rest"))
              .select(F.col("lower").alias("leader"), F.col("leader").alias("member")))
    best = Window.partitionBy("member", "kind").orderBy(F.desc("n"), "leader")
    return (within.withColumn("kind", F.lit(0)).union(across.withColumn("kind", F.lit(1)))
            .groupBy("member", "kind", "leader").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("place", F.row_number().over(best)).filter("place = 1")
            .select(F.col("leader").alias("a"), F.col("member").alias("b")))


def _remaining_pairs(postings: DataFrame, sets: DataFrame, components: DataFrame, folder: str) -> DataFrame:
    """All pairs of sets that may be similar enough but are in no common component yet; ``folder`` takes a step's rows."""
    labelled = (sets.join(components, sets["set_id"] == components["id"], "left")
                .select("group", "set_id", "n_shingles", "sketch", F.coalesce("component", "set_id").alias("component")))
    spans = labelled.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    postings.select("shingle", "group", "size", "rest").join(spans, "group").write.parquet(f"{folder}/met")
    met = postings.sparkSession.read.parquet(f"{folder}/met")
    open_shingles = met.groupBy("shingle").agg(F.min("least").alias("least"), F.max("most").alias("most")).filter("least <> most")
    members = (met.select("shingle", "group", "size", "rest").join(open_shingles.select("shingle"), "shingle")
               .join(labelled, "group").select("shingle", "component", "set_id", "size", "rest")).checkpoint()
    # Components are paired first: members of one component never meet.
    numbers = [F.col("sketch")[i] for i in range(SKETCH_NUMBERS)]
    families = labelled.groupBy("component").agg(F.max("n_shingles").alias("most"), F.array(*map(F.bit_and, numbers)).alias("all"),
                                                 F.array(*map(F.bit_or, numbers)).alias("any"))
    sides = (members.groupBy("shingle", "component").agg(F.min("size").alias("size"), F.max("rest").alias("rest"))
             .join(families, "component"))
    others = sides.withColumnsRenamed({"component": "other", **{c: f"other_{c}" for c in ("size", "rest", "most", "all", "any")}})
    met = (sides.join(others, "shingle").filter(F.col("component") < F.col("other"))
           .filter(_can_link("size", "rest", "other_size", "other_rest"))
           .filter(_few(_differences("all", "any", "other_all", "other_any"), "most", "other_most"))
           .select("shingle", "component", "other"))
    one = members.withColumnsRenamed({"set_id": "a", "size": "size_a", "rest": "rest_a"})
    two = members.withColumnsRenamed({"set_id": "b", "size": "size_b", "rest": "rest_b", "component": "other"})
    between = (met.join(one, ["shingle", "component"]).join(two, ["shingle", "other"])
               .filter(_can_link("size_a", "rest_a", "size_b", "rest_b")).select("a", "b"))
    # The shingles that only one group holds are not among the postings, so its own members meet here.
    # Different sets of one size share all but one shingle at best, which is too few in small sets.
    apart = (labelled.filter(100 * (F.col("n_shingles") - 1) >= PERCENT * (F.col("n_shingles") + 1))
             .join(spans.filter("least <> most").select("group"), "group"))
    one = apart.select("group", "component", F.col("set_id").alias("a"))
    two = apart.select("group", F.col("component").alias("other"), F.col("set_id").alias("b"))
    inside = one.join(two, "group").filter("component < other").select("a", "b")
    return between.union(inside).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document of ``doc_id, text``."""
    with shuffles_removed(docs.sparkSession):
        return _near_duplicates(docs)


def _near_duplicates(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "prefix_join")
    signatures(docs, frequent_shingles(docs)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    identity = ["n_shingles", "low", "high"]
    filled = signed.filter("n_shingles > 0")

    # Sets are found by their digests; only then is the rest of one signature fetched for each.
    chosen = (filled.groupBy(*identity).agg(F.min("doc_id").alias("set_id"), F.first(F.xxhash64("prefix")).alias("start"))
              .withColumn("group", F.min("set_id").over(Window.partitionBy("n_shingles", "start"))).drop("start"))
    (chosen.join(filled.select(F.col("doc_id").alias("set_id"), "sketch", "wide", "prefix"), "set_id")
     .dropDuplicates(["set_id"]).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    groups = sets.filter("set_id = `group`").select("group", F.col("n_shingles").alias("size"), "prefix")
    # Most shingles occur in one group only and are left behind here, nearly all before the join.
    (groups.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
     .filter("n > 1").select("shingle").write.parquet(f"{folder}/meeting"))
    meeting = spark.read.parquet(f"{folder}/meeting")
    marked_postings(groups, marks(meeting)).join(meeting, "shingle").write.parquet(f"{folder}/postings")
    size_class = F.floor(F.log(F.col("size")) / math.log(100 / PERCENT)).cast("int")
    postings = (spark.read.parquet(f"{folder}/postings")
                .withColumns({"size_class": size_class, "rest": F.col("size") - F.col("position")}))

    texts = docs.select("doc_id", "text")
    inside = sets.filter("set_id <> `group`").select(F.col("group").alias("a"), F.col("set_id").alias("b"))
    links = verify(possible(_first_pairs(postings).union(inside), sets), texts).checkpoint()
    rest = verify(possible(_remaining_pairs(postings, sets, connected_components(links), folder), sets), texts)
    components = connected_components(links.union(rest))
    classes = (sets.join(components, sets["set_id"] == components["id"], "left")
               .select(*identity, F.coalesce("component", "set_id").alias("component_id")))
    linked = filled.select("doc_id", *identity).join(classes, identity)
    alone = signed.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.unionByName(alone.drop("sketch", "wide", "prefix")).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, folder))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each component."""
    dropped = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
