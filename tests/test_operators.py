"""Operators on their own: keys, JSON validity, statistics, runs, overflow."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerloom.operators.keys import fill_missing_ids, sequential_keys
from ledgerloom.operators.runs import consecutive_runs
from ledgerloom.operators.stats import histogram_stats, value_histogram
from ledgerloom.operators.text import ordered_join_with_overflow


def test_sequential_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    for parts in (1, 3, 17):
        keyed = sequential_keys(df.repartition(parts), ["k"], "key", 100)
        rows = sorted((r["k"], r["key"]) for r in keyed.collect())
        assert [key for _, key in rows] == list(range(101, 5101))


def test_fill_missing_ids_keeps_given_ids(spark):
    df = spark.createDataFrame([(5, "a"), (None, "b"), (None, "c"), (2, "d")], "id long, v string")
    got = {r["v"]: r["key"] for r in fill_missing_ids(df, "id", "key", ["v"]).collect()}
    assert got["a"] == 5 and got["d"] == 2 and {got["b"], got["c"]} == {6, 7}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10), min_size=1, max_size=40))
def test_histogram_stats_match_brute_force(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    row = histogram_stats(value_histogram(df, ["g"], "v"), ["g"], "v").collect()[0]
    s = sorted(values)
    n = len(s)
    median = (s[(n - 1) // 2] + s[n // 2]) / 2
    counts = {v: values.count(v) for v in set(values)}
    mode = min(v for v in counts if counts[v] == max(counts.values()))
    mean = (200 * sum(values) + n) // (2 * n) / 100
    assert (row["rows"], row["median"], row["mode"], row["mean"], row["lowest"],
            row["highest"]) == (n, median, mode, mean, s[0], s[-1])


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=60), min_size=1, max_size=30))
def test_runs_match_brute_force(spark, days):
    df = spark.createDataFrame([("k", d) for d in days], "k string, d int")
    got = sorted((r["run_first"], r["run_length"])
                 for r in consecutive_runs(df, ["k"], "d").collect())
    want, start = [], None
    for d in sorted(days):
        if start is None or d != prev + 1:
            if start is not None:
                want.append((start, prev - start + 1))
            start = d
        prev = d
    want.append((start, prev - start + 1))
    assert got == want


def test_overflow_marker_counts_left_out_values(spark):
    rows = [("o", i, "abcd") for i in range(10)]
    df = spark.createDataFrame(rows, "g string, pos int, name string")
    got = ordered_join_with_overflow(df, ["g"], ["pos"], "name", "items", limit=16).collect()
    # Three names and two separators make exactly 16 characters.
    assert got[0]["items"] == "abcd, abcd, abcd, ...(7)"
    fits = ordered_join_with_overflow(df, ["g"], ["pos"], "name", "items", limit=58).collect()
    assert fits[0]["items"] == ", ".join(["abcd"] * 10)


def test_ratio_of_large_numbers_rounds_exactly(spark):
    from ledgerloom.functions.money import round_half_up_ratio

    rows = spark.createDataFrame([(1005001, 1000001), (1005, 1000), (-1005, 1000), (1, 0)], "n long, d long")
    got = rows.select(round_half_up_ratio(F.col("n"), F.col("d")).cast("string").alias("r")).collect()
    assert [r["r"] for r in got] == ["1.00", "1.01", "-1.01", None]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab", max_size=9), min_size=1, max_size=40), st.integers(1, 90), st.integers(1, 7))
def test_overflow_does_not_depend_on_the_blocks(spark, names, limit, size):
    whole = ", ".join(names)
    kept = max(k for k in range(len(names) + 1) if len(", ".join(names[:k])) <= limit)
    want = whole if len(whole) <= limit else ", ".join(names[:kept]) + f", ...({len(names) - kept})"
    df = spark.createDataFrame([("o", i, name) for i, name in enumerate(names)], "g string, pos int, name string")
    got = ordered_join_with_overflow(df, ["g"], ["pos"], "name", "items", limit=limit, block=F.expr(f"pos div {size}"), sums={"places": "pos"})
    assert [tuple(r) for r in got.select("items", "places").collect()] == [(want, sum(range(len(names))))]
