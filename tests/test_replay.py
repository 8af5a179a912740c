"""The star replayed extract by extract: stops, repeats and the equality with one full load."""

import pytest
from table_checks import assert_same_rows, duck_for

from ledgerloom.plans import replay
from ledgerloom.plans.common import distinct_lines
from ledgerloom.plans.dimensions import store_dimension
from ledgerloom.plans.facts import customer_versions, fact_rows, product_versions
from ledgerloom.sources.tables import Tables


def same_rows(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def test_stopped_replay_ends_where_one_load_does(spark, sf_tiny, tmp_path, monkeypatch):
    out, publish, calls = f"{tmp_path}/star", replay.publish, []

    def stops_once(*args):
        calls.append(args[1].rsplit("/", 1)[-1])
        if len(calls) == 7:  # between two tables of the second run
            raise RuntimeError("stopped")
        return publish(*args)

    monkeypatch.setattr(replay, "publish", stops_once)
    with pytest.raises(RuntimeError, match="stopped"):
        replay.replay(spark, sf_tiny, out)
    report = replay.replay_star_refresh(spark, sf_tiny, out)
    assert_same_rows(report, duck_for(sf_tiny), replay.REPLAY_STAR_REFRESH_SQL)
    number = len(calls)
    assert calls[:4] == ["customers", "products", "stores", "fact"]

    states = replay.replay(spark, sf_tiny, out)
    assert len(calls) == number  # a repeated replay writes nothing
    t = Tables(spark, sf_tiny)
    wanted = {"customers": customer_versions(t), "products": product_versions(t), "stores": store_dimension(t.shop_snapshots),
              "fact": fact_rows(distinct_lines(t), t.purchases)}
    for name, rows in wanted.items():
        assert same_rows(replay.replayed_table(spark, out, states[-1], name), rows), name


def test_replay_without_orders_or_extracts(spark, make_tables, tmp_path):
    rows = replay.replay_star_refresh(spark, make_tables({}), f"{tmp_path}/star").collect()
    assert [tuple(r)[:7] for r in rows] == [(1, None, 0, 0, 0, 0, 0)]
