"""Waiting lines draw on their own store, then on the others, and what is missing is shown."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans.allocation import allocate_stock


def test_stock_goes_to_the_first_lines(spark, make_tables):
    asked = [(1, 1, 4, "OPEN"), (2, 1, 3, "PAID"), (3, 2, 3, "OPEN"), (4, 3, 2, "OPEN"), (5, 1, 9, "COMPLETE")]
    folder = make_tables({
        "purchases": [(o, dt.datetime(2019, 12, o), 1, status, store) for o, store, _, status in asked],
        "order_lines": [(o, 1, 7, Decimal("2.00"), units, None) for o, _, units, _ in asked],
        "stock_levels": [(1, 1, 7, 5), (2, 2, 7, 4), (3, 3, 7, -2)]})
    given = {(r["order_id"], r["store_id"]): r["units"] for r in allocate_stock(spark, folder).collect()}
    assert given == {(1, 1): 4, (2, 1): 1, (2, 2): 1, (2, None): 1, (3, 2): 3, (4, None): 2}
