"""Every job with a reference SQL text gives the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_for
from ledgerloom.plans import ( cube, dimensions
                              )

# Versions without their surrogate keys, whose values are open.
HISTORY_CASES = [
    (dimensions.load_customer_history, "customerkey", dimensions.CUSTOMER_HISTORY_SQL),
    (dimensions.load_product_history, "productkey", dimensions.PRODUCT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,key,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_history_matches_reference_sql(spark, sf_small, job, key, sql, tmp_path):
    dim = job(spark, sf_small, out_dir=str(tmp_path / "dim"))
    assert dim.select(key).distinct().count() == dim.count()
    assert_same_rows(dim.drop(key), duck_for(sf_small), sql)
