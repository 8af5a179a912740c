"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id it reaches.

    Each round takes the smallest component among the neighbours, then follows
    that component's own pointer, so long chains shrink by more than half.
    Rounds are checkpointed and only the number of changes reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    now = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = (both.join(now, both["b"] == now["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        least = now.join(near, "id").select("id", F.col("component").alias("before"),
                                            F.least("component", "near").alias("via"))
        pointer = now.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        moved = least.join(pointer, "via").select(
            "id", F.least("via", "beyond").alias("component"), "before").checkpoint()
        now = moved.select("id", "component")
        if moved.filter("component <> before").isEmpty():
            return now
