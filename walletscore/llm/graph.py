"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.llm.common import keep


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``edges`` (a, b: long).

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so a chain shortens by half per round. Labels are
    written after every round; nothing but one count reaches the driver.
    """
    links = keep(edges.where("a <> b").union(edges.where("a <> b").select("b", "a")).distinct())
    labels = keep(links.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component")))
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        seen = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        of = labels.select(F.col("node").alias("label"), "component")
        # A label is a node itself, so its own label is at most as large.
        after = keep(seen.join(of, "label").select("node", "old", F.least("label", "component").alias("component")))
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
