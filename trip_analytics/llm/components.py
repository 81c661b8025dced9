"""Connected components of a graph given by its links."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from trip_analytics.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``: long); the root is the component's smallest node.

    Each step takes the smallest root among a node's neighbours and then that
    root's own root, so long chains shrink by halves. It ends when no root changes.
    """
    edges = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = cut_lineage(edges)
    roots = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = edges.join(roots, edges.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = cut_lineage(step.join(up, "next").select("node", "old", F.least("next", "above").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root < old").isEmpty():
            return roots
