"""Connected components of large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    directed = edges.select(F.col("u").alias("node"), F.col("v").alias("other"))
    if larger:
        directed = directed.unionByName(edges.select(F.col("v").alias("node"), F.col("u").alias("other")))
    lowest = directed.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.withColumn("low", F.least("low", "node"))
    moved = directed.join(lowest, "node")
    if larger:
        linked = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("u"), F.col("low").alias("v"))
    else:
        linked = moved.select(F.col("other").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select(F.col("node").alias("u"), F.col("low").alias("v"))
        )
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list ``(src, dst)``.

    ``component`` is the smallest node reachable.  Two steps alternate until the
    edges stop changing: every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are.  Each pair of steps shortens
    paths by a constant factor, so long chains need few rounds, and the edge
    list never grows.  Rounds are checkpointed, edges with a null end or two
    equal ends are ignored (a node with only such edges is not returned).
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        links = _relink(_relink(links, larger=True), larger=False).checkpoint()
        # The links form stars exactly when no round changes them any more.
        found = links.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")
        ).first()
        if (found["n"], found["digest"]) == state:
            break
        state = (found["n"], found["digest"])
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
