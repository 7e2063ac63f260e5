"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.session import pin


def _point_to_least(moved: DataFrame, arcs: DataFrame) -> DataFrame:
    """Turn each moved arc (node, other) into (other, least of node and its others in ``arcs``)."""
    least = arcs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return moved.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type, read as undirected links; NULL ends and
    links from a node to itself are ignored. Returns ``node`` and ``component`` for
    each node other than a component's smallest. Alternates two steps until nothing
    changes: larger neighbours are linked to a node's least neighbour, then smaller
    ones are. The rounds grow with the logarithm of the longest chain, and no task
    holds a component.
    """
    a, b = links.columns[:2]
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    arcs = pin(down.where(F.col(links.columns[0]).isNotNull() & F.col(links.columns[1]).isNotNull() & (F.col("node") > F.col("other"))).distinct())
    mark = None
    while True:
        seen = arcs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == mark or not seen[0]:
            return arcs.select("node", F.col("other").alias("component"))
        mark = seen
        up = arcs.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = _point_to_least(up, arcs.union(up)).distinct()
        small = _point_to_least(large, large)
        kept = large.groupBy("node").agg(F.min("other").alias("other"))
        arcs = pin(small.union(kept).where(F.col("node") > F.col("other")).distinct())
