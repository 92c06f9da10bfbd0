"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored

#: Parts into which the edges of one node are dealt in a join.
PARTS = 8


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Give each edge ``(node, other)`` the ``least`` of its node. A node may
    have very many edges, so they are dealt to several parts."""
    part = F.pmod(F.xxhash64("other"), F.lit(PARTS))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return edges.withColumn("part", part).join(least.withColumn("part", parts), ["node", "part"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has two columns of the same type, in either direction, repeats and
    loops allowed. Returns ``node, component`` for every node that has an edge to
    another and isn't itself the smallest of its component.

    Alternates the large-star and small-star steps: each links the neighbours of
    a node to the smallest of them, until every component is one star. The number
    of rounds grows with the logarithm of the longest path. Each round is written
    to the shared work folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    state = None
    while True:
        stars = stored(stars, "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).head()
        if now == state or now[0] == 0:
            return stars.select("node", F.col("other").alias("component"))
        state = now
        # Large star: every node links its larger neighbours to the smallest node it sees.
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("least"))
        large = (
            _with_least(both, least).filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        # Small star: every node links itself and its smaller neighbours to the smallest.
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        stars = (
            _with_least(large, least).filter("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(least.select("node", F.col("least").alias("other"))).distinct()
        )
