"""Connected components of linked nodes, at any depth.

Every node points at a node of its component that is no larger than itself.
Each round lets a node, and the node it points at, take the smallest
grand-parent seen over its links, then shortens the path by one jump.  Paths
therefore halve while trees merge, and a chain of ``n`` nodes needs about
``log n`` rounds.  A round ends in a grouped ``min``, which is partial on the
map side, and its joins read stored tables, so Spark can split a node that a
large share of all links meet in.  The driver receives one flag per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links``, a table of two columns.

    ``component`` is the smallest node reachable.  Rows with a null on either
    side are no links; a node linked only to itself is its own component.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    both = stored(both.union(both.select("v", "u")).distinct(), "links")
    parents = stored(
        both.groupBy("u").agg(F.min("v").alias("p")).select("u", F.least("u", "p").alias("p")), "parents"
    )
    while True:
        up = parents.select(F.col("u").alias("p"), F.col("p").alias("g"))
        jumped = parents.join(up, "p").select("u", "p", "g")
        seen = both.join(jumped.select(F.col("u").alias("v"), "g"), "v").groupBy("u").agg(F.min("g").alias("best"))
        moves = jumped.join(seen, "u").select(
            F.explode(
                F.array(
                    F.struct(F.col("u"), F.least("best", "g").alias("p"), F.col("p").alias("was")),
                    F.struct(F.col("p").alias("u"), F.col("best").alias("p"), F.lit(None).alias("was")),
                )
            ).alias("m")
        )
        after = moves.groupBy("m.u").agg(F.min("m.p").alias("p"), F.min("m.was").alias("was"))
        after = stored(after.select("u", F.least("p", "was").alias("p"), (F.col("p") < F.col("was")).alias("moved")), "parents")
        parents = after.select("u", "p")
        if after.where("moved").isEmpty():
            return parents.select(F.col("u").alias("node"), F.col("p").alias("component"))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, key: str) -> DataFrame:
    """``node, cluster, size`` for every distinct node, nodes being linked through shared keys.

    ``memberships`` holds ``(node, key)`` pairs.  Each member of a key is linked
    to the key's smallest member, never to all the others.  ``cluster`` is the
    smallest node (binary order) of the component and ``size`` the number of
    nodes in it; an unlinked node is its own cluster of size 1.
    """
    members = stored(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).dropna().distinct(), "members")
    first = members.groupBy("k").agg(F.min("n").alias("first"))
    components = link_components(members.join(first, "k").select("n", "first"))
    labels = stored(
        nodes.select(F.col(node).alias("n")).distinct()
        .join(components.withColumnRenamed("node", "n"), "n", "left")
        .select("n", F.coalesce("component", "n").alias("cluster")),
        "clusters",
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select(F.col("n").alias(node), "cluster", "size")
