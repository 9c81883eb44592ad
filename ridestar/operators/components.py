"""Connected components of an undirected graph, as DataFrame joins.

Alternates two star operations on the edge list.  The large star links every
neighbour above a node to the smallest node nearby; the small star does the
same for the neighbours below it.  Both keep the components as they are, and
the list shrinks to one edge from each node to the smallest node of its
component in a number of rounds that grows with the logarithm of the longest
chain.  There is no limit on rounds.

A node that holds a large share of all edges is safe: minima combine before
the shuffle, and the joins against them have one row per node on the other
side, so adaptive execution can split the busy node's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).select(
        F.col("hi").alias("node"), F.col("lo").alias("near")
    )
    smallest = both.groupBy("node").agg(F.min("near").alias("m"))
    smallest = smallest.select("node", F.least("node", "m").alias("m"))
    return (
        both.filter(F.col("near") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("near").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    below = edges.join(smallest, "hi").filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return below.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has two columns of one comparable type; their names don't
    matter.  Self-links, repeats and null ends are ignored.  ``component`` is
    the smallest node of the component.  Nodes without an edge are not
    returned: a left join onto the full node list labels them as themselves.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = (
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (a != b).alias("apart"))
        .filter("apart")
        .select("hi", "lo")
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
