"""Graph analyses over trips, as iterated DataFrame joins.

Both run rounds of joins and aggregations until nothing changes.  The edge
list and each round's new rows are checkpointed to the shared checkpoint
folder (``spark.checkpoint.dir``): the trips are scanned once, the lineage
stays short, and a lost executor recomputes from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root
from ridestar.functions.text import trim_spaces
from ridestar.operators.components import connected_components


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def driver_identity_groups(trips: DataFrame) -> DataFrame:
    """Driver ids linked through shared names, with the group's smallest id
    and its number of ids."""
    pairs = (
        trips.select(trim_spaces("driver_id").alias("id"), trim_spaces("driver_name").alias("name"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    pairs = _cut(pairs)
    # Ids sort before names, so a component's smallest node is an id.
    links = pairs.filter(F.col("name").isNotNull()).select(
        F.concat(F.lit("0"), "id").alias("a"), F.concat(F.lit("1"), "name").alias("b")
    )
    labels = connected_components(links).filter(F.col("node").startswith("0"))
    labels = labels.select(F.expr("substring(node, 2)").alias("id"), F.expr("substring(component, 2)").alias("label"))
    grouped = (
        pairs.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    )
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "label").select(
        F.col("id").alias("driver_id"), F.col("label").alias("group_id"), "group_size"
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """All reachable (from, to) pairs of a directed graph with the fewest hops.

    Breadth-first search from every node at once: each round extends the
    newest frontier by one edge and keeps only pairs not reached before.
    ``edges`` holds distinct (src, dst).  Each round stores only its new pairs.
    """
    edges = _cut(edges)
    frontier = edges.select(F.col("src").alias("from_city"), F.col("dst").alias("to_city"), F.lit(1).alias("hops"))
    reached = frontier
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        frontier = _cut(
            frontier.select("from_city", F.col("to_city").alias("src"))
            .join(edges, "src")
            .select("from_city", F.col("dst").alias("to_city"))
            .distinct()
            .join(reached, ["from_city", "to_city"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        reached = reached.unionByName(frontier)
    return reached


def city_reachability(silver: DataFrame) -> DataFrame:
    """For each source city, every city reachable by chains of trips."""
    edges = (
        silver.filter(
            F.col("source_city").isNotNull()
            & F.col("destination_city").isNotNull()
            & (F.col("source_city") != F.col("destination_city"))
        )
        .select(F.col("source_city").alias("src"), F.col("destination_city").alias("dst"))
        .distinct()
    )
    return shortest_hops(edges).select("from_city", "to_city", F.col("hops").cast("int"))
