"""Mixes sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target over its size.  Running sums of these expected copies are laid along a
line, one random offset is added, and a document is emitted once for each
whole number that its stretch of the line crosses.  Documents lie on the line
in order of size, so small and large ones are taken evenly and each source's
words come close to the target.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root


def share_out(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Shares ``total`` among sources by weight; none gets over ``most`` times
    its size, and what it can't take goes to the others by weight.

    The result is ``min(most * size, level * weight)`` at the one level where
    the sum is ``total`` (or every source at its limit when ``total`` is
    beyond them all).  Sources without words or weight get 0.
    """
    targets = {s: 0.0 for s in sizes}
    left = float(total)
    open_sources = sorted(
        (s for s in sizes if sizes[s] and weights.get(s, 0) > 0), key=lambda s: most * sizes[s] / weights[s]
    )
    weight = float(sum(weights[s] for s in open_sources))
    for s in open_sources:
        targets[s] = min(most * sizes[s], left * weights[s] / weight)
        left -= targets[s]
        weight -= weights[s]
    return targets


def cycle_weights(weights: tuple[float, ...]) -> Callable[[list], dict]:
    """Weights dealt in turn to the sources in code point order, null last."""

    def deal(sources: list) -> dict:
        ordered = sorted(sources, key=lambda s: (s is None, s or ""))
        return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}

    return deal


def mix_sources(
    documents: DataFrame,
    weights: Mapping | Callable[[list], Mapping],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    ``documents`` has ``doc_id``, ``source`` and ``size``.  ``weights`` maps
    each source to its weight, or makes that map from the list of sources.
    The mix holds ``share`` times the words of all documents; no document is
    emitted more than ``most`` times, rounded up.  Returns the three columns
    with ``source_size``, ``target`` (both of the document's source) and
    ``copies``.  The same rows and seed give the same mix.

    A null source is a source of its own.  A null size counts as 0.  Repeated
    rows are separate documents.  An empty table gives an empty result.

    Only one row per source comes to the driver; sources are the settings of a
    mix.  The ranks of a large source are counted in range partitions, each
    continued from the number of rows before it.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    # A key without nulls: joins and ranges treat it like any other text.
    rows = rows.withColumn("key", F.when(F.col("source").isNull(), "0").otherwise(F.concat(F.lit("1"), "source")))
    sizes = {r["key"]: (r["source"], r["n"]) for r in rows.groupBy("key", "source").agg(F.sum("size").alias("n")).collect()}
    by_source = {s: n for s, n in sizes.values()}
    dealt = weights(list(by_source)) if callable(weights) else weights
    targets = share_out(by_source, dealt, share * sum(by_source.values()), most)
    per_source = [
        (key, n, targets[s], targets[s] / n if n else 0.0, random.Random(f"{seed}:{key}").random())
        for key, (s, n) in sizes.items()
    ]
    plan = spark.createDataFrame(per_source, "key string, source_size long, target double, rate double, offset double")

    ranged = rows.repartitionByRange("key", "size", "doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("part", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("part", "key", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        .join(plan, "key")
    )
    rank = F.row_number().over(Window.partitionBy("part", "key").orderBy("size", "doc_id"))
    line = lambda r: F.floor(r * F.col("rate") + F.col("offset"))
    return (
        ranged.withColumn("rank", rank)
        .join(starts, ["part", "key"])
        .withColumn("rank", F.col("rank") + F.col("start"))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (line(F.col("rank")) - line(F.col("rank") - 1)).cast("long").alias("copies"),
        )
    )


def emit_copies(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix`` says,
    matched by ``doc_id``; columns as they are."""
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    taken = mix.filter("copies > 0").select(F.col("doc_id").alias("id"), copy.alias("copy"))
    return documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("document")).join(taken, "id").select("document.*")
