"""Finds spellings of one name by the pairs of letters that they share.

Two spellings are similar if they share a given part of the letter pairs of the one
that has fewer.  They then also share one of its few rarest pairs: if all of those
were missing, too few would be left.  So only these pairs are looked up among the
letter pairs of the others, and every similar pair of spellings is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.operators.components import connected_components


def folded(text: Column) -> Column:
    """Lower case, and only letters, marks and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]", "")


def letter_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters; a single character stands for itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(2)))))


def similar_pairs(texts: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct, non-empty ``text`` values that are similar."""
    pieces = texts.select("text", letter_pairs(F.col("text")).alias("pairs")).withColumn("n", F.size("pairs"))
    single = pieces.select("text", "n", "pairs", F.explode("pairs").alias("pair"))
    common = single.groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    ranked = single.select("text", "pair").join(common, "pair").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("texts", "pair")))["pair"].alias("rare_first"))
    needed = F.ceil(F.col("n") * F.lit(least_share) - 1e-9)
    rarest = pieces.join(ranked, "text").select(
        F.col("text").alias("a"),
        F.col("n").alias("n_a"),
        F.col("pairs").alias("pairs_a"),
        needed.alias("needed"),
        F.explode(F.slice("rare_first", F.lit(1), (F.col("n") - needed + 1).cast("int"))).alias("pair"),
    )
    found = rarest.join(single.withColumnsRenamed({"text": "b", "n": "n_b", "pairs": "pairs_b"}), "pair")
    fewer = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    return found.filter(fewer & (F.size(F.array_intersect("pairs_a", "pairs_b")) >= F.col("needed"))).select("a", "b").distinct()


def spelling_clusters(values: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Groups the spellings in ``values`` (``spelling``, null ones are left out) that similarity links.

    Returns one row per distinct spelling: ``occurrences`` and ``preferred``, the most
    frequent spelling of its group, the smallest on ties.  A spelling without letters
    or digits stays alone.
    """
    counted = values.filter("spelling is not null").groupBy("spelling").agg(F.count(F.lit(1)).alias("occurrences"))
    counted = counted.withColumn("text", folded(F.col("spelling"))).checkpoint()
    texts = counted.filter("text <> ''").select("text").distinct()
    groups = connected_components(similar_pairs(texts, least_share)).withColumnsRenamed({"node": "text"})
    # The marks keep spellings without letters apart from each other and from all groups.
    alone = F.concat(F.lit("="), "spelling")
    group = F.when(F.col("text") == "", alone).otherwise(F.concat(F.lit("~"), F.coalesce("component", "text")))
    grouped = counted.join(groups, "text", "left").select("spelling", "occurrences", group.alias("group"))
    best = grouped.groupBy("group").agg(F.min(F.struct((-F.col("occurrences")).alias("rank"), "spelling"))["spelling"].alias("preferred"))
    return grouped.join(best, "group").select("spelling", "occurrences", "preferred")
