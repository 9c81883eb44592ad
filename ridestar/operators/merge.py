"""Merging newly landed rows into a stored table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    key with many versions costs one partial row per task.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(key).agg(pick.alias("_row")).select("_row.*")


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replaces every target row whose key the source has, inserts new keys.

    ``source`` must hold one row per key.  Target rows of other keys stay as
    they are, repeats included.  Running it again with the same source gives
    the same rows.
    """
    cols = target.columns
    kept = target.join(source.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))
