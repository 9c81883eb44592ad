"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, if it has
    fewer), chosen by a hash of ``key``.

    Labels are classes of a model, so there are few; one count of each comes to
    the driver.  Rows with a null label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    keep: Column = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (chance < per_label / n))
    return rows.filter(keep)
