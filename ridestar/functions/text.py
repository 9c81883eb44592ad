"""Text cleaning on columns and whole frames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trim_spaces(col: Column | str) -> Column:
    """Drops leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay, a blank value becomes ''
    and null stays null.  Spark's ``trim`` already behaves this way.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_string_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trims every string column (or the given ones) in a single projection."""
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: trim_spaces(c) for c in cols})


def override_by_key(
    df: DataFrame, key: str, target: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Sets ``target`` from the value of ``key``: whole-value, case-sensitive.

    Rows whose key matches no entry (or is null) keep their target value.
    """
    expr = F.col(target)
    for k, v in reversed(list(mapping.items())):
        expr = F.when(F.col(key) == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(target, expr)


def canonicalize_values(
    df: DataFrame, columns: Iterable[str], mapping: Mapping[str, str]
) -> DataFrame:
    """Replaces whole values in the given columns; case-sensitive, null kept."""

    def rewrite(c: str) -> Column:
        expr = F.col(c)
        for k, v in reversed(list(mapping.items())):
            expr = F.when(F.col(c) == F.lit(k), F.lit(v)).otherwise(expr)
        return expr

    return df.withColumns({c: rewrite(c) for c in columns})


def fold_case(col: Column | str) -> Column:
    """Trims U+0020 spaces and lower-cases, for case-insensitive comparisons."""
    return F.lower(trim_spaces(col))
