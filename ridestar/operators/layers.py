"""Bronze and silver layers.

Bronze is an unchanged snapshot of an operational table.  Silver trips are
the cleaned trips; silver ratings are promoted unchanged.  Cleaning is pure
projection, so it never shuffles and keeps every row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions.text import (
    canonicalize_values,
    override_by_key,
    trim_spaces,
    trim_string_columns,
)


@dataclass(frozen=True)
class CleaningRules:
    """The silver cleaning rules; the defaults are the warehouse's own."""

    # Driver names fixed by driver id.
    driver_names: Mapping[str, str] = field(default_factory=lambda: {"A1": "Ram"})
    # Whole-value city renames applied to both city columns.
    city_names: Mapping[str, str] = field(
        default_factory=lambda: {"Delhi": "New Delhi", "Salem": "Salem, Tamil Nadu"}
    )
    city_columns: tuple[str, ...] = ("source_city", "destination_city")


DEFAULT_RULES = CleaningRules()


def silver_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleans trips: trim text, fix driver names, unify city spellings.

    The order matters: the trim runs first, so 'A1 ' and ' Delhi ' match.
    Matches are whole-value and case-sensitive.  No row is dropped and the
    cleaning is idempotent.
    """
    return (
        trips.transform(trim_string_columns)
        .transform(lambda df: override_by_key(df, "driver_id", "driver_name", rules.driver_names))
        .transform(lambda df: canonicalize_values(df, rules.city_columns, rules.city_names))
    )


def silver_ratings(ratings: DataFrame) -> DataFrame:
    """Promotes the ratings unchanged: no trim, no dedup, no range check."""
    return ratings


def trim_rating_driver_ids(ratings: DataFrame) -> DataFrame:
    """Trims the ratings' driver_id so that it joins to the cleaned drivers."""
    return ratings.withColumn("driver_id", trim_spaces("driver_id"))


def exact_repeats_once(df: DataFrame) -> DataFrame:
    """Counts an exact repeated row once.

    The deduplication aggregates map-side first, so even a group of copies
    holding a large share of the rows collapses before the shuffle.
    """
    return df.dropDuplicates()


def is_status(col: str, value: str) -> F.Column:
    """Status equal to ``value`` ignoring case and surrounding spaces."""
    return F.lower(trim_spaces(col)) == F.lit(value.lower())
