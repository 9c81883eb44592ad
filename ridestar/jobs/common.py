"""Shared input readers of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestar.operators.layers import silver_trips
from ridestar.sources.tables import read_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_transactions")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_ratings")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def blob_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blob_events")


def run_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_notifications")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned trips, computed on the fly from the operational table."""
    return silver_trips(trips(spark, data_dir))
