"""Batch jobs over storage events and run-status requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from ridestar.jobs import common
from ridestar.operators import reporting
from ridestar.plans.warehouse import Warehouse
from ridestar.streaming import events


def file_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = events.route_file_events(common.blob_events(spark, data_dir))
    return routed.select("id", "subject", "eventTime", "feed")


def run_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.run_status_messages(common.run_notifications(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the bronze trips, computed while the bronze snapshot is
    written (one pass over the rows, no re-scan of the table)."""
    wh = Warehouse.fresh(spark)
    trips = common.trips(spark, data_dir)
    obs = Observation("bronze_trips_profile")
    wh.write_bronze(trips.observe(obs, *reporting.profile_metrics(trips)), "trips")
    return reporting.profile_from_metrics(spark, trips, obs.get)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips once and bronze ratings twice; one audit row per write."""
    wh = Warehouse.fresh(spark)
    wh.write_bronze(common.trips(spark, data_dir), "trips")
    wh.write_bronze(common.ratings(spark, data_dir), "ratings")
    wh.write_bronze(common.ratings(spark, data_dir), "ratings")
    return wh.audit_log(spark)
