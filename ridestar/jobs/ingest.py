"""Jobs that ingest landed CSV files into the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.jobs import common
from ridestar.operators import layers, merge
from ridestar.plans.warehouse import Warehouse
from ridestar.schemas import RATING_COLUMNS, TRIP_COLUMNS
from ridestar.sources import landing, sinks
from ridestar.sources.landing import Feed
from ridestar.sources.tables import scan_layer


def ingest_feed(
    lines: DataFrame, feed: Feed, table_path: str, quarantine_path: str, stage_path: str
) -> DataFrame:
    """Parses a feed's landed lines once, appends the accepted rows to the
    operational table, writes rejected lines to the quarantine, and returns
    the accepted rows (typed columns, source_file, line_no, landed_at).

    The parse is written to ``stage_path`` first so the two outputs read it
    instead of parsing twice.
    """
    spark = lines.sparkSession
    landing.parse_feed(lines, feed).write.mode("overwrite").parquet(stage_path)
    parsed = spark.read.parquet(stage_path)
    sinks.append(landing.rejected(parsed), quarantine_path)
    good = parsed.filter(F.col("reason").isNull())
    sinks.append(good.select(*feed.columns), table_path)
    return good.select(*feed.columns, "source_file", "line_no", "landed_at")


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    wh = Warehouse.fresh(spark)
    out = ingest_feed(
        common.landing_lines(spark, data_dir),
        feed,
        wh.path("operational", feed.name),
        wh.path("quarantine", feed.name),
        wh.path("_staging", f"parsed_{feed.name}"),
    )
    return out.select(*feed.columns, "source_file", "line_no")


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, landing.TRIP_FEED)


def rating_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, landing.RATING_FEED)


def parse_start_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.start_timestamps(common.landing_lines(spark, data_dir))


def operational_rating_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational rating table (a path-table copy of ride_ratings)
    after appending the accepted landed rating rows; no dedup."""
    wh = Warehouse.fresh(spark)
    table = wh.path("operational", "ratings")
    sinks.append(common.ratings(spark, data_dir).select(*RATING_COLUMNS), table)
    ingest_feed(
        common.landing_lines(spark, data_dir),
        landing.RATING_FEED,
        table,
        wh.path("quarantine", "ratings"),
        wh.path("_staging", "parsed_ratings"),
    )
    return scan_layer(spark, table).select(*RATING_COLUMNS)


def trip_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges landed trips into the silver trips by trip_id.

    The landed rows are cleaned like silver; per trip_id the row of the
    latest-landed file wins, then the highest line number.  The merged
    table is staged before it replaces the stored silver table.
    """
    wh = Warehouse.fresh(spark)
    silver_path = wh.path("silver", "trips")
    sinks.overwrite(common.silver(spark, data_dir), silver_path)
    landed = ingest_feed(
        common.landing_lines(spark, data_dir),
        landing.TRIP_FEED,
        wh.path("operational", "trips"),
        wh.path("quarantine", "trips"),
        wh.path("_staging", "parsed_trips"),
    )
    cleaned = layers.silver_trips(landed)
    source = merge.latest_per_key(cleaned, "trip_id", ["landed_at", "line_no"], TRIP_COLUMNS)
    merged = merge.upsert_by_key(scan_layer(spark, silver_path), source, "trip_id")
    sinks.overwrite(merged, silver_path, staged=True)
    return scan_layer(spark, silver_path).select(
        "trip_id", "trip_start_timestamp", "driver_id", "payment_status", "total_fare"
    )
