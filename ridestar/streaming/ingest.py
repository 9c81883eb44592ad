"""Streaming ingestion of landed CSV files.

Landed files arrive as line rows (file_name, line_no, line, landed_at) in a
landing folder that a file stream watches.  Each micro-batch parses the
files it brings with the batch parser of ``ridestar.sources.landing``.  A
file name already ingested in an earlier batch is ignored when it arrives
again; within one batch the earliest landing of a name wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.plans import refresh
from ridestar.plans.warehouse import Warehouse
from ridestar.schemas import LANDING_SCHEMA, TRIP_COLUMNS
from ridestar.sources import landing
from ridestar.sources.tables import archive_file
from ridestar.streaming.runner import read_batches, run_available_now, write_batch

FEEDS = (landing.TRIP_FEED, landing.RATING_FEED)


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = 1,
    archive_dir: str | None = None,
) -> DataFrame:
    """The landing folder as a stream of line rows, oldest files first.

    ``files_per_batch`` bounds a micro-batch (raise it at scale).  With
    ``archive_dir`` each ingested file is moved there once the next batch
    begins.  ``landed_file`` is the file that a line came in.
    """
    reader = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("landed_file"))


def archive_last_batch(spark: SparkSession, read_path: str, archive_dir: str) -> None:
    """Archives the files of the latest batch, which no next batch has moved.

    ``read_path`` has the ``landed_file`` names of every batch.
    """
    read = read_batches(spark, read_path)
    if read is not None:
        last = read.agg(F.max("batch")).first()[0]
        for row in read.filter(F.col("batch") == F.lit(last)).collect():
            archive_file(spark, row["landed_file"], archive_dir)


def new_files_only(lines: DataFrame, ingested_path: str, batch_id: int) -> DataFrame:
    """Lines of file names not ingested by an earlier batch; within the
    batch, only the earliest landing of each name."""
    spark = lines.sparkSession
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    fresh = lines.join(first, ["file_name", "landed_at"], "left_semi")
    seen = read_batches(spark, ingested_path)
    if seen is not None:
        earlier = seen.filter(F.col("batch") != F.lit(batch_id)).select("file_name")
        fresh = fresh.join(earlier, "file_name", "left_anti")
    return fresh


def stream_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint: str,
    archive_dir: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Ingests each newly landed file of both feeds exactly once.

    Accepted rows go to ``<out_root>/<feed>``, rejected lines to
    ``<out_root>/quarantine_<feed>``, ingested names to
    ``<out_root>/_ingested``, each per batch.  With ``archive_dir`` the landing
    folder is empty of ingested files at the end.  Returns the accepted lines
    of both feeds so far: feed, source_file, line_no, trip_id.
    """
    ingested = f"{out_root}/_ingested"
    read = f"{out_root}/_read"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.select("landed_file").distinct(), read, batch_id)
            fresh = new_files_only(batch.drop("landed_file"), ingested, batch_id)
            for feed in FEEDS:
                parsed = landing.parse_feed(fresh, feed).persist()
                write_batch(landing.accepted(parsed, feed), f"{out_root}/{feed.name}", batch_id)
                write_batch(landing.rejected(parsed), f"{out_root}/quarantine_{feed.name}", batch_id)
                parsed.unpersist()
            write_batch(fresh.select("file_name").distinct(), ingested, batch_id)
        finally:
            batch.unpersist()

    stream = landing_stream(spark, landing_dir, files_per_batch, archive_dir)
    run_available_now(stream, "stream_csv_ingest", checkpoint, handle)
    if archive_dir:
        archive_last_batch(spark, read, archive_dir)
    parts = []
    for feed in FEEDS:
        got = read_batches(spark, f"{out_root}/{feed.name}")
        if got is not None:
            parts.append(got.select(F.lit(feed.name).alias("feed"), "source_file", "line_no", "trip_id"))
    if not parts:
        return spark.createDataFrame([], "feed string, source_file string, line_no int, trip_id bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_gold_refresh(
    spark: SparkSession,
    landing_dir: str,
    base_trips: DataFrame,
    wh: Warehouse,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Rebuilds the trip layers and gold tables whenever trip files land.

    Trips so far are ``base_trips`` plus every accepted row of the trip
    files landed so far.  Each micro-batch stores its accepted rows in its
    own folder, then runs the full trip refresh over all trips so far and
    records the refresh's row counts; a replayed batch rewrites the same
    folders and rebuilds the same tables.  Returns the last refresh's
    report (table_name, row_count).
    """
    ingested = f"{out_root}/_ingested"
    landed = f"{out_root}/landed_trips"
    reports = f"{out_root}/report"
    base = base_trips.select(*TRIP_COLUMNS)

    def trips_so_far() -> DataFrame:
        got = read_batches(spark, landed)
        return base if got is None else base.unionByName(got.select(*TRIP_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh = new_files_only(batch.drop("landed_file"), ingested, batch_id)
            parsed = landing.parse_feed(fresh, landing.TRIP_FEED)
            write_batch(landing.accepted(parsed, landing.TRIP_FEED).select(*TRIP_COLUMNS), landed, batch_id)
            write_batch(fresh.select("file_name").distinct(), ingested, batch_id)
        finally:
            batch.unpersist()
        report = refresh.trip_refresh_report(trips_so_far(), wh)
        write_batch(report, reports, batch_id)

    stream = landing_stream(spark, landing_dir, files_per_batch).filter(
        F.col("file_name").startswith(landing.TRIP_FEED.prefix)
    )
    run_available_now(stream, "stream_gold_refresh", checkpoint, handle)
    out = read_batches(spark, reports)
    if out is None:
        return refresh.trip_refresh_report(trips_so_far(), wh)
    last = out.agg(F.max("batch")).first()[0]
    return out.filter(F.col("batch") == F.lit(last)).select("table_name", "row_count")
