"""Loads raw CSV files when storage events announce them, each file once.

A ledger names the loaded files with their counts.  Every load has a number, the next
one after the ledger's last.  Its rows go into folders of that number, then the ledger
gets one file, and then the raw files move away.  A load that failed before the
ledger's entry is simply done again: it has the same number and replaces its own
folders.  After the entry, only the moving is left, and the next load finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.plans.warehouse import Warehouse
from ridestar.sources import landing
from ridestar.sources.tables import child_names, make_folder, move_files
from ridestar.streaming.events import DEFAULT_ROUTES, Routes, route_file_events

FEEDS = (landing.TRIP_FEED, landing.RATING_FEED)
TRANSFERRED = "transferred_files"
LEDGER = "file_name string, feed string, accepted_rows long, rejected_rows long"


def read_ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The files loaded so far, with the number of their ``load``."""
    path = wh.path("ledger", "files")
    if not child_names(spark, path):
        return spark.createDataFrame([], f"{LEDGER}, load long")
    return spark.read.schema(f"{LEDGER}, load long").parquet(path)


def announced_files(events: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """``file_name`` and ``feed`` of each file that a qualifying event names."""
    name = F.substring_index(F.col("subject"), "/blobs/", -1)
    return route_file_events(events, routes).select(name.alias("file_name"), "feed").distinct()


def load_announced_files(spark: SparkSession, events: DataFrame, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Loads the announced files that lie in ``landing_dir`` and aren't in the ledger.

    Accepted rows are appended to the feed's operational table, rejected lines to its
    quarantine.  Loaded files move to ``transferred_files``.  Returns one row per
    announced file: ``file_name``, ``feed``, ``state`` (loaded or missing),
    ``accepted_rows`` and ``rejected_rows``.
    """
    named = announced_files(events)
    loaded = read_ledger(spark, wh)
    there = spark.createDataFrame([(n,) for n in child_names(spark, landing_dir)], "file_name string")
    waiting = named.join(there, "file_name").join(loaded.select("file_name", "load"), "file_name", "left")
    # The names of the files to read: a part of the folder's listing, which is here already.
    files = waiting.collect()
    new = {f["file_name"]: f["feed"] for f in files if f["load"] is None}
    if new:
        number = (loaded.agg(F.max("load")).first()[0] or 0) + 1
        _load(spark, new, landing_dir, wh, number)
    transferred = f"{landing_dir}/{TRANSFERRED}"
    make_folder(spark, transferred)
    move_files(spark, [(f"{landing_dir}/{f['file_name']}", f"{transferred}/{f['file_name']}") for f in files])
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted_rows", "rejected_rows")}
    return named.join(read_ledger(spark, wh).drop("feed"), "file_name", "left").select(
        "file_name", "feed", F.when(F.col("load").isNull(), "missing").otherwise("loaded").alias("state"), *counts.values()
    )


def _load(spark: SparkSession, files: dict[str, str], landing_dir: str, wh: Warehouse, number: int) -> None:
    lines = landing.read_landed_files(spark, [f"{landing_dir}/{name}" for name in files], fresh_dir(spark, "raw-lines"))
    tallies = []
    for feed in FEEDS:
        parsed_path = fresh_dir(spark, f"parsed-{feed.name}")
        landing.parse_feed(lines, feed, repeats=False).write.parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        for layer, rows in (("operational", landing.accepted(parsed, feed)), ("quarantine", landing.rejected(parsed))):
            rows.write.mode("overwrite").parquet(f"{wh.path(layer, feed.name)}/load={number}")
        tallies.append(parsed.groupBy(F.col("source_file").alias("file_name")).agg(
            F.count_if(F.col("reason").isNull()).alias("accepted_rows"), F.count("reason").alias("rejected_rows")
        ))
    entry = spark.createDataFrame(list(files.items()), "file_name string, feed string")
    entry = entry.join(tallies[0].unionByName(tallies[1]), "file_name", "left").na.fill(0)
    # One file, so that the entry appears as a whole.
    entry.coalesce(1).write.mode("overwrite").parquet(f"{wh.path('ledger', 'files')}/load={number}")
