"""Jobs on tables where one key, file or id stands out."""

import os

from pyspark.sql import functions as F
from ridestar.plans import warehouse
from ridestar.schemas import LANDING_SCHEMA
from ridestar.sources.tables import count_data_files
from ridestar.streaming import ingest


def test_silver_files_grow_with_the_table(spark, monkeypatch):
    wh = warehouse.Warehouse.fresh(spark)
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("noise"))
    wh.write_bronze(rows, "trips")
    wh.write_silver(wh.read(spark, "bronze", "trips"), "trips")
    assert count_data_files(spark, wh.path("silver", "trips")) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(warehouse, "SILVER_FILE_BYTES", 20_000)
    wh.write_silver(wh.read(spark, "bronze", "trips"), "trips")
    assert count_data_files(spark, wh.path("silver", "trips")) > 2 * spark.sparkContext.defaultParallelism


def test_every_ingested_file_is_archived(spark, tmp_path):
    landing, archive = str(tmp_path / "landing zone"), str(tmp_path / "archive")

    def run():
        # Made-up lines: a file of an unknown feed is read, and adds no row.
        return ingest.stream_csv_ingest(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"), archive).count()

    def files(folder):
        return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]

    for landed in (3, 4):
        for i in range(landed - len(files(archive))):
            line = spark.range(1).select(F.lit(f"notes_{landed}_{i}.csv").alias("file_name"), F.lit(1).alias("line_no"), F.lit("made up").alias("line"), F.current_timestamp().alias("landed_at"))
            line.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA]).coalesce(1).write.mode("append").parquet(landing)
        assert run() == 0
        assert files(landing) == []
        assert len(files(archive)) == landed
