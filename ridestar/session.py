"""A Spark session configured the way the warehouse's jobs expect.

Adaptive execution re-plans each stage from measured sizes: it coalesces
small shuffle partitions, turns joins into broadcasts when a side proves
small, and splits skewed partitions (a driver or city holding a large
share of the rows).  Shuffle partitions start high and shrink at run time
toward the advisory size, so the same settings hold from a laptop to a
large cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.filterPushdown.stringPredicate": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ridestar",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Gets or creates a session with the recommended settings.

    ``checkpoint_dir`` must be a folder every executor shares; when omitted
    the cluster's own ``spark.checkpoint.dir`` is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
