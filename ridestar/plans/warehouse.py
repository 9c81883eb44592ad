"""Layout of one warehouse: where its layers live and how they are stored."""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.config import fresh_dir
from ridestar.plans.releases import Releases
from ridestar.sources import sinks
from ridestar.sources.tables import path_exists, scan_layer, stored_bytes

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


SILVER_FILE_BYTES = 256 << 20


@dataclass
class Warehouse:
    """Paths and storage choices of the bronze, silver and gold layers.

    ``silver_files`` sets the number of files of each silver write.  None sets
    it by the size of the bronze table: one file for every ``SILVER_FILE_BYTES``,
    but at least one per core.  ``database`` is the catalog database of the gold
    tables; ``database_location`` is used only when the database has to be created.
    """

    root: str
    fmt: str = "parquet"
    database: str = "gold"
    database_location: str | None = None
    silver_files: int | None = None
    _versions: dict = field(default_factory=dict, repr=False)
    _pending: list = field(default_factory=list, repr=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, **kwargs) -> "Warehouse":
        """A warehouse in a new folder under the shared warehouse root."""
        root = fresh_dir(spark, "warehouse")
        kwargs.setdefault("database_location", root + "/gold.db")
        return cls(root=root, **kwargs)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def releases(self, feed: str) -> Releases:
        """The tables that the refresh of a feed changes together."""
        return Releases(f"{self.root}/{feed}", self.fmt)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A bronze or silver table: that of the last refresh, or one written on its own."""
        refreshed = self.releases(table)
        if refreshed.current(spark):
            return refreshed.read(spark, f"{layer}_{table}")
        return scan_layer(spark, self.path(layer, table), self.fmt)

    # Writes that record an audit row each -------------------------------

    def _audit(self, spark: SparkSession, table_name: str, mode: str, rows: int) -> None:
        """Records a write; rows are buffered and appended by ``flush_audit``.

        Versions continue from the audit table, which is read once per
        warehouse object rather than once per write.
        """
        with self._lock:
            if not self._versions and path_exists(spark, self.audit_path):
                for r in (
                    spark.read.parquet(self.audit_path)
                    .groupBy("table_name")
                    .agg(F.max("version").alias("v"))
                    .collect()
                ):
                    self._versions[r["table_name"]] = int(r["v"]) + 1
            version = self._versions.get(table_name, 0)
            self._versions[table_name] = version + 1
            self._pending.append((table_name, version, mode, rows))

    def record_writes(self, spark: SparkSession, counts: dict[str, int]) -> None:
        """Audits tables that were replaced together."""
        for table, rows in counts.items():
            self._audit(spark, table, "overwrite", rows)
        self.flush_audit(spark)

    def flush_audit(self, spark: SparkSession) -> None:
        """Appends the buffered audit rows to the audit table in one write."""
        with self._lock:
            rows, self._pending = self._pending, []
        if rows:
            spark.createDataFrame(sorted(rows), AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.audit_path
            )

    def audit_log(self, spark: SparkSession) -> DataFrame:
        self.flush_audit(spark)
        if not path_exists(spark, self.audit_path):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        return spark.read.parquet(self.audit_path)

    def write_bronze(self, df: DataFrame, table: str) -> int:
        """Overwrites a bronze table, keeping its old columns (schema merge)."""
        spark = df.sparkSession
        obs = Observation(f"bronze_{table}")
        sinks.overwrite_merge_schema(
            df.observe(obs, F.count(F.lit(1)).alias("rows")), self.path("bronze", table), self.fmt
        )
        rows = int(obs.get["rows"])
        self._audit(spark, f"bronze_{table}", "overwrite", rows)
        return rows

    def write_silver(self, df: DataFrame, table: str) -> int:
        """Overwrites a silver table in a set number of files; a failure leaves the old table."""
        spark = df.sparkSession
        obs = Observation(f"silver_{table}")
        parts = self.silver_parts(df, self.path("bronze", table)).observe(obs, F.count(F.lit(1)).alias("rows"))
        sinks.overwrite(parts, self.path("silver", table), self.fmt, staged=True)
        rows = int(obs.get["rows"])
        self._audit(spark, f"silver_{table}", "overwrite", rows)
        return rows

    def write_release(self, df: DataFrame, feed: str, release: str, table: str) -> int:
        """Writes a table of a release that isn't current yet."""
        obs = Observation(f"{table}-{release}")
        path = self.releases(feed).path(table, release)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).save(path)
        return int(obs.get["rows"])

    def silver_parts(self, df: DataFrame, bronze_path: str) -> DataFrame:
        """A projection of bronze rows, dealt out for the set number of files.  It shuffles only to get more of them."""
        by_size = -(-stored_bytes(df.sparkSession, bronze_path) // SILVER_FILE_BYTES)
        files = self.silver_files or max(by_size, df.sparkSession.sparkContext.defaultParallelism)
        return df.coalesce(files) if df.rdd.getNumPartitions() >= files else df.repartition(files)

    def publish(self, df: DataFrame, table: str) -> int:
        """Replaces a gold table by name, creating the database if missing."""
        spark = df.sparkSession
        obs = Observation(f"gold_{table}")
        sinks.ensure_database(spark, self.database, self.database_location)
        sinks.free_name(spark, self.database, table, "TABLE")
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("overwriteSchema", "true")
            .saveAsTable(self.qualified(table))
        )
        rows = int(obs.get["rows"])
        self._audit(spark, table, "overwrite", rows)
        return rows
