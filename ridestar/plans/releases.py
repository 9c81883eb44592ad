"""Groups of tables that change together.

Each refresh writes its tables into new folders, a release.  Nobody reads them until
one small file is added to the group's log: the last complete entry names the release
that counts.  So either all tables of the group change at once or none does, whatever
fails before.  Catalog names are views that look up the log whenever they are
queried, and so change at the same moment.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from ridestar.sources.sinks import free_name
from ridestar.sources.tables import child_names, create_file, path_exists, scan_layer

ENTRY = "entry BIGINT, release STRING, closes BOOLEAN"


@dataclass(frozen=True)
class Releases:
    """The releases of the tables under ``root``, one folder per table and release."""

    root: str
    fmt: str = "parquet"

    @property
    def log(self) -> str:
        return f"{self.root}/_log"

    @staticmethod
    def new_name() -> str:
        return f"r{uuid.uuid4().hex[:12]}"

    def path(self, table: str, release: str) -> str:
        return f"{self.root}/{table}/release={release}"

    def entries(self, spark: SparkSession) -> list[Row]:
        """The complete entries, oldest first.  An entry that a killed driver left empty doesn't count."""
        if not path_exists(spark, self.log):
            return []
        found = spark.read.schema(ENTRY).json(self.log).filter("entry is not null and release is not null")
        return sorted(found.collect(), key=lambda e: e.entry)

    def current(self, spark: SparkSession) -> str | None:
        found = self.entries(spark)
        return found[-1].release if found else None

    def switch(self, spark: SparkSession, release: str, closes: bool = False) -> None:
        """Makes a release the current one.  If it ``closes`` the history, no earlier one can be read any more.

        The entry's file is created only if no other has its number, so of two
        switches at the same time one fails.
        """
        numbers = [int(name.split(".")[0]) for name in child_names(spark, self.log)]
        number = max(numbers, default=0) + 1
        line = json.dumps({"entry": number, "release": release, "closes": closes}) + "\n"
        create_file(spark, f"{self.log}/{number:012}.json", line.encode())

    def readable(self, spark: SparkSession) -> list[str]:
        """The releases that can be read or returned to, the current one last."""
        found = self.entries(spark)
        first = max((i for i, e in enumerate(found) if e.closes), default=0)
        return list(dict.fromkeys(e.release for e in reversed(found[first:])))[::-1]

    def read(self, spark: SparkSession, table: str, release: str | None = None) -> DataFrame:
        """A table as the current release has it, or as an earlier one left it."""
        known = self.readable(spark)
        if not known or release not in (None, *known):
            raise ValueError(f"{self.root} has no release {release or 'yet'}")
        return scan_layer(spark, self.path(table, release or known[-1]), self.fmt)

    def return_to(self, spark: SparkSession, release: str) -> None:
        """Makes an earlier release current again.  The one it replaces stays readable."""
        if release not in self.readable(spark):
            raise ValueError(f"{self.root} has no release {release}")
        self.switch(spark, release)

    def empty_others(self, spark: SparkSession, tables: list[str]) -> None:
        """Overwrites all releases but the current one with no rows, also those never switched to."""
        current = self.current(spark)
        for table in tables:
            nothing = self.read(spark, table).limit(0)
            for name in child_names(spark, f"{self.root}/{table}"):
                if name.startswith("release=") and name != f"release={current}":
                    nothing.write.format(self.fmt).mode("overwrite").save(f"{self.root}/{table}/{name}")

    def name_table(self, spark: SparkSession, table: str, columns: Iterable[str], database: str) -> None:
        """Makes ``database.table`` show the table of whatever release is current when it is queried."""
        columns = ", ".join(f"`{c}`" for c in columns)
        free_name(spark, database, table, "VIEW")
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {columns} FROM {self.fmt}.`{self.root}/{table}` "
            f"WHERE release = (SELECT max_by(line.release, line.entry) FROM "
            f"(SELECT from_json(value, '{ENTRY}') AS line FROM text.`{self.log}`) WHERE line.release IS NOT NULL)"
        )
