"""Writers of path tables and catalog tables.

Plain Parquet (or ORC, CSV, ...) has no transaction log, so a write that
must leave the old table intact when it fails is staged: the new rows are
written once, to a fresh folder beside the table, and take its place by
rename.  The old table is set aside by rename first, put back if the swap
fails, and deleted once the new one stands.  If the Spark driver dies between the
two renames, the next staged write puts the old table back.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.sources.tables import child_names, delete_path, path_exists, scan_layer


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    source_path, target_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = source_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def swap_in(spark: SparkSession, stage: str, path: str) -> None:
    """Puts the table in ``stage`` in the place of the one in ``path``.

    If a step fails, the old table is back in its place, or, should even that
    fail, complete in the folder that the error names.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    aside = f"{folder}/.{name}-replaced-{uuid.uuid4().hex[:12]}"  # Spark's readers skip names with a dot
    existed = path_exists(spark, path)
    if existed:
        _rename(spark, path, aside)
    try:
        _rename(spark, stage, path)
    except Exception as error:
        if existed:
            error.add_note(f"the old table is put back from {aside}")
            _rename(spark, aside, path)
        raise
    if existed:
        delete_path(spark, aside)


def put_back_if_lost(spark: SparkSession, path: str) -> None:
    """Puts a table back that a killed driver had set aside but not replaced."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if not path_exists(spark, path):
        for aside in child_names(spark, folder):
            if aside.startswith(f".{name}-replaced-"):
                _rename(spark, f"{folder}/{aside}", path)
                return


def overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    num_files: int | None = None,
    staged: bool = False,
) -> None:
    """Replaces a path table's rows.

    ``num_files`` is the number of data files; without it the output is
    written as the tasks produce it: one file per task, so file sizes follow
    the input splits and no shuffle is added.  ``staged`` keeps the old table
    until the new one is complete, so no failure can cost it; the new rows may
    then be read from the table itself.
    """
    spark = df.sparkSession
    if not staged:
        _write(df, path, fmt, num_files)
        return
    put_back_if_lost(spark, path)
    stage = f"{path.rstrip('/')}-staged-{uuid.uuid4().hex[:12]}"
    try:
        _write(df, stage, fmt, num_files)
        swap_in(spark, stage, path)
    finally:
        if path_exists(spark, stage):
            delete_path(spark, stage)


def _write(df: DataFrame, path: str, fmt: str, num_files: int | None) -> None:
    if num_files is not None:
        if num_files < 1:
            raise ValueError("num_files must be at least 1")
        df = df.repartition(num_files)
    df.write.format(fmt).mode("overwrite").save(path)


def overwrite_compacted(
    df: DataFrame, path: str, num_files: int | None = None, fmt: str = "parquet"
) -> None:
    """Replaces a path table with ``num_files`` data files; without a number,
    with files of even size, as many as the rows need."""
    overwrite(df if num_files else df.hint("rebalance"), path, fmt=fmt, num_files=num_files)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends rows to a path table; running it again appends them again."""
    df.write.format(fmt).mode("append").save(path)


def merged_schema_frame(old: DataFrame, new: DataFrame) -> DataFrame:
    """Shapes ``new`` to the old table's columns followed by its own new ones.

    Names match case-insensitively.  Old-only columns are null in the old
    type.  A column whose type differs raises before anything is written.
    """
    new_by_name = {f.name.lower(): f for f in new.schema.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} -> {new_by_name[f.name.lower()].dataType.simpleString()}"
        for f in old.schema.fields
        if f.name.lower() in new_by_name and new_by_name[f.name.lower()].dataType != f.dataType
    ]
    if conflicts:
        raise ValueError("column types differ from the stored table: " + "; ".join(conflicts))
    old_names = {f.name.lower() for f in old.schema.fields}
    cols: list[Column] = []
    for f in old.schema.fields:
        if f.name.lower() in new_by_name:
            cols.append(F.col(f"`{new_by_name[f.name.lower()].name}`").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col(f"`{f.name}`") for f in new.schema.fields if f.name.lower() not in old_names]
    return new.select(*cols)


def overwrite_merge_schema(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replaces a layer's rows, keeping its old columns and adding new ones.

    Returns the frame that was written.  Only the new rows remain.  A type
    conflict fails before any write, leaving the old table intact.
    """
    spark = df.sparkSession
    put_back_if_lost(spark, path)
    if not path_exists(spark, path):
        overwrite(df, path, fmt=fmt)
        return df
    out = merged_schema_frame(scan_layer(spark, path, fmt), df)
    # Stage so that a failure cannot cost the old table, and because the
    # new rows may themselves be read from it.
    overwrite(out, path, fmt=fmt, staged=True)
    return out


def update_where(
    spark: SparkSession,
    path: str,
    condition: Column,
    assignments: Mapping[str, Column],
    fmt: str = "parquet",
) -> None:
    """Updates the matching rows of a stored path table in place.

    A null or false condition leaves the row alone.  The updated table is
    staged in full before it replaces the stored one, so a failed update
    keeps the old table.
    """
    put_back_if_lost(spark, path)
    table = scan_layer(spark, path, fmt)
    hit = F.coalesce(condition, F.lit(False))
    updated = table.withColumns(
        {c: F.when(hit, v.cast(table.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )
    overwrite(updated, path, fmt=fmt, staged=True)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates a catalog database when absent; an existing one is kept."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def free_name(spark: SparkSession, database: str, table: str, kind: str) -> None:
    """Drops what else has a catalog name, so that a ``kind`` (TABLE or VIEW) can take it."""
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name):
        found = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        if found != kind:
            spark.sql(f"DROP {found} {name}")


def publish_table(df: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Creates the database if missing and replaces a named table there.

    The schema is replaced along with the rows.  Returns the table read back
    by name.
    """
    spark = df.sparkSession
    ensure_database(spark, database, location)
    name = f"`{database}`.`{table}`"
    free_name(spark, database, table, "TABLE")
    df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
    return spark.table(name)


def recreate_table(df: DataFrame, name: str) -> DataFrame:
    """Drops a named table when it exists, then creates it from ``df``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.saveAsTable(name)
    return spark.table(name)
