"""Readers of the warehouse's input tables and stored layers."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads the current snapshot of a bronze or silver layer by path.

    The format is always named, so a layer written as ORC reads as ORC
    whatever the session's default source is.
    """
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path table has been written (its folder exists)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Deletes a folder.  Only for folders that the caller made in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    if path_exists(spark, path):
        raise OSError(f"could not delete {path}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Writes a small file that must not exist yet."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, False)
    try:
        out.write(content)
    finally:
        out.close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a path table; 0 if there is none."""
    if not path_exists(spark, path):
        return 0
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def archive_file(spark: SparkSession, uri: str, archive_dir: str) -> None:
    """Moves a file to the archive, where it keeps its full path, as with files
    that Spark's file source archives.  A file that is gone already is left."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    target = jvm.org.apache.hadoop.fs.Path(archive_dir.rstrip("/") + source.toUri().getPath())
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(source):
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {uri} to {archive_dir}")


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]], at_once: int = 16) -> None:
    """Renames each (source, target), ``at_once`` at a time, as a rename mostly waits for the store.

    All paths lie in one store, and the target folders must exist.
    """
    moves, new_path = list(moves), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not moves:
        return
    fs = new_path(moves[0][0]).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(names: tuple[str, str]) -> None:
        source, target = names
        if not fs.rename(new_path(source), new_path(target)):
            raise OSError(f"could not move {source} to {target}")

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for _ in pool.map(move, moves):
            pass


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates a folder where there is none."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files (not markers or checksums) under a path table."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(jpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n
