"""The operational tables in a relational database, over JDBC.

Reads split the table into ranges of a numeric column so that many
executors read in parallel, each over its own connection.  Spark puts rows
below the lower bound in the first range and rows above the upper bound in
the last, so the bounds only shape the split and never filter rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Reads a whole table, in ``num_partitions`` ranges of ``partition_column``.

    Without bounds they are read from the table first (one small
    ``min``/``max`` query).  Without a partition column the table is read
    over one connection.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        lower_bound = int(bounds["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"] or 0) if upper_bound is None else upper_bound
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=parts,
        properties=props,
    )


def sink_jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_connections: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Appends rows to a database table, over at most ``num_connections``
    parallel connections (so the database is not flooded)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_connections) if num_connections else df
    out.write.jdbc(url, table, mode="append", properties=props)
