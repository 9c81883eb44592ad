"""Parsing of landed CSV files, held as one row per line.

A landed file arrives as rows (file_name, line_no, line, landed_at).  The
parser validates each file's header, splits lines into fields with CSV
quoting, converts the fields to the feed's types and gives every line
either a typed row or a rejection reason.  It is all column expressions plus
one join of the lines to their file's header row, so it runs in parallel
over the lines of many files and of one large file alike; adaptive
execution splits a file holding a large share of the lines.

Raw text files can be turned into the same line rows with
``read_landed_files``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.functions.dates import parse_iso_timestamp
from ridestar.schemas import RATING_SCHEMA, TRIP_SCHEMA

# A whole double-quoted field (doubled quotes inside) at field boundaries.
# Possessive, so that a field of any length matches without backtracking.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'
_DECIMAL_INT = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class Feed:
    """A landed CSV feed: its file-name pattern and typed columns."""

    name: str
    prefix: str
    suffix: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRIP_FEED = Feed("trips", "Trip_Transaction", ".csv", TRIP_SCHEMA)
RATING_FEED = Feed("ratings", "Ride_Rating", ".csv", RATING_SCHEMA)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def strip_line_end(line: Column) -> Column:
    """Drops one trailing CR LF or LF."""
    return F.regexp_replace(line, r"(\r\n|\n)\z", "")


def feed_lines(lines: DataFrame, feed: Feed, repeats: bool = True) -> DataFrame:
    """The feed's non-empty lines, one row per (file_name, line_no).

    Rows repeated in (file_name, line_no) are whole copies of one line, so
    a plain distinct (a hash aggregate, combined map-side) removes them.
    Without ``repeats`` that shuffle is left out.
    """
    rows = _feed_files(lines, feed).select("file_name", "line_no", "line", "landed_at")
    return (
        (rows.distinct() if repeats else rows)
        .withColumn("text", strip_line_end(F.col("line")))
        .filter(F.col("text") != "")
    )


def _feed_files(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(
        F.col("file_name").startswith(feed.prefix) & F.col("file_name").endswith(feed.suffix)
    )


def file_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Per file: the line number of its header (first non-empty line) and
    whether it lists the feed's columns in order, ignoring case.

    Copies of a line do not change a minimum, so this needs no dedup; both
    aggregates have fixed-width buffers and run as a hash aggregate.
    """
    expected = ",".join(feed.columns).lower()
    text = strip_line_end(F.col("line"))
    return (
        _feed_files(lines, feed)
        .filter(text != "")
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by(F.lower(text) == F.lit(expected), F.col("line_no")).alias("header_ok"),
        )
    )


def csv_skeleton(text: Column) -> Column:
    """The line with every well-formed quoted field emptied.

    Its commas are exactly the field separators, and a quote left in it
    means the quoting is malformed.  One linear regex, no look-ahead.
    """
    return F.regexp_replace(text, _QUOTED_FIELD, "$1")


def csv_values(text: Column, n: int) -> Column:
    """The line's first ``n`` fields as text: quotes removed, doubled quotes
    undone, an empty field null and a quoted empty field ''.

    Spark's CSV parser does the work (with RFC 4180 doubled-quote escapes);
    one extra field absorbs the rest of a long line.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(n + 1))
    return F.from_csv(text, schema, {"escape": '"', "mode": "PERMISSIVE"})


def _convert(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok flag); an empty (null) field is a valid null."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        typed = F.when(value.rlike(_DECIMAL_INT), value.try_cast(dtype))
    elif isinstance(dtype, T.TimestampType):
        typed = parse_iso_timestamp(value)
    else:
        return value, F.lit(True)
    return typed, value.isNull() | typed.isNotNull()


def parse_feed(lines: DataFrame, feed: Feed, repeats: bool = True) -> DataFrame:
    """Every non-empty line of the feed's files, parsed.

    Columns: source_file, line_no, landed_at, line, the feed's typed columns
    and ``reason`` (null for an accepted line; a valid header line is not
    returned).  A file whose first non-empty line is not the expected header
    has every line rejected, that one included.  Lines are split once by Spark's CSV
    parser; field count and quoting are checked on the line's skeleton.
    ``repeats`` tells whether ``lines`` may hold a line twice.
    """
    rows = feed_lines(lines, feed, repeats)
    headers = file_headers(lines, feed)
    n = len(feed.columns)
    split = (
        rows.join(headers, "file_name")
        .filter((F.col("line_no") != F.col("header_no")) | ~F.col("header_ok"))
        .withColumn("skeleton", csv_skeleton(F.col("text")))
        .select(
            F.col("file_name").alias("source_file"),
            "line_no",
            "landed_at",
            "line",
            "header_ok",
            F.size(F.split(F.col("skeleton"), ",", -1)).alias("n_fields"),
            (~F.col("skeleton").contains('"')).alias("quoting_ok"),
            csv_values(F.col("text"), n).alias("v"),
        )
    )
    typed: list[Column] = []
    reason = F.when(~F.col("header_ok"), F.lit("bad_header")).when(
        F.col("n_fields") != n, F.lit(f"field_count_not_{n}")
    ).when(~F.col("quoting_ok"), F.lit("bad_quoting"))
    for i, field in enumerate(feed.schema.fields):
        col, ok = _convert(F.col(f"v._c{i}"), field.dataType)
        typed.append(col.cast(field.dataType).alias(field.name))
        reason = reason.when(~ok, F.lit(f"bad_value:{field.name}"))
    return split.select("source_file", "line_no", "landed_at", "line", *typed, reason.alias("reason"))


def accepted(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Accepted lines: the typed columns plus source_file and line_no."""
    return parsed.filter(F.col("reason").isNull()).select(*feed.columns, "source_file", "line_no")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def start_timestamps(lines: DataFrame, feed: Feed = TRIP_FEED) -> DataFrame:
    """The second field of each non-header, non-blank line, read as a UTC
    timestamp; text that does not parse gives null."""
    rows = feed_lines(lines, feed)
    headers = file_headers(lines, feed).select("file_name", "header_no")
    fields = (
        rows.join(headers, "file_name")
        .filter(F.col("line_no") != F.col("header_no"))
        .select(
            "file_name",
            "line_no",
            F.size(F.split(csv_skeleton(F.col("text")), ",", -1)).alias("n_fields"),
            csv_values(F.col("text"), 2).alias("v"),
        )
    )
    raw = fields.select(
        "file_name",
        "line_no",
        F.coalesce(F.col("v._c1"), F.when(F.col("n_fields") > 1, F.lit(""))).alias("raw"),
    )
    return raw.withColumn("start_ts", parse_iso_timestamp(F.col("raw")))


def read_landed_files(spark: SparkSession, paths: str | list[str], stage: str) -> DataFrame:
    """Reads raw landed text files into (file_name, line_no, line, landed_at).

    Spark splits large files, so a line is first known by its place in a split.
    The lines are stored in ``stage``, a new folder, and how many each split has.
    The running total over the splits of a file then gives the line numbers.
    Only this small table of splits is sorted, no text.  Lines keep their
    endings; ``landed_at`` is the file's modification time.
    """
    spark.read.option("lineSep", "\n").text(paths).select(
        F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.concat("value", F.lit("\n")).alias("line"),
    ).write.parquet(stage)
    lines = spark.read.parquet(stage)
    splits = lines.groupBy("file", "split", "size").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).alias("bytes")
    )
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file",
        "split",
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"),
        # With a line feed too many, the last line has none in the file.
        F.when(F.sum("bytes").over(whole) == F.col("size") + 1, F.sum("lines").over(whole)).alias("open_line"),
    )
    number = F.col("place") + F.col("shift")
    line = F.when(number == F.col("open_line"), F.regexp_replace("line", r"\n\z", "")).otherwise(F.col("line"))
    name = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.join(starts, ["file", "split"]).select(
        name.alias("file_name"), number.cast("int").alias("line_no"), line.alias("line"), "landed_at"
    )
