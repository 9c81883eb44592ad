"""Writes web pages as WARC archives and reads archives back.

Reading splits an archive at every record magic and can't tell a record's
start from the same bytes inside a payload.  So each task emits candidates: an
offset where a record seems to start, and the offset of its successor, which
follows from the record's length.  Starting from the first byte of each file,
pointer jumping then finds the candidates that the chain of records reaches.
All others lie inside payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root

MAGIC = "WARC/1."
GAP = "\r\n\r\n"
RECORD_ID = "urn:x-page:"


def base32(digits: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as archives state it."""
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` is stored and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
    ).select("page_id", "url", "payload", "payload_bytes", base32(F.col("sha1")).alias("payload_digest"))
    stored = (
        rows.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("stored_id"))
    )
    return rows.join(stored, ["payload_digest", "payload_bytes"], "left").select(
        *rows.columns, F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to")
    )


def write_warc(
    pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip"
) -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Pages are response records, or revisit records without a payload where
    another page holds the same one; see ``plan_revisits``.  A null ``html`` is
    an empty payload, a null ``url`` leaves its header out, and control
    characters in a url are percent-encoded.  Repeated rows are written as often as
    they occur.  An empty table makes an archive without records.
    ``date`` stands in every record, so that equal pages give equal archives.
    """
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), r"[\x00-\x1F]", "%20")
    uri = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", uri(F.col("refers_to"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    plan_revisits(pages, least_bytes).select(record.alias("record")).write.option("lineSep", GAP).option(
        "compression", compression
    ).text(path)


def _header(name: str) -> Column:
    value = F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def file_paths(records: DataFrame) -> list[str]:
    """The paths of the files that ``records`` lie in.  Whoever reads a folder lists its files anyway."""
    jvm = records.sparkSession.sparkContext._jvm
    found = records.select("file").distinct().collect()
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["file"])).toString() for r in found]


def read_chunks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Archives cut at every record magic: ``value`` is the text up to the next
    one, ``piece`` rises within each ``split`` of a ``file``.  Splits and pieces
    may differ from one scan to the next; only offsets in the file last."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("piece"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )


def find_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Candidates with their offsets and fields, and the starts of true records."""
    cut = F.instr("value", GAP)
    header = F.when(cut > 0, F.substring_index("value", GAP, 1)).otherwise("")
    rest = F.substring_index("block", GAP, 1)
    chunks = (
        read_chunks(spark, path)
        .withColumn("size", F.octet_length("value").cast("long") + len(MAGIC))
        .withColumn("header", header)
        .withColumn("head_size", F.octet_length("header") + len(MAGIC) + len(GAP))
        .withColumn("length", F.when(F.col("header").rlike("^[0-9]\r\n"), _header("Content-Length")).try_cast("long"))
        .withColumn("total", F.col("head_size") + F.col("length") + len(GAP))
        .withColumn("whole", F.coalesce(F.col("total") == F.col("size"), F.lit(False)))
        .withColumn("block", F.when(F.col("whole"), F.expr(f"substring(value, length(header) + {len(GAP) + 1})")))
        .withColumn("http", rest)
        .withColumn(
            "payload",
            F.expr(f"substring(block, length(http) + {len(GAP) + 1}, length(block) - length(http) - {2 * len(GAP)})"),
        )
    )
    narrow = chunks.select(
        "file", "split", "piece", "size", "total", "whole", "header", "http",
        F.octet_length("payload").cast("long").alias("stored_bytes"),
        F.sha1("payload").alias("sha1"),
    ).withColumn("stored_digest", base32(F.col("sha1"))).drop("sha1").checkpoint()
    splits = narrow.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "split").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # The first chunk of a file is what stands before its first magic, so every
    # later chunk's magic stands one magic before the running total.
    placed = (
        narrow.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(splits, ["file", "split"])
        .withColumn("start", F.col("base") + F.col("inside") - len(MAGIC))
        .drop("inside", "base")
        .checkpoint()
    )
    candidates = placed.filter("start >= 0 and total is not null").select(
        "file", "split", "start", (F.col("start") + F.col("total")).alias("next")
    )
    return placed, true_starts(candidates)


def true_starts(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates that are records.

    Within a split, candidates that follow each other without a gap form a
    stretch: whatever reaches one of them reaches all behind it, and they leave
    by the same successor.  So pointers need only jump from stretch to stretch.
    """
    order = Window.partitionBy("file", "split").orderBy("start")
    follows = F.lag("next").over(order) == F.col("start")
    stretches = (
        candidates.withColumn("head", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("start")))
        .withColumn("stretch", F.last("head", ignorenulls=True).over(order))
        .select("file", "stretch", "start", "next")
        .checkpoint()
    )
    exits = stretches.groupBy("file", "stretch").agg(F.max_by("next", "start").alias("entry"))
    entered = stretches.select("file", F.col("start").alias("entry"), F.col("stretch").alias("next"))
    links = exits.join(entered, ["file", "entry"], "left").checkpoint()
    reached = reachable(links.select("file", F.col("stretch").alias("start"), "next")).withColumnRenamed("start", "stretch")
    entries = (
        links.join(reached, ["file", "stretch"])
        .filter("next is not null")
        .select("file", F.col("next").alias("stretch"), "entry")
        .unionByName(reached.filter("stretch = 0").withColumn("entry", F.col("stretch")))
        .groupBy("file", "stretch")
        .agg(F.min("entry").alias("entry"))
    )
    return stretches.join(entries, ["file", "stretch"]).filter("start >= entry").select("file", "start")


def reachable(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates that a chain of records from the start
    of their file reaches.  ``candidates`` has ``file``, ``start`` and ``next``.

    Each round doubles how far a candidate's pointer reaches, and marks what
    the marked ones point to: a file of n records takes log2(n) rounds.
    """
    nodes = candidates.withColumn("reached", F.col("start") == 0)
    found = 0
    while True:
        marked = nodes.filter("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        ahead = nodes.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        nodes = (
            nodes.join(marked, ["file", "start"], "left")
            .join(ahead, ["file", "next"], "left")
            .select("file", "start", F.col("after").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached"))
            .checkpoint()
        )
        now = nodes.filter("reached").count()
        if now == found:
            return nodes.filter("reached").select("file", "start")
        found = now


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: ``record_id``,
    ``record_type``, ``url``, ``refers_to``, ``payload_digest`` and
    ``payload_bytes`` as the record's headers state them, and
    ``stored_bytes`` and ``stored_digest`` of the payload that is there.

    Plain archives are read in splits; compressed ones file by file.  Magic
    inside a payload is no record.  A payload that holds some is put together
    from its pieces first; only the files with such payloads are read again.
    """
    checkpoint_root(spark)
    chunks, starts = find_records(spark, path)
    records = chunks.join(starts, ["file", "start"])
    broken = records.filter("not whole")
    if not broken.isEmpty():
        records = records.filter("whole").unionByName(_assemble(spark, chunks, starts, broken))
    return records.select(
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.regexp_extract("http", r"(?i)\r\nContent-Length:[ \t]*([0-9]+)", 1).try_cast("long").alias("payload_bytes"),
        "stored_bytes",
        "stored_digest",
    )


def _assemble(spark: SparkSession, chunks: DataFrame, starts: DataFrame, broken: DataFrame) -> DataFrame:
    """The records that magic inside a payload cut into several chunks.

    The second scan may split the files in another way than the first, so the
    chunks of both are matched by their offset in the file.
    """
    so_far = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    known = starts.withColumn("true_start", F.col("start"))
    pieces = (
        chunks.select("file", "start")
        .join(known, ["file", "start"], "left")
        .withColumn("owner", F.last("true_start", ignorenulls=True).over(so_far))
        .join(broken.select("file", F.col("start").alias("owner")), ["file", "owner"])
        .select("file", "start", "owner")
    )
    earlier = Window.partitionBy("file").orderBy("split", "piece").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("value").cast("long") + len(MAGIC)
    texts = (
        read_chunks(spark, file_paths(broken))
        .withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)) - len(MAGIC))
        .select("file", "start", "value")
        .join(pieces, ["file", "start"])
        .groupBy("file", F.col("owner").alias("start"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("start").alias("at"), "value"))), lambda p: p["value"]), MAGIC).alias("text"))
    )
    body = F.expr(f"substring(text, length(header) + {len(GAP) + 1})")
    filled = broken.drop("http", "stored_bytes", "stored_digest").join(texts, ["file", "start"])
    filled = filled.withColumn("block", body).withColumn("http", F.substring_index("block", GAP, 1)).withColumn(
        "payload",
        F.expr(f"substring(block, length(http) + {len(GAP) + 1}, length(block) - length(http) - {2 * len(GAP)})"),
    )
    return filled.withColumn("stored_bytes", F.octet_length("payload").cast("long")).withColumn(
        "stored_digest", base32(F.sha1("payload"))
    ).select(*broken.columns)


def page_number(record_id: Column) -> Column:
    """The ``page_id`` that a record id of this writer stands for."""
    return F.regexp_extract(record_id, rf"<{RECORD_ID}(-?[0-9]+)>", 1).try_cast("long")
