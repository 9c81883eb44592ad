"""Finds documents whose texts are exact copies, also where one text makes up much of the corpus.

Copies meet in a shuffle by digest, which a frequent text would send to a
single task.  So frequent digests go another way.  Each task summarises its
digests with the Misra-Gries algorithm in bounded memory.  The digests that
stand out in all summaries together are counted exactly, and the result, one
row for each, is broadcast: their documents are decided where they are.  Only
the other documents are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root


def summarise(counts: Counter, size: int) -> Counter:
    """Cuts a Misra-Gries summary back to ``size`` counters.

    All counters fall by the largest one that has no place.  What a counter
    loses in this way over n items is at most n / (size + 1).
    """
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return Counter({item: n - cut for item, n in counts.items() if n > cut})


def frequent_digests(rows: DataFrame, size: int = 1000) -> DataFrame:
    """Digests that may be frequent: at most ``size`` + 1, and among them each
    that makes up 2 / (``size`` + 1) of ``rows`` (column ``digest``) or more."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found.update(batch.column(0).to_pylist())
            found = summarise(found, size)
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["digest", "n"])

    least = rows.count() / (size + 1)
    found = rows.select("digest").mapInArrow(summary, "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("digest")


def find_copies(documents: DataFrame, size: int = 1000) -> DataFrame:
    """Compares the whole texts of ``documents`` (``doc_id``, ``text``; other columns are not read).

    Returns one row per row of ``documents``: ``doc_id``; ``keep_id``, the
    largest ``doc_id`` with the same text; ``group_size``, the number of rows
    with that text; ``kept``, true for one row of each text; and
    ``text_sha256``.  A null text counts as empty, and empty texts are copies of
    each other.  Null ids come before all others.  If the row with the largest
    id is itself repeated, one of its repeats is kept.  An empty table gives an
    empty result.

    ``size`` bounds the summary of each task and the rows that are broadcast.
    It changes the way to the result, not the result.
    """
    checkpoint_root(documents.sparkSession)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    # The number tells repeated rows apart.  It is stored with the digests, so later reads see the same one.
    rows = documents.select(
        F.struct(F.col("doc_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row")).alias("doc"),
        digest.alias("digest"),
    ).checkpoint()
    totals = {"keep": F.max("doc"), "group_size": F.count(F.lit(1))}
    frequent = rows.join(F.broadcast(frequent_digests(rows, size)), "digest", "left_semi").groupBy("digest")
    frequent = F.broadcast(frequent.agg(*(total.alias(name) for name, total in totals.items())).checkpoint())
    alike = Window.partitionBy("digest")
    rest = rows.join(frequent, "digest", "left_anti").withColumns({name: t.over(alike) for name, t in totals.items()})
    decided = rows.join(frequent, "digest").unionByName(rest)
    return decided.select(
        F.col("doc.id").alias("doc_id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        F.col("doc").eqNullSafe(F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
