"""Near-duplicate texts by SimHash, found with a vantage-point tree.

Each text gets a 64-bit fingerprint of its word shingles, and fingerprints
that differ in at most ``radius`` bits are linked.

The tree cuts the fingerprint into as many segments as it has levels.  On each
level a fingerprint's branch is the Hamming distance of its segment from that
of the vantage point.  By the triangle inequality, two segments differ in at
least as many bits as their distances from the vantage point do, and because
segments share no bits these bounds add up.  So everything within the radius
of a fingerprint lies in shards whose branches differ from its own by at most
the radius in total.  Each fingerprint lives in one shard and visits those
neighbours; all other branches are pruned without losing a pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root
from ridestar.llm.words import split_bytes
from ridestar.operators.components import connected_components

# The vantage point of every tree: any fixed pattern of bits will do.
VANTAGE = 0x9E3779B97F4A7C15
# The tree is made deep enough for an average visit to meet at most this many fingerprints.
SHARD_SIZE = 1000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lower-cased.  Shingles are runs of ``shingle`` words
    joined by a space, counted as often as they occur; a shorter text is one
    shingle.  A bit is set if more than half the shingles' XXH64 (seed 42) have
    it.  A text without words has fingerprint 0.
    """
    words = split_bytes(text and text.lower())
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each row of ``documents``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64(), size=len(batch))
            yield pa.record_batch([batch.column(0), found], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        prints, "doc_id long, fingerprint long"
    )


def segments(levels: int) -> list[tuple[int, int]]:
    """(mask, width) of each level's bits."""
    cuts = [64 * i // levels for i in range(levels + 1)]
    return [(((1 << (b - a)) - 1) << a, b - a) for a, b in itertools.pairwise(cuts)]


def tree_levels(fingerprints: int) -> int:
    """The fewest levels at which a shard that a fingerprint visits holds
    ``SHARD_SIZE`` fingerprints on average, if their bits are even."""
    for levels in range(1, 64):
        meet = math.prod(math.comb(2 * w, w) / 4**w for _, w in segments(levels))
        if fingerprints * meet <= SHARD_SIZE:
            return levels
    return 64


def visits(levels: int, radius: int) -> np.ndarray:
    """Differences in branch, one row per shard that a fingerprint goes to:
    first its own, then those it visits.  Of two fingerprints in different
    shards only one visits the other, so half of the directions suffice."""
    found = [(0,) * levels]

    def extend(head: tuple[int, ...], left: int) -> None:
        if len(head) == levels:
            if next((d for d in head if d), 0) > 0:
                found.append(head)
            return
        for d in range(-left, left + 1):
            extend((*head, d), left - abs(d))

    extend((), radius)
    return np.array(found)


def shard_rows(fingerprints: DataFrame, levels: int, radius: int) -> DataFrame:
    """(shard, visitor, fingerprint, doc_id): each fingerprint at home
    (visitor false) and in every shard it visits."""
    moves = visits(levels, radius)
    parts = segments(levels)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away = frame["fingerprint"].to_numpy().view(np.uint64) ^ np.uint64(VANTAGE)
            branch = np.stack([np.bitwise_count(away & np.uint64(m)).astype(np.int64) for m, _ in parts], axis=1)
            widths = np.array([w for _, w in parts])
            for i, move in enumerate(moves):
                to = branch + move
                inside = ((to >= 0) & (to <= widths)).all(axis=1)
                name = np.zeros(len(frame), np.uint64)
                for level in range(levels):
                    name = name * np.uint64(0x100000001B3) + to[:, level].astype(np.uint64) + np.uint64(1)
                yield pd.DataFrame({"shard": name.view(np.int64), "visitor": i > 0}).assign(
                    fingerprint=frame["fingerprint"].to_numpy(), doc_id=frame["doc_id"].to_numpy()
                )[inside]

    return fingerprints.select("fingerprint", "doc_id").mapInPandas(
        deal, "shard long, visitor boolean, fingerprint long, doc_id long"
    )


class Shard:
    """The fingerprints at home in one shard, and which of them are linked.

    ``meet`` returns links between documents.  It leaves out a link when
    earlier ones already connect its two ends, so a dense group of near copies
    gives about one link per fingerprint instead of one per pair.
    """

    BLOCK = 1 << 22  # comparisons made at once

    def __init__(self, radius: int):
        self.radius = radius
        self.prints = np.empty(0, np.uint64)
        self.docs = np.empty(0, np.int64)
        self.group = np.empty(0, np.int64)

    def _join(self, doc: int, near: np.ndarray, own: int | None, out: list[tuple[int, int]]) -> None:
        groups = np.unique(self.group[near])
        if own is not None:
            groups = groups[groups != own]
        out.extend((doc, int(self.docs[g])) for g in groups)
        if own is not None:
            self.group[np.isin(self.group, groups)] = own
        elif len(groups) > 1:
            self.group[np.isin(self.group, groups[1:])] = groups[0]

    def settle(self, prints: np.ndarray, docs: np.ndarray) -> None:
        first = len(self.prints)
        self.prints = np.concatenate([self.prints, prints])
        self.docs = np.concatenate([self.docs, docs])
        self.group = np.concatenate([self.group, np.arange(first, len(self.prints))])

    def meet(self, prints: np.ndarray, docs: np.ndarray, home: int | None) -> list[tuple[int, int]]:
        """Links of the given fingerprints to those at home.  ``home``: where
        they start among the residents, if they live here themselves."""
        out: list[tuple[int, int]] = []
        if not len(self.prints):
            return out
        step = max(1, self.BLOCK // len(self.prints))
        for start in range(0, len(prints), step):
            block = prints[start : start + step]
            close = np.bitwise_count(block[:, None] ^ self.prints[None, :]) <= self.radius
            for i in np.flatnonzero(close.sum(axis=1) > (home is not None)):
                at = None if home is None else home + start + i
                self._join(int(docs[start + i]), np.flatnonzero(close[i]), at if at is None else int(self.group[at]), out)
        return out


def search_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within a partition whose rows come shard by shard, residents first."""
    current, shard = None, Shard(radius)
    for batch in batches:
        name, visitor, prints, docs = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        prints = prints.view(np.uint64)
        cuts = np.flatnonzero((name[1:] != name[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        links: list[tuple[int, int]] = []
        for a, b in itertools.pairwise([0, *cuts.tolist(), len(name)]):
            if a == b:
                continue
            if name[a] != current:
                current, shard = name[a], Shard(radius)
            home = None
            if not visitor[a]:
                home = len(shard.prints)
                shard.settle(prints[a:b], docs[a:b])
            links += shard.meet(prints[a:b], docs[a:b], home)
        if links:
            left, right = zip(*links)
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document.

    ``documents`` has ``doc_id`` (an integer, not null) and ``text``; other
    columns are ignored.  Documents are linked if their fingerprints differ in
    at most ``radius`` bits, and ``component_id`` is the smallest ``doc_id``
    that links lead to, the document itself included.

    A null or empty text has fingerprint 0 and is linked like any other.
    Repeated rows stay.  An empty table gives an empty result.

    Equal fingerprints are merged before the search, so thousands of copies
    cost as much as one.  The search makes no pair lists: see ``Shard``.
    """
    checkpoint_root(documents.sparkSession)
    prints = with_fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    levels = tree_levels(distinct.count())
    links = (
        shard_rows(distinct, levels, radius)
        .repartition("shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(lambda batches: search_shards(batches, radius), "a long, b long")
    )
    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component"))
    classes = distinct.join(groups, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint_column: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_column), 16, "0"))
