"""Removes passages that an earlier document has already.

A window is ``WINDOW`` consecutive words.  A window that also occurs in a
document with a smaller id is removed, from every later document.

First, recurring passages are confirmed.  Each window picks one phrase of
``PHRASE`` words inside it, the one with the smallest hash, so equal windows
pick equal phrases.  Neighbouring windows mostly pick the same one and form a
run.  Only runs whose phrase recurs in another document go on.  Runs that are
equal as a whole are settled by the smallest document that has them; where runs
share a phrase but differ around it, each distinct run is compared window by
window.  Runs and windows are compared by 128 bits of hash: 64 of their phrase,
and 64 of all their words.

Then every document is streamed through an Aho-Corasick automaton that locates
the passages in its words.  Documents are dealt into shards of about
``SHARD_BYTES`` of text.  A shard's automaton holds the confirmed passages that
its own documents have, each once, so each document meets one small automaton
however large the corpus is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root, fresh_dir
from ridestar.llm.words import split_bytes
from ridestar.sources.tables import delete_path

WINDOW = 50
PHRASE = 8
# Text in one shard, and words of passages in one automaton: a shard with more, such as one very long text, takes several.
SHARD_BYTES = 2_000_000
AUTOMATON_WORDS = 1_000_000
# Odd factors of two polynomial hashes (of phrases, and of runs and windows), and their inverses modulo 2**64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
INVERSES = tuple(pow(f, -1, 1 << 64) for f in FACTORS)
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hashed:
    """A document's words, ready to hash any stretch of them."""

    def __init__(self, words: list[bytes], known: dict[bytes, bytes]):
        for word in set(words).difference(known):
            known[word] = hashlib.blake2b(word, digest_size=16).digest()
        self.codes = np.frombuffer(b"".join(map(known.__getitem__, words)), "<u8").reshape(-1, 2)
        self.sums, self.shifts = [], []
        for i in range(2):
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[:, i] * _powers(FACTORS[i], len(words)), dtype=np.uint64)]))
            self.shifts.append(_powers(INVERSES[i], len(words) + 1))

    def stretch(self, first: np.ndarray, end: np.ndarray, kind: int = 1) -> np.ndarray:
        """A hash of the words from each ``first`` up to ``end``."""
        return ((self.sums[kind][end] - self.sums[kind][first]) * self.shifts[kind][first]).view(np.int64)

    def runs(self) -> tuple[np.ndarray, ...]:
        """(phrase, hash, first window, number of windows) of each run."""
        n = len(self.codes)
        at = np.arange(n - PHRASE + 1)
        phrase = self.stretch(at, at + PHRASE, 0).view(np.uint64)
        order = phrase * np.uint64(0xBF58476D1CE4E5B9)
        order ^= order >> np.uint64(32)
        inside = np.lib.stride_tricks.sliding_window_view(order, WINDOW - PHRASE + 1)
        picked = inside.argmin(axis=1) + np.arange(len(inside))
        first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
        count = np.diff(np.append(first, len(picked)))
        return phrase[picked[first]].view(np.int64), self.stretch(first, first + count + WINDOW - 1), first, count


def find_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document with at least ``WINDOW`` words."""
    names = ["doc_id", "phrase", "hash", "first", "count"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            if len(known) > 500_000:
                known = {}
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_bytes(text.as_py())
                if len(words) >= WINDOW:
                    runs = Hashed(words, known).runs()
                    found.append((np.full(len(runs[0]), doc), *runs))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names=names)

    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        rows, ", ".join(f"{n} long" for n in names)
    )
    # One column for the place keeps the many rows small when they are shuffled.
    return found.select("doc_id", "phrase", "hash", (F.col("first") * WINDOW + F.col("count")).alias("place"))


def compare_windows(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """(phrase, hash, offset) of the windows, counted within their run, that a
    smaller document has too.  ``runs`` has ``doc_id``, ``phrase``, ``hash`` and ``place``."""
    names = ["doc_id", "phrase", "hash", "offset", "window"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            found = []
            for doc, text, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                hashed = Hashed(split_bytes(text), {})
                phrase, run, place = np.array([list(r.values()) for r in own], np.int64).T
                first, count = place // WINDOW, place % WINDOW
                offset = np.concatenate([np.arange(c) for c in count])
                start = np.repeat(first, count) + offset
                found.append((np.full(len(offset), doc), np.repeat(phrase, count), np.repeat(run, count), offset, hashed.stretch(start, start + WINDOW)))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    own = runs.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "hash", "place")).alias("runs"))
    windows, _ = _stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .join(own, "doc_id")
        .mapInArrow(rows, ", ".join(f"{n} long" for n in names)),
        "windows",
    )
    earliest = windows.groupBy("phrase", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    later = windows.join(earliest.select("phrase", "window", "low"), ["phrase", "window"]).filter("doc_id > low")
    return later.select("phrase", "hash", "offset")


def _stored(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The rows as a table in the shared folder, which takes less room than a checkpoint, and its path."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path), path


def shard_of(doc_id: str, shards: int) -> Column:
    """The shard of a document."""
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(shards))


def confirm_passages(documents: DataFrame, shards: int) -> DataFrame:
    """The passages to look for in each shard.

    A passage is given by one place where the shard has it: ``doc_id``,
    ``first`` word, and the ``offsets`` of its windows from there (null: the
    first ``count``).  It repeats an earlier document in every document from
    ``least_id`` on.
    """
    checkpoint_root(documents.sparkSession)
    every, path = _stored(find_runs(documents), "runs")
    spread = every.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Stored, so that the join below is free to split a very common phrase among tasks.
    recurring, _ = _stored(spread.filter("low < high").select("phrase"), "recurring-phrases")
    runs, _ = _stored(every.join(recurring, "phrase", "left_semi"), "recurring-runs")
    delete_path(documents.sparkSession, path)

    distinct, _ = _stored(
        runs.groupBy("phrase", "hash").agg(F.min(F.struct("doc_id", "place")).alias("source")).select("phrase", "hash", "source.*"),
        "distinct-runs",
    )
    differing = distinct.groupBy("phrase").count().filter("count > 1").select("phrase")
    shared = compare_windows(documents, distinct.join(differing, "phrase", "left_semi"))
    partly = shared.groupBy("phrase", "hash").agg(F.collect_set("offset").alias("offsets"))

    # A shard's largest document with a run stands for all of them there.
    in_shards = (
        runs.groupBy(shard_of("doc_id", shards).alias("shard"), "phrase", "hash")
        .agg(F.max(F.struct("doc_id", "place")).alias("sample"))
        .select("shard", "phrase", "hash", "sample.*")
    )
    whole = in_shards.join(distinct.select("phrase", "hash", F.col("doc_id").alias("source_id")), ["phrase", "hash"]).filter("doc_id > source_id")
    some = distinct.join(partly, ["phrase", "hash"]).withColumn("shard", shard_of("doc_id", shards))
    place = [F.expr(f"place div {WINDOW}").alias("first"), F.expr(f"place % {WINDOW}").alias("count")]
    return whole.select("shard", "doc_id", *place, F.lit(None).cast("array<long>").alias("offsets"), (F.col("source_id") + 1).alias("least_id")).union(
        some.select("shard", "doc_id", *place, "offsets", F.col("doc_id").alias("least_id"))
    )


class Automaton:
    """Finds passages in documents, word by word.

    Each word of a passage is written as two characters, so that no node of the
    automaton has many branches; other words are two spaces.
    """

    def __init__(self, passages: list[tuple[list[bytes], int]]):
        self.codes: dict[bytes, str] = {}
        least: dict[str, int] = {}
        for words, least_id in passages:
            for word in words:
                if word not in self.codes:
                    high, low = divmod(len(self.codes), 256)
                    self.codes[word] = chr(0x10000 + high) + chr(0x100 + low)
            key = "".join(map(self.codes.__getitem__, words))
            least[key] = min(least_id, least.get(key, least_id))
        self.automaton = ahocorasick.Automaton()
        for key, least_id in least.items():
            self.automaton.add_word(key, (len(key) // 2, least_id))
        self.automaton.make_automaton()

    def find(self, doc_id: int, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(first word, end) of every passage in the document that an earlier one has."""
        code = self.codes.get
        for last, (length, least_id) in self.automaton.iter("".join([code(word, "  ") for word in words])):
            if doc_id >= least_id:
                end = (last + 1) // 2
                yield end - length, end


def compile_automata(texts: dict[int, list[bytes]], passages: pa.Table) -> Iterator[Automaton]:
    """Automata of a shard's passages, whose words are read from its documents."""
    found, size = [], 0
    for doc_id, first, count, offsets, least_id in zip(*(passages[c].to_pylist() for c in ("doc_id", "first", "count", "offsets", "least_id"))):
        at = np.arange(count) if offsets is None else np.sort(offsets)
        for windows in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            found.append((texts[doc_id][first + windows[0] : first + windows[-1] + WINDOW], least_id))
            size += len(found[-1][0])
        if size > AUTOMATON_WORDS:
            yield Automaton(found)
            found, size = [], 0
    if found:
        yield Automaton(found)


def without(text: bytes, cuts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the words that ``cuts`` cover, each with the white space behind it, and their number."""
    words = [m.start() for m in WORD_BYTES.finditer(text)] + [len(text)]
    gone = np.zeros(len(words), np.int64)
    for first, end in cuts:
        gone[first] += 1
        gone[end] -= 1
    gone = np.cumsum(gone) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[:-1], [False]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in edges.reshape(-1, 2).tolist():
        kept.append(text[at : words[start]])
        at = words[end]
    return b"".join([*kept, text[at:]]), int(gone[:-1].sum())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated passages cut from ``text``, and
    ``n_removed``, the number of words cut.

    ``documents`` has ``doc_id`` (an integer, not null), ``text`` and any other
    columns, which stay as they are, but for an earlier ``n_removed``.  All other text stays as it is, white space
    included; a text cut to nothing is empty, a null text stays null.  Texts
    under ``WINDOW`` words lose nothing.  Rows that share a ``doc_id`` and text are
    one document, so repeated rows are all kept.  An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    passages = confirm_passages(documents, shards)

    # Numbered names cannot clash with those of the columns added here.
    columns = [c for c in documents.columns if c != "n_removed"]
    names = [f"c{i}" for i in range(len(columns))]
    id_at, text_at = names[columns.index("doc_id")], columns.index("text")
    numbered = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)])
    schema = numbered.withColumn("n_removed", F.lit(0).cast("long")).schema
    dealt = numbered.withColumn(names[text_at], F.col(names[text_at]).cast("binary")).withColumn("shard", shard_of(id_at, shards))

    def cut(rows: pa.Table, own: pa.Table) -> pa.Table:
        ids, texts = rows[id_at].to_pylist(), rows[names[text_at]].to_pylist()
        removed = [0] * len(ids)
        if len(own):
            words = {i: split_bytes(text) for i, text in zip(ids, texts)}
            cuts: dict[int, list[tuple[int, int]]] = {i: [] for i in words}
            for automaton in compile_automata(words, own):
                for i, found in cuts.items():
                    found.extend(automaton.find(i, words[i]))
            for row, i in enumerate(ids):
                if cuts[i]:
                    texts[row], removed[row] = without(texts[row], cuts[i])
        arrays = [rows[n] for n in names]
        arrays[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.table([*arrays, pa.array(removed, pa.int64())], names=[*names, "n_removed"])

    return dealt.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(cut, schema).toDF(*columns, "n_removed")
