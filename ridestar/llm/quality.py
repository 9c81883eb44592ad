"""Judges the quality of texts by weak supervision.

Rules vote for or against a text, or abstain.  Expectation-maximisation
estimates from their agreement alone how often each rule is right, without any
labelled text, and every text gets the probability that it is good.  So no
single rule can throw a text out, as it would where all rules must pass.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
NOT_LETTERS = re.compile(r"[\W\d_]")
# Marks such as the vowel signs of Indic scripts are parts of letters.
MARKS = frozenset(c for c in map(chr, range(0x20000)) if unicodedata.category(c)[0] == "M")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_stops"]


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; all 0 for null.

    Characters are code points.  Lines count if they have a word; a line is a
    duplicate if it equals an earlier one.  Repeated words lie in a window of
    three words that the text has twice or more.  Capitals are words that start
    with a capital, and stops are words that end in a mark of punctuation.
    """
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: dict[tuple[bytes, ...], int] = {}
    windows = [seen.setdefault(w, len(seen)) for w in zip(words, words[1:], words[2:])]
    repeated = 0
    if len(seen) < len(windows):
        found = np.bincount(windows)[windows] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(found)] |= found
        repeated = int(covered.sum())
    others = NOT_LETTERS.findall(text)
    marks = 0 if text.isascii() else sum(map(MARKS.__contains__, others))
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        len(text) - len(others) + marks,
        sum(b"A" <= w[:1] <= b"Z" for w in words),
        sum(w[-1] in b".,!?;:" for w in words),
    )


def with_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of each row of ``documents`` (``doc_id``, ``text``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.record_batch([batch.column(0), *map(pa.array, found.T)], names=["doc_id", *MEASURES])

    kinds = ", ".join(f"{m} long" for m in MEASURES)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, {kinds}")


def _vote(value: Column, bad: Column, good: Column) -> Column:
    """-1, 0 (abstains) or 1; a rule abstains where its value is null."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def standard_rules() -> dict[str, Column]:
    """The rules, as votes over the columns of ``MEASURES``."""
    share = lambda part, whole: F.try_divide(part, whole)
    symbols = share(F.col("n_symbols"), F.col("word_chars"))
    repeats = share(F.col("n_repeat_words"), F.col("n_words"))
    copies = share(F.col("n_dup_lines"), F.col("n_lines"))
    letters = share(F.col("n_letters"), F.col("word_chars"))
    capitals = share(F.col("n_capitals"), F.col("n_words"))
    stops = share(F.col("n_stops"), F.col("n_words"))
    length = share(F.col("word_chars"), F.col("n_words"))
    return {
        "symbols": _vote(symbols, symbols > 0.03, symbols < 0.005),
        "repeats": _vote(repeats, repeats > 0.3, repeats < 0.05),
        "copied_lines": _vote(copies, copies > 0.3, (copies == 0) & (F.col("n_lines") >= 3)),
        "letters": _vote(letters, letters < 0.9, letters > 0.95),
        "capitals": _vote(capitals, capitals > 0.5, capitals < 0.25),
        "stops": _vote(stops, (stops > 0.5) | ((stops < 0.02) & (F.col("n_words") >= 50)), stops.between(0.05, 0.3)),
        "word_length": _vote(length, (length < 3) | (length > 12), length.between(4, 8)),
    }


def posteriors(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, rounds: int = 500) -> np.ndarray:
    """Probability that each row of ``votes`` (-1, 0, 1; one column per rule)
    belongs to a good text, where ``counts`` texts have that row.

    Each round estimates, for each rule that votes, how often it is right about good
    texts and about bad ones, then the probabilities that follow.  Rules are taken as
    independent of each other given the quality.  An abstention says nothing, so a
    style on which rules abstain is no fault.  A vote always counts in its own
    direction: it can't be likelier in texts of the other kind.  There may be no bad
    texts at all.
    """
    up, down = (votes == 1).astype(float), (votes == -1).astype(float)
    right_good, right_bad, share = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.5), prior
    good = np.full(len(votes), prior)
    for _ in range(rounds):
        odds = up @ np.log(right_good / (1 - right_bad)) + down @ np.log((1 - right_good) / right_bad)
        new = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -50, 50)))
        if not len(votes) or np.abs(new - good).max() < 1e-6:
            return new
        good = new
        of_good, of_bad = counts * good, counts * (1 - good)
        share = np.clip((of_good.sum() + 10 * prior) / (counts.sum() + 10), 1e-9, 1 - 1e-9)
        right_good = np.clip((of_good @ up + 8) / (of_good @ (up + down) + 10), 1e-4, 1 - 1e-4)
        right_bad = (of_bad @ down + 5) / (of_bad @ (up + down) + 10)
        right_bad = np.clip(np.maximum(right_bad, 1 - right_good), 1e-4, 1 - 1e-4)
    return good


def judge(measures: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Adds each rule's vote (``vote_<rule>``) and ``quality``, the posterior
    probability that the text is good.

    ``measures`` is any table that the rules can be evaluated on, such as
    ``with_measures`` gives; it is read twice.  Only the counts of vote
    patterns come to the driver: at most 3 to the power of the number of rules.
    A text on which every rule abstains gets a probability too.  An empty table
    gives an empty result.
    """
    rules = rules or standard_rules()
    names = [f"vote_{r}" for r in rules]
    voted = measures.withColumns(dict(zip(names, rules.values())))
    patterns = voted.groupBy(*names).count().toPandas()
    found = patterns.assign(quality=posteriors(patterns[names].to_numpy(), patterns["count"].to_numpy(float)))
    schema = ", ".join(f"{n} int" for n in names) + ", quality double"
    table = measures.sparkSession.createDataFrame(found[[*names, "quality"]].astype({n: "int32" for n in names}), schema)
    return voted.join(F.broadcast(table), names)
