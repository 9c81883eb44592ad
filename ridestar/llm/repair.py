"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation starts with a system turn or none, and then user and
assistant take turns, the assistant last.  Broken ones lack turns, repeat them, or
name the wrong speaker.  Each conversation is repaired by a depth-first
branch-and-bound search over edits of its turns.

A conversation may be very long, so no task holds its texts.  The search sees
one character per turn.  Its result is then merged with the sorted turns, which
pass by one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow each role: the key is the initial of the last turn, "" before the first.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_PAIRS = ("su", "ua", "au")
NEVER = 1 << 60

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string, edit string"


def options(turn: str | None, last: str) -> Iterator[tuple[int, str, str]]:
    """The edits at ``turn`` after a turn of ``last``: cost, edit and new last role.

    ``turn`` is the initial of its role, in upper case if the text is cut off, "x" for a
    role that never fits, or "-" if it has to go.  None is the end: only insertions are left.
    """
    new = FOLLOWS[last][-1]  # users and assistants alone can be inserted or named anew
    yield INSERT, "I", new
    if turn is None:
        return
    yield DELETE, "D", last
    if turn != "-":
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() in FOLLOWS[last]:
            yield extra, "K", turn.lower()
        yield RENAME + extra, "R", new


def least_costs(turns: str) -> list[dict[str, int]]:
    """For each position and last role, the least cost of all that is still to come."""
    bounds = [dict.fromkeys(FOLLOWS, NEVER) for _ in range(len(turns) + 1)]
    bounds[-1] |= {"": 0, "a": 0}
    for i in range(len(turns), -1, -1):
        here = bounds[i]
        for last in FOLLOWS if i < len(turns) else ():
            here[last] = min(cost + bounds[i + 1][new] for cost, edit, new in options(turns[i], last) if edit != "I")
        for _ in range(2):  # one role is at most two insertions from any other
            for last in FOLLOWS:
                here[last] = min(here[last], INSERT + here[FOLLOWS[last][-1]])
    return bounds


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the audit that sorts first.

    Each node is a position and the role of the last turn kept.  The search takes
    the most promising edit first.  It drops a prefix if its cost and the bound on the
    rest can't beat the best repair so far, or if another prefix reached the same node
    for less.  When no prefix is left, the best repair is proved to be the cheapest.
    """
    bounds = least_costs(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, 0, "", 0, "")]  # cost, position, last role, length of the path before the edit, edit
    while stack:
        cost, i, last, depth, edit = stack.pop()
        if best and cost + bounds[i][last] >= best[0] or reached.get((i, last), NEVER) <= cost:
            continue  # what costs the same was tried first, and sorts first
        reached[i, last] = cost
        path[depth:] = [edit]
        if i == len(turns) and last in ("", "a"):
            best = cost, "".join(path)
            continue
        turn = turns[i] if i < len(turns) else None
        ahead = [
            (cost + more + bounds[i + (edit != "I")][new], edit, cost + more, new)
            for more, edit, new in options(turn, last)
        ]
        for _, edit, total, new in sorted(ahead, reverse=True):
            stack.append((total, i + (edit != "I"), new, len(path), edit))
    return best


# Short conversations are often alike.
remembered_edits = lru_cache(maxsize=10_000)(cheapest_edits)


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn that the repair leaves."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            if edit != "K":
                role = ROLES[FOLLOWS[last][-1]]
            last = role[:1]
            yield role, text, edit


def prepared(turns: DataFrame) -> DataFrame:
    """Turns with what tells their order and faults.  Null roles and texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    last_character = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        last_character.alias("end"),
        text.alias("text"),
    )


def in_order(rows: DataFrame, *first: Column | str) -> DataFrame:
    """Each conversation in one partition, its turns in order; equal turns by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches, one at a time."""
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def packed(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def inspect(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """The ``REPORT`` of one conversation, from its rows in order."""
    turns, count = [], {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    seen, numbers, least, most, before = set(), 0, None, None, None
    for _, turn, role, digest, end in rows:
        if turn is not None and turn != most:
            numbers, least, most = numbers + 1, turn if least is None else least, turn
        count["illegal"] += before is not None and before + role[:1] not in SOUND_PAIRS
        before = role[:1]
        fault = "blank" if not end else "duplicate" if (role, digest) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, digest))
        if fault:
            count[fault] += 1
        letter = before if before and before in "sua" else "x"
        turns.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    gaps = 0 if least is None else most - least + 1 - numbers
    search = remembered_edits if len(turns) <= 50 else cheapest_edits
    return conv_id, gaps, *count.values(), *search("".join(turns))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` is how many numbers are missing between the first and the last turn.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: without
    a visible character, equal in role and text to an earlier one, or not ending in
    one of ``.!?``.  ``illegal`` counts neighbours whose roles don't follow each other.
    ``cost`` is that of the cheapest repair and ``audit`` its edits in order, a letter each:
    Keep, Rename the role, Delete or Insert.

    Turns come by number, those without one first, and on ties by role and text.  Null roles
    and texts count as empty.  Rows with a null ``conv_id`` form one conversation.  An empty table
    gives an empty result.
    """
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in (f.split()[0] for f in REPORT.split(", "))])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (inspect(conv_id, rows) for conv_id, rows in groupby(streamed(batches), lambda r: r[0]))
        yield from packed(found, schema)

    narrow = prepared(turns).select("conv_id", "turn", "role", "digest", "end")
    return in_order(narrow).mapInArrow(reports, REPORT)


def _merged(turns: DataFrame, repairs: DataFrame, found: Callable, schema: str, arrow: pa.Schema) -> DataFrame:
    """What ``found`` makes of each conversation's id and repaired turns."""
    rows = prepared(turns).select("conv_id", "turn", "role", "digest", "text", F.lit(None).cast("string").alias("audit"))
    plans = repairs.select("conv_id", "audit")
    both = plans.unionByName(rows, allowMissingColumns=True).select(*rows.columns)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, group in groupby(streamed(batches), lambda r: r[0]):
                audit = next(group)[5]
                yield from found(conv_id, edited(((r[2], r[4]) for r in group), audit))

        yield from packed(results(), arrow)

    return in_order(both, F.col("audit").isNull()).mapInArrow(merged, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 0, ``role``,
    ``text`` and the ``edit`` that each has seen.  ``repairs`` is what ``find_repairs`` gives
    for the same ``turns``.  Inserted turns have an empty text."""

    def rows(conv_id: int | None, kept: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        return ((conv_id, position, *turn) for position, turn in enumerate(kept))

    arrow = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    )
    return _merged(turns, repairs, rows, TURNS, arrow)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""

    def digest(conv_id: int | None, kept: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        found = hashlib.sha256()
        for position, (role, text, _) in enumerate(kept):
            found.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield conv_id, found.hexdigest()

    arrow = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return _merged(turns, repairs, digest, "conv_id long, repaired_sha256 string", arrow)
