"""Conversation repair against trying every sequence of edits.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from ridestar.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, position int"


def every_repair(rows, least):
    """(cost, audit, turns) of each way to edit ``rows`` that costs no more than ``least``."""
    seen = []

    def go(i, cost, audit, turns):
        if cost > least:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in turns)):
            seen.append((cost, audit, turns))
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*turns, (role, "")])
        if i == len(rows):
            return
        role, text = rows[i]
        go(i + 1, cost + 4, audit + "D", turns)
        if text.strip() and rows[i] not in rows[:i]:
            cut_off = 0 if text.strip()[-1] in ".!?" else 3
            go(i + 1, cost + cut_off, audit + "K", [*turns, (role, text)])
            for new in ("user", "assistant"):
                go(i + 1, cost + cut_off + 3, audit + "R", [*turns, (new, text)])

    go(0, 0, "", [])
    return seen


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    repairs = repair.find_repairs(turns).checkpoint()
    kept = {}
    for r in repair.repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, repairs).collect()}
    return {r.conv_id: r for r in repairs.collect()}, kept, digests


def test_cheapest_of_all_repairs(spark):
    draw = random.Random(4)
    talks = {
        c: [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(["Yes.", "No!", "Why?", "and so", " "])) for _ in range(c % 5)]
        for c in range(120)
    }
    reports, kept, digests = repaired(spark, [(c, t, *turn) for c, talk in talks.items() for t, turn in enumerate(talk)])
    assert len(reports) == sum(map(bool, talks.values()))
    for c, report in reports.items():
        cost, audit, turns = min(every_repair(talks[c], report.cost))
        assert (report.cost, report.audit, kept.get(c, [])) == (cost, audit, turns), talks[c]
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_counts_of_faults(spark):
    rows = [
        (1, 2, "system", "Be brief."), (1, 4, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 7, "user", "\t"),
        (1, 8, "assistant", "I was\n"), (1, None, "user", "Hm."), (None, 1, None, None), (3, None, "user", "Alone."),
    ]
    reports, kept, _ = repaired(spark, rows)
    first = reports[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 1, 3)
    assert (reports[None].blank, reports[None].cost, reports[None].audit) == (1, 4, "D")
    assert (reports[3].gaps, reports[3].audit, kept[3]) == (0, "KI", [("user", "Alone."), ("assistant", "")])


@pytest.mark.parametrize("turns", ["ua" * 20_000, "uuxa-AU" * 3_000, "x" * 9_999])
def test_long_conversations_end(turns):
    cost, audit = repair.cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost <= 4 * len(turns)


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {}, {})
