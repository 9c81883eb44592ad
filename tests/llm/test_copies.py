"""Exact copies against a plain grouping, with frequent texts on both ways to the result."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridestar.llm import copies

SCHEMA = "doc_id long, text string, digest string, keep string"


def plain(rows):
    texts = [(i, t or "") for i, t, *_ in rows]
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    most = lambda ids: max((i for i in ids if i is not None), default=None)
    return sorted(
        ((i, most(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts), key=str
    )


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_every_row_names_the_copy_that_stays(spark, size):
    rows = [(i, "common" if i % 3 == 0 else f"text {i % 50}") for i in range(300)]
    rows += [(301, None), (302, ""), (303, " "), (None, "text 1"), (None, None), (7, "text 7"), (7, "other"), (304, "é" * 100_000)]
    rows = [(*r, "x", None) for r in rows]
    found = copies.find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == plain(rows)
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({r[1] or "" for r in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_repeated_rows_leave_one(spark):
    found = copies.find_copies(spark.createDataFrame([(1, "a")] * 4, "doc_id long, text string"))
    assert sorted(r.kept for r in found.collect()) == [False, False, False, True]


def test_no_documents(spark):
    assert copies.find_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summaries_find_every_frequent_digest(spark):
    share = {"a": 400, "b": 200, "c": 101}
    items = [k for k, n in share.items() for _ in range(n)] + [str(i) for i in range(299)]
    rows = spark.createDataFrame([(i.encode(),) for i in items], "digest binary").orderBy(F.rand(5)).repartition(7)
    found = {bytes(r.digest).decode() for r in copies.frequent_digests(rows, 19).collect()}
    assert set(share) <= found and len(found) <= 20


def test_a_summary_loses_at_most_its_share():
    exact = Counter({"a": 50, "b": 30, "c": 5, "d": 5, "e": 1})
    cut = copies.summarise(exact, 2)
    assert cut == {"a": 45, "b": 25} and 5 <= exact.total() / 3
