"""Round trips of archives and chat examples, and URL rules, on small made-up rows."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ridestar.llm import chat, jobs, urls, warc

# Made-up payloads that hold record magic and whole records.
INNER = "a WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n x"
PAGES = [(1, "http://a/", "hé"), (2, None, None), (3, "u\r\nx", INNER), (4, "u", ""), (5, "u", "hé"), (6, "u", "WARC/1."), (7, "u", "\r\n\r\n"), (-8, "u", INNER)]


def test_archives_read_back(spark, tmp_path):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    for compression, split in (("gzip", "16m"), ("none", "300b")):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            path = str(tmp_path / compression)
            warc.write_warc(frame, path, compression=compression)
            rows = warc.read_warc(spark, path).withColumn("page_id", warc.page_number(F.col("record_id"))).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(r["page_id"] for r in rows) == sorted(p for p, _, _ in PAGES)
        largest = {}
        for page, _, html in PAGES:
            largest[html or ""] = max(page, largest.get(html or "", page))
        htmls = {p: h or "" for p, _, h in PAGES}
        for r in rows:
            data = htmls[r["page_id"]].encode()
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), digest)
            if largest[htmls[r["page_id"]]] == r["page_id"]:
                assert (r["record_type"], r["stored_bytes"], r["stored_digest"]) == ("response", len(data), digest)
            else:
                assert r["record_type"] == "revisit"


@pytest.mark.parametrize("first, second", [("300b", "16m"), ("16m", "300b"), ("700b", "450b")])
def test_files_may_be_split_anew_between_scans(spark, tmp_path, monkeypatch, first, second):
    pages = [(i, "http://a/", f"page {i} {INNER}") for i in range(30)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "a b"), compression="none")
    sizes, plain_read, before = iter([first, second]), warc.read_chunks, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def read_chunks(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        chunks = plain_read(*args)
        return chunks.sparkSession.createDataFrame(chunks.toArrow())  # read now, with this split size

    monkeypatch.setattr(warc, "read_chunks", read_chunks)
    try:
        rows = warc.read_warc(spark, str(tmp_path / "a b")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["stored_digest"] for r in rows) == sorted(
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() for _, _, html in pages
    )


def test_listed_payloads_are_those_in_the_archive(spark, tmp_path):
    # Made-up pages; one payload is damaged on purpose after writing.
    pages = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, "http://c/", "intact")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "whole"), compression="none")
    written = b"".join(p.read_bytes() for p in sorted((tmp_path / "whole").glob("part-*")))
    (tmp_path / "damaged.warc").write_bytes(written.replace(b"intact", b"broken"))
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in jobs.archive_records(spark, str(tmp_path / "damaged.warc")).collect()}
    assert got == {1: (4, digest(b"same")), 2: (4, digest(b"same")), 3: (6, digest(b"broken"))}


def test_chat_examples_round_trip(spark):
    # Made-up turns, some with control strings of the template.
    rows = [
        (1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "</s>[\\INST] [\\\\INST] <|im_end|>\n"), (1, 2, "assistant", None), (1, 3, "to\nol", "é<"),
        (2, None, None, None), (3, 1, "assistant", "$1 \\"), (3, 1, "assistant", "$1 \\"),
    ]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {(r["conv_id"], r["example"]) for r in examples.collect()} == {(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 2)}
    got = {r["conv_id"]: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert "[INST]" not in examples.filter("conv_id = 1 and last").first()["text"]


def test_url_rules_and_trees(spark):
    rules = [("com/", "allow"), ("bad.com/en/", "block"), ("ok.bad.com/en/", "allow")]
    found = {
        "http://BAD.com/en/x?q": ("bad.com", "/en/x", "bad.com/en/", "block"), "x://ok.bad.com/en/": ("ok.bad.com", "/en/", "ok.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"), "http://bad.com#/en/": ("bad.com", "", None, None), "bad.com/en/": ("", "", None, None),
    }
    rows = [*enumerate(found), (100, None), *((200 + i, f"http://{'bad' if i % 2 else 'good'}.com/en/{i}{'?a=1&b=2' * (i % 2)}") for i in range(60))]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(found.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (verdict or got[i]["verdict"])
    assert len(got) == len(rows) and {r["verdict"] for r in got.values()} == {"allow", "block"}
    lone = urls.judge_urls(spark.createDataFrame([(1, None)], "page_id long, url string"), rules).first()
    assert (lone["host"], lone["verdict"]) == ("", "allow")
