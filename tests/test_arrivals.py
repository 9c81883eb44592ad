"""Announced raw files with odd contents, and a load that breaks off.  Files and events are made up for the tests."""

from threading import Barrier
from unittest.mock import MagicMock

import pytest

from ridestar.plans import arrivals
from ridestar.plans.warehouse import Warehouse
from ridestar.schemas import BLOB_EVENT_SCHEMA
from ridestar.sources import landing
from ridestar.sources.tables import move_files

HEADER = ",".join(landing.RATING_FEED.columns)
FILES = {
    "Ride_Rating_1.csv": f"{HEADER}\r\n\r\n1,5,4,7,A1\n2,five,4,7,A1\n3,5,4,7,A2",
    "Ride_Rating_2.csv": "",
    "Ride_Rating_3.csv": f"\nwrong\n{HEADER}\n1,1,1,1,A1\n",
    "Ride_Rating_4 +%20.csv": f"{HEADER}\n9,5,4,7,{'x' * 300_000}\n",
    "Ride_Rating_5.csv": f"{HEADER}\n1,1,1,1,not announced\n",
}


def event(spark, names):
    data = {"api": "CopyBlob", "contentType": "text/csv", "contentLength": 9, "blobType": "BlockBlob", "url": "", "sequencer": ""}
    rows = [{"id": str(i), "topic": "", "subject": f"/blobServices/default/containers/data/blobs/{n}", "eventType": "Microsoft.Storage.BlobCreated", "eventTime": None, "data": data, "dataVersion": ""} for i, n in enumerate(names)]
    return spark.createDataFrame(rows, BLOB_EVENT_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def outcome(spark, folder, wh):
    names = [n for n in FILES if "_5" not in n] * 2 + ["Ride_Rating_6.csv"]
    return {r.file_name: tuple(r)[2:] for r in arrivals.load_announced_files(spark, event(spark, names), str(folder), wh).collect()}


def test_a_broken_load_is_done_again(spark, folder, monkeypatch):
    wh = Warehouse.fresh(spark)
    with monkeypatch.context() as patch:
        patch.setattr(arrivals.landing, "rejected", lambda parsed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            outcome(spark, folder, wh)
    want = {
        "Ride_Rating_1.csv": ("loaded", 2, 1), "Ride_Rating_2.csv": ("loaded", 0, 0), "Ride_Rating_3.csv": ("loaded", 0, 3),
        "Ride_Rating_4 +%20.csv": ("loaded", 1, 0), "Ride_Rating_6.csv": ("missing", 0, 0),
    }
    assert outcome(spark, folder, wh) == want
    assert {p.name for p in folder.glob("*.csv")} == {"Ride_Rating_5.csv"}
    (folder / "Ride_Rating_6.csv").write_text(f"{HEADER}\n6,5,4,7,A6\n")
    assert outcome(spark, folder, wh) == want | {"Ride_Rating_6.csv": ("loaded", 1, 0)}
    stored = spark.read.parquet(wh.path("operational", "ratings"))
    assert sorted(r.trip_id for r in stored.collect()) == [1, 3, 6, 9]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("".join(f"{name}{i}\r\n" for i in range(1, 3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        lines = landing.read_landed_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], str(tmp_path / "stage"))
        found = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(f"{n}.csv", i, f"{n}{i}\r\n") for n in "ab" for i in range(1, 3000)]


def test_files_move_several_at_a_time():
    together = Barrier(4, timeout=30)  # breaks unless four renames run at once
    session = MagicMock()
    path = session.sparkContext._jvm.org.apache.hadoop.fs.Path
    path.side_effect = lambda name: MagicMock(**{"getFileSystem.return_value": store})
    store = MagicMock(**{"rename.side_effect": lambda source, target: together.wait() >= 0})
    move_files(session, [(f"a/{i}", f"b/{i}") for i in range(8)])
    assert store.rename.call_count == 8


def test_a_refused_move_is_reported():
    session = MagicMock()
    session.sparkContext._jvm.org.apache.hadoop.fs.Path.return_value.getFileSystem.return_value.rename.return_value = False
    with pytest.raises(OSError, match="could not move a to b"):
        move_files(session, [("a", "b")])
