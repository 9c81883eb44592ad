"""Landed-file ingestion against an independent parse with Python's csv
module, and the upsert against a window formulation."""

import csv
import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridestar.jobs import common, ingest
from ridestar.operators import layers
from ridestar.schemas import RATING_SCHEMA, TRIP_SCHEMA

_INT = re.compile(r"^[+-]?[0-9]+$")
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?$")


def _ts(text):
    m = _TS.match(text)
    if not m:
        raise ValueError(text)
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=dt.timezone.utc)


def _expected(lines, prefix, schema):
    names = [f.name for f in schema.fields]
    files = {}
    for r in lines:
        if r.file_name.startswith(prefix) and r.file_name.endswith(".csv"):
            files.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, rows in files.items():
        body = []
        for no in sorted(rows):
            text = rows[no]
            text = text[:-2] if text.endswith("\r\n") else text[:-1] if text.endswith("\n") else text
            if text != "":
                body.append((no, text))
        if not body or body[0][1].lower() != ",".join(names).lower():
            continue
        for no, text in body[1:]:
            if '"' in re.sub(r'(^|,)"(?:[^"]|"")*"(?=,|$)', r"\1", text):
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(names):
                continue
            try:
                vals = []
                for f, v in zip(schema.fields, fields):
                    if v == "":
                        vals.append(None)
                    elif f.dataType.typeName() in ("integer", "long"):
                        if not _INT.match(v):
                            raise ValueError(v)
                        vals.append(int(v))
                    elif f.dataType.typeName() == "timestamp":
                        vals.append(_ts(v))
                    else:
                        vals.append(v)
            except ValueError:
                continue
            out[(name, no)] = tuple(vals)
    return out


def _got(df, schema):
    names = [f.name for f in schema.fields]
    res = {}
    for r in df.collect():
        vals = []
        for n in names:
            v = r[n]
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
            vals.append(v)
        res[(r.source_file, r.line_no)] = tuple(vals)
    return res


def test_trip_ingest_matches_python_csv(spark, medium):
    lines = common.landing_lines(spark, medium).collect()
    got = _got(ingest.trip_csv_ingest(spark, medium), TRIP_SCHEMA)
    assert got == _expected(lines, "Trip_Transaction", TRIP_SCHEMA)


def test_rating_ingest_matches_python_csv(spark, odd):
    lines = common.landing_lines(spark, odd).collect()
    got = _got(ingest.rating_csv_ingest(spark, odd), RATING_SCHEMA)
    assert got == _expected(lines, "Ride_Rating", RATING_SCHEMA)


def test_rating_append_is_union(spark, medium):
    got = sorted(map(tuple, ingest.operational_rating_append(spark, medium).collect()), key=str)
    new = ingest.rating_csv_ingest(spark, medium).select(*RATING_SCHEMA.fieldNames())
    exp = sorted(map(tuple, common.ratings(spark, medium).unionByName(new).collect()), key=str)
    assert got == exp


def test_upsert_matches_window_formulation(spark, medium):
    got = sorted(map(tuple, ingest.trip_upsert_by_id(spark, medium).collect()), key=str)
    from ridestar.plans.warehouse import Warehouse
    from ridestar.sources import landing

    wh = Warehouse.fresh(spark)
    parsed = ingest.ingest_feed(
        common.landing_lines(spark, medium), landing.TRIP_FEED, wh.path("o", "t"), wh.path("q", "t"), wh.path("s", "t")
    )
    cleaned = layers.silver_trips(parsed)
    w = Window.partitionBy("trip_id").orderBy(F.col("landed_at").desc(), F.col("line_no").desc())
    latest = cleaned.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(*TRIP_SCHEMA.fieldNames())
    silver = common.silver(spark, medium)
    kept = silver.join(latest.select("trip_id"), "trip_id", "left_anti").select(*TRIP_SCHEMA.fieldNames())
    cols = ["trip_id", "trip_start_timestamp", "driver_id", "payment_status", "total_fare"]
    exp = sorted(map(tuple, kept.unionByName(latest).select(*cols).collect()), key=str)
    assert got == exp
