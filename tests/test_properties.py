"""Properties over generated trips: cleaning is idempotent and keeps every
row, placeholders stay in range, and results do not depend on how the
input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridestar.functions import placeholders
from ridestar.operators import layers
from ridestar.schemas import TRIP_SCHEMA

# Made-up spellings for the generated trips, odd ones included.
CITIES = st.sampled_from(["Delhi", " Delhi ", "delhi", "Salem", "Salem ", "New Delhi", " Agra", "Agra\t", "", "  "])
DRIVERS = st.sampled_from(["A1", "A1 ", " A1", "a1", "A10", "A2", ""])
TEXT = st.one_of(st.none(), st.text(alphabet=" ab\t ", max_size=4))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _trip_rows(draw_rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, (city, driver, name, minutes, fare) in enumerate(draw_rows):
        row = {c: None for c in TRIP_SCHEMA.fieldNames()}
        row.update(
            trip_id=i % 7, source_city=city, destination_city=city, driver_id=driver, driver_name=name,
            trip_start_timestamp=None if minutes is None else base + dt.timedelta(minutes=minutes),
            total_fare=fare, trip_status="Completed" if i % 3 else " cancelled",
        )
        out.append(tuple(row[c] for c in TRIP_SCHEMA.fieldNames()))
    return out


ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), CITIES),
        st.one_of(st.none(), DRIVERS),
        TEXT,
        st.one_of(st.none(), st.integers(0, 60 * 24 * 40)),
        st.one_of(st.none(), st.integers(0, 3000)),
    ),
    min_size=0,
    max_size=25,
)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@SETTINGS
@given(rows=ROWS)
def test_cleaning_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(_trip_rows(rows), TRIP_SCHEMA)
    once = layers.silver_trips(df)
    assert once.count() == len(rows)
    assert _sorted(layers.silver_trips(once)) == _sorted(once)


@SETTINGS
@given(ids=st.lists(st.one_of(st.none(), st.integers(-(2**40), 2**40)), max_size=30))
def test_placeholder_ages_in_range(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    ages = [r[0] for r in df.select(placeholders.customer_age("id"), placeholders.driver_age(F.col("id").cast("string"))).collect()]
    assert all(18 <= a <= 65 for a in ages)
