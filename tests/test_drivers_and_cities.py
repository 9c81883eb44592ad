"""Driver names, overlapping rides and city spellings against SQL and plain loops."""

import datetime as dt
import random
import unicodedata

import pytest

from oracle import assert_same
from ridestar.jobs import common, reports, storage
from ridestar.operators import drivers, spellings


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_names_and_overlaps_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(storage.driver_name_history(spark, data), drivers.DRIVER_NAME_HISTORY_SQL, data)
    assert_same(reports.overlapping_driver_trips(spark, data), drivers.OVERLAPPING_DRIVER_TRIPS_SQL, data)


def test_names_are_carried_over_long_gaps(spark):
    draw, first = random.Random(3), dt.datetime(2023, 1, 1)
    trips = [
        (i, draw.choice("AB"), draw.choice([None, None, "x", "y"]), first + dt.timedelta(days=draw.randrange(400), hours=draw.randrange(3)))
        for i in range(600)
    ]
    frame = spark.createDataFrame(trips, "trip_id long, driver_id string, driver_name string, trip_start_timestamp timestamp")
    in_use = drivers.names_in_use(frame)
    found = {r.trip_id: r.driver_name for r in drivers.with_one_name(frame, in_use).collect()}
    for i, driver, _, start in trips:
        known = [(s, t, n) for t, d, n, s in trips if d == driver and s <= start and n]
        assert found[i] == (max(known, key=lambda k: k[:2])[2] if known else None)
    history = drivers.name_history(in_use).collect()
    assert len({(r.driver_id, r.valid_from) for r in history}) == len(history) > 100


def plain_clusters(counts, share=0.8):
    """Compares all pairs of spellings."""

    def pairs(text):
        text = "".join(c for c in text.lower() if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd")
        return {text[i : i + 2] for i in range(max(len(text) - 1, 1))} if text else set()

    group = {s: s for s in counts}
    for a in counts:
        for b in counts:
            fewer = min(len(pairs(a)), len(pairs(b)))
            if fewer and len(pairs(a) & pairs(b)) >= share * fewer - 1e-9 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {s: new if g == old else g for s, g in group.items()}
    best = {g: min((s for s in counts if group[s] == g), key=lambda s: (-counts[s], s)) for g in set(group.values())}
    return {s: (n, best[group[s]]) for s, n in counts.items()}


def test_clusters_of_random_spellings(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdé", k=draw.randrange(1, 12))) for _ in range(150)] + ["", " ", "-", "A B", "ab", "दिल्ली", "दिल्ली ", "New Delhi", "delhi"]
    values = [w for w in words for _ in range(draw.randrange(1, 4))]
    counts = {w: values.count(w) for w in values}
    found = spellings.spelling_clusters(spark.createDataFrame([(v,) for v in [*values, None]], "spelling string"))
    assert {r.spelling: (r.occurrences, r.preferred) for r in found.collect()} == plain_clusters(counts)


def test_clusters_of_the_trips_cities(spark, odd):
    cities = [c for row in common.silver(spark, odd).select("source_city", "destination_city").collect() for c in row if c is not None]
    found = {r.spelling: (r.occurrences, r.preferred) for r in reports.city_spelling_clusters(spark, odd).collect()}
    assert found == plain_clusters({c: cities.count(c) for c in cities})
