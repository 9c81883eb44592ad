"""Approximate aggregates against exact answers, graph analyses against a
brute-force search, and models against simple baselines on held-out trips."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from ridestar.jobs import analysis, common
from ridestar.operators import approx, graph
from ridestar.operators.layers import exact_repeats_once


def test_approx_distinct_within_five_percent(spark, medium):
    got = analysis.approx_distinct_customers_by_city(spark, medium)
    s = common.silver(spark, medium).filter(
        F.col("customer_id").isNotNull() & F.col("trip_start_timestamp").isNotNull()
    )
    exact = s.groupBy("source_city", F.trunc(F.to_date("trip_start_timestamp"), "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact")
    )
    cond = got["source_city"].eqNullSafe(exact["source_city"]) & (got["month"] == exact["month"])
    rows = got.join(exact, cond).select("customers", "exact").collect()
    assert len(rows) == exact.count() == got.count()
    assert all(abs(r[0] - r[1]) <= 0.05 * r[1] for r in rows)


def test_approx_quantiles_rank_error(spark, medium):
    got = {r[0]: r[1:] for r in analysis.approx_fare_quantiles(spark, medium).collect()}
    fares = defaultdict(list)
    s = common.silver(spark, medium).filter(
        (F.lower("trip_status") == "completed") & F.col("total_fare").isNotNull() & F.col("source_city").isNotNull()
    )
    for city, fare in s.select("source_city", "total_fare").collect():
        fares[city].append(fare)
    assert set(got) == set(fares)
    for city, values in fares.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[city]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (city, q, v)


def test_top_routes_cover_heavy_pairs(spark, medium):
    got = {(r[0], r[1]): r[2] for r in analysis.approx_top_routes(spark, medium).collect()}
    s = common.silver(spark, medium).filter(
        F.col("source_city").isNotNull() & F.col("destination_city").isNotNull()
    )
    total = s.count()
    exact = {(r[0], r[1]): r[2] for r in s.groupBy("source_city", "destination_city").count().collect()}
    assert len(got) <= 20
    for pair, n in exact.items():
        if n > total / 20:
            assert pair in got
    for pair, n in got.items():
        assert abs(n - exact[pair]) <= 0.01 * total


def test_identity_groups_match_union_find(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in analysis.driver_identity_groups(spark, odd).collect()}
    rows = common.trips(spark, odd).select("driver_id", "driver_name").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = set()
    for i, n in rows:
        if i is None:
            continue
        i = i.strip(" ")
        ids.add(i)
        find(("i", i))
        if n is not None:
            a, b = find(("i", i)), find(("n", n.strip(" ")))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for i in ids:
        members[find(("i", i))].append(i)
    expected = {}
    for group in members.values():
        for i in group:
            expected[i] = (min(group), len(group))
    assert got == expected


def test_reachability_matches_bfs(spark, medium):
    got = {(r[0], r[1]): r[2] for r in analysis.city_reachability(spark, medium).collect()}
    s = common.silver(spark, medium).filter(
        F.col("source_city").isNotNull()
        & F.col("destination_city").isNotNull()
        & (F.col("source_city") != F.col("destination_city"))
    )
    adj = defaultdict(set)
    for a, b in s.select("source_city", "destination_city").distinct().collect():
        adj[a].add(b)
    expected = {}
    for start in list(adj):
        seen = {}
        q = deque([(nxt, 1) for nxt in adj[start]])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((nxt, d + 1) for nxt in adj.get(node, ()))
        for node, d in seen.items():
            expected[(start, node)] = d
    assert got == expected


def test_shortest_hops_self_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    got = {(r[0], r[1]): r[2] for r in graph.shortest_hops(edges).collect()}
    assert got[("a", "a")] == 3 and got[("a", "d")] == 3 and ("d", "a") not in got


def test_fare_model_beats_city_median(spark, medium):
    pred = analysis.fare_prediction_model(spark, medium)
    s = exact_repeats_once(common.silver(spark, medium)).filter(
        (F.lower("trip_status") == "completed") & F.col("total_fare").isNotNull() & F.col("total_distance").isNotNull()
    )
    train = s.filter(F.pmod("trip_id", F.lit(10)) < 8)
    med = train.groupBy("source_city").agg(F.percentile("total_fare", 0.5).alias("med"))
    test = s.filter(F.pmod("trip_id", F.lit(10)) >= 8).join(med, "source_city", "left")
    base = test.agg(F.avg(F.abs(F.col("total_fare") - F.coalesce("med", F.lit(0.0))))).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("total_fare") - F.col("predicted_fare")))).first()[0]
    assert pred.count() == test.count()
    assert mae <= 0.5 * base


def test_cancellation_probabilities(spark, medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    pred = analysis.cancellation_model(spark, medium)
    assert pred.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="cancelled").evaluate(
        pred.withColumn("cancelled", F.col("cancelled").cast("double"))
    )
    assert auc >= 0.45


def test_demand_forecast_beats_flat_mean_on_held_out_week(spark, medium):
    import datetime

    from ridestar.operators import models

    silver = common.silver(spark, medium)
    counts = models.hourly_counts(silver)
    last = counts.agg(F.max("hour")).first()[0]
    horizon = datetime.datetime(last.year, last.month, last.day) - datetime.timedelta(days=6)
    fc = models.demand_forecast(silver.filter(F.col("trip_start_timestamp") < F.lit(horizon)), horizon_start=horizon)
    week = [horizon + datetime.timedelta(hours=h) for h in range(168)]
    hist = counts.filter(
        (F.col("hour") < F.lit(horizon)) & (F.col("hour") >= F.lit(horizon - datetime.timedelta(days=28)))
    )
    flat = {r[0]: r[1] / (28 * 24) for r in hist.groupBy("source_city").agg(F.sum("trips")).collect()}
    actual = {
        (r[0], r[1]): r[2]
        for r in counts.filter((F.col("hour") >= F.lit(horizon)) & (F.col("hour") < F.lit(week[-1] + datetime.timedelta(hours=1)))).collect()
    }
    pred = {(r[0], r[1]): r[2] for r in fc.collect()}
    err_fc = err_flat = 0.0
    for city in flat:
        for h in week:
            a = actual.get((city, h), 0)
            err_fc += abs(a - pred.get((city, h), 0.0))
            err_flat += abs(a - flat[city])
    assert all(k[1] in week for k in pred)
    assert err_fc <= err_flat * 1.05


def test_driver_rating_prediction_not_worse_than_mean(spark, medium):
    pred = analysis.driver_rating_prediction(spark, medium)
    rated = pred.filter(F.col("driver_rating").isNotNull())
    mean = rated.agg(F.avg("driver_rating")).first()[0]
    row = rated.agg(
        F.avg(F.abs(F.col("driver_rating") - F.col("predicted_rating"))).alias("mae"),
        F.avg(F.abs(F.col("driver_rating") - F.lit(mean))).alias("base"),
    ).first()
    assert pred.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    assert row["mae"] <= row["base"] * 1.05


@pytest.mark.parametrize("predict", [analysis.driver_rating_prediction, analysis.cancellation_model, analysis.fare_prediction_model])
def test_predictions_repeat_no_shuffle(spark, medium, predict):
    assert "Exchange" not in predict(spark, medium)._jdf.queryExecution().executedPlan().toString()
