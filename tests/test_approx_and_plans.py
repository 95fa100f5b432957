"""Approximate summaries against exact brute force, and physical-plan checks."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from tripaudit.operators.fraud import clean
from tripaudit.plans import approx, trends, weather, zone
from tripaudit.plans.common import processed_all, processed_target


def _rank_ok(values, estimate, q, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    target = q * n
    return estimate in values and (lo - slack * n - 1 <= target <= hi + slack * n + 1)


def test_speed_quantiles_within_rank_error(spark, sf01):
    got = {r.hour: r for r in approx.approx_speed_quantiles(spark, sf01).collect()}
    speeds = defaultdict(list)
    for r in (clean(processed_target(spark, sf01)).where(F.col("speed_mph").isNotNull())
              .select(F.hour("pickup_time").alias("h"), "speed_mph").collect()):
        speeds[r.h].append(r.speed_mph)
    assert set(got) == set(speeds)
    for h, vals in speeds.items():
        assert got[h].trips == len(vals)
        assert _rank_ok(vals, got[h].p50, 0.5) and _rank_ok(vals, got[h].p90, 0.9)


def test_fare_quantiles_within_rank_error(spark, sf01):
    fares = defaultdict(list)
    for r in (clean(processed_all(spark, sf01)).where(F.col("fare").isNotNull())
              .select("source_month", "taxi_type", "fare").collect()):
        fares[(r.source_month, r.taxi_type)].append(r.fare)
    for r in approx.approx_fare_quantiles(spark, sf01).collect():
        vals = fares[(r.source_month, r.taxi_type)]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_distinct_routes_within_five_percent(spark, sf01):
    exact = {(r.source_month, r.taxi_type): r.n for r in
             clean(processed_all(spark, sf01))
             .where("pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL")
             .groupBy("source_month", "taxi_type")
             .agg(F.countDistinct("pickup_loc", "dropoff_loc").alias("n")).collect()}
    got = {(r.source_month, r.taxi_type): r.routes for r in
           approx.approx_distinct_routes(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_large_location(spark, sf01):
    trips = clean(processed_all(spark, sf01))
    totals = {r.source_month: r["count"] for r in trips.groupBy("source_month").count().collect()}
    counts = {(r.source_month, r.pickup_loc): r["count"] for r in
              trips.groupBy("source_month", "pickup_loc").count().collect()}
    got = {(r.source_month, r.pickup_loc): r.est_count for r in
           approx.approx_pickup_heavy_hitters(spark, sf01).collect()}
    for (month, loc), n in counts.items():
        share = n / totals[month]
        if loc is not None and share >= 0.05:
            assert (month, loc) in got
        if share < 0.04:
            assert (month, loc) not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * totals[key[0]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf01):
    plan = _plan(trends.yearly_comparison(spark, sf01))
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1]


def test_target_year_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(zone.leakage_stats(spark, sf01))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "passenger_count" not in schema and "tip_amount" not in schema
    assert "StringStartsWith(source_file" in plan


def test_weather_side_is_broadcast(spark, sf01):
    assert "BroadcastHashJoin" in _plan(weather.weather_trips(spark, sf01))


def test_trip_path_runs_without_python(spark, sf01):
    for df in [zone.leakage_stats(spark, sf01), trends.velocity_heatmap(spark, sf01),
               weather.rain_elasticity(spark, sf01)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BatchEvalPython" not in plan
