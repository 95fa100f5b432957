"""Stored summaries stay equal to a first run, whatever happens to the files."""

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql, rows_of
from test_jobs import _copy_tables
from tripaudit.operators import summaries
from tripaudit.operators.fraud import clean
from tripaudit.operators.zone import compliance_alarms
from tripaudit.params import DEFAULT
from tripaudit.plans import incremental, trends, zone
from tripaudit.plans.common import processed_all
from tripaudit.streaming import jobs as streams


def test_published_results_follow_added_changed_and_withdrawn_months(spark, sf001, scratch):
    folder, path, read = f"{scratch}/state", f"{scratch}/yellow_trips.parquet", []
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")

    def land(month, rows):
        rows.where(F.col("source_file").contains(month)).coalesce(1).write.mode("overwrite").parquet(f"{path}/{month}")

    def summarise(trips):
        read.append({tuple(r) for r in trips.select("taxi_type", "source_month").distinct().collect()})
        return summaries.monthly_parts(trips, DEFAULT)

    def run():
        parts = incremental.refresh_summaries(spark, scratch, folder, summarise)
        first = summaries.monthly_parts(processed_all_in_subfolders(), DEFAULT)
        assert rows_of(parts.select(sorted(parts.columns))) == rows_of(first.select(sorted(parts.columns)))

    def processed_all_in_subfolders():
        landed = spark.read.option("recursiveFileLookup", True).parquet(path)
        landed.write.mode("overwrite").parquet(f"{scratch}/whole/yellow_trips.parquet")
        return processed_all(spark, f"{scratch}/whole")

    for month in ("2024-12", "2025-01", "2025-02"):
        land(month, yellow)
    run()
    run()
    assert read == [{("yellow", m) for m in ("2024-12", "2025-01", "2025-02")}]
    land("2025-01", yellow.withColumn("fare_amount", F.col("fare_amount") + 1))  # as many rows as before
    run()
    land("2025-03", yellow)
    run()
    assert read[1:] == [{("yellow", "2025-01")}, {("yellow", "2025-03")}]
    land("2025-02", yellow.where("false"))
    run()
    assert len(read) == 4 and not read[3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_results_equal_their_queries(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_as_sql(incremental.refresh_results(spark, root), root, incremental.REFRESH_RESULTS_SQL)
    published = incremental.work_dir(spark, root, "current", "published")
    for name, query in {"leakage_stats": zone.leakage_stats, "top_missing_surcharge_locs": zone.top_missing_locations,
                        "yearly_comparison": trends.yearly_comparison, "border_stats": zone.border_stats,
                        "velocity_heatmap": trends.velocity_heatmap, "tip_stats": trends.tip_stats}.items():
        expected = query(spark, root)
        found = spark.read.parquet(f"{published}/{name}.parquet")
        assert found.columns == expected.columns and rows_of(found) == rows_of(expected)


def test_without_files_there_are_no_results(spark, scratch):
    assert incremental.refresh_results(spark, scratch).count() == incremental.range_summaries(spark, scratch).count() == 0
    _copy_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), scratch, ("green_trips",))
    assert incremental.refresh_results(spark, scratch).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_range_of_months_within_the_stated_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    trips = clean(processed_all(spark, root)).select(
        "taxi_type", "source_month", "pickup_loc", "dropoff_loc", "fare", "speed_mph").collect()
    months = {(r.taxi_type, r.source_month) for r in trips}
    found = incremental.range_summaries(spark, root).collect()
    assert {(r.taxi_type, r.first_month, r.last_month) for r in found} == {
        (f, a, b) for f, a in months for g, b in months if f == g and a <= b}
    for r in found[::7]:
        held = [t for t in trips if t.taxi_type == r.taxi_type and r.first_month <= t.source_month <= r.last_month]
        routes = len({(t.pickup_loc, t.dropoff_loc) for t in held})
        assert r.trips == len(held) and abs(r.routes - routes) <= 0.05 * routes
        for value, q, column in ((r.fare_p50, 0.5, "fare"), (r.fare_p95, 0.95, "fare"), (r.speed_p50, 0.5, "speed_mph")):
            values = sorted(t[column] for t in held if t[column] is not None)
            assert value in values
            assert bisect_left(values, value) <= (q + 0.01) * len(values)
            assert bisect_right(values, value) >= (q - 0.01) * len(values)


def test_one_alarm_for_each_drop(spark):
    days = [("2025-01-01", 10, 9), ("2025-01-02", 10, 9), ("2025-01-03", 10, 4), ("2025-01-04", 10, 5),
            ("2025-01-05", 10, 10), ("2025-01-07", 10, 2), ("2025-03-01", 10, 0), ("2025-03-02", 10, 0)]
    daily = spark.createDataFrame([("yellow", *d) for d in days], "taxi_type string, date string, trips long, paid long") \
        .withColumn("date", F.to_date("date"))
    assert sorted(str(r.date) for r in compliance_alarms(daily).collect()) == ["2025-01-03", "2025-01-07"]


def test_alarms_survive_a_restart_and_late_fleets(spark, sf01, scratch):
    _copy_tables(spark, sf01, scratch, ("yellow_trips",))
    first = rows_of(streams.stream_compliance_alarms(spark, scratch))
    assert first and rows_of(streams.stream_compliance_alarms(spark, scratch)) == first
    _copy_tables(spark, sf01, scratch, ("green_trips",))
    assert_same_as_sql(streams.stream_compliance_alarms(spark, scratch), sf01, streams.STREAM_COMPLIANCE_ALARMS_SQL)
