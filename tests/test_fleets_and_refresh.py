"""Absent and late fleets, republished months, other target years and current outputs."""

from dataclasses import replace

from pyspark.sql import functions as F

from helpers import duck, rows_of
from test_jobs import _copy_tables
from tripaudit.operators import demand
from tripaudit.params import DEFAULT
from tripaudit.plans import fraud, jobs, zone
from tripaudit.sources import outputs
from tripaudit.streaming import jobs as streams


def test_streams_take_in_a_fleet_that_lands_later(spark, sf001, scratch):
    _copy_tables(spark, sf001, scratch, ("yellow_trips",))
    runs = [streams.stream_classify_trips, streams.stream_fraud_alerts, streams.stream_daily_trips,
            streams.stream_zone_compliance]
    for run in runs:
        assert {r[0] for r in run(spark, scratch).select("taxi_type").distinct().collect()} == {"yellow"}
    _copy_tables(spark, sf001, scratch, ("green_trips",))
    late = [rows_of(run(spark, scratch)) for run in runs]
    assert late == [rows_of(run(spark, scratch)) for run in runs]
    assert late[0] == rows_of(fraud.fraud_classify(spark, sf001))
    assert late[1] == rows_of(fraud.flagged_trips(spark, sf001))
    for found, sql in ((late[2], streams.STREAM_DAILY_TRIPS_SQL), (late[3], streams.STREAM_ZONE_COMPLIANCE_SQL)):
        assert len(found) == len(duck(sf001).sql(sql).fetchall())


def test_refresh_replaces_changed_and_emptied_months_and_keeps_others(spark, sf001, scratch):
    _copy_tables(spark, sf001, scratch, ("green_trips",))
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    yellow.write.parquet(f"{scratch}/yellow_trips.parquet")
    table = f"{scratch}/processed"
    jobs.refresh(spark, scratch, table, [("yellow", "2024-12")])
    before = jobs.refresh(spark, scratch, table)
    old = before.where("source_month = '2024-12'").count()
    assert old > 0
    untouched = rows_of(before.where("source_month not in ('2025-03', '2025-04')"))
    changed = yellow.where("source_file not like '%2025-03%'") \
        .where("source_file not like '%2025-04%' or fare_amount > 20")
    changed.write.mode("overwrite").parquet(f"{scratch}/yellow_trips.parquet")
    for months in ([("yellow", "2025-03"), ("yellow", "2025-04")], None):
        after = jobs.refresh(spark, scratch, table, months)
        assert after.where("taxi_type = 'yellow' and source_month = '2025-03'").count() == 0
        assert after.where("taxi_type = 'yellow' and source_month = '2025-04'").count() == \
            changed.where("source_file like '%2025-04%'").count()
        assert rows_of(after.where("source_month not in ('2025-03', '2025-04')")) == untouched


def test_published_results_follow_the_trips(spark, sf001, scratch):
    _copy_tables(spark, sf001, scratch)
    first = rows_of(jobs.read_published_output(spark, scratch))
    charts = rows_of(jobs.dashboard_extracts(spark, scratch))
    assert {r[0] for r in first} == {"leakage_stats.parquet", "fraud_audit.csv", "rain_elasticity.txt"}
    spark.read.parquet(f"{sf001}/yellow_trips.parquet").where("fare_amount > 15") \
        .write.mode("overwrite").parquet(f"{scratch}/yellow_trips.parquet")
    assert rows_of(jobs.read_published_output(spark, scratch)) != first
    assert rows_of(jobs.dashboard_extracts(spark, scratch)) != charts


def test_audit_honours_its_target_year_and_clears_an_old_score(spark, sf001, scratch):
    _copy_tables(spark, sf001, scratch)
    params = replace(DEFAULT, target_year=2024)
    folder = f"{scratch}/audit"
    trips = jobs.run_audit(spark, scratch, folder, params)
    assert {r[0][:4] for r in trips.select("source_month").distinct().collect()} == {"2024"}
    assert spark.read.parquet(f"{folder}/weather_trips.parquet").count() > 0
    spark.read.parquet(f"{sf001}/weather_payloads.parquet").limit(0) \
        .write.mode("overwrite").parquet(f"{scratch}/weather_payloads.parquet")
    jobs.run_audit(spark, scratch, folder, params)
    assert outputs.read_score(spark, f"{folder}/rain_elasticity.txt").count() == 0


def test_rain_score_by_fleet_by_hand(spark):
    # Yellow rises with the rain exactly; green has no day with weather.
    daily = spark.createDataFrame([("2025-01-01", "yellow", 10), ("2025-01-02", "yellow", 20),
                                   ("2025-01-03", "yellow", 99), ("2025-02-01", "green", 5)],
                                  "date string, taxi_type string, trip_count long") \
        .withColumn("date", F.to_date("date"))
    rain = spark.createDataFrame([("2025-01-01", 1.0), ("2025-01-02", 2.0), ("2025-01-03", None)],
                                 "date string, precipitation double").withColumn("date", F.to_date("date"))
    found = {r[0]: (r[1] and round(r[1], 9), r[2])
             for r in demand.rain_elasticity_by_fleet(daily, rain).collect()}
    assert found == {"yellow": (1.0, 2), "green": (None, 0)}


def test_surcharge_by_route_adds_up(spark, sf001):
    routes = zone.surcharge_by_route(spark, sf001)
    total = zone.leakage_stats(spark, sf001).first()
    sums = routes.agg(F.sum("total_zone_trips"), F.sum("compliant_trips")).first()
    assert (sums[0], sums[1]) == (total[0], total[1])
    assert routes.groupBy("pickup_loc", "dropoff_loc").count().where("count > 1").count() == 0
