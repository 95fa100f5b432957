"""Jobs that write: reruns, partial refreshes, sinks, absent fleets and drift."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import duck, rows_of
from tripaudit.plans import fraud, jobs
from tripaudit.schemas import PROCESSED
from tripaudit.sources import outputs
from tripaudit.sources.trips import scan_trips
from tripaudit.streaming import jobs as streams


def _copy_tables(spark, src, dst, tables=("yellow_trips", "green_trips", "weather_payloads",
                                          "listing_pages")):
    for t in tables:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")


def test_full_audit_twice_gives_the_same_outputs(spark, sf001, scratch):
    folder = f"{scratch}/audit"
    first = rows_of(jobs.run_audit(spark, sf001, folder))
    published = sorted(os.listdir(folder))
    for name in ["processed_trips", "fraud_audit.csv", "leakage_stats.parquet",
                 "top_missing_surcharge_locs.parquet", "yearly_comparison.parquet",
                 "border_stats.parquet", "velocity_heatmap.parquet", "tip_stats.parquet",
                 "rain_elasticity.txt", "manifest.parquet", "missing_files.parquet"]:
        assert name in published
    counts = {n: spark.read.parquet(f"{folder}/{n}").count() for n in
              ["leakage_stats.parquet", "border_stats.parquet", "tip_stats.parquet"]}
    second = rows_of(jobs.run_audit(spark, sf001, folder))
    assert first == second
    assert counts == {n: spark.read.parquet(f"{folder}/{n}").count() for n in counts}
    processed = outputs.read_table(spark, f"{folder}/processed_trips", jobs.AUDITED)
    imputed = processed.where("is_imputed")
    assert imputed.count() > 0 and imputed.where(F.col("source_month") != "2025-12").count() == 0
    landed = processed.where(~F.col("is_imputed")).drop("is_imputed")
    assert rows_of(landed) == rows_of(fraud.fraud_classify(spark, sf001)
                                      .where(F.col("source_month").startswith("2025-")))
    line = outputs.read_score(spark, f"{folder}/rain_elasticity.txt").collect()
    assert len(line) == 1 and line[0].line.startswith("Rain Elasticity Score: ")


def test_refresh_replaces_only_chosen_fleet_months(spark, sf001, scratch):
    table = f"{scratch}/processed"
    full = rows_of(jobs.refresh(spark, sf001, table))
    untouched = f"{table}/source_month=2025-03/taxi_type=yellow"
    before = sorted(os.listdir(untouched))
    pairs = [("yellow", "2025-01"), ("green", "2025-02")]
    after = rows_of(jobs.refresh(spark, sf001, table, pairs))
    assert after == full
    assert sorted(os.listdir(untouched)) == before
    assert rows_of(jobs.refresh(spark, sf001, table, pairs)) == full
    assert len(full) == duck(sf001).sql(jobs.FRAUD_DETECTION_JOB_SQL).shape[0]


def test_fraud_csv_round_trip(spark, sf001, scratch):
    processed = fraud.fraud_classify(spark, sf001)
    flagged = processed.where("is_fraud = 1").drop("source_month")
    outputs.write_fraud_csv(processed.where("is_fraud = 1"), f"{scratch}/fraud.csv")
    back = outputs.read_fraud_csv(spark, f"{scratch}/fraud.csv")
    assert back.schema == outputs.FRAUD_FILE
    assert rows_of(back) == rows_of(flagged)


def test_score_line_prints_none_when_undefined(spark, scratch):
    score = spark.createDataFrame([(None, 1)], jobs.SCORE)
    outputs.write_score(score, f"{scratch}/score.txt")
    assert [r.line for r in outputs.read_score(spark, f"{scratch}/score.txt").collect()] == \
        ["Rain Elasticity Score: None"]


def test_read_output_of_absent_file_is_none(spark, scratch):
    assert outputs.read_output(spark, scratch, "nothing_here.parquet") is None


def test_absent_fleet_gives_no_rows(spark, sf001, scratch):
    _copy_tables(spark, sf001, scratch, ("yellow_trips",))
    trips = scan_trips(spark, scratch)
    assert trips.where("taxi_type = 'green'").count() == 0
    assert trips.count() == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()


def test_months_with_narrower_integer_types_load_together(spark, sf001, scratch):
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    folder = f"{scratch}/yellow_trips.parquet"
    yellow.where("source_file < 'yellow_tripdata_2025'").write.parquet(folder)
    (yellow.where("source_file >= 'yellow_tripdata_2025'")
     .withColumn("VendorID", F.col("VendorID").cast(T.LongType()))
     .withColumn("passenger_count", F.col("passenger_count").cast(T.IntegerType()))
     .write.mode("append").parquet(folder))
    assert rows_of(scan_trips(spark, scratch, fleets=("yellow",))) == \
        rows_of(scan_trips(spark, sf001, fleets=("yellow",)))


def test_stream_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    root = f"{scratch}/landing"
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    green = spark.read.parquet(f"{sf001}/green_trips.parquet")
    yellow.where("source_file < 'yellow_tripdata_2025'").write.parquet(f"{root}/yellow_trips.parquet")
    green.write.parquet(f"{root}/green_trips.parquet")
    partial = streams.stream_fraud_alerts(spark, root).count()
    yellow.where("source_file >= 'yellow_tripdata_2025'").write.mode("append") \
        .parquet(f"{root}/yellow_trips.parquet")
    alerts = streams.stream_fraud_alerts(spark, root)
    assert alerts.count() > partial
    streams.stream_fraud_alerts(spark, root)
    assert rows_of(streams.stream_fraud_alerts(spark, root)) == rows_of(fraud.flagged_trips(spark, sf001))
    daily = streams.stream_daily_trips(spark, root)
    expected = duck(sf001).sql(streams.STREAM_DAILY_TRIPS_SQL).fetchall()
    assert sorted(tuple(r) for r in daily.collect()) == sorted(expected)


def test_save_processed_trips_reads_back_unchanged(spark, sf001):
    saved = jobs.save_processed_trips(spark, sf001)
    assert saved.schema == PROCESSED
    assert rows_of(saved) == rows_of(fraud.fraud_classify(spark, sf001)
                                     .where(F.col("source_month").startswith("2025-")))
