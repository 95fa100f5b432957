"""Repeated records: counted right, in tasks that stay small."""

import math
import re
from datetime import datetime

from pyspark.sql import functions as F

from tripaudit.operators import quality
from tripaudit.schemas import RAW_SCHEMAS, TRIP


def test_equal_values_meet_however_they_are_written(spark):
    records = [(None, 0.0), (None, -0.0), ("a", math.nan), ("a", math.nan), ("a", None), ("a", None), ("a", 1.0)]
    found = quality.count_copies(spark.createDataFrame(records, "name string, fare double")).collect()
    assert sorted((r.name or "", str(r.fare), r.copies) for r in found) == [
        ("", "0.0", 2), ("a", "1.0", 1), ("a", "None", 2), ("a", "nan", 2)]


def test_more_trips_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "RECORDS_A_TASK", 100, raising=False)
    trips = spark.createDataFrame([tuple(n % 2000 if name == "pickup_loc" else None for name in TRIP.names)
                                   for n in range(4000)], TRIP)
    tasks = quality.duplicate_trips(trips).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies")).collect()
    assert sum(r.n for r in tasks) == 2000 and sum(r.copies for r in tasks) == 4000
    assert max(r.copies for r in tasks) < 250


def test_profile_deals_records_out_before_comparing_them(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "RECORDS_A_TASK", 100, raising=False)
    values = {"source_file": F.lit("yellow_tripdata_2025-01.parquet"), "fare_amount": F.col("id") % 1500 - 1.0,
              "tpep_pickup_datetime": F.lit(datetime(2025, 2, 1, 12))}
    raw = spark.range(3000).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in RAW_SCHEMAS["yellow"].fields))
    profile = quality.file_quality_profile(raw, "yellow")
    assert [tuple(r) for r in profile.collect()] == [
        ("yellow_tripdata_2025-01.parquet", "yellow", "2025-01", 3000, 1500, 3000, 3000, 3000, 2)]
    profile.explain()
    first = re.findall(r"HashAggregate|hashpartitioning.* (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[-1]
    assert first == "30"
