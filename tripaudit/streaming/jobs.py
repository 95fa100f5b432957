"""Continuous versions of the classification and the running summaries.

Each fleet's landed records are read as a file stream with its declared
schema, so new monthly files are picked up as they land, in any order and
batch size. Progress lives in a checkpoint under the shared work folder, so a
stopped job resumes where it left off:

* row outputs (classified trips, fraud alerts) go to Spark's file sink,
  whose commit log makes each row appear exactly once across restarts;
* running counts keep their state in the checkpoint and rewrite their whole
  (small) result table on every batch, which makes a replayed batch
  harmless. No watermark is set: a record counts toward its day or month
  however late it arrives, and the state is bounded by the number of days
  and months, not by the number of trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripaudit.functions.money import percent
from tripaudit.operators import fraud as fraud_ops
from tripaudit.operators import zone as zone_ops
from tripaudit.operators.demand import daily_trips as daily_counts
from tripaudit.params import DEFAULT, AuditParams
from tripaudit.plans.trips_sql import ALL_PROCESSED_CTES, ZONE_LIST_SQL
from tripaudit.schemas import PROCESSED, RAW_SCHEMAS
from tripaudit.session import work_dir
from tripaudit.sources.outputs import write_small
from tripaudit.sources.trips import TRIP_TABLES, normalize, table_path


def trip_stream(spark: SparkSession, root: str, fleet: str,
                params: AuditParams = DEFAULT) -> DataFrame | None:
    """One fleet's records as a stream, classified by the fraud rules.

    None if that fleet has not landed anything yet. A table that is a single
    file is watched through its folder, as a file stream can only watch folders.
    """
    path = table_path(root, TRIP_TABLES[fleet])
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    reader = spark.readStream.schema(RAW_SCHEMAS[fleet])
    if files.getFileStatus(place).isFile():
        parent, name = path.rsplit("/", 1)
        raw = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        raw = reader.parquet(path)
    return fraud_ops.classify(fraud_ops.with_metrics(normalize(raw, fleet)),
                              fraud_ops.fraud_rules(params))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_rows(rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{folder}/_checkpoint")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer.start(f"{folder}/out"))


def _rewrite_result(counts: DataFrame, folder: str,
                    result: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> None:
    """Write what ``result`` makes of all counts so far, anew with every batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_small(result(batch), f"{folder}/out")

    _run(counts.writeStream.outputMode("complete")
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .foreachBatch(write_batch).trigger(availableNow=True).start())


def _by_fleet(spark: SparkSession, root: str, job: str, schema: StructType | str,
              run: Callable[[DataFrame, str], None]) -> DataFrame:
    """Run a job on each fleet's stream and read all results back as one frame.

    Every fleet has its own checkpoint and output, so one that lands later
    joins without touching the progress of the other.
    """
    result = spark.createDataFrame([], schema)
    for fleet in DEFAULT.fleets:
        trips = trip_stream(spark, root, fleet)
        if trips is not None:
            folder = work_dir(spark, root, "streams", job, fleet)
            run(trips, folder)
            found = spark.read.schema(result.schema).parquet(f"{folder}/out")
            result = result.unionByName(found.select(result.columns))
    return result


def stream_classify_trips(spark: SparkSession, root: str) -> DataFrame:
    """Classify records as they land and append them, partitioned by month."""
    return _by_fleet(spark, root, "classified_trips", PROCESSED,
                     lambda trips, folder: _append_rows(trips, folder, ("source_month",)))


def stream_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Deliver every flagged record to the alert sink once."""
    return _by_fleet(spark, root, "fraud_alerts", PROCESSED,
                     lambda trips, folder: _append_rows(fraud_ops.flagged(trips), folder))


def stream_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Running count of clean trips per pickup day and fleet."""
    return _by_fleet(
        spark, root, "daily_trips", "date date, taxi_type string, trip_count long",
        lambda trips, folder: _rewrite_result(
            daily_counts(fraud_ops.clean(trips), ("taxi_type",)), folder))


def stream_zone_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Running zone compliance per published month and fleet."""
    def count(trips: DataFrame, folder: str) -> None:
        zone = zone_ops.zone_trips(trips, DEFAULT.zone_ids)
        _rewrite_result(zone.groupBy("source_month", "taxi_type").agg(
            F.count(F.lit(1)).alias("total_zone_trips"),
            F.count(F.when(F.col("congestion_surcharge") > 0, 1)).alias("compliant_trips")), folder)

    counts = _by_fleet(spark, root, "zone_compliance", "source_month string, taxi_type string, "
                       "total_zone_trips long, compliant_trips long", count)
    return counts.withColumn("compliance_rate",
                             percent(F.col("compliant_trips"), F.col("total_zone_trips")))


def stream_compliance_alarms(spark: SparkSession, root: str) -> DataFrame:
    """One alarm per fleet whenever compliance in the zone drops below that of the week before.

    The state is one pair of counts for each day and fleet. With every batch
    the alarms are worked out anew from all days, so a late record can still
    raise one or take it back, and a restart neither loses nor repeats any.
    """
    def watch(trips: DataFrame, folder: str) -> None:
        daily = zone_ops.zone_trips(trips, DEFAULT.zone_ids).groupBy(
            "taxi_type", F.to_date("pickup_time").alias("date")).agg(
            F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("congestion_surcharge") > 0, 1)).alias("paid"))
        _rewrite_result(daily, folder, zone_ops.compliance_alarms)

    return _by_fleet(spark, root, "compliance_alarms",
                     "taxi_type string, date date, compliance_rate double, usual_rate double", watch)


# Reference SQL (DuckDB) of each stream's final result once all input arrived.
STREAM_CLASSIFY_TRIPS_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM processed"
STREAM_FRAUD_ALERTS_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM processed WHERE is_fraud = 1"
STREAM_DAILY_TRIPS_SQL = (f"WITH {ALL_PROCESSED_CTES} SELECT CAST(pickup_time AS DATE) AS date, "
                          f"taxi_type, CAST(count(*) AS BIGINT) AS trip_count FROM clean GROUP BY ALL")
STREAM_ZONE_COMPLIANCE_SQL = (
    f"WITH {ALL_PROCESSED_CTES} SELECT source_month, taxi_type, "
    f"CAST(count(*) AS BIGINT) AS total_zone_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS compliant_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) * 100.0 / count(*) "
    f"AS compliance_rate FROM clean WHERE pickup_loc IN ({ZONE_LIST_SQL}) "
    f"OR dropoff_loc IN ({ZONE_LIST_SQL}) GROUP BY ALL")
STREAM_COMPLIANCE_ALARMS_SQL = f"""
WITH {ALL_PROCESSED_CTES},
daily AS (
  SELECT taxi_type, CAST(pickup_time AS DATE) AS date, count(*) AS trips,
         count(*) FILTER (WHERE congestion_surcharge > 0) AS paid
  FROM clean WHERE pickup_loc IN ({ZONE_LIST_SQL}) OR dropoff_loc IN ({ZONE_LIST_SQL}) GROUP BY ALL),
rates AS (
  SELECT d.taxi_type, d.date, any_value(d.paid) * 100.0::DOUBLE / any_value(d.trips) AS compliance_rate,
         sum(w.paid) * 100.0::DOUBLE / sum(w.trips) AS usual_rate
  FROM daily d JOIN daily w ON w.taxi_type = d.taxi_type AND d.date - w.date BETWEEN 1 AND 7 GROUP BY d.taxi_type, d.date),
low AS (SELECT * FROM rates WHERE usual_rate - compliance_rate >= 5 - 1e-9)
SELECT * FROM low l WHERE NOT EXISTS (SELECT * FROM low p WHERE p.taxi_type = l.taxi_type AND p.date = l.date - 1)"""
