"""End-to-end jobs: build, classify, analyse and publish.

Each job writes its tables under the input's work folder (see
``tripaudit.session``), replacing the outputs of an earlier run, and returns
its main result read back from storage. A frame returned by an earlier run of
the same job reads files that the next run replaces, so use it before that.
The processed trips are written once; every analysis then reads that table, which cuts the lineage so a lost
executor recomputes from stored files rather than from the raw scan and the
sample.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripaudit.operators import border as border_ops
from tripaudit.operators import catalog as cat
from tripaudit.operators import demand
from tripaudit.operators import fraud as fraud_ops
from tripaudit.operators import trends
from tripaudit.operators import zone as zone_ops
from tripaudit.params import DEFAULT, AuditParams
from tripaudit.plans import ingest
from tripaudit.plans import trends as trend_queries
from tripaudit.plans import weather as weather_queries
from tripaudit.plans import zone as zone_queries
from tripaudit.plans.common import process, processed_all, processed_target
from tripaudit.plans.trips_sql import TARGET_PROCESSED_CTES, ZONE_LIST_SQL
from tripaudit.schemas import METRICS, PROCESSED, PROCESSED_COLUMNS, TRIP
from tripaudit.session import work_dir
from tripaudit.sources import outputs as out
from tripaudit.sources.pages import extract_links, read_pages
from tripaudit.sources.trips import scan_trips
from tripaudit.sources.weather import read_payloads

RAW = T.StructType(TRIP.fields + [T.StructField("is_imputed", T.BooleanType(), True)])
AUDITED = T.StructType(PROCESSED.fields + [T.StructField("is_imputed", T.BooleanType(), True)])
SCORE = T.StructType([T.StructField("rain_elasticity", T.DoubleType(), True),
                      T.StructField("joined_days", T.LongType(), True)])
CATALOG = T.StructType([T.StructField(n, T.StringType(), True)
                        for n in ("taxi_type", "source_month", "filename", "link", "status")])


def _has_rows(df: DataFrame) -> bool:
    return len(df.take(1)) > 0


# --- fraud -----------------------------------------------------------------

def publish_fraud(processed: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    """Write the suspicious table, fraud file and flagged count of stored trips."""
    flagged = fraud_ops.flagged(processed)
    out.save_table(flagged.select(*METRICS.fieldNames()), f"{folder}/suspicious_trips")
    out.write_fraud_csv(flagged, f"{folder}/fraud_audit.csv")
    out.write_small(fraud_ops.fraud_count(processed), f"{folder}/fraud_count.parquet")
    return spark.read.parquet(f"{folder}/fraud_count.parquet")


def fraud_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify target-year trips; publish processed and suspicious tables,
    the fraud file and the flagged count. Returns the processed table."""
    folder = work_dir(spark, root, "fraud")
    out.save_table(processed_target(spark, root), f"{folder}/processed_trips", ["source_month"])
    processed = out.read_table(spark, f"{folder}/processed_trips", PROCESSED)
    publish_fraud(processed, folder, spark)
    return processed


def save_processed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store classified target-year trips partitioned by month; read them back."""
    path = work_dir(spark, root, "tables", "processed_trips")
    out.save_table(processed_target(spark, root), path, ["source_month"])
    return out.read_table(spark, path, PROCESSED)


def refresh(spark: SparkSession, root: str, table: str,
            fleet_months: Iterable[tuple[str, str]] | None = None,
            params: AuditParams = DEFAULT) -> DataFrame:
    """Upsert republished fleet-months into the processed table at ``table``.

    The table is partitioned by month and fleet. Only the partitions of the
    given (taxi_type, source_month) pairs are replaced, by default those of all
    target-year fleet-months; one that has no rows any more is emptied. Other
    partitions stay as they are. Repeating a refresh changes nothing.
    """
    keys = ["source_month", "taxi_type"]
    if fleet_months is None:
        fleet_months = [(f, f"{params.target_year}-{m:02d}") for f in params.fleets
                        for m in range(1, 13)]
    pairs = sorted({(month, fleet) for fleet, month in fleet_months})
    chosen = spark.createDataFrame(pairs, "source_month string, taxi_type string")
    landed = scan_trips(spark, root, fleets=params.fleets, months=[m for m, _ in pairs])
    # The chosen pairs are a caller's short list, so they are broadcast.
    rows = process(landed.join(F.broadcast(chosen), keys, "left_semi"), params)
    out.replace_partitions(rows.select(PROCESSED.fieldNames()), table, keys)

    def present(trips: DataFrame) -> set[tuple[str, str]]:
        found = trips.join(F.broadcast(chosen), keys, "left_semi").select(*keys).distinct()
        return {(r["source_month"], r["taxi_type"]) for r in found.collect()}

    none = rows.drop(*keys).limit(0)
    for month, fleet in sorted(present(out.read_table(spark, table, PROCESSED)) - present(landed)):
        out.save_table(none, f"{table}/source_month={month}/taxi_type={fleet}")
    return out.read_table(spark, table, PROCESSED)


def refresh_month(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every target-year fleet-month of the processed table."""
    return refresh(spark, root, work_dir(spark, root, "tables", "processed_by_fleet_month"))


def write_fraud_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish flagged target-year trips as CSV and read the file back."""
    path = work_dir(spark, root, "fraud_file", "fraud_audit.csv")
    out.write_fraud_csv(fraud_ops.flagged(processed_target(spark, root)), path)
    return out.read_fraud_csv(spark, path)


# --- ingestion ---------------------------------------------------------------

def ingest_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Target-year landed trips plus the imputed month, stored as raw_trips."""
    path = work_dir(spark, root, "tables", "raw_trips")
    out.save_table(ingest.raw_trips(spark, root), path, ["source_month"])
    return out.read_table(spark, path, RAW)


def ingestion_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of expected files with links, and the missing-file report."""
    folder = work_dir(spark, root, "catalog")
    links = extract_links(read_pages(spark, root))
    out.save_table(links, f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    manifest = cat.resolve_manifest(links, cat.expected_files(spark, DEFAULT))
    out.write_small(cat.catalog_report(manifest, DEFAULT), f"{folder}/manifest.parquet")
    report = out.read_table(spark, f"{folder}/manifest.parquet", CATALOG)
    out.write_small(report.where(F.col("link").isNull()).drop("link"),
                    f"{folder}/missing_files.parquet")
    return report


# --- analyses ----------------------------------------------------------------

def publish_analyses(processed: DataFrame, compared: DataFrame, folder: str,
                     params: AuditParams = DEFAULT) -> list[str]:
    """Publish the six result tables; return their file names.

    ``processed`` feeds the zone, speed and tip analyses; ``compared`` (the
    classified trips of all years to compare) feeds the volume and border
    analyses.
    """
    zone = zone_ops.zone_trips(processed, params.zone_ids)
    period = trends.period_trips(compared, params.period_years, params.period_months)
    border = border_ops.border_trips(compared, params.border_ids)
    tables = {
        "leakage_stats.parquet": zone_ops.leakage_stats(zone),
        "top_missing_surcharge_locs.parquet":
            zone_ops.top_missing_locations(zone_ops.missing_by_pickup(zone), params.top_k),
        "yearly_comparison.parquet": trends.volume_by_month(period),
        "border_stats.parquet": border_ops.border_stats(border),
        "velocity_heatmap.parquet": trends.velocity_heatmap(fraud_ops.clean(processed)),
        "tip_stats.parquet": trends.tip_stats(trends.tip_ratio(fraud_ops.clean(processed))),
    }
    for name, df in tables.items():
        out.write_small(df, f"{folder}/{name}")
    return list(tables)


def _two_years(spark: SparkSession, root: str, params: AuditParams) -> DataFrame:
    return process(scan_trips(spark, root, years=params.period_years, fleets=params.fleets), params)


def analysis_phase(spark: SparkSession, root: str) -> DataFrame:
    """Run the five analyses and publish six result tables.

    Returns one row per published table with its row count.
    """
    folder = work_dir(spark, root, "analysis")
    return _published_summary(spark, folder, _publish_current(spark, root, folder))


def _publish_current(spark: SparkSession, root: str, folder: str,
                     compared: DataFrame | None = None) -> list[str]:
    """Classify the current trips and publish the six result tables under ``folder``.

    The volume and border tables are made from ``compared``, by default the
    files of the two comparison years.
    """
    out.save_table(processed_target(spark, root), f"{folder}/processed_trips", ["source_month"])
    processed = out.read_table(spark, f"{folder}/processed_trips", PROCESSED)
    return publish_analyses(processed, compared or _two_years(spark, root, DEFAULT), folder)


def _published_summary(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = [spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("output"), "rows") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


TOLL_STUDY = T.StructType([T.StructField(n, T.StringType(), True) for n in ("taxi_type", "measure")]
                          + [T.StructField(n, T.DoubleType(), True) for n in (
                              "inside_2024", "inside_2025", "outside_2024", "outside_2025", "effect_pct")])


def toll_impact_study(spark: SparkSession, root: str) -> DataFrame:
    """Publish how the zone toll changed trips, speed, fares and tips, fleet by fleet.

    First quarters before and after the toll, trips touching the zone against
    all others.
    """
    trips = process(scan_trips(spark, root, extra=["tip_amount"]))
    period = trends.period_trips(trips, DEFAULT.period_years, DEFAULT.period_months)
    path = work_dir(spark, root, "toll_study", "toll_impact.parquet")
    out.write_small(zone_ops.toll_effect(period, DEFAULT.zone_ids, DEFAULT.period_years, DEFAULT.fleets), path)
    return out.read_table(spark, path, TOLL_STUDY)


# --- weather -----------------------------------------------------------------

def publish_weather(spark: SparkSession, root: str, processed: DataFrame, folder: str,
                    params: AuditParams = DEFAULT) -> DataFrame:
    """Write daily weather, daily trips, the matched days and the score line.

    Returns the score row, or no row when there is no weather (then no score
    line is written).
    """
    weather = demand.daily_weather(read_payloads(spark, root), params.station_latitude,
                                   params.station_longitude, params.target_year)
    out.write_small(weather, f"{folder}/weather_{params.target_year}.parquet")
    weather = spark.read.parquet(f"{folder}/weather_{params.target_year}.parquet")
    out.write_small(demand.daily_trips(fraud_ops.clean(processed)), f"{folder}/daily_trips.parquet")
    daily = spark.read.parquet(f"{folder}/daily_trips.parquet")
    out.write_small(demand.weather_trips(daily, weather), f"{folder}/weather_trips.parquet")
    matched = spark.read.parquet(f"{folder}/weather_trips.parquet")
    if not _has_rows(weather):
        none = spark.createDataFrame([], SCORE)
        if out.read_output(spark, folder, "rain_elasticity.txt") is not None:
            # An earlier run's score must not pass for a current one.
            out.write_small(none, f"{folder}/rain_elasticity.parquet")
            out.write_score(none, f"{folder}/rain_elasticity.txt")
        return none
    score = demand.rain_elasticity(matched)
    out.write_small(score, f"{folder}/rain_elasticity.parquet")
    score = spark.read.schema(SCORE).parquet(f"{folder}/rain_elasticity.parquet")
    out.write_score(score, f"{folder}/rain_elasticity.txt")
    return score


def weather_elasticity_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather and trips, their match, and the rain score."""
    return publish_weather(spark, root, processed_target(spark, root),
                           work_dir(spark, root, "weather"))


def write_score_text(spark: SparkSession, root: str) -> DataFrame:
    """Publish the rain score line and read it back (nothing without weather)."""
    folder = work_dir(spark, root, "score_file")
    score = publish_weather(spark, root, processed_target(spark, root), folder)
    if not _has_rows(score):
        return spark.createDataFrame([], "line string")
    return out.read_score(spark, f"{folder}/rain_elasticity.txt")


# --- whole audit -------------------------------------------------------------

def run_audit(spark: SparkSession, root: str, folder: str, params: AuditParams = DEFAULT) -> DataFrame:
    """The whole audit over the inputs under ``root``, published under ``folder``.

    Imputes the missing month (never touching the landed files), writes the
    processed trips once partitioned by month, publishes the fraud outputs,
    the analysis tables, the weather series and score, and the file catalog.
    Comparisons between years take the processed trips and, from the landed
    files, all other years. Returns the processed trips read back.
    """
    raw = ingest.raw_trips(spark, root, params)
    processed = process(raw, params).select(*PROCESSED_COLUMNS, "is_imputed")
    out.save_table(processed, f"{folder}/processed_trips", ["source_month"])
    processed = out.read_table(spark, f"{folder}/processed_trips", AUDITED)

    publish_fraud(processed, folder, spark)
    others = scan_trips(spark, root, fleets=params.fleets, except_year=params.target_year)
    compared = processed.select(*PROCESSED_COLUMNS).unionByName(process(others, params))
    publish_analyses(processed, compared, folder, params)
    volume = spark.read.parquet(f"{folder}/yearly_comparison.parquet")
    out.write_small(trends.compare_years(volume, params.period_years, list(range(
        params.period_months[0], params.period_months[1] + 1)), params.fleets), f"{folder}/compare_years.parquet")
    publish_weather(spark, root, processed, folder, params)

    links = extract_links(read_pages(spark, root))
    manifest = cat.resolve_manifest(links, cat.expected_files(spark, params))
    out.write_small(manifest, f"{folder}/manifest.parquet")
    out.write_small(cat.missing_partitions(spark.read.parquet(f"{folder}/manifest.parquet"), params),
                    f"{folder}/missing_files.parquet")
    return processed


def full_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole audit with default parameters."""
    return run_audit(spark, root, work_dir(spark, root, "audit"))


# --- viewing -----------------------------------------------------------------

def chart_frames(border: DataFrame, heatmap: DataFrame, tips: DataFrame,
                 top_missing: DataFrame) -> DataFrame:
    """Published results in one long, chart-ready frame: chart, x, series, value."""
    def frame(df, chart, x, series, value):
        return df.select(F.lit(chart).alias("chart"), F.col(x).cast("string").alias("x"),
                         series.cast("string").alias("series"), F.col(value).cast("double").alias("value"))
    tip_long = tips.select("month", F.stack(F.lit(3), F.lit("avg_surcharge"), "avg_surcharge",
                                            F.lit("avg_fare"), "avg_fare",
                                            F.lit("tip_pct"), "tip_pct").alias("metric", "v"))
    return (frame(border, "border_dropoffs", "dropoff_loc", F.col("year"), "dropoff_count")
            .unionByName(frame(heatmap, "speed_heatmap", "hour", F.col("dow"), "avg_speed"))
            .unionByName(frame(tip_long, "tips_by_month", "month", F.col("metric"), "v"))
            .unionByName(frame(top_missing, "top_missing_surcharge", "pickup_loc",
                               F.lit("missing"), "missing_count")))


def dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the analyses of the current trips and shape them into chart-ready frames."""
    folder = work_dir(spark, root, "dashboard")
    _publish_current(spark, root, folder)
    names = ("border_stats", "velocity_heatmap", "tip_stats", "top_missing_surcharge_locs")
    return chart_frames(*(out.read_output(spark, folder, f"{n}.parquet") for n in names))


def read_published_output(spark: SparkSession, root: str) -> DataFrame:
    """Publish from the current trips, then read results back by name in each format.

    One row per record of the compliance summary (Parquet), the fraud file
    (CSV) and the rain score (text): the output's name and the record, as JSON
    or as the line itself. An output that is absent gives no rows.
    """
    folder = work_dir(spark, root, "published")
    processed = processed_target(spark, root)
    out.write_small(zone_ops.leakage_stats(zone_ops.zone_trips(processed, DEFAULT.zone_ids)),
                    f"{folder}/leakage_stats.parquet")
    out.write_fraud_csv(fraud_ops.flagged(processed), f"{folder}/fraud_audit.csv")
    publish_weather(spark, root, processed, folder)
    rows = spark.createDataFrame([], "output string, record string")
    for name in ("leakage_stats.parquet", "fraud_audit.csv", "rain_elasticity.txt"):
        found = out.read_output(spark, folder, name)
        if found is not None:
            record = F.col("line") if name.endswith(".txt") else F.to_json(F.struct("*"))
            rows = rows.unionByName(found.select(F.lit(name).alias("output"), record.alias("record")))
    return rows


#: Published results: the query each holds, its file and the measure summed up as a check.
PUBLISHED = [
    ("leakage_stats", "leakage_stats.parquet", "total_zone_trips"),
    ("top_missing_locations", "top_missing_surcharge_locs.parquet", "missing_count"),
    ("yearly_comparison", "yearly_comparison.parquet", "trip_count"),
    ("border_stats", "border_stats.parquet", "dropoff_count"),
    ("velocity_heatmap", "velocity_heatmap.parquet", "avg_speed"),
    ("tip_stats", "tip_stats.parquet", "avg_surcharge"),
    ("daily_weather", f"weather_{DEFAULT.target_year}.parquet", "precipitation"),
    ("write_fraud_csv", "fraud_audit.csv", "fare"),
    ("write_score_text", "rain_elasticity.txt", "line"),
]


def verify_published_results(spark: SparkSession, root: str) -> DataFrame:
    """Publish every result from the current tables and report what each file then holds.

    One row per result: its format, its records and the sum of its measure, all
    taken from the file as read back. Without weather there is no score.
    """
    folder = work_dir(spark, root, "verified")
    _publish_current(spark, root, folder, processed_all(spark, root))
    processed = out.read_table(spark, f"{folder}/processed_trips", PROCESSED)
    out.write_fraud_csv(fraud_ops.flagged(processed), f"{folder}/fraud_audit.csv")
    publish_weather(spark, root, processed, folder)
    rows = spark.createDataFrame([], "result string, format string, rows bigint, total double")
    for result, name, measure in PUBLISHED:
        found = out.read_output(spark, folder, name)
        if found is None:
            continue
        kind = {"txt": "text"}.get(name.rsplit(".", 1)[1], name.rsplit(".", 1)[1])
        value = F.col(measure)
        if kind == "text":
            value = F.substring(value, len(out.SCORE_PREFIX) + 1, 100).try_cast("double")
        held = found.agg(F.count(F.lit(1)).alias("rows"), F.sum(value).cast("double").alias("total"))
        rows = rows.unionByName(held.select(F.lit(result).alias("result"), F.lit(kind).alias("format"),
                                            "rows", "total").where((F.col("rows") > 0) | (F.lit(kind) != "text")))
    return rows


# --- reference SQL of the jobs' returned rows (see plans.trips_sql) ----------

FRAUD_DETECTION_JOB_SQL = f"WITH {TARGET_PROCESSED_CTES} SELECT * FROM processed"
SAVE_PROCESSED_TRIPS_SQL = FRAUD_DETECTION_JOB_SQL
REFRESH_MONTH_SQL = FRAUD_DETECTION_JOB_SQL
WRITE_FRAUD_CSV_SQL = (
    f"WITH {TARGET_PROCESSED_CTES} SELECT pickup_time, dropoff_time, pickup_loc, dropoff_loc, "
    f"trip_distance, fare, total_amount, congestion_surcharge, vendor_id, taxi_type, "
    f"duration_minutes, speed_mph, is_fraud, fraud_reason FROM processed WHERE is_fraud = 1")

TOLL_IMPACT_STUDY_SQL = f"""
WITH landed AS (
  SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
         PULocationID AS pickup_loc, DOLocationID AS dropoff_loc, trip_distance, fare_amount AS fare, tip_amount
  FROM yellow_trips UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         fare_amount, tip_amount FROM green_trips),
timed AS (SELECT *, (epoch_us(dropoff_time) - epoch_us(pickup_time))::DOUBLE / 1e6 AS secs FROM landed
          WHERE year(pickup_time) IN (2024, 2025) AND month(pickup_time) <= 3),
fast AS (SELECT *, CASE WHEN secs = 0 THEN CASE WHEN trip_distance IS NOT NULL THEN 0.0::DOUBLE END
                        ELSE trip_distance / (secs / 3600.0::DOUBLE) END AS speed FROM timed),
clean AS (
  SELECT *, year(pickup_time) AS year,
         coalesce(pickup_loc IN ({ZONE_LIST_SQL}) OR dropoff_loc IN ({ZONE_LIST_SQL}), false) AS inside
  FROM fast WHERE NOT coalesce(speed > 65 OR secs < 60 OR (trip_distance = 0 AND fare > 0) OR fare > 1000, false)),
grid AS (SELECT t AS taxi_type, m AS measure, i AS inside, y AS year
         FROM unnest(['yellow', 'green']) a(t), unnest(['trips', 'avg_speed', 'avg_fare', 'avg_tip']) b(m),
              unnest([true, false]) c(i), unnest([2024, 2025]) d(y)),
held AS (
  SELECT g.taxi_type, g.measure, g.inside, g.year,
         CASE g.measure WHEN 'trips' THEN count(c.taxi_type)::DOUBLE WHEN 'avg_speed' THEN avg(speed)
                        WHEN 'avg_fare' THEN avg(fare) ELSE avg(tip_amount) END AS v
  FROM grid g LEFT JOIN clean c ON c.taxi_type = g.taxi_type AND c.inside = g.inside AND c.year = g.year
  GROUP BY g.taxi_type, g.measure, g.inside, g.year),
sides AS (
  SELECT taxi_type, measure, max(v) FILTER (WHERE inside AND year = 2024) AS inside_2024,
         max(v) FILTER (WHERE inside AND year = 2025) AS inside_2025,
         max(v) FILTER (WHERE NOT inside AND year = 2024) AS outside_2024,
         max(v) FILTER (WHERE NOT inside AND year = 2025) AS outside_2025
  FROM held GROUP BY ALL)
SELECT *, 100 * (inside_2025 / NULLIF(inside_2024, 0) - outside_2025 / NULLIF(outside_2024, 0)) AS effect_pct
FROM sides"""


def _held_sql(result: str, kind: str, measure: str, sql: str) -> str:
    return (f"SELECT '{result}' AS result, '{kind}' AS format, count(*)::BIGINT AS rows, "
            f"sum({measure})::DOUBLE AS total FROM ({sql})")


VERIFY_PUBLISHED_RESULTS_SQL = " UNION ALL ".join([
    _held_sql("leakage_stats", "parquet", "total_zone_trips", zone_queries.LEAKAGE_STATS_SQL),
    _held_sql("top_missing_locations", "parquet", "missing_count", zone_queries.TOP_MISSING_LOCATIONS_SQL),
    _held_sql("yearly_comparison", "parquet", "trip_count", trend_queries.YEARLY_COMPARISON_SQL),
    _held_sql("border_stats", "parquet", "dropoff_count", zone_queries.BORDER_STATS_SQL),
    _held_sql("velocity_heatmap", "parquet", "avg_speed", trend_queries.VELOCITY_HEATMAP_SQL),
    _held_sql("tip_stats", "parquet", "avg_surcharge", trend_queries.TIP_STATS_SQL),
    _held_sql("daily_weather", "parquet", "precipitation", weather_queries.DAILY_WEATHER_SQL),
    _held_sql("write_fraud_csv", "csv", "fare", WRITE_FRAUD_CSV_SQL),
    _held_sql("write_score_text", "text", "rain_elasticity", weather_queries.RAIN_ELASTICITY_SQL)
    + f" HAVING EXISTS (SELECT * FROM ({weather_queries.DAILY_WEATHER_SQL}))",
])
