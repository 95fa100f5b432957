"""Results kept current when monthly files are added, republished or withdrawn.

Summaries of each fleet and month are stored with a list of the files they came
from. A run compares that list with the files there are now, and reads trips
only where a file is new, changed or gone. The new state is written beside the
old one, its file list last; until that is there, the old state counts. So a run
that was stopped is simply repeated, and leaves nothing missing or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.operators import summaries
from tripaudit.operators.fraud import clean
from tripaudit.params import DEFAULT
from tripaudit.plans.common import process
from tripaudit.plans.trips_sql import ALL_PROCESSED_CTES, ZONE_LIST_SQL
from tripaudit.schemas import RAW_SCHEMAS
from tripaudit.session import work_dir
from tripaudit.sources.outputs import save_table, write_small
from tripaudit.sources.trips import TRIP_TABLES, month_of_file, normalize, table_path, union_fleets

FILES = "run long, taxi_type string, source_month string, file string, size long, modified string"
KEYS = ["taxi_type", "source_month"]


def landed_files(spark: SparkSession, root: str, fleets: Sequence[str]) -> dict[tuple[str, str], tuple[int, str]]:
    """Size and time of change of each fleet's files; their contents are not read."""
    found = {}
    for fleet in fleets:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
                table_path(root, TRIP_TABLES[fleet]))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
                raise
            continue
        for r in files.select("path", "length", F.col("modificationTime").cast("double").cast("string")).collect():
            found[fleet, r[0]] = (r[1], r[2])
    return found


def _newest(spark: SparkSession, folder: str) -> tuple[str | None, int, list]:
    """The complete state with the highest run number: its place, number and file list."""
    best = (None, 0, [])
    for slot in ("a", "b"):
        try:
            rows = spark.read.schema(FILES).parquet(f"{folder}/{slot}/files").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
                raise
            continue
        if rows and rows[0]["run"] > best[1]:
            best = (slot, rows[0]["run"], [r for r in rows if r["file"] is not None])
    return best


def refresh_summaries(spark: SparkSession, root: str, folder: str, summarise: Callable[[DataFrame], DataFrame],
                      publish: Callable[[DataFrame], None] = lambda stored: None,
                      fleets: Sequence[str] = DEFAULT.fleets) -> DataFrame:
    """Bring the summaries stored under ``folder`` up to date and return them.

    ``summarise`` turns classified trips into summaries by fleet and month;
    ``publish`` is called with all of them whenever any changed. A file counts
    as changed if its size or its time of change is another. What moves through
    the driver is the list of files, never trips. Two states are kept, so
    storage doesn't grow with the number of runs.
    """
    slot, run, listed = _newest(spark, folder)
    now = landed_files(spark, root, fleets)
    known: dict[tuple[str, str], set] = {}
    for r in listed:
        known.setdefault((r["taxi_type"], r["file"]), set()).add((r["source_month"], r["size"], r["modified"]))
    same = {f for f, rows in known.items() if f in now and all(r[1:] == now[f] for r in rows)}
    if slot and same == now.keys() == known.keys():
        return spark.read.parquet(f"{folder}/{slot}/summaries")

    months = {f: {r[0] for r in known[f]} for f in same}
    raw = {}
    for fleet in fleets:
        changed = [path for f, path in now if f == fleet and (f, path) not in same]
        if changed:
            names = spark.read.schema(RAW_SCHEMAS[fleet]).parquet(*changed).select(
                F.col("_metadata.file_path").alias("file"), month_of_file(F.col("source_file")).alias("month")).distinct()
            by_name = {path.rsplit("/", 1)[1]: [] for path in changed}
            for path in changed:
                months[fleet, path] = set()
                by_name[path.rsplit("/", 1)[1]].append(path)
            for r in names.collect():
                for path in by_name[r["file"].rsplit("/", 1)[1]]:
                    months[fleet, path].add(r["month"])
    stale = {(f, r[0]) for (f, path), rows in known.items() if (f, path) not in same for r in rows}
    stale |= {(f, m) for (f, path), held in months.items() if (f, path) not in same for m in held}

    pairs = spark.createDataFrame([(f"{f}|{m}",) for f, m in stale], "fleet_month string")
    fleet_month = F.concat_ws("|", "taxi_type", F.coalesce("source_month", F.lit("None")))

    def touched(rows: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("fleet_month", fleet_month).join(F.broadcast(pairs), "fleet_month", how).drop("fleet_month")

    for fleet in fleets:
        paths = [p for (f, p), held in months.items() if f == fleet and any((f, m) in stale for m in held)]
        source = spark.read.schema(RAW_SCHEMAS[fleet]).parquet(*paths) if paths else \
            spark.createDataFrame([], RAW_SCHEMAS[fleet])
        raw[fleet] = normalize(source, fleet)
    fresh = summarise(process(touched(union_fleets([*raw.values()]), "left_semi")))
    if slot:
        fresh = fresh.unionByName(touched(spark.read.parquet(f"{folder}/{slot}/summaries"), "left_anti"))

    place = f"{folder}/{'b' if slot == 'a' else 'a'}"
    save_table(fresh, f"{place}/summaries")
    stored = spark.read.parquet(f"{place}/summaries")
    publish(stored)
    held = [(run + 1, f, m, path, *now[f, path]) for (f, path), ms in months.items() for m in ms or {None}]
    write_small(spark.createDataFrame([(run + 1, None, None, None, None, None), *held], FILES), f"{place}/files")
    return stored


def refresh_results(spark: SparkSession, root: str) -> DataFrame:
    """Keep the audit's published results current, reading only the fleet-months that changed."""
    folder = work_dir(spark, root, "current")

    def publish(parts: DataFrame) -> None:
        for name, result in summaries.audit_results(parts, DEFAULT).items():
            write_small(result, f"{folder}/published/{name}.parquet")

    parts = refresh_summaries(spark, root, folder, lambda trips: summaries.monthly_parts(trips, DEFAULT), publish)
    return summaries.month_results(parts)


REFRESH_RESULTS_SQL = f"""
WITH {ALL_PROCESSED_CTES},
marked AS (SELECT *, is_fraud = 0 AND (pickup_loc IN ({ZONE_LIST_SQL}) OR dropoff_loc IN ({ZONE_LIST_SQL})) AS zone
           FROM processed)
SELECT taxi_type, source_month, count(*) AS trips, count(*) FILTER (WHERE is_fraud = 1) AS flagged_trips,
       count(*) FILTER (WHERE zone) AS zone_trips,
       count(*) FILTER (WHERE zone AND congestion_surcharge > 0) AS compliant_trips,
       count(*) FILTER (WHERE is_fraud = 0 AND dropoff_loc IN (142, 143, 238, 239)) AS border_dropoffs,
       avg(speed_mph) FILTER (WHERE is_fraud = 0) AS avg_speed, avg(fare) FILTER (WHERE is_fraud = 0) AS avg_fare
FROM marked GROUP BY taxi_type, source_month"""


def range_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Trips, routes, fares and speeds of every range of months, from stored monthly summaries."""
    stored = refresh_summaries(spark, root, work_dir(spark, root, "monthly_sketches"),
                               lambda trips: summaries.monthly_sketches(clean(trips)))
    return summaries.month_ranges(stored)
