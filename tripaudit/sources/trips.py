"""Trip sources: read the landed records of each fleet into the common shape.

A fleet's records are one Parquet table (or a folder of monthly files). Rows
are selected by the month in their landed file name, never by timestamp, so
late and stray rows stay with the file that published them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.schemas import COLUMN_MAPS, RAW_SCHEMAS, TRIP

# Table names of the landed inputs under a data root.
TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}

# The month a landed file publishes, taken from its name: ..._YYYY-MM.parquet
_MONTH_IN_NAME = r"(\d{4}-\d{2})\.parquet$"


def table_path(root: str, name: str) -> str:
    """Location of a named input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_or_empty(spark: SparkSession, path: str, schema,
                          row_key: str | None = None) -> DataFrame:
    """Read ``path`` with a declared schema; an absent path gives no rows.

    ``row_key`` names a column to add that identifies each record, copies
    included: a hash of its file's place within the table and its position in
    that file.
    """
    try:
        rows = spark.read.schema(schema).parquet(path)
        table = path.rstrip("/").rsplit("/", 1)[-1]
        key = F.xxhash64(F.substring_index("_metadata.file_path", f"/{table}", -1),
                         F.col("_metadata.row_index"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
            raise
        rows, key = spark.createDataFrame([], schema), F.lit(None).cast("long")
    return rows.withColumn(row_key, key) if row_key else rows


def month_of_file(name: Column) -> Column:
    """YYYY-MM published by a landed file name, NULL when the name has none."""
    return F.nullif(F.regexp_extract(name, _MONTH_IN_NAME, 1), F.lit(""))


def read_fleet(spark: SparkSession, root: str, fleet: str,
               years: Iterable[int] | None = None, with_row_key: bool = False,
               months: Iterable[str] | None = None, except_year: int | None = None) -> DataFrame:
    """Landed records of one fleet with all their columns.

    ``years`` (or ``months``, as YYYY-MM) keeps only rows whose file name names
    a month of those. The name test is exact; a redundant prefix test on
    ``source_file`` is added so Parquet can skip row groups whose file names
    lie elsewhere. ``except_year`` leaves out the files of one year. ``with_row_key`` adds ``_row_key``, which identifies each
    record for reproducible sampling independent of how the scan is split.
    """
    raw = read_parquet_or_empty(spark, table_path(root, TRIP_TABLES[fleet]), RAW_SCHEMAS[fleet],
                                "_row_key" if with_row_key else None)
    for wanted, length in ((years, 4), (months, 7)):
        if wanted is not None:
            wanted = sorted({str(w) for w in wanted})
            name, prefix = F.col("source_file"), f"{fleet}_tripdata_"
            prunable = reduce(lambda a, b: a | b,
                              [name.startswith(f"{prefix}{w}") for w in wanted],
                              ~name.startswith(prefix) | name.isNull())
            raw = raw.where(prunable).where(
                F.substring(month_of_file(name), 1, length).isin(wanted))
    if except_year is not None:
        name = F.col("source_file")
        raw = raw.where(name.isNull() | ~name.startswith(f"{fleet}_tripdata_{except_year}-")).where(
            ~F.substring(month_of_file(name), 1, 4).eqNullSafe(str(except_year)))
    return raw


def normalize(raw: DataFrame, fleet: str, mapping: dict[str, str] | None = None,
              extra: Sequence[str] = ()) -> DataFrame:
    """Rename a fleet's landed columns to the common trip shape.

    Values pass unchanged apart from widening to the common types; the fleet
    becomes the literal ``taxi_type`` and the file name's month
    ``source_month``. ``extra`` landed columns are carried after them.
    """
    mapping = mapping or COLUMN_MAPS[fleet]
    by_target = {v: k for k, v in mapping.items()}
    cols = []
    for field in TRIP.fields:
        if field.name == "taxi_type":
            cols.append(F.lit(fleet).alias("taxi_type"))
        elif field.name == "source_month":
            cols.append(month_of_file(F.col("source_file")).alias("source_month"))
        else:
            cols.append(F.col(by_target[field.name]).cast(field.dataType).alias(field.name))
    cols += [F.col(c) for c in extra]
    if "_row_key" in raw.columns:
        cols.append(F.col("_row_key"))
    return raw.select(*cols)


def union_fleets(frames: Sequence[DataFrame]) -> DataFrame:
    """Append fleets' trips in the common shape, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def scan_trips(spark: SparkSession, root: str, years: Iterable[int] | None = None,
               fleets: Sequence[str] = ("yellow", "green"),
               with_row_key: bool = False, extra: Sequence[str] = (),
               months: Iterable[str] | None = None, except_year: int | None = None) -> DataFrame:
    """Both fleets' trips in the common shape (plus ``extra`` landed columns).

    Without ``years`` and ``months`` every file is read, but for those of
    ``except_year``; otherwise only files naming a month of those. An absent fleet contributes no rows.
    """
    years = None if years is None else list(years)
    months = None if months is None else list(months)
    return union_fleets([
        normalize(read_fleet(spark, root, f, years, with_row_key, months, except_year), f, extra=extra)
        for f in fleets
    ])
