"""Named weather and rain-sensitivity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators import demand as ops
from tripaudit.operators.fraud import clean
from tripaudit.params import DEFAULT, AuditParams
from tripaudit.plans.common import processed_target
from tripaudit.plans.trips_sql import TARGET_PROCESSED_CTES
from tripaudit.session import work_dir
from tripaudit.sources import outputs as out
from tripaudit.sources import weather as src


def flatten_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row per usable payload and day."""
    return src.flatten_weather(src.read_payloads(spark, root))


# Payloads with their problem, if any (DuckDB JSON functions).
_PAYLOAD_CHECK_CTE = """
checked AS (
  SELECT *,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(body, '$.daily.time'), '') <> 'ARRAY'
           OR coalesce(json_type(body, '$.daily.precipitation_sum'), '') <> 'ARRAY' THEN 'no_daily'
         WHEN json_array_length(body, '$.daily.time')
              <> json_array_length(body, '$.daily.precipitation_sum') THEN 'unequal_lengths'
    END AS reason
  FROM weather_payloads)"""

_FLAT_CTE = f"""{_PAYLOAD_CHECK_CTE},
idx AS (
  SELECT *, unnest(generate_series(1, CAST(json_array_length(body, '$.daily.time') AS BIGINT))) AS i
  FROM checked WHERE reason IS NULL),
flat AS (
  SELECT payload_id, CAST(i AS INTEGER) AS pos, latitude, longitude,
         TRY_CAST(json_extract_string(body, '$.daily.time[' || (i - 1) || ']') AS DATE) AS date,
         TRY_CAST(json_extract_string(body, '$.daily.precipitation_sum[' || (i - 1) || ']') AS DOUBLE)
           AS precipitation,
         fetched_at
  FROM idx)"""

FLATTEN_WEATHER_SQL = (f"WITH {_FLAT_CTE} SELECT payload_id, pos, latitude, longitude, date, "
                       f"precipitation FROM flat")


def bad_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine payloads that give no daily rows, with the reason.

    They are stored in their own table (replacing an earlier one), so gaps in
    the daily series can be explained and the months refetched.
    """
    path = work_dir(spark, root, "weather", "bad_payloads")
    out.save_table(src.bad_weather_payloads(src.read_payloads(spark, root)), path)
    return spark.read.parquet(path)


BAD_WEATHER_PAYLOADS_SQL = (f"WITH {_PAYLOAD_CHECK_CTE} SELECT payload_id, latitude, longitude, "
                            f"start_date, fetched_at, reason FROM checked WHERE reason IS NOT NULL")


def station_weather(spark: SparkSession, root: str, params: AuditParams = DEFAULT) -> DataFrame:
    return ops.daily_weather(src.read_payloads(spark, root), params.station_latitude,
                             params.station_longitude, params.target_year)


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily precipitation at the city-centre station for the target year.

    Stored as the daily weather table (replacing an earlier one) and read back.
    """
    path = work_dir(spark, root, "daily_weather", f"weather_{DEFAULT.target_year}.parquet")
    out.write_small(station_weather(spark, root), path)
    return spark.read.parquet(path)


_DAILY_WEATHER_CTE = f"""{_FLAT_CTE},
daily_weather AS (
  SELECT date, arg_max(precipitation, (fetched_at, payload_id)) AS precipitation
  FROM flat WHERE latitude = 40.7831 AND longitude = -73.9712 AND year(date) = 2025
  GROUP BY date)"""

DAILY_WEATHER_SQL = f"WITH {_DAILY_WEATHER_CTE} SELECT date, precipitation FROM daily_weather"


def _daily(spark: SparkSession, root: str, keys: tuple[str, ...] = ()) -> DataFrame:
    return ops.daily_trips(clean(processed_target(spark, root)), keys)


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean target-year trips per calendar day of pickup."""
    return _daily(spark, root)


_DAILY_TRIPS_CTE = ("daily AS (SELECT CAST(pickup_time AS DATE) AS date, "
                    "CAST(count(*) AS BIGINT) AS trip_count FROM clean GROUP BY 1)")

DAILY_TRIPS_SQL = f"WITH {TARGET_PROCESSED_CTES}, {_DAILY_TRIPS_CTE} SELECT * FROM daily"


def weather_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily clean trips paired with that day's precipitation."""
    return ops.weather_trips(_daily(spark, root), station_weather(spark, root))


_MATCHED_CTES = (f"{TARGET_PROCESSED_CTES}, {_DAILY_TRIPS_CTE}, {_DAILY_WEATHER_CTE}, "
                 f"matched AS (SELECT d.date, d.trip_count, w.precipitation FROM daily d "
                 f"JOIN daily_weather w ON d.date = w.date)")

WEATHER_TRIPS_SQL = f"WITH {_MATCHED_CTES} SELECT * FROM matched"

_PEARSON_SQL = ("CASE WHEN count(*) >= 2 THEN covar_pop(x, y) / "
                "NULLIF(sqrt(var_pop(x) * var_pop(y)), 0) END")


def rain_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily clean trips with precipitation."""
    return ops.rain_elasticity(weather_trips(spark, root))


RAIN_ELASTICITY_SQL = (
    f"WITH {_MATCHED_CTES}, xy AS (SELECT CAST(trip_count AS DOUBLE) AS x, precipitation AS y "
    f"FROM matched WHERE trip_count IS NOT NULL AND precipitation IS NOT NULL) "
    f"SELECT {_PEARSON_SQL} AS rain_elasticity, CAST(count(*) AS BIGINT) AS joined_days FROM xy")


def rain_elasticity_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """The rain score of each fleet separately."""
    return ops.rain_elasticity_by_fleet(_daily(spark, root, ("taxi_type",)),
                                        station_weather(spark, root))


RAIN_ELASTICITY_BY_FLEET_SQL = (
    f"WITH {TARGET_PROCESSED_CTES}, {_DAILY_WEATHER_CTE}, "
    f"df AS (SELECT CAST(pickup_time AS DATE) AS date, taxi_type, count(*) AS trip_count "
    f"FROM clean GROUP BY ALL), "
    f"xy AS (SELECT df.taxi_type, CAST(df.trip_count AS DOUBLE) AS x, w.precipitation AS y "
    f"FROM df JOIN daily_weather w ON df.date = w.date WHERE w.precipitation IS NOT NULL), "
    f"s AS (SELECT taxi_type, {_PEARSON_SQL} AS rain_elasticity, "
    f"CAST(count(*) AS BIGINT) AS joined_days FROM xy GROUP BY taxi_type) "
    f"SELECT f.taxi_type, s.rain_elasticity, CAST(coalesce(s.joined_days, 0) AS BIGINT) AS joined_days "
    f"FROM (SELECT DISTINCT taxi_type FROM df) f LEFT JOIN s ON s.taxi_type = f.taxi_type")


def rain_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Trips gained or lost per millimetre of rain, controlling for weekday."""
    return ops.rain_demand_model(weather_trips(spark, root))
