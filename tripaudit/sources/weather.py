"""Weather source: stored answers of a daily-precipitation service.

Each stored answer (payload) covers one location and one month. A usable
answer is a JSON object whose ``daily`` holds equal-length arrays ``time``
(ISO days) and ``precipitation_sum`` (mm, may hold nulls). Anything else is
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.schemas import WEATHER_BODY, WEATHER_PAYLOADS
from tripaudit.sources.trips import read_parquet_or_empty, table_path

WEATHER_TABLE = "weather_payloads"

NOT_JSON = "not_json"
NO_DAILY = "no_daily"
UNEQUAL_LENGTHS = "unequal_lengths"


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_or_empty(spark, table_path(root, WEATHER_TABLE), WEATHER_PAYLOADS)


def _parsed() -> tuple[Column, Column, Column]:
    body = F.col("body")
    daily = F.from_json(body, WEATHER_BODY).getField("daily")
    # The JSON reader stops after the object; as the only element of an array, text after it shows.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    is_object = F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))
    # Amounts are read as text, so one that is no number costs its own day only.
    amounts = F.transform(daily.getField("precipitation_sum"), lambda v: v.try_cast("double"))
    return is_object, daily.getField("time"), amounts


def payload_problem() -> Column:
    """Why a payload gives no daily rows, NULL when it is usable."""
    is_object, times, precip = _parsed()
    return (F.when(~is_object | is_object.isNull(), F.lit(NOT_JSON))
            .when(times.isNull() | precip.isNull(), F.lit(NO_DAILY))
            .when(F.size(times) != F.size(precip), F.lit(UNEQUAL_LENGTHS)))


def flatten_weather(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per usable payload and day: payload_id, pos, latitude,
    longitude, date, precipitation (plus any ``keep`` columns).

    ``pos`` is 1-based. Latitude and longitude are the requested values, not
    the grid point inside the answer.
    """
    _, times, precip = _parsed()
    usable = (payloads
              .select("payload_id", "latitude", "longitude", *keep,
                      payload_problem().alias("_problem"),
                      times.alias("_times"), precip.alias("_precip"))
              .where(F.col("_problem").isNull()))
    exploded = usable.select("payload_id", "latitude", "longitude", *keep, "_precip",
                             F.posexplode("_times").alias("_idx", "_day"))
    return exploded.select(
        "payload_id",
        (F.col("_idx") + 1).cast("int").alias("pos"),
        "latitude", "longitude",
        F.col("_day").try_cast("date").alias("date"),
        F.try_element_at(F.col("_precip"), F.col("_idx") + 1).alias("precipitation"),
        *keep)


def bad_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that give no daily rows, with the first reason that applies."""
    return (payloads
            .select("payload_id", "latitude", "longitude", "start_date", "fetched_at",
                    payload_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))
