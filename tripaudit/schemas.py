"""Declared schemas of the inputs and of the common trip shape.

Trip files are read with an explicit schema instead of inference, so months
whose files store an integer column as int32 and others as int64 load
together (the reader widens), and a column a file lacks reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Yellow-cab records as landed; integer ids are widened to bigint.
YELLOW_RAW = _struct([
    ("VendorID", _L),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("Airport_fee", _D),
    ("cbd_congestion_fee", _D),
    ("source_file", _S),
])

# Green-cab records as landed, in the green file order and types.
GREEN_RAW = _struct([
    ("VendorID", _L),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S),
    ("RatecodeID", _D),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _L),
    ("trip_type", _D),
    ("congestion_surcharge", _D),
    ("cbd_congestion_fee", _D),
    ("source_file", _S),
])

RAW_SCHEMAS = {"yellow": YELLOW_RAW, "green": GREEN_RAW}

# Landed column -> common column, per fleet. Timestamps carry a fleet prefix.
COLUMN_MAPS: dict[str, dict[str, str]] = {
    fleet: {
        f"{prefix}_pickup_datetime": "pickup_time",
        f"{prefix}_dropoff_datetime": "dropoff_time",
        "PULocationID": "pickup_loc",
        "DOLocationID": "dropoff_loc",
        "trip_distance": "trip_distance",
        "fare_amount": "fare",
        "total_amount": "total_amount",
        "congestion_surcharge": "congestion_surcharge",
        "VendorID": "vendor_id",
    }
    for fleet, prefix in (("yellow", "tpep"), ("green", "lpep"))
}

# Landed columns that add up to the charged total, per fleet.
CHARGE_PARTS: dict[str, tuple[str, ...]] = {
    fleet: ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "congestion_surcharge", "cbd_congestion_fee", own)
    for fleet, own in (("yellow", "Airport_fee"), ("green", "ehail_fee"))
}

# The common trip shape every operator works on.
TRIP = _struct([
    ("pickup_time", _TS),
    ("dropoff_time", _TS),
    ("pickup_loc", _L),
    ("dropoff_loc", _L),
    ("trip_distance", _D),
    ("fare", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("vendor_id", _L),
    ("taxi_type", _S),
    ("source_month", _S),
])
TRIP_COLUMNS = TRIP.fieldNames()

METRICS = _struct([(f.name, f.dataType) for f in TRIP.fields]
                  + [("duration_minutes", _D), ("speed_mph", _D)])
PROCESSED = _struct([(f.name, f.dataType) for f in METRICS.fields]
                    + [("is_fraud", _I), ("fraud_reason", _S)])
PROCESSED_COLUMNS = PROCESSED.fieldNames()

# Columns of the published fraud file: the processed trips without provenance.
FRAUD_FILE = _struct([(f.name, f.dataType) for f in PROCESSED.fields if f.name != "source_month"])

WEATHER_PAYLOADS = _struct([
    ("payload_id", _L),
    ("latitude", _D),
    ("longitude", _D),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("fetched_at", _TS),
    ("body", _S),
])

LISTING_PAGES = _struct([
    ("page_id", _L),
    ("url", _S),
    ("fetched_at", _TS),
    ("html", _S),
])

# The JSON we read out of a weather answer; everything else in it is ignored.
WEATHER_BODY = "daily struct<time: array<string>, precipitation_sum: array<string>>"

# Charges and refunds as meters send them; a refund has negative amounts.
METER_MESSAGES = _struct([
    ("message_id", _L),
    ("sent_at", _TS),
    ("vendor_id", _L),
    ("pickup_loc", _L),
    ("dropoff_loc", _L),
    ("pickup_time", _TS),
    ("dropoff_time", _TS),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("total_amount", _D),
])
