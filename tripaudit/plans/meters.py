"""Named queries over the messages of the meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators import billing
from tripaudit.session import work_dir
from tripaudit.sources.meters import read_messages
from tripaudit.sources.outputs import save_table


def refund_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each refund with the charge it cancels, so that neither passes for a paid trip."""
    return billing.refund_matches(read_messages(spark, root))


REFUND_MATCHES_SQL = """
WITH sent AS (
  SELECT *, round(abs(total_amount) * 100)::BIGINT AS cents, CASE WHEN total_amount < 0 THEN -1 ELSE 1 END AS step
  FROM meter_messages WHERE total_amount <> 0),
heights AS (
  SELECT *, sum(step) OVER (PARTITION BY vendor_id, pickup_loc, dropoff_loc, cents
                            ORDER BY sent_at, message_id ROWS UNBOUNDED PRECEDING) AS height FROM sent),
lows AS (
  SELECT *, least(0, min(height) OVER (PARTITION BY vendor_id, pickup_loc, dropoff_loc, cents ORDER BY sent_at,
                  message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS low FROM heights),
places AS (SELECT *, height - low + CASE step WHEN -1 THEN 1 ELSE 0 END AS place FROM lows),
before AS (
  SELECT *, lag(message_id) OVER (PARTITION BY vendor_id, pickup_loc, dropoff_loc, cents, place
                                  ORDER BY sent_at, message_id) AS previous FROM places)
SELECT message_id AS refund_id, CASE WHEN place > 0 THEN previous END AS charge_id, cents / 100.0::DOUBLE AS refunded
FROM before WHERE step = -1"""


def resent_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of charges that look like one trip sent twice with small differences."""
    return billing.resent_trips(read_messages(spark, root))


RESENT_TRIPS_SQL = """
SELECT a.message_id AS first_id, b.message_id AS second_id,
       (round(b.fare_amount * 100) - round(a.fare_amount * 100)) / 100.0::DOUBLE AS fare_difference
FROM meter_messages a JOIN meter_messages b
  ON a.vendor_id = b.vendor_id AND a.pickup_loc = b.pickup_loc AND a.dropoff_loc = b.dropoff_loc
 AND a.message_id < b.message_id
WHERE a.total_amount > 0 AND b.total_amount > 0
  AND abs(epoch_us(a.pickup_time) - epoch_us(b.pickup_time)) <= 120000000
  AND abs(epoch_us(a.dropoff_time) - epoch_us(b.dropoff_time)) <= 120000000
  AND abs(round(a.fare_amount * 100) - round(b.fare_amount * 100)) <= 100"""


def double_billing(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trips that riders were billed for more than once."""
    messages = read_messages(spark, root)
    path = work_dir(spark, root, "billing", "double_billing")
    save_table(billing.double_billing(messages, billing.resent_trips(messages), billing.refund_matches(messages)),
               path)
    return spark.read.parquet(path)
