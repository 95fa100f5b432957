"""Sinks for published results and readers for them.

Every write replaces the earlier output at its path (a rerun never appends).
Small aggregates are written as one file for viewers; row-level outputs such
as the processed trips and the fraud file keep Spark's parallel layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripaudit.schemas import FRAUD_FILE

# Timestamp layout of the fraud file: microseconds kept, no 'T'.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SCORE_PREFIX = "Rain Elasticity Score: "


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``save_table`` back in the column order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_small(df: DataFrame, path: str) -> None:
    """Write a small aggregate as a single Parquet file.

    Only the finished rows move to one task; the aggregate itself stays parallel.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def write_fraud_csv(flagged: DataFrame, path: str) -> None:
    """Publish flagged trips as CSV with a header; NULL is an empty field."""
    (flagged.select(*FRAUD_FILE.fieldNames())
     .write.mode("overwrite")
     .option("header", True)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
     .option("nullValue", "")
     .csv(path))


def read_fraud_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(FRAUD_FILE)
            .option("header", True)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .csv(path))


def score_line(score: DataFrame) -> DataFrame:
    """The one-line text of a one-row score frame; ``None`` when undefined."""
    text = F.coalesce(F.col("rain_elasticity").cast("string"), F.lit("None"))
    return score.select(F.concat(F.lit(SCORE_PREFIX), text).alias("value"))


def write_score(score: DataFrame, path: str) -> None:
    score_line(score).repartition(1).write.mode("overwrite").text(path)


def read_score(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_output(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None) -> DataFrame | None:
    """Read a published output by file name; ``None`` when it is absent.

    The format follows the name: ``.parquet``, ``.csv`` (header, the fraud
    file layout unless ``schema`` is given) or ``.txt`` (one ``line`` column).
    """
    path = f"{root.rstrip('/')}/{name}"
    try:
        if name.endswith(".parquet"):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(path)
        if name.endswith(".csv"):
            if schema is None:
                return read_fraud_csv(spark, path)
            return spark.read.schema(schema).option("header", True).csv(path)
        if name.endswith(".txt"):
            return read_score(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            return None
        raise
    raise ValueError(f"unknown output format: {name}")
