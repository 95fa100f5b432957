"""File catalog: which expected monthly files the crawled pages offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.operators.quality import missing_status
from tripaudit.params import DEFAULT, AuditParams


def expected_files(spark: SparkSession, params: AuditParams = DEFAULT) -> DataFrame:
    """Expected monthly files: taxi_type, source_month, filename."""
    rows = [(f, m, f"{f}_tripdata_{m}.parquet")
            for f in params.fleets for m in params.expected_months()]
    return spark.createDataFrame(rows, "taxi_type string, source_month string, filename string")


def resolve_manifest(links: DataFrame, expected: DataFrame) -> DataFrame:
    """Give each expected file the first link (by page, then position) naming it.

    The expected list is fixed by the parameters (28 names by default), so it
    is broadcast and each link is tested against every name with a substring
    match; links are never shuffled before the per-file minimum.
    """
    hits = (links.join(F.broadcast(expected.select("filename")),
                       F.col("link").contains(F.col("filename")))
            .groupBy("filename")
            .agg(F.min_by("link", F.struct("page_id", "pos")).alias("link")))
    return (expected.join(hits, "filename", "left")
            .select("taxi_type", "source_month", "filename", "link"))


def missing_partitions(manifest: DataFrame, params: AuditParams = DEFAULT) -> DataFrame:
    """Expected files no page links, labelled by what their absence means."""
    return (manifest.where(F.col("link").isNull())
            .select("taxi_type", "source_month", "filename",
                    missing_status(params).alias("status")))


def catalog_report(manifest: DataFrame, params: AuditParams = DEFAULT) -> DataFrame:
    """Every expected file with its link, or the status of its absence."""
    return manifest.withColumn(
        "status", F.when(F.col("link").isNull(), missing_status(params)))
