"""Listing pages: crawled HTML that links the monthly trip files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.functions.urls import href_values, resolve_reference, unquote_attribute
from tripaudit.schemas import LISTING_PAGES
from tripaudit.sources.trips import read_parquet_or_empty, table_path

PAGES_TABLE = "listing_pages"


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_or_empty(spark, table_path(root, PAGES_TABLE), LISTING_PAGES)


def anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href: page_id, 1-based pos in document order, href.

    The href is unquoted and its character references decoded, but not
    trimmed. Only the page id, address and extracted values leave the scan;
    the HTML itself is dropped right after extraction.
    """
    found = pages.select("page_id", "url", F.posexplode(href_values(F.col("html"))).alias("_i", "_tok"))
    return found.select("page_id", "url", (F.col("_i") + 1).cast("int").alias("pos"),
                        unquote_attribute(F.col("_tok")).alias("href"))


def extract_links(pages: DataFrame, suffix: str = ".parquet",
                  keywords: Sequence[str] = ("yellow", "green")) -> DataFrame:
    """Links to trip files: hrefs ending in ``suffix`` that contain a keyword.

    Both tests are case-sensitive. An href starting with ``http`` is taken as
    is; any other is resolved against the page address. Order and repeats
    are kept (``page_id``, ``pos``).
    """
    href = F.col("href")
    wanted = href.endswith(suffix) & reduce(lambda a, b: a | b, [href.contains(k) for k in keywords])
    link = F.when(href.startswith("http"), href).otherwise(resolve_reference(F.col("url"), href))
    return anchors(pages).where(wanted).select("page_id", "pos", link.alias("link"))
