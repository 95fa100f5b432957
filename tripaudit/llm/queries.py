"""The text operators over the tables of a data root, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.llm import (bpe, exactdup, html, langid, licenses, neardup, packing, pii, quality, toxicity)

#: Spark setting that holds the secret key of surrogates. Set it: with the
#: default, anyone can work out which surrogate belongs to a value.
SURROGATE_KEY = ("spark.tripaudit.surrogateKey", "tripaudit")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, spark.conf.get(*SURROGATE_KEY))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return langid.identify_languages(_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or carries."""
    return licenses.document_licenses(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return neardup.group_near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return bpe.token_digests(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return html.page_texts(_table(spark, root, "pages"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each text; the one with the largest identifier stays."""
    return exactdup.mark_duplicates(_table(spark, root, "documents"), keep="largest")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality.judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_pieces(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
