"""From crawled documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and returns documents with the
same columns; the last returns the packed pieces. ``run`` writes every stage's
result as Parquet in the shared folder and reads it again, so a lost executor
costs no more than the stage at hand. The folder is the caller's to delete.

Documents without a letter go in the first stage, null and empty texts among
them. Repeated rows leave one, and a document without identifier stays unless
its text is found elsewhere. Further columns pass through unchanged, whatever
their names. An empty table gives an empty result.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripaudit.llm import exactdup, langid, neardup, packing, pii
from tripaudit.llm.queries import SURROGATE_KEY
from tripaudit.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return langid.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exactdup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return pii.replace_personal_data(docs, spark.conf.get(*SURROGATE_KEY), found=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    folder = work_dir(spark, sf_dir, f"corpus-{uuid4().hex[:12]}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
