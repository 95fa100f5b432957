"""Exact duplicates by a tree-merge of sorted digest runs.

Each input partition first shrinks to a run: one row per distinct text, sorted
by digest, with the identifier to keep and the number of copies. The runs then
meet in rounds. In round ``r`` a partition trades with the partitions whose
number differs from its own in digit ``r`` only, sending each the digests that
bear that digit, and merges what it receives into one sorted run. After the
last round every digest lives in one partition. A text that makes up a third of
the corpus has shrunk to one row per partition before anything moves, and to
fewer in each round, so no task ever meets all copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.session import shared_dir

#: Runs that one partition merges in one round, at most.
FAN_IN = 16
#: Two texts are the same only if all of these agree.
PROOF = ["sha256", "xxhash", "n_bytes"]


def _merge_sorted(keep: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge neighbouring rows of one digest in a sorted run, a batch at a time."""
    pick = np.maximum if keep == "largest" else np.minimum

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            run = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            new = np.zeros(len(run), bool)
            new[0] = True
            for column in (run[name].combine_chunks() for name in PROOF):
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            merged = run.take(first)
            for name, add in (("keep_id", pick), ("group_size", np.add)):
                at = run.schema.get_field_index(name)
                total = add.reduceat(run[name].to_numpy(), first)
                merged = merged.set_column(at, run.schema.field(at), pa.array(total))
            merged = merged.combine_chunks()
            last = merged.slice(len(merged) - 1).to_batches()[0]  # may go on in the next batch
            yield from merged.slice(0, len(merged) - 1).to_batches()
        if last:
            yield last

    return merge


def merge_runs(rows: DataFrame, partitions: int, keep: str = "smallest",
               fan_in: int = FAN_IN) -> DataFrame:
    """Merge the runs of all partitions until each digest has a single row.

    ``rows`` has the columns of ``PROOF``, ``keep_id`` and ``group_size``.
    """
    rounds = max(1, math.ceil(math.log(max(2, partitions), fan_in) - 1e-9))
    fan_in = math.ceil(max(2, partitions) ** (1 / rounds) - 1e-9)
    width = fan_in ** rounds
    home = F.col("home")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*PROOF).mapInArrow(_merge_sorted(keep), rows.schema)

    runs = merged(rows.withColumn("home", F.pmod(F.spark_partition_id(), F.lit(width))))
    for digit in (fan_in ** r for r in range(rounds)):
        theirs, own = (F.expr(f"{c} div {digit} % {fan_in} * {digit}") for c in
                       (f"pmod(xxhash, {width})", "home"))
        runs = runs.withColumn("home", (home - own + theirs).cast("int"))
        runs = merged(runs.repartitionById(width, "home"))
    return runs.drop("home")


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """One row per document: which copy of its text stays, and how many there are.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when their bytes are; a null text counts as empty. ``keep`` says whether the
    ``smallest`` or the ``largest`` identifier of a group stays; a document
    without identifier stays only if none of its copies has one. Of rows that
    repeat both identifier and text, all are marked as the one that stays.
    """
    shared_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    digests = docs.select(
        F.col(doc_id).alias("doc_id"), F.sha2(body, 256).alias("sha256"),
        F.xxhash64(body).alias("xxhash"), F.octet_length(body).alias("n_bytes"),
    ).checkpoint()  # a few dozen bytes a document, so the texts are read only once
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    none = F.lit(-(2 ** 63) if keep == "largest" else 2 ** 63 - 1)
    runs = digests.select(*PROOF, F.coalesce("doc_id", none).alias("keep_id"),
                          F.lit(1).cast("long").alias("group_size"))
    # Only repeated texts go back to the documents, which Spark can split on a hot digest.
    repeated = merge_runs(runs, width, keep).where("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.nullif("keep_id", none))
    return digests.join(repeated, PROOF, "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One document of each text; all columns stay.

    A row is told by its identifier and text together, so different texts that
    share an identifier all stay. Of rows that repeat both, any one stays.
    """
    shared = mark_duplicates(docs, keep=keep).where("group_size > 1") \
        .groupBy(F.struct("doc_id", "text_sha256").alias("key")) \
        .agg(F.first("kept").alias("kept"), F.count("*").alias("n")).checkpoint()
    # The row travels as one column, so that no name of its own can clash with the key's.
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).alias("key"))
    rest = rows.join(shared.where("not kept or n > 1"), "key", "left_anti")
    repeated = shared.where("kept and n > 1")
    if not repeated.isEmpty():
        rest = rest.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return rest.select("row.*")
