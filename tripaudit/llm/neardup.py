"""Near duplicates by one-permutation MinHash, banded buckets and star-shaped candidates.

Texts with the same shingles first become one class, so copies cost nothing
further. Classes that share a bucket are not all paired with each other: each is
first compared with the bucket's centre, the class that meets most others in
all its buckets together. In a family of edited copies that is the text they
were made from, which nearly every link of the family touches.

A class just too far from its centre may still be close to another member. Two
sets that overlap enough must share one of their rarest shingles, so of what the
stars leave apart in a bucket, only classes that share one are compared. Pages of
one template, alike but for their own words, share none. The groups are those
that comparing all pairs of every bucket would give. Every link is confirmed on
whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.graph import smallest_reachable
from tripaudit.llm.columns import let
from tripaudit.llm.shingles import band_keys, shingle_set
from tripaudit.session import shared_dir

#: Classes on each side of a tile in which all pairs are compared.
BLOCK = 256
#: Shingles are counted by their last bits, in so many counters (a power of two).
COUNTERS = 1 << 18


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Identifier, digest of the text, and text: the first two tell a document."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its buckets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(2)]
            # Two sums over all hashes tell sets apart as surely as a 128-bit digest.
            sums = [(int(s.sum(dtype=np.uint64)), int((s * (s | np.uint64(1))).sum(dtype=np.uint64)))
                    for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([f"{a:016x}{b:016x}" for a, b in sums]),
                 pa.array([band_keys(s).view(np.int64) if len(s) else [] for s in sets],
                          pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "digest", "buckets"])

    return docs.mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, digest string, buckets array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each text; ``docs`` has ``id, text``."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(t.as_py(), width).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(shingle, "id long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets overlap enough."""
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    enough = let(F.size(F.array_intersect("x", "y")).cast("long"), lambda both:
                 100 * both >= percent * (F.size("x") + F.size("y") - both))
    return pairs.join(y, "b").join(x, "a").where(enough).select("a", "b")


def _stars(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's centre with its other members; ``members`` has ``bucket, id``."""
    sizes = members.groupBy("bucket").count().where("count > 1")
    shared = members.join(sizes, "bucket")
    weight = shared.groupBy("id").agg(F.sum("count").alias("weight"))
    ranked = shared.join(weight, "id").select(
        "bucket", "id", F.struct("weight", (-F.col("id")).alias("order"), "id").alias("rank"))
    centres = ranked.groupBy("bucket").agg(F.max("rank").alias("centre"))
    return ranked.join(centres, "bucket").select(F.col("centre.id").alias("a"), F.col("id").alias("b")) \
        .where("a != b").distinct()


def _overlaps(rows: np.ndarray, values: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Shared values of each row of ``x`` with each of ``y``; value ``i`` is in row ``rows[i]``."""
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[code] > 1)
    shared = shared[np.argsort(code[shared], kind="stable")]
    place = np.cumsum(np.diff(code[shared], prepend=-1) > 0) - 1
    both = np.zeros((len(x), len(y)), np.int64)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        held = np.zeros((len(x) + len(y), int(place[high - 1]) + 1 - start), np.float32)
        held[rows[shared[low:high]], place[low:high] - start] = 1
        both += (held[x] @ held[y].T).astype(np.int64)
    return both


def _counts(sets: DataFrame) -> np.ndarray:
    """How often shingles with the same last bits occur: ``COUNTERS`` numbers, whatever the input's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = sets.select("shingles").mapInArrow(count, "counter long, n long") \
        .groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rarest(members: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The rarest shingles of each member ``star, id, group, shingles``, one row each.

    With all sets in one order, rarest first, two sets that overlap enough share a
    shingle among the first few of the smaller set (``short``) and the first
    few more of the larger one. Any order will do for that; counts that
    several shingles share only make it less sharp.
    """
    known = members.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                picked, short, size = [], [], []
                for cell in part.column(3):
                    held = cell.values.to_numpy()
                    n = len(held)
                    first = n + 1 + -2 * percent * n // (100 + percent)
                    more = n + 1 + -percent * n // 100
                    order = np.argsort(known.value[held & (COUNTERS - 1)], kind="stable")[:more]
                    picked.append(held[order])
                    short.append(np.arange(more) < first)
                    size.append(more)
                row = np.repeat(np.arange(len(part)), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).take(pa.array(row)) for i in range(3)]
                    + [pa.array(np.concatenate(picked)), pa.array(np.concatenate(short))],
                    names=["star", "id", "group", "shingle", "short"])

    return members.select("star", "id", "group", "shingles").mapInArrow(
        pick, "star long, id long, group long, shingle long, short boolean")


def _comparable(members: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Members that share a rare shingle with another group of their star.

    Returns ``star, id, smaller, larger``: whether the member can be the
    smaller, and the larger, set of a link.
    """
    rare = _rarest(members, counts, percent)
    group = F.when(F.col("short"), F.col("group"))
    shared = rare.groupBy("star", "shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.min(group).alias("short_low"), F.max(group).alias("short_high")) \
        .where("low < high and short_low is not null")
    return rare.join(shared, ["star", "shingle"]).groupBy("star", "id").agg(
        F.max("short").alias("smaller"),
        F.max(F.expr("short_low != group or short_high != group")).alias("larger"))


def _links_left(stars: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members ``b`` of one star ``a`` in different groups.

    Classes that share a bucket are members of its centre's star. Those that
    also share a rare shingle are compared, possible smaller sets with possible
    larger ones. In each star the largest group is not compared with itself, so
    a family that is already joined costs little. Large stars are cut into tiles,
    each of them two blocks of about ``BLOCK`` classes, that may lie on different machines.
    """
    placed = stars.select(F.col("a").alias("star"), F.col("b").alias("id")).join(groups, "id", "left").select(
        "star", "id", F.coalesce("component_id", "id").alias("group"))
    mixed = placed.groupBy("star").agg(
        F.mode("group").alias("most"), F.min("group").alias("low"),
        F.max("group").alias("high")).where("low < high").select("star", "most")
    members = placed.join(mixed, "star").join(sets, "id").checkpoint()
    near = members.join(_comparable(members, _counts(members), percent), ["star", "id"])
    outside = F.col("group") != F.col("most")
    # Smaller sets outside the largest group meet all larger ones; those inside, the larger ones outside.
    sides = near.select(
        "star", "id", "group", "shingles", F.explode(F.array(
            F.when(F.col("smaller") & outside, F.struct(F.lit(0).alias("half"), F.lit(True).alias("row"))),
            F.when(F.col("larger"), F.struct(F.lit(0).alias("half"), F.lit(False).alias("row"))),
            F.when(F.col("larger") & outside, F.struct(F.lit(1).alias("half"), F.lit(True).alias("row"))),
            F.when(F.col("smaller") & ~outside, F.struct(F.lit(1).alias("half"), F.lit(False).alias("row"))),
        )).alias("side")).where("side is not null").select("star", "id", "group", "shingles", "side.*").checkpoint()
    blocks = sides.groupBy("star", "half").agg(*(
        F.ceil(F.count(F.when(side, 1)) / BLOCK).alias(name)
        for name, side in (("tall", F.col("row")), ("wide", ~F.col("row"))))).where("tall > 0 and wide > 0")
    own = F.pmod(F.xxhash64("id"), F.lit(2 ** 31))
    # A row's block meets every block of columns, and the other way round.
    tiles = sides.join(blocks, ["star", "half"]).select(
        "star", "half", "row", "id", "group", "shingles",
        F.when(F.col("row"), own % F.col("tall")).otherwise(own % F.col("wide")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("row"), F.col("wide")).otherwise(F.col("tall")) - 1))
        .alias("other")).select(
        "star", "half", F.when(F.col("row"), F.col("block")).otherwise(F.col("other")).alias("i"),
        F.when(F.col("row"), F.col("other")).otherwise(F.col("block")).alias("j"), "row", "id", "group", "shingles")

    def compare(tile: pa.Table) -> pa.Table:
        row, ids, group = (tile[c].to_numpy() for c in ("row", "id", "group"))
        x, y = np.flatnonzero(row), np.flatnonzero(~row)
        held = tile["shingles"].combine_chunks()
        size = held.value_lengths().to_numpy()
        both = _overlaps(np.repeat(np.arange(len(ids)), size), held.flatten().to_numpy(), x, y)
        linked = 100 * both >= percent * (size[x][:, None] + size[y] - both)
        a, b = np.nonzero(linked & (group[x][:, None] != group[y]))
        # One link of a class with each other group is enough.
        one = np.unique(np.column_stack([a, group[y][b]]), axis=0, return_index=True)[1]
        return pa.table({"a": ids[x][a[one]], "b": ids[y][b[one]]})

    return tiles.groupBy("star", "half", "i", "j").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per row of ``_keyed``: its shingle count, its group, and whether it stays."""
    shared_dir(docs.sparkSession)
    signed = _signatures(docs, width).checkpoint()
    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    # Numbered in the order of their leading documents, so the smallest class leads a group.
    classes = signed.where("n_shingles > 0").groupBy("digest", "n_shingles") \
        .agg(F.min(lead).alias("lead"), F.first("buckets").alias("buckets")) \
        .orderBy("lead", "digest").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    pairs = _stars(classes.select(F.explode("buckets").alias("bucket"), "id")).checkpoint()
    wanted = classes.join(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "id") \
        .select("id", F.struct("lead.doc_id", "lead.text_key").alias("key"))
    texts = docs.select(F.struct("doc_id", "text_key").alias("key"), "text").join(wanted, "key")
    sets = _sets(texts.select("id", "text").dropDuplicates(["id"]), width).checkpoint()
    groups = smallest_reachable(_linked(pairs, sets, percent))
    rest = _links_left(pairs, groups, sets, percent).distinct().checkpoint()
    if not rest.isEmpty():
        groups = smallest_reachable(rest.union(groups.select("component_id", "id")))

    first = classes.select(F.col("id").alias("component_id"), F.col("lead").alias("first"))
    moved = groups.join(first, "component_id").select("id", "first")
    led = classes.join(moved, "id", "left").select(
        "digest", "n_shingles", F.coalesce("first", "lead").alias("lead"))
    alone = F.col("lead").isNull()  # a text without words
    return signed.drop("buckets").join(led, ["digest", "n_shingles"], "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        (alone | F.col("lead.doc_id").eqNullSafe(F.col("doc_id"))
         & (F.col("lead.text_key") == F.col("text_key"))).alias("kept"))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingle count, its group, and whether it is the one to keep.

    Texts are linked when their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union. ``component_id`` is the smallest
    identifier reachable over links. A text without words is linked with
    nothing; a document without identifier leads a group only if no member has
    one. Different texts that share an identifier are documents of their own.
    """
    return _grouped(_keyed(docs, doc_id, text), width, percent).drop("text_key")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without the further members of any group; all columns stay.

    Rows that repeat both identifier and text stay or go together.
    """
    gone = _grouped(_keyed(docs, "doc_id", "text"), width, percent).where("not kept") \
        .select(F.struct("doc_id", "text_key").alias("key"))
    # The row travels as one column, so that no name of its own can clash with the key's.
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("key"))
    return rows.join(gone, "key", "left_anti").select("row.*")
