"""Hard negatives by exact inner products, with bounds from a spanning tree of the anchors.

For each anchor, its best rows of the same label are positives; a hard negative
is a row of another label whose score lies within a window below a positive's.
Anchors are compared with all rows in tiles of bounded size. Within a tile the
anchors form a minimum spanning tree. A row's score at an anchor differs from
that at the anchor's parent by the length of the edge times the row's norm at
most, so the parent's scores tell which rows can lie in the window; only these
are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors and rows of one tile, about.
ANCHORS, ROWS = 1024, 4096


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order in which to visit ``points``, each one's parent (-1 for the first) and the length of its edge.

    Grows a minimum spanning tree from the first point, then visits it depth
    first.
    """
    n = len(points)
    parent, edge = np.full(n, -1), np.zeros(n)
    nearest, via = np.full(n, np.inf), np.zeros(n, int)
    left, at = np.ones(n, bool), 0
    children: list[list[int]] = [[] for _ in range(n)]
    for _ in range(n - 1):
        left[at] = False
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (away < nearest)
        nearest[closer], via[closer] = away[closer], at
        at = int(np.where(left, nearest, np.inf).argmin())
        parent[at], edge[at] = via[at], nearest[at]
        children[parent[at]].append(at)
    order, stack = [], [0] if n else []
    while stack:
        at = stack.pop()
        order.append(at)
        stack += children[at]
    return order, parent, edge


Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def bounded_scores(anchors: np.ndarray, rows: np.ndarray, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor: the rows that ``wanted`` can't rule out, and their exact scores.

    ``wanted(anchor, low, high)`` gets bounds on every row's score and says
    which rows to look at.
    """
    norms = np.sqrt((rows ** 2).sum(1))
    order, parent, edge = spanning_tree(anchors)
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at in order:
        if parent[at] < 0:
            low = high = rows @ anchors[at]
            chosen = np.flatnonzero(wanted(at, low, high))
            scores = low[chosen]
        else:
            low, high = known[parent[at]]
            # A little more than the edge, for rounding.
            reach = norms * (edge[at] * (1 + 1e-9)) + 1e-6
            low, high = low - reach, high + reach
            chosen = np.flatnonzero(wanted(at, low, high))
            # Picking rows costs more than scoring them unless few are left.
            scores = rows[chosen] @ anchors[at] if 4 * len(chosen) < len(rows) else (rows @ anchors[at])[chosen]
            low[chosen] = high[chosen] = scores
            waiting[parent[at]] -= 1
            if not waiting[parent[at]]:
                del known[parent[at]]
        if waiting[at]:
            known[at] = low, high
        yield at, chosen, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller identifiers first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros. Whole numbers stay exact in doubles."""
    held = column.combine_chunks()
    sizes = held.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = held.flatten().to_numpy()
    return out


def _tiles(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """Apply ``find`` to blocks of anchors and rows until every anchor has met every row."""
    across, down = (max(1, -(-n // size)) for n, size in ((anchors.count(), ANCHORS), (rows.count(), ROWS)))

    def blocks(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # Both sides may stem from one table, so each gets columns of its own.
        return side.toDF(*side.columns).select("*", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    key = ["down", "across"]
    return blocks(anchors, "across", across, "down", down).groupBy(key).cogroup(
        blocks(rows, "down", down, "across", across).groupBy(key)).applyInArrow(find, result)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` has ``id, label, vector``. Components are multiplied by ``scale``
    and rounded down, so scores are whole numbers and the same everywhere; sums
    must stay below 2**53. Equal scores go by identifier. An anchor's positives
    are its ``positives`` best other rows of the same label; for each, the
    ``negatives`` best rows of other labels are returned whose score lies
    between ``window`` percent of the positive's. Rows without identifier,
    label or vector, or with a component that is missing or not finite, take no
    part. Other columns are not looked at.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("id").cast("long").alias("id"), F.xxhash64("label").alias("label"), whole.alias("vector"),
        is_anchor.alias("anchor"))
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def tile(few: pa.Table, many: pa.Table) -> tuple:
        x, y = _vectors(few["vector"]), _vectors(many["vector"])
        width = max(x.shape[1], y.shape[1])
        x, y = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (x, y))
        return x, y, few["id"].to_numpy(), many["id"].to_numpy(), few["label"].to_numpy(), many["label"].to_numpy()

    def nearest(few: pa.Table, many: pa.Table) -> pa.Table:
        x, y, own, ids, label, labels = tile(few, many)

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            fits = (labels == label[at]) & (ids != own[at])
            sure = low[fits]
            least = np.partition(sure, len(sure) - positives)[len(sure) - positives] if len(sure) > positives else -np.inf
            return fits & (high >= least)

        out = []
        for at, chosen, scores in bounded_scores(x, y, wanted) if len(x) and len(y) else ():
            best = _best(scores, ids[chosen], positives)
            out.append((np.full(len(best), own[at]), ids[chosen][best], scores[best]))
        found = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c).cast(pa.int64()) for n, c in zip(("anchor_id", "positive_id", "score"), found)})

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = _tiles(rows, anchors, nearest, "anchor_id long, positive_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives) \
        .groupBy(F.col("anchor_id").alias("id")).agg(
            F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("scores"))

    def below(few: pa.Table, many: pa.Table) -> pa.Table:
        x, y, own, ids, label, labels = tile(few, many)
        pairs = [(p.as_py(), s.as_py()) for p, s in zip(few["positive_ids"], few["scores"])]

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            limits = [(window[0] * s, window[1] * s) for s in pairs[at][1] if s >= 0]
            if not limits:  # below 0, the window's ends change places and nothing fits
                return np.zeros(len(low), bool)
            return (labels != label[at]) & (100 * high >= min(limits)[0]) & (100 * low <= max(limits)[1])

        out = []
        for at, near, scores in bounded_scores(x, y, wanted) if len(x) and len(y) else ():
            for positive, score in zip(*pairs[at]):
                fits = np.flatnonzero((100 * scores >= window[0] * score) & (100 * scores <= window[1] * score))
                top = fits[_best(scores[fits], ids[near][fits], negatives)]
                out.append((np.full(len(top), own[at]), np.full(len(top), positive), np.full(len(top), score),
                            ids[near][top], scores[top]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        found = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 5
        return pa.table({n: pa.array(c).cast(pa.int64()) for n, c in zip(names, found)})

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _tiles(rows, anchors.join(chosen, "id"), below,
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
