"""Mined negatives against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from tripaudit.llm import negatives

ROWS = "id long, label int, vector array<float>, extra string"


def _by_scoring_all(rows):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, a) in sound.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, (_, b) in sound.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if sound[i][0] == label][:5]:
            fit = [(-s, i) for s, i in scores if sound[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(anchor, positive, rank, i, p, n) for rank, (n, i) in enumerate(fit, 1)}
    return out


def test_negatives_of_clustered_tied_and_odd_vectors(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8)) / 2
    rows = [(i, int(draw.integers(0, 3)), [float(np.float32(x)) for x in centres[i % 6] + draw.normal(size=8) / 20], "x")
            for i in range(500)]
    rows += [(500 + i, i % 3, rows[0][2], "copy") for i in range(60)]
    rows += [(700, None, [1.0], ""), (710, 1, None, ""), (720, 1, [float("nan")] * 8, ""), (730, 1, [None] * 8, ""),
             (740, 1, [], ""), (750, 2, [0.5, 0.5], ""), (760, 1, [float("inf")] * 8, ""), (None, 1, [1.0], "")]
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "ROWS", 150)
    df = spark.createDataFrame(rows, ROWS)
    found = [tuple(r) for r in negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _by_scoring_all(rows) and len(found) > 1000
    assert negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_bounds_spare_most_rows_in_clusters():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 16)) * 100
    rows, anchors = (np.floor(centres[draw.integers(0, 20, n)] + draw.normal(size=(n, 16))) for n in (2000, 100))
    looked_at = 0
    for at, chosen, scores in negatives.bounded_scores(anchors, rows, lambda at, low, high: high >= 100_000):
        exact = rows @ anchors[at]
        assert set(np.flatnonzero(exact >= 100_000)) <= set(chosen) and (scores == exact[chosen]).all()
        looked_at += len(chosen)
    assert looked_at < 0.3 * len(rows) * len(anchors)
