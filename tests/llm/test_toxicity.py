"""Toxicity on held-out labels and on made-up insults with gaps and inserted characters."""

import numpy as np
from pyspark.sql import functions as F

from tripaudit.llm import toxicity


def _by_hand(a, b):
    """The kernel of two words from every run of each."""
    def runs(word):
        codes, found = toxicity.encode(word), {}
        for k in toxicity.RUNS:
            for places in toxicity.combinations(range(len(codes)), k):
                room = places[-1] - places[0] + 1
                if room <= toxicity.ROOM:
                    own = tuple(codes[p] for p in places)
                    found.setdefault(own, []).append(0.5 ** (room - k))
        size = sum(w * w for ws in found.values() for w in ws) ** 0.5
        return {r: sum(ws) / size for r, ws in found.items() if 0 not in r}

    x, y = runs(a), runs(b)
    return sum(w * y.get(r, 0) for r, w in x.items())


def test_kernel_equals_counting_all_runs():
    words = ["blockhead", "b-l-ockhead", "block", "headblock", "été", "ab", "bloooockhead", "x1y2z3"]
    codes = [toxicity.encode(w) for w in words]
    expected = [[_by_hand(a, b) for b in words] for a in words]
    assert np.allclose(toxicity.likeness(codes, codes), expected, atol=1e-6)


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.judge_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    bad, good = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(bad) > 0.8 * len(bad) and sum(good) < 0.05 * len(good)


def test_insults_through_gaps_and_odd_texts(spark):
    # Made up: harmless texts, some of which call someone a blockhead or a nitwit.
    plain = ["the garden is green today", "we walked along the river", "block the road ahead", "a head of lettuce"]
    rows = [(i, f"{plain[i % 4]} number{i} {['you blockhead', 'what a nitwit'][i % 2] if i % 5 == 0 else ''}", int(i % 5 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    odd = ["You BLOCKHEAD!", "b.l.o.c.k.h.e.a.d", "such a bl0ckhead, block*head", "n i t w i t", "blooockhead", "the river ahead",
           "", None, "?!", "a b", "x" * 300_000, " ".join(plain)]
    cases = spark.createDataFrame([(i, t, "own") for i, t in enumerate(odd)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in toxicity.predict(cases, model).collect()}
    assert [found[i].predicted for i in range(len(odd))] == [1] * 5 + [0] * 7
    assert all(0 <= r.score <= 1 for r in found.values())
    assert toxicity.train(docs, docs.where("toxic = 0")) is None and toxicity.train(docs.where(F.lit(False)), docs) is None
    assert {r.score for r in toxicity.predict(cases, None).collect()} == {0.0}
