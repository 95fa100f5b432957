"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripaudit.llm import exactdup, neardup, shingles

SCHEMA = "doc_id long, text string, keep_id string, bucket string"


def _docs(spark, texts, parts=4):
    rows = [(i, t, "own", "column") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, keep):
    texts = [*enumerate(["a", "b", "a", None, "", "a ", "é", "a", "b"] + ["hot"] * 40)]
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    pick = min if keep == "smallest" else max
    found = exactdup.mark_duplicates(_docs(spark, texts, 7), keep=keep).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found) == sorted(
        (i, pick(g), len(g), i == pick(g), hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items() for i in g)
    rest = exactdup.drop_duplicates(_docs(spark, texts), keep)
    assert rest.columns == ["doc_id", "text", "keep_id", "bucket"]
    assert {r.doc_id for r in rest.collect()} == {pick(g) for g in groups.values()}


def test_runs_merge_in_several_rounds(spark):
    rows = spark.range(3000).select(
        F.sha2((F.col("id") % 700).cast("string"), 256).alias("sha256"),
        F.xxhash64(F.col("id") % 700).alias("xxhash"), F.lit(3).alias("n_bytes"),
        F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    merged = exactdup.merge_runs(rows.repartition(9), 9, fan_in=3).collect()
    assert sorted((r.keep_id, r.group_size) for r in merged) == [(i, 5 if i < 200 else 4) for i in range(700)]


def test_rows_without_identifier_never_lead(spark):
    docs = _docs(spark, [(None, "x y"), (5, "x y"), (None, "alone"), (7, None)])
    found = {(r.doc_id, r.text_sha256[:6]): (r.keep_id, r.kept) for r in exactdup.mark_duplicates(docs).collect()}
    assert sorted(found.values(), key=str) == sorted([(5, False), (5, True), (None, True), (7, True)], key=str)
    near = {(r.doc_id, r.n_shingles): (r.component_id, r.kept)
            for r in neardup.group_near_duplicates(docs).collect()}
    assert (None, 1) in near and near[5, 1] == (5, True) and near[7, 0] == (7, True)


def test_repeated_rows_and_identifiers(spark):
    docs = _docs(spark, [(1, "x"), (1, "x"), (2, "x"), (2, "other"), (None, "y"), (None, "y"), (3, None), (3, "")])
    rest = exactdup.drop_duplicates(docs).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in rest) == [("", 3), ("other", 2), ("x", 1), ("y", 0)]


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_shingle_sets_match_their_definition(monkeypatch):
    rng = random.Random(1)
    for stretch in (7, 1 << 20):
        monkeypatch.setattr(shingles, "STRETCH", stretch)
        for _ in range(500):
            text = "".join(rng.choices("aAbÉé \n\t\x0b\x1c\xa0", k=rng.randint(0, 40)))
            words = _words(text)
            sets = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
            assert len(shingles.shingle_set(text, 3)) == len(sets)
    assert len(shingles.shingle_set(None, 3)) == 0


def test_near_copies_match_brute_force(spark):
    # Made up: families of edited copies of random texts, one far larger, and unrelated texts.
    rng = random.Random(3)
    texts = ["", None, "one", "ONE", "one two", " \n"]
    for size in (60, 6, 5, 4, 1, 1, 1):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(30, 120))]
        texts.append(" ".join(base))
        for _ in range(size):
            copy = base[:]
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = _docs(spark, enumerate(texts))
    found = neardup.group_near_duplicates(docs, width=3, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == \
        [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    assert neardup.drop_near_duplicates(docs, 3, 85).columns == docs.columns


def test_family_without_its_original(spark):
    # Made up: copies of one absent text, each with other changes, most of them just too far from each other.
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(200)], []
    for _ in range(1000):
        copy = base[:]
        for at in rng.sample(range(200), 10):
            copy[at] = f"x{rng.randrange(10 ** 9)}"
        texts.append(" ".join(copy))
    sets, group = [set(t.split()) for t in texts], [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = neardup.group_near_duplicates(_docs(spark, enumerate(texts)), width=1, percent=85).collect()
    assert [r.component_id for r in sorted(found)] == group


def test_pages_of_one_template(spark):
    # Made up: pages that share three quarters of their words, a few of them close to one other page only.
    rng = random.Random(8)
    base, texts = [f"t{i}" for i in range(300)], []
    for i in range(600):
        own = [f"u{rng.randrange(10 ** 9)}" for _ in range(50)]
        texts.append(base + own)
        if i % 20 == 0:
            texts.append(base[rng.randint(0, 20):] + own[:rng.randint(25, 50)])
    sets, group = [set(t) for t in texts], [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    found = neardup.group_near_duplicates(
        _docs(spark, enumerate(map(" ".join, texts))), width=1, percent=85).collect()
    assert [r.component_id for r in sorted(found)] == group


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_rare_shingle(spark, percent):
    # Made up: sets of 1 to 40 of 45 numbers, all in one star and each in a group of its own.
    rng = random.Random(percent)
    sets = [sorted(rng.sample(range(45), rng.randint(1, 40))) for _ in range(60)]
    sets += [sorted({*s[1:], rng.randrange(45)}) for s in sets]
    members = spark.createDataFrame([(1, i, i, s) for i, s in enumerate(sets)],
                                    "star long, id long, group long, shingles array<long>")
    counts = neardup._counts(members)
    assert counts[:45].tolist() == [sum(v in s for s in sets) for v in range(45)]
    found = {r.id: (r.smaller, r.larger) for r in neardup._comparable(members, counts, percent).collect()}
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            both = len({*x} & {*y})
            if a != b and len(x) <= len(y) and 100 * both >= percent * (len(x) + len(y) - both):
                assert found[a][0] and found[b][1]


def test_near_copies_with_shared_or_missing_identifiers(spark):
    x, y, z = (" ".join(f"{c}{i}" for i in range(100)) for c in "xyz")
    docs = _docs(spark, [(5, x), (5, y), (2, y + " end"), (None, z), (None, z + " end"), (None, None)])
    rest = [(r.doc_id, (r.text or "-")[0]) for r in neardup.drop_near_duplicates(docs).collect()]
    assert sorted(rest, key=str) == sorted([(5, "x"), (2, "y"), (None, "z"), (None, "-")], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40) if i != 20], "a long, b long")
    found = {r.id: r.component_id for r in neardup.smallest_reachable(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(1, 41) if i != 21}


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert exactdup.mark_duplicates(none).count() == 0
    assert neardup.group_near_duplicates(none).count() == 0
