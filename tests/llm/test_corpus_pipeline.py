"""A small corpus through every stage, from crawled rows to packed sequences."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns of the documents table, and some whose names the stages use for columns of their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, "
          "n_entities string, kept string, key string, `group` string, sha256 string")
OWN = (7.5, "own", "own", "own", "own", "own", "own")


def _documents():
    # Made up: random sentences, with copies, near copies, rows without text and an invented address.
    rng = random.Random(2)
    words = "the river was high and we could not cross it before night so they waited for a boat".split()
    plain = [" ".join(rng.choices(words, k=120)) + "." for _ in range(8)]
    texts = {i: t for i, t in enumerate(plain)}
    texts |= {20: plain[0], 21: plain[0], 22: plain[1] + " Then it rained.", 23: None, 24: "", 25: "12 34 !?",
              26: plain[7][::-1] + " Write to jane.roe@example.org today."}
    rows = [(i, t, "en", "web", len(t or ""), *OWN) for i, t in texts.items()]
    return rows + [rows[3], (None, " ".join(rng.choices(words, k=90)), None, None, None, *[None] * 7)]


@pytest.fixture()
def corpus(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        return scratch
    return write


def test_each_stage_keeps_what_it_should(spark, corpus):
    folder = corpus(_documents())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        left[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))
    clean = [*range(8)]
    assert left["language"] == [0, 1, 2, 3, 3, *range(4, 8), 20, 21, 22, 26, None]
    assert left["exact_duplicates"] == [*clean, 22, 26, None]
    assert left["near_duplicates"] == left["personal_data"] == [*clean, 26, None]
    texts = {r.doc_id: r for r in docs.collect()}
    assert all(texts[i].text == text for i, text, *_ in _documents() if i in clean)
    assert "jane.roe" not in texts[26].text and "@" in texts[26].text
    assert all(tuple(texts[i])[5:] == OWN for i in [*clean, 26])


def test_packed_result_covers_every_document_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus(_documents()))
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("of")).collect()
    assert {r.doc_id for r in whole} == {*range(8), 26, None} and all(r.n == r.of for r in whole)


def test_no_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
