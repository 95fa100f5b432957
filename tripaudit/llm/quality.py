"""Quality rules: plain text statistics and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted: one from documents that people
labelled as good, one from the whole corpus. A document's score is the mean
logarithm of their ratio over all its n-grams, so length does not matter, and
every document is held against the same fixed threshold.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripaudit.llm.columns import let

BUCKETS = 16384
#: Labelled documents that the target is counted from, at most.
TARGET_DOCS = 20_000
#: Least mean log-ratio of a kept document; good ones lie around 0, also in rarer languages.
LEAST_RATIO = -0.045
FEWEST_WORDS, MOST_REPEATED = 50, 50

_BLANK = " \t\n\u000b\f\r"
_SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """Everything between ASCII white space."""
    return F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def ngram_buckets(words: Column) -> Column:
    """Buckets of a text's words and word pairs."""
    return F.concat(F.transform(words, lambda w: _bucket(w)),
                    F.transform(words, lambda w, i: _bucket(w, F.get(words, i + 1))))


def fit_ratio(docs: DataFrame, good: DataFrame, doc_id: str = "doc_id",
              text: str = "text") -> list[float]:
    """Log-ratio of target to corpus frequency for each bucket.

    ``good`` holds the identifiers of trusted documents, of which ``TARGET_DOCS``
    at most are used; the corpus is counted whole. Without trusted documents
    every ratio is 0.
    """
    good = good.select(F.col(doc_id).alias("good_id")).dropna().distinct() \
        .orderBy(F.xxhash64("good_id"), "good_id").limit(TARGET_DOCS)
    counts = docs.select(F.col(doc_id).alias("id"), words(F.col(text)).alias("words")) \
        .join(F.broadcast(good), F.col("id") == F.col("good_id"), "left") \
        .select(F.col("good_id").isNotNull().cast("long").alias("good"),
                F.explode(ngram_buckets(F.col("words"))).alias("bucket")) \
        .groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("all")).collect()
    target, corpus = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        target[row["bucket"]] += row["good"]
        corpus[row["bucket"]] += row["all"]
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    scale = math.log(sum(corpus) / sum(target))
    return [round(math.log(t / c) + scale, 5) for t, c in zip(target, corpus)]


def _repeated(words: Column) -> Column:
    """Words covered by three-word windows that occur more than once, each word once."""
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def same(ordered: Column, x: Column, at: Column) -> Column:
        return x["h"] == F.get(ordered, at)["h"]

    def count(places: Column) -> Column:
        covered = F.transform(places, lambda p, j: F.least(
            F.lit(3), F.coalesce(F.get(places, j + 1), p + 3) - p))
        return F.aggregate(covered, F.lit(0), lambda a, b: a + b)

    def places(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, j: same(ordered, x, j + 1) | (
            (j > 0) & same(ordered, x, F.greatest(j - 1, F.lit(0)))))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        lambda ordered: let(places(ordered), count))).otherwise(0))


def text_statistics(text: Column, words: Column) -> list[Column]:
    """Word, symbol and repetition counts of a text and its words.

    All are linear in the text's length but for a sort of its word windows.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _BLANK, "") != "")
    return [c.cast("long").alias(name) for name, c in {
        "n_words": F.size(words), "word_chars": F.length(F.translate(text, _BLANK, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated(words)}.items()]


VERDICT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "score", "kept")


def judge(docs: DataFrame, ratio: list[float], text: str = "text") -> DataFrame:
    """Add statistics, score and verdict to every document, in the columns of ``VERDICT``.

    Documents with too few or too often repeated words fail at once; the others
    are kept if their mean log-ratio reaches ``LEAST_RATIO``. A null or empty
    text has no score and is not kept. Columns that bear these names already
    are replaced.
    """
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")  # folded into one constant

    def score(words: Column) -> Column:
        ratios = F.transform(words, lambda w, i: F.get(table, _bucket(w)) + F.get(
            table, _bucket(w, F.get(words, i + 1))))
        total = F.aggregate(ratios, F.lit(0.0), lambda a, b: a + b)
        return F.when(F.size(words) > 0, total / (2 * F.size(words)))

    body = F.coalesce(F.col(text), F.lit(""))
    stats = let(words(body), lambda w: F.struct(*text_statistics(body, w), score(w).alias("score")))
    # The row travels as one column, so that no name of its own can clash with a step's.
    out = docs.select(F.struct("*").alias("row"), stats.alias("stats")).select("row", "stats.*")
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    out = out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= LEAST_RATIO))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in VERDICT]
    return out.select(*own, *VERDICT)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict on every document, with the target taken from those labelled good."""
    docs = docs.select("doc_id", "text")
    return judge(docs, fit_ratio(docs, labels.where("quality = 1"))).drop("text")
