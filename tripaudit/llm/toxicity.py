"""Toxicity by a string kernel that sees insults through gaps and inserted characters.

Two words are alike if they share runs of four or five characters, which may
skip others on the way; every skipped character halves what a run counts. A
support vector machine tells insults from other words in that likeness. Its
kernel is spanned by landmarks (the Nyström method), a few hundred telling words
of either kind, so what is learnt stays small.

Labels say which texts are toxic, not which of their words. So the word that
speaks most for it stands for a toxic text or sentence, and the word that comes
closest to an insult for a clean one. These are chosen anew after each fit.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripaudit.llm.langid import held_out

#: Characters in a run, the room it may stretch over, and what each skipped character leaves of its weight.
RUNS, ROOM, DECAY = (4, 5), 7, 0.5
#: Runs are told apart by their hashes, up to so many.
BUCKETS = 1 << 21
LANDMARKS, ROUNDS, PENALTY = 300, 4, 0.03
#: Share of clean texts whose worst word is less telling than that of a toxic text must be.
USUAL = 0.9
#: Texts of each label that are learnt from, about; chosen by a hash of the identifier.
TRAINING_DOCS = 2000
#: Texts at or above this score are toxic.
THRESHOLD = 0.3
#: Words that a worker remembers.
KNOWN_WORDS = 1_000_000

_START = 1
#: Letters that stand alone, four or more in a row: a word spelt out.
_SPELT = regex.compile(r"(?<!\S)\p{L}(?:[\s\p{P}]{1,3}\p{L}){3,}(?!\S)")
_NO_LETTER = regex.compile(r"\P{L}+")
_DRAWN = regex.compile(r"(.)\1{2,}")
#: Part of a word scored at once, so that a word of any length needs little memory.
STRETCH = 64


@lru_cache(maxsize=100_000)
def _code(char: str) -> int:
    """Number of a letter or digit; 0 for what can only be skipped."""
    return ord(char) + 1 if char.isalnum() else 0


def encode(word: str) -> tuple[int, ...]:
    """Numbers of a lower-case word's letters behind a mark of its start, without outer punctuation.

    Of a letter repeated more than twice, two stay.
    """
    word = _DRAWN.sub(r"\1\1", word)
    codes = [*map(_code, unicodedata.normalize("NFC", word))]
    inner = [i for i, c in enumerate(codes) if c]
    return (_START, *codes[inner[0]:inner[-1] + 1]) if inner else ()


@lru_cache(maxsize=512)
def _runs(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all runs in a word of ``n`` characters, and their weights; place ``n`` fills up short runs."""
    places = [(i, *rest) + (n,) * (max(RUNS) - k) for k in RUNS for i in range(n)
              for rest in combinations(range(i + 1, min(n, i + ROOM)), k - 1)]
    places = np.array(places, int).reshape(-1, max(RUNS))
    held = places < n
    return places, DECAY ** (np.where(held, places, 0).max(1) - places[:, 0] + 1.0 - held.sum(1))


def features(words: list[tuple[int, ...]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words of each length: their positions, the numbers of their runs, and the runs' weights.

    Weights have length 1 for each word. Run 0 stands for one that holds a
    character that can only be skipped.
    """
    by_length = defaultdict(list)
    for at, word in enumerate(words):
        by_length[len(word)].append(at)
    for n, ats in by_length.items():
        places, weights = _runs(n)
        size = max(1, 2_000_000 // max(1, len(places)))
        for start in range(0, len(ats) if len(places) else 0, size):
            part = np.array(ats[start:start + size])
            letters = np.array([(*words[at], _START) for at in part], np.uint32)
            runs, sound = np.zeros((len(part), len(places)), np.uint32), True
            for k in range(places.shape[1]):
                own = letters[:, places[:, k]]
                runs = (runs ^ own) * np.uint32(0x9E3779B1)
                runs ^= runs >> np.uint32(15)
                sound = sound & (own != 0)
            yield part, np.where(sound, runs % np.uint32(BUCKETS - 1) + np.uint32(1), 0), \
                weights / np.sqrt((weights ** 2).sum())


def values(words: list[tuple[int, ...]], table: np.ndarray) -> np.ndarray:
    """Weighted sum of what ``table`` says of each word's runs."""
    out = np.zeros(len(words))
    for ats, runs, weights in features(words):
        out[ats] = table[runs] @ weights
    return out


def spread(word: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one word and their summed weights."""
    for _, runs, weights in features([word]):
        own, place = np.unique(runs[0], return_inverse=True)
        total = np.bincount(place, weights)
        return own[own > 0], total[own > 0]
    return np.zeros(0, np.uint32), np.zeros(0)


def weigh(landmarks: list[tuple[int, ...]], alpha: Iterable[float]) -> np.ndarray:
    """What each run adds to a word's value, given the landmarks' weights."""
    table = np.zeros(BUCKETS)
    for word, a in zip(landmarks, alpha):
        runs, weights = spread(word)
        table[runs] += a * weights
    return table


def likeness(words: list[tuple[int, ...]], landmarks: list[tuple[int, ...]]) -> np.ndarray:
    """The kernel between words and landmarks."""
    parts = [spread(w) for w in landmarks]
    known = np.unique(np.concatenate([runs for runs, _ in parts]))
    held = np.zeros((len(known) + 1, len(landmarks)), np.float32)  # the last row is for all other runs
    for k, (runs, weights) in enumerate(parts):
        held[np.searchsorted(known, runs), k] = weights
    out = np.zeros((len(words), len(landmarks)))
    for ats, runs, weights in features(words):
        place = np.searchsorted(known, runs)
        place[known[np.minimum(place, len(known) - 1)] != runs] = len(known)
        for column, weight in zip(place.T, weights):
            some = column < len(known)
            out[ats[some]] += weight * held[column[some]]
    return out


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    inside = np.ones(len(y), bool)
    for _ in range(30):
        a = x[inside] * weight[inside, None]
        w = np.linalg.solve(PENALTY * np.eye(len(w)) + a.T @ x[inside], a.T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


class Words:
    """Distinct words of labelled texts, and which texts hold them."""

    def __init__(self, texts: Iterable[tuple[Iterable[str], int]]):
        number: dict[tuple[int, ...], int] = {}
        held, toxic = [], []
        for words, label in texts:
            own = {number.setdefault(part, len(number)) for w in words for part in stretches(encode(w))}
            if own:
                held.append(np.fromiter(own, int))
                toxic.append(label)
        self.words, self.toxic = list(number), np.array(toxic, bool)
        self.held = np.concatenate(held) if held else np.zeros(0, int)
        self.starts = np.cumsum([0, *map(len, held)])[:-1].astype(int)
        self.sizes = np.array([*map(len, held)], int)

    def speakers(self, scores: np.ndarray) -> np.ndarray:
        """The word of each text with the highest score."""
        of_text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.lexsort((self.held, -scores[self.held], of_text))
        return self.held[order[self.starts]]


def _first_guess(texts: Words) -> np.ndarray:
    """How much more often each word's runs occur in toxic texts than in clean ones."""
    owner = np.repeat(texts.toxic, texts.sizes)
    counts = [np.bincount(texts.held[owner == side], minlength=len(texts.words)) for side in (False, True)]
    clean, toxic = np.zeros((2, BUCKETS))
    for ats, runs, _ in features(texts.words):
        for table, count in ((clean, counts[0]), (toxic, counts[1])):
            table += np.bincount(runs.ravel(), np.repeat(count[ats], runs.shape[1]), BUCKETS)
    expected = clean * texts.sizes[texts.toxic].sum() / max(1, texts.sizes[~texts.toxic].sum())
    surprise = np.clip(np.log((toxic + 0.3) / (expected + 0.3)), -3, 6)
    surprise[0] = 0
    return values(texts.words, surprise)


def fit(texts: Words) -> dict | None:
    """Landmarks with their weights, and how to turn the highest value of a text into a probability.

    None if the texts don't show both labels.
    """
    if texts.toxic.all() or not texts.toxic.any():
        return None
    scores, draw = _first_guess(texts), np.random.default_rng(0)
    shown = texts.speakers(scores)
    plain = np.unique(draw.choice(texts.held[np.repeat(~texts.toxic, texts.sizes)], 3000))
    for _ in range(ROUNDS):
        # A toxic text whose worst word is like those of clean texts teaches nothing.
        usual = min(np.quantile(scores[shown[~texts.toxic]], USUAL), np.quantile(scores[shown[texts.toxic]], 0.5))
        clear = texts.toxic & (scores[shown] >= usual)
        (bad, n_bad), (good, n_good) = (np.unique(shown[side], return_counts=True) for side in (clear, ~texts.toxic))
        marks = [words[np.lexsort((words, -counts))][:LANDMARKS // 3] for words, counts in ((bad, n_bad), (good, n_good))]
        landmarks = [texts.words[i] for i in np.unique(np.concatenate([*marks, plain[:LANDMARKS // 3]]))]
        size, axes = np.linalg.eigh(likeness(landmarks, landmarks))
        root = axes[:, size > 1e-6] / np.sqrt(size[size > 1e-6])

        chosen = np.concatenate([bad, good, plain])
        y = np.where(np.arange(len(chosen)) < len(bad), 1.0, -1.0)
        weight = np.concatenate([n_bad / n_bad.sum(), n_good / n_good.sum(), np.full(len(plain), 1 / len(plain))]) * 100
        near = likeness([texts.words[i] for i in chosen], landmarks) @ root
        w = _separate(np.column_stack([near, np.ones(len(chosen))]), y, weight)
        alpha = root @ w[:-1]
        scores = values(texts.words, weigh(landmarks, alpha))
        shown = texts.speakers(scores)
    slope, start = _calibrate(scores[shown], texts.toxic)
    return {"landmarks": landmarks, "alpha": alpha.tolist(), "slope": slope, "start": start}


def _calibrate(value: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the labels, by Newton steps with a little shrinkage."""
    x, w = np.column_stack([value, np.ones(len(value))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * w)
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def stretches(codes: tuple[int, ...]) -> list[tuple[int, ...]]:
    """A word cut into overlapping parts of bounded length, so that every run lies whole in one."""
    return [codes[i:i + STRETCH] for i in range(0, max(1, len(codes) - ROOM + 1), STRETCH - ROOM + 1)] if codes else []


def words_of(text: str) -> set[str]:
    """Distinct lower-case words of a text, with words spelt out letter by letter put together."""
    text = text.lower()
    return {*text.split(), *(_NO_LETTER.sub("", m) for m in _SPELT.findall(text))}


class Scorer:
    """Scores whole texts; every word's value is remembered."""

    def __init__(self, model: dict):
        self.model = model
        self.table = weigh(model["landmarks"], model["alpha"])
        self.known: dict[str, float] = {}

    def __call__(self, texts: list[str]) -> list[float]:
        held = [words_of(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [w for w in set().union(*held) if w not in self.known]
        parts = [stretches(encode(w)) for w in new]
        found = iter(values([p for ps in parts for p in ps], self.table))
        self.known |= {w: max((next(found) for _ in ps), default=0.0) for w, ps in zip(new, parts)}
        return [self._probability(max(map(self.known.__getitem__, ws), default=0.0)) for ws in held]

    def _probability(self, value: float) -> float:
        odds = self.model["slope"] * value + self.model["start"]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          per_label: int = TRAINING_DOCS) -> dict | None:
    """A model from labelled texts or sentences; None if they don't show both labels.

    About ``per_label`` texts of each label are used, chosen by a hash of
    ``key``, so one task can hold what is learnt from. Rows without text or
    label are passed over.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = labels.groupBy("label").count()  # two rows
    lot = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.join(F.broadcast(counts), "label").where(lot * F.col("count") < per_label).select("key", "label")
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), "key")  # about twice per_label short rows, so the texts stay where they are

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "text", "label"])  # the same model however the rows arrive
        model = fit(Words((words_of(t), n) for t, n in zip(group["text"], group["label"])))
        return pd.DataFrame({"model": [json.dumps(model)]})

    rows = sample.select("key", "text", "label", F.lit(0).alias("all")).groupBy("all").applyInPandas(learn, "model string").collect()
    return json.loads(rows[0]["model"]) if rows else None


def predict(docs: DataFrame, model: dict | None, text: str = "text", score: str = "score",
            predicted: str = "predicted") -> DataFrame:
    """Add each whole text's probability of being toxic and the verdict, 1 from ``THRESHOLD`` on.

    A null or empty text, or one without a word of four letters, scores as one
    with nothing like an insult; without a model all score 0. Columns that bear
    the new names already are replaced. Texts are scored where they lie.
    """
    kept = docs.drop(score, predicted)
    schema = StructType([*kept.schema, StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model) if model else lambda texts: [0.0] * len(texts)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = scorer([t or "" for t in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())],
                                                 names=[*part.schema.names, score])

    return kept.mapInArrow(run, schema).withColumn(predicted, (F.col(score) >= THRESHOLD).cast("int"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document by a model trained on three quarters of the labels."""
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    model = train(docs, labels.where(~held_out()))
    return predict(rows, model).drop("text")
