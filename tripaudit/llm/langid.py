"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. The probability of a word is the sum over every way to cut it into
pieces, which a forward pass gives in one sweep, so no tokenizer's choice of
cuts can mislead it. Training is expectation maximisation over the same sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripaudit.llm.vocab import tokenizer_file

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Training documents for each language, about; more change the result little.
TRAINING_DOCS = 1000
#: Longer words are not learnt from; they are scored like all others.
LONGEST_LEARNT = 40
#: Letters of a word looked up at once; sums are carried from one stretch to the next.
STRETCH = 4096
#: Words that a worker remembers.
KNOWN_WORDS = 1_000_000
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_NONE, _UNKNOWN = 0, 1


class Pieces:
    """Finds all substrings of many words in the vocabulary at once, by their hashes.

    The vocabulary is an open-addressing table of 64-bit hashes. Piece 0 stands
    for none, 1 for a letter that the vocabulary lacks.
    """

    STEP, SLOTS = np.uint64(0x5851F42D4C957F2D), 1 << 18

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        strings = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        kept = sorted(s for s in strings if s == "▁" or _LETTERS.fullmatch(s.removeprefix("▁")))
        self.longest = max(map(len, kept))
        self.size = len(kept) + 2
        self.keys, self.ids = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)
        for i, piece in enumerate(kept, 2):
            key = self._hashes(np.array([[*map(ord, piece)]], np.uint64), len(piece))[-1][0, 0]
            slot = int(key >> np.uint64(46))
            while self.ids[slot]:
                slot = (slot + 1) % self.SLOTS
            self.keys[slot], self.ids[slot] = key, i

    def _hashes(self, letters: np.ndarray, longest: int) -> list[np.ndarray]:
        """Hashes of the substrings of each length, by row and start."""
        total, out = np.zeros_like(letters), []
        for k in range(1, longest + 1):
            total = (total[:, :letters.shape[1] - k + 1] + letters[:, k - 1:]) * self.STEP
            out.append((total ^ (total >> np.uint64(32))) * self.STEP)
        return out

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> np.uint64(46)).astype(np.int64)
        found = np.where(self.keys[slots] == keys, self.ids[slots], _NONE)
        rest = np.nonzero((found == _NONE) & (self.ids[slots] != _NONE))
        while len(rest[0]):  # the slot holds another piece: look at the next one
            slots[rest] = (slots[rest] + 1) % self.SLOTS
            here = slots[rest]
            hit = self.keys[here] == keys[rest]
            found[rest] = np.where(hit, self.ids[here], _NONE)
            more = ~hit & (self.ids[here] != _NONE)
            rest = tuple(r[more] for r in rest)
        return found

    def _grid(self, words: list[str]) -> np.ndarray:
        """The piece at each start and length, for words of one length."""
        text = "".join(words).encode("utf-32-le", "surrogatepass")
        letters = np.frombuffer(text, "<u4").reshape(len(words), -1).astype(np.uint64)
        n = letters.shape[1]
        grid = np.zeros((len(words), n, self.longest), np.int32)
        for k, keys in enumerate(self._hashes(letters, min(self.longest, n))):
            grid[:, :n - k, k] = self._find(keys)
        grid[:, :, 0] = np.maximum(grid[:, :, 0], _UNKNOWN)
        return grid

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
        """For words of each length: their positions, and their grids stretch by stretch."""
        by_length = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word)].append(at)
        for n, ats in by_length.items():
            for first in range(0, len(ats), max(1, 2_000_000 // (n * self.longest))):
                part = ats[first:first + max(1, 2_000_000 // (n * self.longest))]
                yield np.array(part), (
                    self._grid([words[at][i:i + STRETCH + self.longest - 1] for at in part])[:, :STRETCH]
                    for i in range(0, n, STRETCH))


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    """One table for each worker and vocabulary."""
    return Pieces(path)


def words_of(text: str) -> list[str]:
    """Lower-case words of a text, each with the mark of a word's start."""
    return ["▁" + w for w in _WORD.findall(text.lower())]


def log_likelihoods(words: list[str], pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations.

    From each letter on, what reaches it is passed to the ends of all pieces
    that start there. The sums are scaled on the way, so no word is too long.
    """
    out = np.zeros((len(words), table.shape[1]))
    for ats, grids in pieces.lattices(words):
        carried = np.zeros((len(ats), pieces.longest, table.shape[1]))
        carried[:, 0] = 1
        scale, left = np.zeros((len(ats), table.shape[1])), len(words[ats[0]])
        for grid in grids:
            n = grid.shape[1]
            reach = np.concatenate([carried, np.zeros((len(ats), n, table.shape[1]))], axis=1)
            for start in range(n):
                k = min(pieces.longest, left)  # no piece goes beyond the word
                reach[:, start + 1:start + 1 + k] += reach[:, start:start + 1] * table[grid[:, start, :k]]
                left -= 1
                if start % 16 == 15:
                    most = reach[:, start + 1:start + 1 + pieces.longest].max(1)
                    reach[:, start + 1:start + 1 + pieces.longest] /= most[:, None]
                    scale += np.log(most)
            carried = reach[:, n:]
        out[ats] = np.log(carried[:, 0]) + scale
    return out


def _forward(grid: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations of each prefix."""
    n, longest = grid.shape[1:]
    sums = [np.ones((len(grid), table.shape[1]))]
    for end in range(1, n + 1):
        sums.append(sum(sums[end - k] * table[grid[:, end - k, k - 1]]
                        for k in range(1, min(longest, end) + 1)))
    return sums


def fit_pieces(texts: Iterator[str], pieces: Pieces, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation."""
    counts = Counter(w for t in texts for w in words_of(t) if len(w) <= LONGEST_LEARNT)
    words, weight = list(counts), np.array(list(counts.values()), float)
    size = pieces.size
    table = np.full((size, 1), 1 / size)
    lattices = [(ats, grid) for ats, grids in pieces.lattices(words) for grid in grids]
    for _ in range(rounds):
        table[_NONE] = 0
        expected = np.full(size, 0.01)
        for ats, grid in lattices:
            n, longest = grid.shape[1:]
            before = _forward(grid, table)
            after = [np.ones((len(grid), 1))]  # of each suffix, from the end
            for start in range(n - 1, -1, -1):
                ways = [(k, table[grid[:, start, k - 1]] * after[n - start - k])
                        for k in range(1, min(longest, n - start) + 1)]
                for k, way in ways:
                    share = before[start] * way / before[n]
                    expected += np.bincount(grid[:, start, k - 1], share[:, 0] * weight[ats], size)
                after.append(sum(way for _, way in ways))
        table = (expected / expected.sum())[:, None]
    table[_NONE] = 0
    return table[:, 0]


def train(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
          per_language: int = TRAINING_DOCS, folder: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities of each language in ``docs``.

    About ``per_language`` documents of each, chosen by a hash of ``key``, are
    used; languages are trained side by side. Rows without language or text
    are passed over.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(lang).count()
    lot = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    sample = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), lot.alias("lot")) \
        .join(F.broadcast(counts.select(F.col(lang).alias("lang"), "count")), "lang") \
        .where(F.col("lot") * F.col("count") < per_language)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        pieces = _pieces(tokenizer_file(PIECE_VOCABULARY, folder))
        return pd.DataFrame({"lang": group["lang"].iloc[:1],
                             "table": [fit_pieces(group["text"], pieces).tolist()]})

    rows = sample.select("lang", "text").groupBy("lang") \
        .applyInPandas(fit, "lang string, table array<double>").collect()
    return {r["lang"]: np.array(r["table"]) for r in sorted(rows, key=lambda r: r["lang"])}


class Scorer:
    """Log-likelihoods of whole texts, with every word's scores remembered."""

    def __init__(self, model: dict[str, np.ndarray], path: str):
        self.languages, self.pieces = list(model), _pieces(path)
        self.table = np.stack(list(model.values()), 1)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 1))

    def learn(self, runs: list[str]) -> None:
        """Score runs not met before; the last column counts their words."""
        words, owner = [], []
        for at, run in enumerate(runs):
            found = words_of(run)
            words += found
            owner += [at] * len(found)
        new = np.zeros((len(runs), len(self.languages) + 1))
        if words:
            by_word = np.column_stack([log_likelihoods(words, self.pieces, self.table),
                                       np.ones(len(words))])
            for c in range(new.shape[1]):
                new[:, c] = np.bincount(owner, by_word[:, c], len(runs))
        self.rows |= {run: len(self.rows) + i for i, run in enumerate(runs)}
        self.scores = np.concatenate([self.scores, new])

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        self.learn([r for r in dict.fromkeys(r for runs in split for r in runs)
                    if r not in self.rows])
        out = []
        for runs in split:
            *total, words = self.scores[[*map(self.rows.__getitem__, runs)]].sum(0)
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            odds = np.exp(np.array(total) - max(total))
            out.append((self.languages[int(odds.argmax())], float(odds.max() / odds.sum())))
        return out


def predict(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text",
            folder: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those known.

    Every whole text is scored where it lies, without a shuffle. A text that is
    null or has no letter, or any text if no language is known, is ``und`` with
    score 0. Equal scores go to the language first in alphabetical order.
    """
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model, tokenizer_file(PIECE_VOCABULARY, folder)) if model else None
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(at).to_pylist()]
                found = scorer(texts) if scorer else [(UNDETERMINED, 0.0)] * len(texts)
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=[*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(score, schema)


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of them."""
    docs = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train(docs.where(~F.col("held_out")), folder=folder)
    return predict(docs.drop("lang"), model, folder=folder).drop("text")


def keep_identified(docs: DataFrame, least_score: float = 0.5, folder: str | None = None,
                    model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """The documents whose language can be told; all columns stay as they are.

    Without a ``model`` from ``train``, one is trained on the labels in
    ``docs``. If there are none either, no language is known, and every text
    that has a letter is kept.
    """
    model = train(docs, folder=folder) if model is None else model
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The row travels as one column, so that no name of its own can clash with the prediction's.
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return predict(rows, model, folder=folder).where(F.col("score") >= least_score).select("row.*")
