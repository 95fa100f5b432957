"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word's symbols form a doubly linked list. A priority queue holds the merge
rank of every neighbouring pair; the best is taken until none is left, and
entries whose symbols have changed since are skipped. That costs O(n log n)
for a word of n symbols, so a text without a single space is no trap.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tripaudit.llm.vocab import Memo, byte_alphabet, tokenizer_file

WORD_VOCABULARY = "word_bpe_49k.json"
#: Letters and digits of Unicode 16 that Python's tables may not know yet.
NEWER = ("1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B "
         "1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA "
         "16100-1611D 16130-16139 16D40-16D6C 16D70-16D79 18CFF-18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA")
_NEWER = {cp for first, last in (r.split("-") for r in NEWER.split()) for cp in range(int(first, 16), int(last, 16) + 1)}
#: Capitals that are as new, with their small letters.
_SMALL = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
          0xA7DC: 0x19B} | {cp: cp + 0x20 for cp in range(0x10D50, 0x10D66)} | {
              cp: cp + 0x1B for cp in range(0x16EA0, 0x16EB9)}


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge neighbours by ascending rank, leftmost first among equals."""
    n, rank = len(symbols), ranks.get
    queue = [r << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:]))
             if (r := rank(pair)) is not None]
    if not queue:
        return symbols
    heapify(queue)
    symbols, after, before = symbols[:], list(range(1, n + 1)), list(range(-1, n - 1))
    while queue:
        entry = heappop(queue)
        i = entry & 0xFFFFFFFF
        j = after[i]
        if j >= n or rank((symbols[i], symbols[j])) != entry >> 32:
            continue  # one of the two has been merged since this entry was queued
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = ""
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := rank((merged, symbols[k]))) is not None:
                heappush(queue, r << 32 | i)
        h = before[i]
        if h >= 0 and (r := rank((symbols[h], merged))) is not None:
            heappush(queue, r << 32 | h)
    return [s for s in symbols if s]


class WordEncoder:
    """Lower-casing word-level encoder read from a tokenizer's JSON file.

    The file supplies the split pattern, the vocabulary, the ordered merges,
    the end-of-word suffix and the special tokens; white space is dropped.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.cut = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.alphabet = byte_alphabet()
        self.word_ids = Memo(self._encode_word, 500_000)
        self.run_ids = Memo(self._encode_run)

    def _encode_word(self, word: str) -> list[int]:
        symbols = [*map(self.alphabet.__getitem__, word.encode())]
        symbols[-1] += self.suffix
        return [*map(self.ids.__getitem__, merge_symbols(symbols, self.ranks))]

    def _encode_run(self, run: str) -> list[int]:
        """Ids of a stretch without spaces."""
        if run.isascii():
            words = self.words.findall(run.lower())
        else:
            run = "".join(c.lower() for c in unicodedata.normalize("NFC", run))
            if max(run) > "\u1c88":
                run = run.translate(_SMALL)
            # Code points that Unicode has not assigned count as neither letters nor digits.
            known = "".join("\ue000" if unicodedata.category(c) == "Cn" and ord(c) not in _NEWER else c for c in run)
            words = [run[m.start():m.end()] for m in self.words.finditer(known)]
        return [i for word in words for i in self.word_ids[word]]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.cut.split(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
            else:
                for ids in map(self.run_ids.__getitem__, part.replace("\n", " ").split(" ")):
                    out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by spaces as this vocabulary has no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    """One encoder, with its cache, for each worker and vocabulary."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", decoded: str = "decoded",
                 folder: str | None = None) -> DataFrame:
    """Add the token ids of each whole text and the string they decode to.

    A null or empty text has no ids and decodes to the empty string. Columns
    that already bear the names ``ids`` or ``decoded`` are replaced. Rows are
    independent: nothing is shuffled, and a lost task is simply run again.
    """
    kept = docs.drop(ids, decoded)
    schema = StructType([*kept.schema, StructField(ids, ArrayType(IntegerType())),
                         StructField(decoded, StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(tokenizer_file(WORD_VOCABULARY, folder))
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for start in range(0, len(batch), 256):  # ids take several times the text's room
                part = batch.slice(start, 256)
                found = [coder.encode(t.as_py() or "") for t in part.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.list_(pa.int32())),
                     pa.array(map(coder.decode, found), pa.string())],
                    names=[*part.schema.names, ids, decoded])

    return kept.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each document: number of tokens, digest of the ids and of the decoded text."""
    coded = encode_texts(docs.select("doc_id", "text"), folder=folder)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
