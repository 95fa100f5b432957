"""Packing tokenised documents into training sequences by reciprocal classes.

A document's tokens are cut into pieces whose lengths are whole fractions of
the sequence: as many full sequences as fit, then the largest ``capacity // k``
that fits what remains, and so on; the remainder shrinks so fast that three or
four pieces do. Class ``k`` always puts ``k`` pieces into a sequence, so a
worker fills its sequences from a counter per class, without looking at other
documents or other workers. What is left in a worker's open sequences at the
end is joined and cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.llm.vocab import Memo, byte_alphabet, tokenizer_file

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: The split pattern of the byte-level vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
CAPACITY = 1024
END_ID = 0

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class ByteEncoder:
    """Whole texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {c: b for b, c in byte_alphabet().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, s)): i for s, i in spec["model"]["vocab"].items()
                 if s not in special}
        self.coder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens=special)
        self.special = tuple(special)
        self.words = Memo(self._encode)

    def _encode(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.coder.encode(text, allowed_special="all"), "<u4").tobytes()
        words = text.split(" ")
        # A token never spans a single space between two other characters except
        # as the first character of the next word, so such words stand alone.
        if any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return self._encode(text)
        first, *rest = words
        return self.words[first] + b"".join(map(self.words.__getitem__, [" " + w for w in rest]))


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    """One encoder, with its cache, for each worker and vocabulary."""
    return ByteEncoder(path)


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths of a document's pieces, each with the number that fill one sequence."""
    while tokens:
        share = -(-capacity // tokens)  # the fewest equal parts no longer than what is left
        length = capacity // share
        yield length, share
        tokens -= length


class Packer:
    """The open sequences of one worker: at most one for each class, plus the last ones."""

    def __init__(self, worker: int, capacity: int):
        self.capacity, self.next_id = capacity, worker << 36
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Pieces of sequences that this document completes."""
        total, start = len(ids) // 4, 0
        for length, share in cut(total, self.capacity):
            pieces = self.open.setdefault(length, [])
            pieces.append((doc_id, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(pieces) == share:
                yield from self._close(self.open.pop(length))

    def finish(self) -> Iterator[tuple]:
        """What the open sequences hold, cut into lengths that need no padding."""
        rest = [p for pieces in self.open.values() for p in pieces]
        left = sum(len(ids) // 4 for _, _, ids, _ in rest)
        room, taken = 0, []
        for doc_id, start, ids, total in rest:
            while ids:
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1))
                    left -= room
                part, ids = ids[:4 * room], ids[4 * room:]
                taken.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    yield from self._close(taken)
                    taken = []
        self.open = {}


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID,
                   folder: str | None = None) -> DataFrame:
    """Tokenise whole texts and pack every token into sequences of at most ``capacity``.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Each document ends with ``end_id``, so a
    null or empty text is that one token. Repeated rows are packed as often as
    they occur. Each task packs its own rows, so a task run again after a loss
    writes a whole, consistent set of sequences.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(tokenizer_file(BYTE_VOCABULARY, folder))
        packer = Packer(TaskContext.get().partitionId(), capacity)
        rows: list[tuple] = []
        for batch in batches:
            for key, body in zip(batch.column(0), batch.column(1)):
                rows += packer.add(key.as_py(), coder.encode(body.as_py() or "") + end)
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        rows += packer.finish()
        if rows:
            yield batch_of(rows)

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The packed pieces with a checksum in place of the ids."""
    return pack_documents(docs, folder=folder).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
