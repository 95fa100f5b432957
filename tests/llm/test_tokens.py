"""Encoding and packing against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripaudit.llm import bpe, packing
from tripaudit.llm.vocab import Memo, tokenizer_file

ODD = [None, "", " ", "a", "Hello, Wörld's  <|endoftext|> 12 don't", "日本 \x00 ΑΣ İ ", "ab" * 3000,
       "  two  spaces \n\n lines\t"]


def _texts():
    rng = random.Random(5)
    pool = [*map(chr, range(0x20, 0x250)), *" \n\t" * 40, "<|endoftext|>", "'s", " word"]
    return ODD + ["".join(rng.choices(pool, k=rng.randint(0, 20))) for _ in range(800)]


def test_encode_and_decode_like_the_library(spark):
    reference = Tokenizer.from_file(tokenizer_file(bpe.WORD_VOCABULARY))
    docs = spark.createDataFrame([*enumerate(_texts())], "ids long, text string").withColumnRenamed("ids", "n")
    for row in bpe.encode_texts(docs).collect():
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == reference.decode(expected, skip_special_tokens=False)
    assert bpe.token_digests(docs.withColumnRenamed("n", "doc_id").limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    reference = Tokenizer.from_file(tokenizer_file(packing.BYTE_VOCABULARY))
    texts = _texts() + ["many words " * n for n in (10, 100, 511, 512, 3000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert found[i] == reference.encode(text or "", add_special_tokens=False).ids + [0]
    padding = total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
        total += end
        padding += 0 if end & (end - 1) == 0 else packing.CAPACITY - end
    assert padding < 0.01 * total
    assert packing.pack_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, capacity=1000)


def test_cut_gives_whole_fractions():
    for tokens in (1, 2, 700, 1023, 1024, 5000):
        parts = [*packing.cut(tokens, 1024)]
        assert sum(length for length, _ in parts) == tokens
        assert all(length * share <= 1024 < (length + 1) * share or length == 1024 // share for length, share in parts)


def test_memo_forgets_at_its_limit():
    memo = Memo(lambda k: k * 2, 3)
    assert [memo[i] for i in (1, 2, 3, 4, 1)] == [2, 4, 6, 8, 2] and len(memo) <= 3
