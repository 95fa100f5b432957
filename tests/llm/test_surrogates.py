"""Surrogates over many documents, with check digits, in very long texts. All people and numbers are made up."""

import re

import pytest

from tripaudit.llm import pii


def _replaced(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r.text for r in pii.replace_personal_data(docs, "key").orderBy("id").collect()]


def test_one_surrogate_for_each_name_in_all_documents(spark):
    parts = ("Al Be Cor Dun Em Fal Gor Har Is Jor Kel Lom Mar Nor Os Pel Quin Ros Sel Tor".split(),
             "a be co di fo ga he ki lo mu".split(), "ler man son ton wick".split())
    names = [a + b + c for a in parts[0] for b in parts[1] for c in parts[2]]
    texts = [f"Mr {a} saw Mrs {b} and Dr {a}." for a, b in zip(names, names[7:] + names[:7])]
    mapping = {}
    for old, new in zip(texts, _replaced(spark, texts)):
        olds, news = (re.fullmatch(r"Mr (\w+) saw Mrs (\w+) and Dr (\w+)\.", t).groups() for t in (old, new))
        for a, b in zip(olds, news):
            assert mapping.setdefault(a, b) == b
    assert len(mapping) == len(set(mapping.values())) == 1000 and not set(mapping) & set(mapping.values())


@pytest.mark.parametrize("text, kept", [
    ("Dr. McDonald came.", r"Dr\. [A-Z][a-z]+ came\."), ("Dr. O'Brien's", r"Dr\. [A-Z][a-z]+'s"),
    ("John F. Kennedy", r"[A-Z][a-z]+ F\. [A-Z][a-z]+"), ("JOHN SMITH", r"[A-Z]+ [A-Z]+"),
    ("Mr. van Dyke", r"Mr\. van [A-Z][a-z]+"), ("call 020 7946 0018", r"call \d{3} \d{4} \d{4}"),
    ("from 2001:db8::ff00:42 on", r"from [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{2} on")])
def test_whole_names_and_numbers_are_replaced(spark, text, kept):
    [new] = _replaced(spark, [text])
    assert re.fullmatch(kept, new), new
    assert not set(re.findall(r"[A-Z][A-Za-z']{3,}|[0-9a-f]{4,}", text)) & set(re.findall(r"[A-Za-z']{3,}|[0-9a-f]{4,}", new))


def test_places_and_plain_text_stay(spark):
    texts = ["Victoria Station and Virginia Beach", "std::vector at 12:30:45", "Mark my words, Will you?"]
    assert _replaced(spark, texts) == texts


def _luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(digits)) % 10


def _mod97(account):
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def test_check_digits_stay_right_or_wrong(spark):
    cards = ["4111111111111111", "4111111111111112", "5500 0000 0000 0004", "4222222222222"]
    accounts = ["GB82 WEST 1234 5698 7654 32"[:24], "DE89370400440532013000"[:20], "GB82WEST12345698765432"[:20]]
    for old, new in zip(cards + accounts, _replaced(spark, cards + accounts)):
        check = _luhn if old in cards else _mod97
        plain = [t.replace(" ", "") if old in cards else t for t in (old, new)]
        assert check(plain[0]) == check(plain[1]) and plain[0] != plain[1] and len(old) == len(new), (old, new)


def test_texts_of_a_megabyte_are_read(spark):
    parts = ["a@b", ".c", "@", "Mr. ", "Mr Smith ", "Mr. A-B-", "O'", "van ", "1", "12 ", "1.", "ab:", "f0::", "AB12 CDEF ", "+1 234 ",
             "token=", "x.y@", "John ", "́", "-1-", "(555) "]
    texts = [("a@b" if p == ".c" else "Mr A" if p in ("O'", "-B") else "") + p * (1_000_000 // len(p)) for p in parts]
    found = _replaced(spark, texts)
    assert len(found) == len(texts) and None not in found
