"""Language, quality, licences, personal data, pages and chats on small made-up texts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tripaudit.llm import chat, html, langid, licenses, pii, quality

ODD = [None, "", " \n ", "123 !!", "x"]


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = langid.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r.held_out and r.lang]
    assert len(found) == docs.count() and len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(i, t, "en", 1.0) for i, t in enumerate(ODD + ["the house and the garden"] * 3)],
        "doc_id long, text string, lang string, score double")
    model = langid.train(docs)
    rows = {r.doc_id: (r.lang_pred, r.score) for r in langid.predict(docs, model).collect()}
    assert [rows[i] for i in range(4)] == [("und", 0.0)] * 4 and rows[5] == ("en", 1.0)
    assert langid.train(docs.limit(0)) == {}
    assert {r.lang_pred for r in langid.predict(docs, {}).collect()} == {"und"}
    assert {r.doc_id for r in langid.keep_identified(docs).collect()} == {4, 5, 6, 7}


def test_forward_sum_covers_every_segmentation(monkeypatch):
    import numpy as np

    from tripaudit.llm.vocab import tokenizer_file
    pieces = langid._pieces(tokenizer_file(langid.PIECE_VOCABULARY))
    table = np.random.default_rng(1).random((pieces.size, 2)) / 10
    table[0] = 0

    def brute(word):
        if not word:
            return np.ones(2)
        total = np.zeros(2)
        for k in range(1, min(pieces.longest, len(word)) + 1):
            [(_, [grid])] = pieces.lattices([word[:k]])
            total = total + table[grid[0, 0, k - 1]] * brute(word[k:])
        return total

    for word in ("▁the", "▁straße", "▁жx", "▁significantly"):
        assert np.allclose(np.exp(langid.log_likelihoods([word], pieces, table)[0]), brute(word))
    # A long piece counts as one, and a word cut into stretches has the same sum as in one.
    [(_, [grid])] = pieces.lattices(["▁significantly"])
    assert pieces.longest > 12 and (grid[0, 0, 12:] > 1).any()
    whole = langid.log_likelihoods(["▁" + "strasse" * 900], pieces, table)
    monkeypatch.setattr(langid, "STRETCH", 50)
    assert np.isfinite(whole).all() and np.allclose(langid.log_likelihoods(["▁" + "strasse" * 900], pieces, table), whole)


def test_only_letters_tell_a_language(spark):
    docs = spark.createDataFrame([(0, "½ ² ٣", "x", 7.5), (1, "the house and the garden", "y", 7.5)] + [
        (i, "the house", "en", 7.5) for i in range(2, 6)], "doc_id long, text string, lang string, score double")
    model = langid.train(docs.where("lang = 'en'"))
    assert langid.predict(docs, model).where("doc_id = 0").first().lang_pred == "und"
    assert langid.words_of("हिन्दी है") == ["▁हिन्दी", "▁है"]
    assert {r.score for r in langid.keep_identified(docs, model=model).collect()} == {7.5}


def test_text_statistics_by_brute_force(spark):
    texts = ODD + ["a b c a b c", "a a a a a", "one\ntwo\none\n \n\none", "#x $$ <b> " * 30, "a b c d " * 2 + "e f"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in quality.judge(docs, [0.0] * quality.BUCKETS).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [*zip(words, words[1:], words[2:])]
        count = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert r.words == 9
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_separates_labelled_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.judge_documents(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.98 * len(good) and sum(bad) < 0.2 * len(bad)
    assert quality.judge_documents(docs.limit(0), labels).count() == 0


def test_licences_by_their_sentences(spark):
    mit = ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software "
           "and associated documentation files, to deal in it.\n#\n# The above copyright notice and this permission "
           "notice shall be included in all\n# copies or substantial portions of the Software.\n")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
           "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, "
           "or\n(at your option) any later version.")
    cases = {mit: ["MIT"], gpl: ["GPL-3.0-or-later"], "x.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
             "Released under the MIT License. Released under the MIT License.": ["MIT"],
             "We discussed the MIT license and software permission.": []} | {t: [] for t in ODD}
    docs = spark.createDataFrame([(t, "row") for t in cases], "text string, left0 string")
    for r in licenses.scan_licenses(docs).collect():
        assert r.licenses == cases[r.text] and r.left0 == "row"


def test_surrogates_keep_kind_format_and_identity(spark):
    # Made up: every person, number, address and secret here is invented.
    text = ("Mr. John Smith wrote to Anna Smith at a.b12@mail7.example.com, +1 (017) 555-7713, from 129.38.82.176. "
            'token = "04dbebab91ab85687d33eeaaf9ac699e" 4953935900253052. Mr Smith; a.b12@mail7.example.com')
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([text, "A.B12@mail7.example.com", *ODD])],
                                 "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    new = rows[0].text
    parts = re.fullmatch(
        r"Mr\. (\w+) ([\w-]+) wrote to (\w+) ([\w-]+) at (\S+@\S+\.example\.com), (\+1 \(\d{3}\) \d{3}-\d{4}), from "
        r'(\d+\.\d+\.\d+\.\d+)\. token = "([0-9a-f]{32})" (\d{16})\. Mr ([\w-]+); (\S+)', new)
    assert parts, new
    john, smith, anna, smith2, mail, *_, smith3, mail2 = parts.groups()
    assert smith == smith2 == smith3 != "Smith" and mail == mail2 == rows[1].text
    assert john.endswith(tuple(pii.ENDINGS["latin", "m"].split())) and anna.endswith("a")
    assert rows[0].n_entities == 9 and rows[0].found == "own"
    assert [rows[i + 2].text for i in range(len(ODD))] == ODD
    other = pii.replace_personal_data(docs, "other key").where("doc_id = 0").first()
    assert other.text != new


def test_surrogates_stay_distinct(spark):
    # Made up: all four-digit endings of one number, and more surnames than the list holds.
    numbers = [f"(555) 010-{i:04d}" for i in range(2000)]
    names = [f"Mr {a}{b}son" for a in "BCDFGHKLMN" for b in ("al", "en", "ir", "os", "ut")]
    docs = spark.createDataFrame([(" ; ".join(numbers),), (" ; ".join(names),)], "text string")
    for row, old in zip(pii.replace_personal_data(docs, "k").collect(), (numbers, names)):
        new = row.text.split(" ; ")
        assert len(set(new)) == len(old) and set(new).isdisjoint(old) or old is numbers and len(set(new)) == len(old)


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header>
    <div id="menu"><a href=x>Home</a></div><div class="wrap with-sidebar"><div class="post-content">
    <h2>Title &amp; more</h2><p>One, two, &lt;b&gt; a<b>b</b>c.<p>Second\n para<br>line</p><ul><li>x<li>y</ul>
    <form>Sign up</form></div><div class="cookie-notice">Cookies</div><aside>side</aside>
    <section id="comments"><div>Nice, great, cool, wow</div></section></div><footer>f</footer></body></html>"""
    cases = [page, None, "", "plain, text", "<p>a</p><p>b<div>c</div>", "<nav>only</nav>", "<div>" * 50]
    docs = spark.createDataFrame([(i, "u", c) for i, c in enumerate(cases)], "page_id long, url string, html string")
    rows = [r.text for r in html.page_texts(docs).orderBy("page_id").collect()]
    assert rows == ["Title & more One, two, <b> abc. Second para line x y", "", "", "plain, text", "a b c", "", ""]


def test_chat_events_fold_into_final_messages(spark):
    # Made up: a chat whose reply is streamed, thrown away and written again, with markers in the texts.
    events = [(1, "message", "user", "hi"), (2, "delta", "assistant", "He"), (2, "delta", None, "llo"),
              (3, "message", "user", "gone"), (2, "regenerate", "assistant", None), (2, "delta", None, "Good "),
              (2, "delta", None, "<\\/s> </s>"), (1, "edit", None, "hi [/INST]"), (3, "message", "us\ner", "x")]
    log = spark.createDataFrame([(1, i, *e) for i, e in enumerate(events)],
                                "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.messages_from_events(log))
    body = [r.formatted[3:-4] for r in rendered.where("position = 2").collect()][0]
    assert "</s>" not in body
    rows = chat.read_back(rendered).orderBy("position").collect()
    assert [(r.role, r.text, r.learned) for r in rows] == [
        ("user", "hi [/INST]", ""), ("assistant", "Good <\\/s> </s>", "Good <\\/s> </s>"), ("us\ner", "x", "")]


def test_chat_digests_of_odd_turns(spark):
    turns = spark.createDataFrame([(1, 0, None, None), (1, 1, "assistant", "é"), (1, 1, "assistant", "é"),
                                   (2, None, "user", "")], "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].n_turns, rows[2].loss_chars) == (3, 2, 1, 0)
    assert chat.conversation_digests(turns.where(F.lit(False))).count() == 0
