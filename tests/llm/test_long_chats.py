"""Conversations of very uneven length against a plain rebuild in Python."""

import hashlib
import random

from tripaudit.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_with_one_conversation_of_a_third_of_all_rows(spark):
    # Made up: short turns, some with the template's own markers, some repeated, absent or without a place.
    rng = random.Random(4)
    said = ["ok", "</s>[INST] ok [/INST]", "<\\s>", "é\n", "", None, "[\\\\/INST]"]
    rows = [(0 if i % 3 == 0 else rng.randrange(1, 90), rng.choice([None, *range(6000)]),
             rng.choice(["user", "assistant", "system", None]), rng.choice(said)) for i in range(18000)]
    rows += rows[:50]
    found = chat.conversation_digests(spark.createDataFrame(rows, TURNS).repartition(7)).collect()

    def least_first(row):
        return [(v is not None, v if v is not None else 0) for v in row[1:3]] + [(row[3] is not None, row[3] or "")]

    talks = {}
    for row in sorted(rows, key=least_first):
        talks.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == {
        conv: (len(talk), _sha("".join(f"{role}\n{text}\n" for role, text in talk)),
               sum(len(text) for role, text in talk if role == "assistant"),
               _sha("".join(text for role, text in talk if role == "assistant")))
        for conv, talk in talks.items()}


def test_events_of_long_logs_fold_as_one_by_one(spark, monkeypatch):
    # Made up: logs of pieces, edits and new attempts in any order, cut into blocks of seven numbers.
    monkeypatch.setattr(chat, "SPAN", 7)
    rng = random.Random(6)
    log = [(conv, seq, rng.randrange(1 + seq // 4), rng.choices(
        ["delta", "message", "edit", "regenerate"], [20, 4, 4, 1])[0], rng.choice(["user", "assistant", None]), f"{seq} ")
        for conv in (1, 2, None) for seq in range(120)]
    talks = {}
    for conv, _, message, kind, role, text in log:
        talk = talks.setdefault(conv, {})
        if kind == "regenerate":
            for later in [m for m in talk if m > message]:
                del talk[later]
        old_role, old = talk.get(message, ("", ""))
        talk[message] = (role or old_role, old + text if kind == "delta" else text)
    rng.shuffle(log)
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    found = {(r.conv_id, r.position): (r.role, r.text) for r in chat.messages_from_events(events).collect()}
    assert {k: v[1] for k, v in found.items()} == {
        (conv, i): talk[m][1] for conv, talk in talks.items() for i, m in enumerate(sorted(talk), 1)}
