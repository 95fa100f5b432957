"""Chat conversations rebuilt from event logs and rendered with a loss mask.

A chat service logs what happened, not what was said in the end: replies are
streamed in pieces, edited, and thrown away for another attempt. Events are
brought together by conversation, ordered by sequence number and folded into
the final messages; these are rendered one row per message, so a conversation
of any length needs no cell of its own size. The rows of a conversation, in
order, are its training text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.session import shared_dir

#: A conversation is ordered in blocks of so many sequence or message numbers, each a task's work of its own.
SPAN = 4096

#: Control strings around what the model reads and around what it learns to write.
PROMPT, REPLY = ("[INST]", "[/INST]"), ("<s>", "</s>")
_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, one more where there are some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _place(number: str) -> Column:
    """The block of a conversation that holds this number; rows without one come first."""
    block = F.coalesce(F.floor(F.col(number) / SPAN), F.lit(-2 ** 62))
    return F.struct("conv_id", block.alias("block"))


def _carry(rows: DataFrame, own: Column, total: Column, order: Column) -> DataFrame:
    """Add ``carried``: ``total`` over what ``own`` gives for each block that comes first by ``order``.

    Only one value a block meets in a conversation's task, never its rows.
    """
    passed = Window.partitionBy("place.conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("place").agg(own.alias("own")).select("place", total.over(passed).alias("carried"))
    return rows.join(blocks, "place")


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows of each conversation from 1; ``place`` tells their blocks, which are in order."""
    inside = F.row_number().over(Window.partitionBy("place").orderBy(*order))
    return _carry(rows, F.count("*"), F.sum("own"), F.col("place.block")) \
        .withColumn(name, F.coalesce("carried", F.lit(0)) + inside).drop("carried", "place")


def messages_from_events(events: DataFrame) -> DataFrame:
    """Fold an event log into the final messages: ``conv_id, position, role, text``.

    ``events`` has ``conv_id, seq, message, kind, role, text``. ``message``
    numbers the messages of a conversation. By ``kind``, an event is a
    ``message`` or an ``edit``, whose text replaces what the message held; a
    ``delta``, whose text is added; or a ``regenerate``, which starts the
    message anew and discards all later ones. Of events with the same ``seq``,
    kind, role and text decide the order. Null texts and roles count as empty;
    a message without any role has the empty role.
    """
    events = events.select("conv_id", "seq", "message", "kind", "role",
                           F.coalesce("text", F.lit("")).alias("text"), _place("seq").alias("place"))
    order = ["seq", "kind", "role", "text"]
    later = Window.partitionBy("place").orderBy(*(F.desc(c) for c in order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    restart = F.min(F.when(F.col("kind") == "regenerate", F.col("message")))
    parts = _carry(events, restart, F.min("own"), F.desc("place.block")) \
        .withColumn("restart", F.least("carried", restart.over(later))) \
        .where(F.col("restart").isNull() | (F.col("message") < F.col("restart"))) \
        .groupBy("conv_id", "message") \
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("parts"))
    whole = F.reverse(F.transform("parts", lambda p: p["kind"] != "delta"))
    since = F.array_position(whole, True)  # from the end; 0 if the message is all deltas
    last = F.when(since > 0, F.slice("parts", -since, since)).otherwise(F.col("parts"))
    roles = F.filter(F.transform("parts", lambda p: p["role"]), lambda r: r.isNotNull())
    return _numbered(parts.withColumn("place", _place("message")), ["message"], "position").select(
        "conv_id", "position",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Finished conversations, ``conv_id, turn, role, text``, as one event for each row.

    Rows that share a turn are messages of their own, ordered by role and text.
    Ranges of rows are numbered apart, so a long conversation is many tasks' work.
    """
    shared_dir(turns.sparkSession)
    # The ranges are written down, as a second try might draw other borders.
    ranges = turns.select("conv_id", "turn", "role", "text") \
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)) \
        .withColumn("place", F.struct("conv_id", F.spark_partition_id().alias("block"))).checkpoint()
    return _numbered(ranges, ["turn", "role", "text"], "seq").select(
        "conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")


def render(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add each message's training text and where in it the loss applies.

    Returns ``conv_id, position, formatted, loss_start, loss_chars``, counted
    in code points. The loss covers the text of the ``learned`` roles, without
    its control strings. Escaping makes the markers around a message the only
    control strings in ``formatted``, and ``read_back`` undoes it.
    """
    reply = F.col("role").isin(*learned)
    role = F.concat(F.url_encode("role"), F.lit("\n"))
    opening, closing = (F.when(reply, REPLY[i]).otherwise(PROMPT[i]) for i in (0, 1))
    head, body = F.concat(opening, role), escape(F.col("text"))
    return messages.select(
        "conv_id", "position", F.concat(head, body, closing).alias("formatted"),
        F.when(reply, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(reply, F.length(body)).otherwise(0).alias("loss_chars"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Role, text and text under the loss mask of each rendered message."""
    start = F.when(F.startswith("formatted", F.lit(REPLY[0])), len(REPLY[0])).otherwise(len(PROMPT[0]))
    end = F.when(F.startswith("formatted", F.lit(REPLY[0])), len(REPLY[1])).otherwise(len(PROMPT[1]))
    line = F.locate("\n", F.col("formatted"))
    return rendered.select(
        "conv_id", "position", F.length("formatted").alias("chars"),
        F.url_decode(F.substring("formatted", start + 1, line - start - 1)).alias("role"),
        unescape(F.substring("formatted", line + 1, F.length("formatted") - line - end)).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))).alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations and sum up what can be read back from the result.

    Only this last step takes a conversation's rows in one task. They stream
    through it in order, so even a conversation that holds a third of all rows
    takes no more memory than its longest message.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[tuple] = []
        key, said, learned, n = None, None, None, [0, 0, 0]

        def finished() -> tuple:
            return key, n[0], said.hexdigest(), n[1], learned.hexdigest(), n[2]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            conv, _, chars, role, text, loss = row
            if said is None or conv != key:
                if said:
                    done.append(finished())
                if len(done) >= 5000:
                    yield batch_of(done)
                    done = []
                key, said, learned, n = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            said.update(f"{role}\n{text}\n".encode())
            learned.update(loss.encode())
            n = [n[0] + 1, n[1] + len(loss), n[2] + chars]
        if said:
            done.append(finished())
        if done:
            yield batch_of(done)

    final = read_back(render(messages_from_events(events_from_turns(turns))))
    return final.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long")
