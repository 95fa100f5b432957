"""Repaired conversations against trying every repair, on made-up conversations."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from tripaudit.llm import repair

WORDS = "conv_id long, turn long, role string, text string"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else
                   "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _by_trying(rows):
    """Cost and edits of the best repair: all ways in order of cost and edits until one is regular."""
    faults, queue = _faults(rows), [(0, "", 0, "", ())]
    while queue:
        cost, edits, at, roles, said = heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, said
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 40:
            continue
        for role in ("user", "assistant"):
            heappush(queue, (cost + 3, edits + "I", at, roles + role[0], (*said, f"{role}:")))
        if at < len(rows):
            _, old, text = rows[at]
            heappush(queue, (cost + 4, edits + "D", at + 1, roles, said))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] else 0
                heappush(queue, (cost + more, edits + "K", at + 1, roles + old[:1], (*said, f"{old}:{text}")))
                for role in ("user", "assistant"):
                    heappush(queue, (cost + more + 3, edits + "R", at + 1, roles + role[0], (*said, f"{role}:{text}")))


def test_cheapest_repair_of_small_conversations(spark):
    draw, talks = random.Random(5), {}
    for conv in range(150):
        talks[conv] = [(turn, draw.choice(["user", "assistant", "system", " ", "user", "assistant"]),
                        draw.choice(["a.", "b!", "c?", "d", " ", "e.\n", f"{turn}."])) for turn in range(draw.randrange(1, 6))]
    turns = spark.createDataFrame([(c, *r) for c, rows in talks.items() for r in rows], WORDS)
    found = {r.conv_id: r for r in repair.repair_digests(repair.repair_conversations(turns)).collect()}
    assert found.keys() == talks.keys()
    for conv, rows in talks.items():
        cost, edits, said = _by_trying(rows)
        faults, roles = _faults(rows), "".join(r[:1] for _, r, _ in rows)
        assert (found[conv].cost, found[conv].audit) == (cost, edits), rows
        assert found[conv].repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()
        assert [found[conv][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[conv].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _whole_strings(rows):
    """Best cost and edits row by row with the whole list of edits of each way at hand."""
    after, nexts = repair._AFTER, repair._NEXT
    ways = {repair.START: (0, "")}

    def insert():
        for _ in range(2):
            for point, (cost, edits) in list(ways.items()):
                to = nexts[point][1]
                ways[to] = min(ways.get(to, (1e9, "")), (cost + 3, edits + "I"))

    for (_, role, _), fault in zip(rows, _faults(rows)):
        insert()
        old, ways = ways, {}
        for point, (cost, edits) in old.items():
            offers = [(point, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * bool(fault)
                offers += [(after[point, role[:1]], more, "K")] if (point, role[:1]) in after else []
                offers += [(nexts[point][1], more + 3, "R")]
            for to, price, edit in offers:
                ways[to] = min(ways.get(to, (1e9, "")), (price, edits + edit))
    insert()
    return min(w for p, w in ways.items() if p in (repair.START, repair.ASSISTANT))


def test_long_conversations_settle_early():
    draw = random.Random(6)
    for kinds in (["user", "assistant"], ["user"], ["x", "system"], ["user", "assistant", "system"]):
        rows = [(i, draw.choice(kinds), draw.choice([f"{i}.", f"{i}", ""])) for i in range(3000)]
        found, edits, most = repair.Repair(), "", 0
        for row, fault in zip(rows, _faults(rows)):
            edits += "".join(s.edit for s in found.add((*row, fault)))
            most = max(most, max(s.length for s in found.ways.values()) - found.root.length)
        last = [*found.finish()]
        assert (last[-1].cost, edits + "".join(s.edit for s in last)) == _whole_strings(rows)
        # Without a single fitting role, two repairs that are one step apart stay open to the end.
        assert most < 100 or kinds == ["x", "system"]


def test_odd_conversations(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, None, "user", "x."), (1, 3, "assistant", "y."),
                                   (1, 3, "assistant", "y."), (1, 7, "user", "y."), (2, None, "user", "")], WORDS)
    rows = {r.conv_id: r for r in repair.repair_digests(repair.repair_conversations(turns)).collect()}
    assert (rows[1].gaps, rows[1].blank, rows[1].duplicate, rows[1].audit) == (3, 1, 1, "DKKDKI")
    assert (rows[2].gaps, rows[2].cost, rows[2].audit, rows[2].repaired_sha256) == (
        0, 4, "D", hashlib.sha256(b"").hexdigest())
    assert repair.repair_digests(repair.repair_conversations(turns.where(F.lit(False)))).count() == 0
    # Columns of other names are not looked at.
    assert repair.repair_conversations(turns.withColumn("fault", F.lit(1)).withColumn("edit", F.lit(1))).count() == 7
