"""Repairs of conversations, compared with a search through all edits. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from weatherlab.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place long, block string"
PROPER = re.compile("(s?(ua)+)?")


def brute_force(rows):
    """Counts, cost, audit and digest of one conversation, by trying edits in order of cost and letters."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        said = "".join(r[:1] or "?" for r, _ in made)
        if at == len(rows) and PROPER.fullmatch(said):
            break
        if not PROPER.fullmatch(said) and not PROPER.fullmatch(said + "a") and not PROPER.fullmatch(said + "ua"):
            continue
        if len(made) < len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, made))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, (*made, (new, text))))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in made).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def conversations(spark, rows):
    return spark.createDataFrame([(*row, 0, "b") for row in rows], SCHEMA)


def test_equals_search_through_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice([f"Fine {turn}.", f"Good {turn}!\n", "Again.", "Cut o", " \t", "", None])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, text))
    found = repair_report(conversations(spark, rows), conversations(spark, [*rows, (99, 0, "user", "Lost.")])).collect()
    expected = {conv: brute_force([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    expected[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == len(expected)
    assert {row.conv_id: tuple(row)[1:] for row in found} == expected


def test_long_conversation_over_many_blocks(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001) if i != 1501]
    whole = conversations(spark, rows)
    row = repair_report(whole, whole).first()
    # One answer is missing in the middle and one at the end; inserting both is cheapest.
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 6)
    assert row.audit.replace("I", "") == "K" * 3000 and row.audit.count("I") == 2
    repaired = repair_conversations(whole).orderBy("block", "nth").collect()
    assert [r.role for r in repaired] == ["user", "assistant"] * 1501
    assert [r.text for r in repaired if r.text] == [r[3] for r in rows]


def test_empty_table(spark):
    none = conversations(spark, [(1, 0, "user", "Hello.")]).where("false")
    assert repair_report(none, none).collect() == []
