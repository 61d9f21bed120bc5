"""Conversation repair against a search over all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

from shelfline.llm import conversations
from shelfline.llm.conversations import Runs


def _cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest edits of (role initial, must go, truncated) rows by a plain best-first search."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        tail = (at, roles[-1:])
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if tail in seen:
            continue
        seen.add(tail)
        steps = [("I", 5, at, r) for r in "ua"]
        if at < len(rows):
            initial, gone, truncated = rows[at]
            steps.append(("D", 2, at + 1, ""))
            if not gone:
                steps += [("K", 5 * truncated, at + 1, initial), *(("R", 1 + 5 * truncated, at + 1, r) for r in "ua")]
        for edit, extra, then, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + extra, edits + edit, then, roles + role))


def _runs(rows) -> Runs:
    runs = Runs()
    for initial, gone, truncated in rows:
        runs.add(conversations.symbol(initial, 0 if gone else 2 if truncated else 3))
    return runs


def test_edits_are_the_cheapest_and_first():
    kinds = [("s", False, False), ("u", False, False), ("a", False, False), ("x", False, False), ("u", False, True), ("a", False, True), ("u", True, False)]
    for size in range(5):
        for rows in product(kinds, repeat=size):
            assert _runs(rows).repair() == _cheapest(list(rows)), rows
    draw = random.Random(1)
    for _ in range(150):
        rows = [row for _ in range(draw.randrange(1, 6)) for row in [draw.choice(kinds)] * draw.randrange(1, 12)]
        assert _runs(rows).repair() == _cheapest(rows), rows


def test_a_very_long_run():
    cost, edits = _runs([("u", False, False)] * 1_000_001).repair()
    assert (cost, len(edits)) == (500_002, 1_000_001)


def repaired(rows: list[tuple]) -> set[tuple]:
    """The whole repair in plain Python, of (conversation, turn, role, text) rows; a role of "gone" is no turn."""
    out = set()
    for conv in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == conv and r[2] != "gone"]
        turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in own]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), hashlib.md5(t[2].encode()).digest()))
        faults, seen, symbols = [0, 0, 0], set(), []
        for _, role, text in turns:
            solid = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else None
            seen.add((role, text))
            if fault is not None:
                faults[fault] += 1
            symbols.append((role[:1] or "?", fault in (0, 1), fault == 2))
        known = {t for t, _, _ in turns if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = _cheapest(symbols)
        left, repaired = iter(turns), []
        for edit in audit:
            _, role, text = (None, "", "") if edit == "I" else next(left)
            if edit != "D":
                follows = "assistant" if repaired and repaired[-1][0] == "u" else "user"
                repaired.append(f"{role if edit == 'K' else follows}:{text}")
        digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        out.add((conv, max(known) - min(known) + 1 - len(known) if known else 0, *faults, illegal, cost, audit, digest))
    return out


def made_up_chats() -> list[tuple]:
    """Conversations with blanks, repeats, odd roles, missing turns and a very long one."""
    draw = random.Random(2)
    texts = ["Hello there.", "What now?", "It is\nso!  \t", "cut off", "One more. ", "", None, "été.", "\u00a0"]
    rows = []
    for conv in range(-3, 90):
        role = "system" if draw.random() < 0.3 else "user"
        for turn in range(draw.choice((1, 3, 12))):
            number = None if draw.random() < 0.05 else turn * draw.choice((1, 1, 2))
            rows.append((conv, number, draw.choice((role, role, role, None, "", "tool")), draw.choice(texts)))
            role = "assistant" if role == "user" else "user"
    return rows + rows[:9] + [(500, k, "user", f"One of many {k}.") for k in range(3000)]


def test_chats_are_mended(spark):
    rows = made_up_chats() + [(600, 1, "gone", "x")]
    # audit also names a column of the result
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(6)
    found = conversations.repair_conversations(table.withColumn("present", table.role.isNull() | (table.role != "gone")))
    assert {tuple(r) for r in found.collect()} == repaired(rows)


def test_no_turns(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
