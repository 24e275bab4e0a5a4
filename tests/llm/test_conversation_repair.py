"""Conversation repair against a search of all edits, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from scantrail.llm import conversation_repair
from scantrail.llm.conversation_repair import repair_conversations, repaired_turns

SPACES = " \t\n\x0b\x0c\r"


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(SPACES)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "sound" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and repaired text by a search over all edits in order of (cost, audit)."""
    found = faults(rows)
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, audit, at, lines = heapq.heappop(heap)
        initials = "".join(line[0] for line in lines)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        # What can follow depends on how far a legal sequence has come.
        if (at, initials[:1] == "s", len(initials) % 2, initials == "s", not initials) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[:1] == "s", len(initials) % 2, initials == "s", not initials))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, lines))
            if found[at] in ("sound", "truncated"):
                extra = 5 * (found[at] == "truncated")
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, (*lines, f"{new}:{text}")))
    raise AssertionError("no repair")


def made_up(seed: int) -> list[tuple]:
    """Turns with gaps and repeats, odd roles, and texts that are empty, cut off or repeated."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "Why?", "It is so", "", None, "Fine!\n", " ", "Go on. "]
    n = rng.choice([1, 2, 3, 5, 8, 13])
    turns = sorted(rng.sample(range(20), n))
    rows = [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}.") for t in turns]
    if rng.random() < 0.3:
        rows[0] = (None, *rows[0][1:])
    return rows


def test_repairs_match_a_full_search(spark):
    conversations = {i: made_up(i) for i in range(150)}
    conversations[150] = [(t, "user", f"Text {t}.") for t in range(700)]
    rows = [(c, *row, "clashing") for c, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(c,) for c in (*conversations, 999)], "conv_id long")
    repairs = repair_conversations(frame, ids).cache()
    out = {r.conv_id: r for r in repairs.collect()}
    assert len(out) == len(conversations) + 1
    turns = {}
    for r in repaired_turns(frame, repairs).orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, given in conversations.items():
        given = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in given]
        cost, audit, text = cheapest(given)
        row, found = out[conv], faults(given)
        assert (row.cost, row.audit) == (cost, audit), given
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(turns.get(conv, [])) == text
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(given, given[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        known = [t for t, _, _ in given if t is not None]
        assert row.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
    empty = out[999]
    assert (empty.cost, empty.audit, empty.gaps) == (0, "", 0)
    assert empty.repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_audits_that_are_set_down_early_stay_the_same(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SETTLE", 2)
    for seed in range(300):
        rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in made_up(seed)]
        repair = conversation_repair.Repair()
        for row, fault in zip(rows, faults(rows)):
            repair.read(*row, fault)
        assert repair.result()[5:7] == cheapest(rows)[:2], rows


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
