"""Conversation repair against a best-first search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from riskloom.llm import conversation_repair as C

SOUND = re.compile("(s?(ua)+)?")
FAULTS = {"blank": C.BLANK, "duplicate": C.DUPLICATE, "truncated": C.TRUNCATED, None: C.OK}


def best_repair(roles, faults):
    """(cost, audit, repaired rows) by trying every edit, cheapest and ASCII-least first."""
    heap, closed = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(r[:1] or "?" for r, _ in out)
        if at == len(roles) and SOUND.fullmatch(initials):
            return cost, audit, out
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials[-1:]) in closed:
            continue
        closed.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, None))))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                cut = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, (*out, (roles[at], at))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", at + 1, (*out, (role, at))))


def test_search_equals_trying_every_edit():
    rng = random.Random(1)
    for _ in range(1500):
        size = rng.randint(0, 8)
        roles = [rng.choice(["system", "user", "user", "assistant", "tool", ""]) for _ in range(size)]
        faults = [rng.choice([None, None, None, *FAULTS]) for _ in range(size)]
        assert C.cheapest_repair([r[:1] for r in roles], [FAULTS[f] for f in faults]) == best_repair(roles, faults)[:2]


@pytest.fixture(scope="module")
def conversations(spark):
    rng = random.Random(2)
    said = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Well. \n", "A much longer answer. " * 3000]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", None, "Tool"] + ["user", "assistant"] * 3), rng.choice(said + said[:3] * 2), 7, "x")
            for c in [None, *range(40)] for _ in range(rng.randint(1, 9))]
    rows += [(99, t, ["user", "assistant"][t % 2], f"Turn {t}.", 7, "x") for t in range(3001)] + rows[:20]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position long, fault string").repartition(5)


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv))
        known = [t for there, t, _, _ in turns if there]
        seen, faults = set(), []
        for _, _, role, text in turns:
            last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
            seen.add((role, text))
        roles = [t[2] for t in turns]
        pairs = [a[:1] + b[:1] for a, b in zip(roles, roles[1:])]
        cost, audit, kept = best_repair(roles, faults) if len(turns) < 500 else (3, "K" * len(turns) + "I", [(t[2], i) for i, t in enumerate(turns)] + [("assistant", None)])
        lines = [(role, "" if at is None else turns[at][3]) for role, at in kept]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        out[conv] = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), lines
    return out


def test_report_and_turns_of_odd_conversations(conversations):
    rows, table = conversations
    want = expected(rows)
    report = {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(table).collect()}
    digest = lambda lines: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    assert report == {c: (*counts, digest(lines)) for c, (counts, lines) in want.items()}
    turns = {}
    for r in sorted(C.repaired_turns(table).collect(), key=lambda r: r["position"]):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns == {c: lines for c, (_, lines) in want.items() if lines}


def test_no_conversations(conversations):
    nothing = conversations[1].filter("false")
    assert C.repair_report(nothing).count() == C.repaired_turns(nothing).count() == 0
