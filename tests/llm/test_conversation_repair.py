"""Conversation repair against a search of all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from terramosaic.llm.conversation_repair import audit_report, plan_repairs, repaired_messages


def _brute_force(rows):
    """Cheapest repair by a best-first search over (cost, edits so far), which meets the least text first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break

        def go(price, edit, step, role=None, text=None):
            new = roles + (role[:1] if role is not None else "")
            if role is None or re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, edits + edit, at + step, new, out if role is None else (*out, f"{role}:{text}")))

        for role in ("user", "assistant"):
            go(2, "I", 0, role, "")
        if at < len(rows):
            _, role, text = rows[at]
            go(3, "D", 1)
            if faults[at] in (None, "truncated"):
                extra = faults[at] == "truncated"
                if role[:1] in ("s", "u", "a"):
                    go(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(2 + extra, "R", 1, new, text)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest()), list(out)


def _made_up(rng, size):
    """Made-up turns with every fault."""
    rows = []
    for turn in range(size):
        role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None] if rng.random() < 0.5 else ["user", "assistant"])
        text = rng.choice(["Yes.", "No!", "cut off", f"Turn {turn}.", f"Turn {turn}?\n", f"turn {turn}", " \t", "", None])
        rows.append((rng.choice([turn, turn, turn, turn + 3, None]), role, text))
    return rows


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(11)
    chats = {i: _made_up(rng, rng.randrange(1, 12)) for i in range(150)} | {None: _made_up(rng, 5), 500: _made_up(rng, 90)}
    rows = [(c, *r, 1) for c, turns in chats.items() for r in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind int")
    lost = spark.createDataFrame([(900,), (3,)], "conv_id long")
    wanted = {c: _brute_force(turns) for c, turns in chats.items()} | {900: _brute_force([])}
    for block in (4096, 3):
        plan = plan_repairs(table, lost, block)
        got = {r[0]: tuple(r)[1:] for r in audit_report(plan).collect()}
        assert got == {c: w[0] for c, w in wanted.items()}
    kept = {}
    for r in repaired_messages(plan).orderBy("n", "step").collect():
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert kept == {c: w[1] for c, w in wanted.items() if w[1]}


def test_no_messages(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_report(plan_repairs(none)).count() == 0
    only = audit_report(plan_repairs(none, spark.createDataFrame([(7,)], "conv_id long"))).first()
    assert tuple(only) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
