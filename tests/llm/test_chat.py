"""Tool-call linking on made-up conversations: order, status, schemas and canonical JSON."""

from __future__ import annotations

import json
import random

from terramosaic.llm.chat import format_chats

TOOLS = {"search": {"query": "string", "limit": "integer?"}}
SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>"


def _call(conv, turn, call_id, arguments='{"query":"x"}', needs=(), tool="search"):
    return conv, turn, "assistant", None, call_id, tool, arguments, list(needs)


def _result(conv, turn, call_id):
    return conv, turn, "tool", f"result of {call_id}", call_id, None, None, None


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [(1, 0, "user", 'say "é"\n', None, None, None, None),
            _call(1, 1, "c", '{"query":"z","limit":2}', ["b", "missing"]), _call(1, 2, "b", needs=["a"]), _call(1, 3, "a", '{ "limit": 1, "query": "q" }'),
            _result(1, 4, "a"), _result(1, 5, "b"), _result(1, 6, "c"), _result(1, 7, "nobody"),
            _call(2, 0, "a", '{"query":1}'), _call(2, 1, "b", '{"query":"x","other":1}'), _call(2, 2, "d", "{broken"), _call(2, 3, "e", tool="unknown"),
            _call(2, 4, "f", '{"limit":1}'), _call(2, 5, "g"), _call(2, 6, "h", needs=["i"]), _call(2, 7, "i", needs=["h"]), _result(2, 8, "h"), _result(2, 9, "i"),
            _call(2, 10, "j", None), (None, None, None, None, None, None, None, None)]
    got = {(r.conv_id, r.turn): r for r in format_chats(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()}
    assert len(got) == len(rows)
    ordered = sorted((r for r in got.values() if r.conv_id == 1 and r.call_id != "nobody"), key=lambda r: (r.place, r.depth, r.turn))
    names = [(r.call_id, r.role) for r in ordered if r.call_id]
    assert names == [(c, role) for c in "abc" for role in ("assistant", "tool")]
    assert got[1, 7].status == "no_call" and {got[1, t].status for t in range(7)} == {"ok"}
    assert [got[2, t].status for t in range(8)] == ["bad_arguments"] * 5 + ["no_result", "circular", "circular"]
    assert got[1, 3].message == '{"arguments":{"limit":1,"query":"q"},"call_id":"a","role":"assistant","tool":"search"}'
    assert json.loads(got[1, 0].message) == {"content": 'say "é"\n', "role": "user"}
    assert json.loads(got[2, 2].message)["arguments"] == {"text": "{broken"}
    assert format_chats(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0


def _settled(calls):
    """Depth and place of each call by plain rounds; None where a circle holds it up."""
    known = {}
    while True:
        new = {}
        for c, (turn, result, needs) in calls.items():
            needs = [n for n in needs if n in calls]
            if c not in known and all(n in known for n in needs):
                ready = [max(calls[n][0], calls[n][1] or 0, known[n][1]) for n in needs]
                new[c] = (1 + max(known[n][0] for n in needs) if needs else 0, max([turn, *ready]))
        if not new:
            return {c: known.get(c, (None, None)) for c in calls}
        known |= new


def test_chains_branches_and_circles_equal_plain_rounds(spark):
    """Made-up calls: long chains, calls with several needs, circles, and results without a call."""
    rng = random.Random(8)
    rows, wanted = [], {}
    for conv in [*range(40), None]:
        n = 70 if conv == 0 else rng.randrange(1, 12)
        order = rng.sample(range(n), n)
        calls = {}
        for i in range(n):
            wishes = [order[i - 1]] if i and (conv == 0 or rng.random() < 0.7) else []
            if conv and rng.random() < 0.4:
                wishes += rng.choices(order[:i + 1] if rng.random() < 0.9 else range(n + 2), k=2)
            calls[f"c{order[i]}"] = (2 * order[i], 2 * order[i] + 1 if rng.random() < 0.8 else None, [f"c{w}" for w in wishes])
        for c, (turn, result, needs) in calls.items():
            rows.append((conv, turn, "assistant", None, c, "look", "{}", needs, 1))
            rows += [(conv, result, "tool", "seen", c, None, None, None, 1)] if result else []
        rows += [(conv, 200, "tool", "lost", "none", None, None, None, 1), (conv, 201, "user", "Thanks.", None, None, None, None, 1)]
        wanted |= {(conv, c): v for c, v in _settled(calls).items()}
    events = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, "
                                         "needs array<string>, place int")
    got = format_chats(events, {"look": {}}).collect()
    assert len(got) == len(rows)
    calls = {(r.conv_id, r.call_id): (r.depth, r.place if r.depth is not None else None) for r in got if r.role == "assistant"}
    assert calls == wanted
    assert any(v[0] is None for v in wanted.values()) and max(v[0] or 0 for v in wanted.values()) == 69
    assert {r.status for r in got if r.call_id == "none"} == {"no_call"}
