"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message and then user and assistant messages in turn,
ending with the assistant.  A message is kept (K, free), given the role that is due (R, 2) or deleted (D, 3), and
empty messages can be inserted (I, 2).  Blank and repeated messages must go; a truncated one that stays costs 1.
Of equally cheap repairs the one whose edits read least, as text, is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.batches import whole_groups
from terramosaic.llm.offsets import with_position
from terramosaic.llm.staging import Stage

WHITE_SPACE = " \t\n\v\f\r"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
BLOCK = 4096

# What a repair has written last: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
END = 12
NEVER = 1 << 40


def _steps(kind: int, before: int) -> Iterator[tuple[int, int, str, list[str], str | None]]:
    """(state after, cost, edits, inserted roles, new role) of each way past a message, with inserts before it.

    ``kind`` is 3 * role (system, user, assistant, other) + fault (none, truncated, must go), or ``END`` for the
    end of a conversation.
    """
    role, fault = divmod(kind, 3)
    state, inserted = before, []
    for count in range(3):
        edits, cost = "I" * count, COST["I"] * count
        if kind == END:
            if state in (NOTHING, ASSISTANT):
                yield 0, cost, edits, inserted, None
        else:
            yield state, cost + COST["D"], edits + "D", inserted, None
            if fault < 2:
                cost += TRUNCATED_COST * fault
                if role < 3 and state in FOLLOWS["sua"[role]]:
                    yield FOLLOWS["sua"[role]][state], cost, edits + "K", inserted, None
                due = "a" if state == USER else "u"
                yield FOLLOWS[due][state], cost + COST["R"], edits + "R", inserted, ROLES[due]
        due = "a" if state == USER else "u"
        state, inserted = FOLLOWS[due][state], [*inserted, ROLES[due]]


STEPS = {}
for _kind in range(END + 1):
    for _before in range(4):
        for _after, *_step in _steps(_kind, _before):
            STEPS[_kind, _before, _after] = min(STEPS.get((_kind, _before, _after), _step), _step)
EDITS = sorted({step[1] for step in STEPS.values()})
COSTS, RANKS = np.full((END + 1, 4, 4), NEVER), np.zeros((END + 1, 4, 4), np.int64)
for _at, _step in STEPS.items():
    COSTS[_at], RANKS[_at] = _step[0], EDITS.index(_step[1])


def _join_spans(costs: tuple[np.ndarray, np.ndarray], ranks: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs, ranks and middle states of spans, each made of two spans that follow each other.

    The cheapest way from state to state comes first.  Among equally cheap ones the ranks of the first halves
    decide, then those of the second: no way's edits over the same messages begin another's, so that is the
    order of the whole texts.  Ranks are counted anew, from 0 to 15.
    """
    cost = costs[0][:, :, :, None] + costs[1][:, None]
    pair = ranks[0][:, :, :, None] * 16 + ranks[1][:, None]
    ways = cost * 256 + pair
    middle = ways.argmin(axis=2)
    best = np.take_along_axis(ways, middle[:, :, None], 2).reshape(-1, 16)
    order = (best % 256).argsort(axis=1)
    ordered = np.take_along_axis(best % 256, order, 1)
    rank = np.zeros_like(best)
    np.put_along_axis(rank, order, np.cumsum(np.diff(ordered, axis=1, prepend=ordered[:, :1]) > 0, axis=1), 1)
    return np.minimum(best // 256, NEVER).reshape(-1, 4, 4), rank.reshape(-1, 4, 4), middle


def _double(costs: np.ndarray, ranks: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Join neighbouring spans of each group until it is one span; ``place`` counts a group's spans from 0.

    After round k a span holds 2^k messages.  The rounds' middle states come back for :func:`_choose`.
    """
    rounds = []
    while place.any():
        first = np.flatnonzero(place % 2 == 0)
        paired = np.append(place, 0)[first + 1] % 2 == 1
        left = first[paired]
        joined = _join_spans((costs[left], costs[left + 1]), (ranks[left], ranks[left + 1]))
        costs, ranks = costs[first], ranks[first]
        costs[paired], ranks[paired] = joined[:2]
        rounds.append((len(place), first, paired, joined[2]))
        place = place[first] // 2
    return costs, ranks, rounds


def _choose(rounds: list[tuple], before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before and after every single span, from those of the groups, by halving the doubled spans."""
    for size, first, paired, middle in reversed(rounds):
        left = first[paired]
        half = middle[np.arange(len(left)), before[paired], after[paired]]
        starts, ends = np.empty(size, np.int64), np.empty(size, np.int64)
        starts[first], ends[first] = before, after
        starts[left + 1], ends[left + 1] = half, after[paired]
        ends[left] = half
        before, after = starts, ends
    return before, after


def _spans(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if "kind" in table.column_names:
        kinds = table.column("kind").to_numpy()
        return COSTS[kinds], RANKS[kinds]
    return tuple(np.array(table.column(c).to_pylist(), np.int64).reshape(-1, 4, 4) for c in ("costs", "ranks"))


def _dealt(spans: DataFrame, block: int) -> DataFrame:
    """Spans in order within their blocks, each block whole in one task."""
    return (spans.withColumns({"_block": F.floor(F.col("n") / block), "_place": F.col("n") % block})
            .repartition("conv", "_block").sortWithinPartitions("conv", "_block", "_place"))


def _fold(spans: DataFrame, block: int) -> DataFrame:
    """Each block of ``block`` spans as one span."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(parts, "_place"):
            costs, ranks, _ = _double(*_spans(table), table.column("_place").to_numpy())
            heads = table.take(starts).combine_chunks()
            yield from pa.table({"conv": heads.column("conv"), "n": heads.column("_block"), "costs": costs.reshape(-1, 16).tolist(),
                                 "ranks": ranks.reshape(-1, 16).tolist()}).to_batches()

    rows = _dealt(spans, block)
    return rows.mapInArrow(batches, f"conv {rows.schema['conv'].dataType.simpleString()}, n long, costs array<long>, ranks array<long>")


def _unfold(spans: DataFrame, chosen: DataFrame | None, block: int) -> DataFrame:
    """States ``before`` and ``after`` each span, from those chosen for its block (a whole conversation: 0 and 0)."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(parts, "_place"):
            _, _, rounds = _double(*_spans(table), table.column("_place").to_numpy())
            before, after = _choose(rounds, *(table.column(c).to_numpy()[starts] for c in ("_before", "_after")))
            yield from pa.table({"conv": table.column("conv"), "n": table.column("n"), "before": before, "after": after}).to_batches()

    if chosen is None:
        known = spans.withColumns({"_before": F.lit(0).cast("long"), "_after": F.lit(0).cast("long")})
    else:
        known = (spans.withColumn("_of", F.floor(F.col("n") / block))
                 .join(chosen.toDF("conv", "_of", "_before", "_after"), ["conv", "_of"]).drop("_of"))
    rows = _dealt(known, block)
    return rows.mapInArrow(batches, f"conv {rows.schema['conv'].dataType.simpleString()}, n long, before long, after long")


def _cheapest_steps(spans: DataFrame, block: int) -> DataFrame:
    """States ``before`` and ``after`` each message on its conversation's least cheapest repair."""
    last = spans.agg(F.max("n")).first()[0] or 0
    levels = [spans]
    while last >= block:
        levels.append(Stage(_fold(levels[-1], block), "repair-spans").rows)
        last //= block
    chosen = None
    for level in reversed(levels):
        chosen = Stage(_unfold(level, chosen, block), "repair-steps").rows
    return chosen


def _fault(text: Column, again: Column) -> Column:
    end = F.rtrim(text, F.lit(WHITE_SPACE))
    return (F.when(end == "", "blank").when(again, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def plan_repairs(messages: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per message and one for the end of each conversation, with the edits of the cheapest repair.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations are ordered by ``turn`` (nulls
    first), then role and text.  ``conversations`` may name further ``conv_id``, which have no message left.
    Rows without a ``conv_id`` form one conversation.  A null role is no role, a null text is blank.

    Columns: ``conv`` (a struct of ``conv_id``), ``n`` (place), ``is_end``, ``turn``, ``role``, ``text``, ``fault`` (the first
    of blank, duplicate, truncated), ``edits`` (inserts before the message, then its own edit), ``inserted``
    (their roles), ``new_role`` (if changed) and ``cost``.

    Costs and ranks of all ways past 2, 4, 8... messages come from those past half as many; the middle states
    then lead back to each message.  This runs in blocks of ``block`` messages and again over the blocks, so a
    conversation of any length is spread over tasks.
    """
    own = messages.select(F.struct("conv_id").alias("conv"), F.lit(False).alias("is_end"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ids = messages.select("conv_id") if conversations is None else messages.select("conv_id").union(conversations.select("conv_id"))
    ends = ids.distinct().select(F.struct("conv_id").alias("conv"), F.lit(True), F.lit(None).cast("long"), F.lit(""), F.lit(""))
    order = [F.col("is_end"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = Stage(with_position(own.union(ends), ["conv"], order, "n", "repair-messages"), "repair-numbered").rows

    same = ["conv", "role", "_digest"]
    digests = numbered.where("not is_end").select("conv", "n", "role", F.md5(F.col("text").cast("binary")).alias("_digest"))
    firsts = Stage(digests.groupBy(*same).agg(F.min("n").alias("_first"), F.count(F.lit(1)).alias("_times")).where("_times > 1"), "repair-firsts")
    again = digests.join(firsts.rows, same).where("n > _first").select("conv", "n", F.lit(True).alias("_again"))
    found = (numbered.join(again, ["conv", "n"], "left")
             .withColumn("fault", F.when(~F.col("is_end"), _fault(F.col("text"), F.coalesce("_again", F.lit(False))))).drop("_again"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.nullif(F.left("role", F.lit(1)), F.lit(""))), F.lit(0)), F.lit(4)) - 1
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    judged = Stage(found.withColumn("kind", F.when(F.col("is_end"), END).otherwise(role * 3 + fault)), "repair-faults").rows

    steps = _cheapest_steps(judged.select("conv", "n", "kind"), block)
    rules = messages.sparkSession.createDataFrame(
        [(*at, cost, edits, inserted, new) for at, (cost, edits, inserted, new) in STEPS.items()],
        "kind int, before long, after long, cost long, edits string, inserted array<string>, new_role string")
    return judged.join(steps, ["conv", "n"]).join(F.broadcast(rules), ["kind", "before", "after"]).drop("kind", "before", "after")


def repaired_messages(plan: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``n``, ``step``, ``role``, ``text``; sorted by ``n`` and ``step``."""
    own = F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text").alias("text"))
    stays = ~F.col("is_end") & ~F.col("edits").endswith("D")
    added = F.transform("inserted", lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    rows = F.when(stays, F.concat(added, F.array(own))).otherwise(added)
    return plan.select("conv.conv_id", "n", F.posexplode(rows).alias("step", "m")).select("conv_id", "n", "step", "m.role", "m.text")


class _Audit:
    """Totals of one conversation while its messages pass by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.edits: list[str] = []
        self.digest, self.between = hashlib.sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.digest.update(self.between + f"{role}:{text}".encode())
        self.between = b"\n"

    def add(self, row: dict) -> None:
        self.cost += row["cost"]
        self.edits.append(row["edits"])
        for role in row["inserted"]:
            self.write(role, "")
        if row["is_end"]:
            return
        if row["fault"]:
            self.faults[row["fault"]] += 1
        if self.role is not None and self.role + row["role"][:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = row["role"][:1]
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.turns = row["turn"], self.turns + 1
        if not row["edits"].endswith("D"):
            self.write(row["new_role"] or row["role"], row["text"])

    def result(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.edits),
                "repaired_sha256": self.digest.hexdigest()}


def audit_report(plan: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles can't
    follow each other.  ``repaired_sha256`` is taken over the repaired ``role:text`` lines.  A digest needs its
    messages in order, so each conversation streams through one task, which holds one batch and the edits.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit = _Audit()
        for part in parts:
            done = []
            for row in part.to_pylist():
                audit.add(row)
                if row["is_end"]:
                    done.append({"conv": row["conv"], **audit.result()})
                    audit = _Audit()
            if done:
                yield pa.RecordBatch.from_pylist(done, pa.schema([part.schema.field("conv"), *fields]))

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = [*(pa.field(c, pa.int64()) for c in counts), pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]
    rows = plan.repartition("conv").sortWithinPartitions("conv", "n")
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return rows.mapInArrow(batches, schema).select("conv.conv_id", *counts, "audit", "repaired_sha256")
