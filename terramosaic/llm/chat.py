"""Format conversations with tool calls: link results to calls, order them, check arguments, write canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage

# JSON types by the names that Spark gives to variant values.
TYPES = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "boolean": "^BOOLEAN$",
         "array": "^ARRAY<", "object": "^OBJECT<"}


def arguments_fit(tool: Column, arguments: Column, tools: dict[str, dict[str, str]]) -> Column:
    """Whether a call's arguments are a JSON object that its tool's schema allows.

    A schema maps each parameter to a type in ``TYPES``; a ``?`` after the type makes it optional.  Unknown
    tools, other parameters, repeated keys and broken JSON don't fit.
    """
    parsed = F.call_function("try_parse_json", arguments)
    fits = F.lit(False)
    for name, schema in tools.items():
        known = F.array(*map(F.lit, schema)).cast("array<string>")
        good = F.size(F.array_except(F.json_object_keys(arguments), known)) == 0
        for parameter, kind in schema.items():
            value = F.try_variant_get(parsed, f"$.{parameter}", "variant")
            good = good & F.coalesce(F.schema_of_variant(value).rlike(TYPES[kind.rstrip("?")]), F.lit(kind.endswith("?")))
        fits = F.when(tool == name, F.coalesce(good, F.lit(False))).otherwise(fits)
    return parsed.isNotNull() & fits


def _depths(calls: DataFrame) -> DataFrame:
    """(``conv``, ``call_id``, ``depth``, ``place``) of every call; the last two are null where a circle of needs holds it up.

    A call without needs has depth 0, others follow the deepest call they need.  ``place`` is the earliest
    turn at which all needed results are there.

    Each row says what a call owes to one of its needs, or, where ``need`` is null, what is settled.  A round
    settles needs that have none left themselves, and leads past those that have one, so chains shrink to half
    their length.  Longer ways than there are calls run in a circle.
    """
    key = ["conv", "call_id"]
    ready = calls.select("conv", F.col("call_id").alias("need"), F.greatest("turn", "result_turn").alias("place"))
    needs = calls.select(*key, F.explode("needs").alias("need")).distinct().join(ready, ["conv", "need"])
    settled = calls.select(*key, F.lit(None).cast("string").alias("need"), F.lit(0).cast("long").alias("depth"),
                           F.col("turn").alias("place"), F.lit(False).alias("circular"))
    owed = Stage(settled.union(needs.select(*key, "need", F.lit(1).cast("long"), "place", F.lit(False))), "needs")
    longest, before = calls.count(), None
    while True:
        waiting = owed.rows.where("need is not null").agg(F.count(F.lit(1)), F.sum("depth")).first()
        if not waiting[0] or waiting == before:
            break
        before = waiting
        is_open = F.col("need").isNotNull()
        of_need = owed.rows.groupBy(*key).agg(
            F.count("need").alias("_open"), F.max(F.when(is_open, F.struct("need", "depth", "place"))).alias("_next"),
            F.max(F.when(~is_open, F.col("depth"))).alias("_depth"), F.max(F.when(~is_open, F.col("place"))).alias("_place"),
            F.bool_or("circular").alias("_circular")).withColumnRenamed("call_id", "need")

        def way(need, depth, place, circular):
            return F.struct(need.alias("need"), (F.col("depth") + depth).alias("depth"), F.greatest("place", place).alias("place"), circular.alias("circular"))

        nothing, no = F.lit(None).cast("string"), F.lit(False)
        known = way(nothing, F.col("_depth"), F.col("_place"), F.col("_circular"))
        further = way(F.col("_next.need"), F.col("_next.depth"), F.col("_next.place"), no)
        ways = (F.when(F.col("depth") > longest, F.array(way(nothing, F.lit(0), F.col("place"), F.lit(True))))
                .when(F.col("_open") == 0, F.array(known)).when(F.col("_open") == 1, F.array(known, further))
                .otherwise(F.array(way(F.col("need"), F.lit(0), F.col("place"), no))))
        moved = owed.rows.where(is_open).join(of_need, ["conv", "need"]).select(*key, F.inline(ways))
        older, owed = owed, Stage(owed.rows.where(~is_open).union(moved).groupBy(*key, "need").agg(
            F.max("depth").alias("depth"), F.max("place").alias("place"), F.bool_or("circular").alias("circular")), "needs")
        older.drop()
    free = F.bool_and(F.col("need").isNull() & ~F.col("circular"))
    return owed.rows.groupBy(*key).agg(F.when(free, F.max("depth")).alias("depth"), F.when(free, F.max("place")).alias("place"))


def format_chats(events: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """One row per event: where it belongs in its conversation, what is wrong with it, and its canonical JSON.

    ``events`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments`` (JSON) and
    ``needs`` (ids of calls whose results the arguments rest on); other columns are ignored.  An event with a tool
    is a call, one with only a call id is a result, others are messages.  Sorting a conversation by ``place``,
    ``depth`` and ``turn`` puts every call after the results it needs and every result after its call.  Rows
    without a ``conv_id`` form one conversation.

    ``status`` is ``ok``, or for calls ``bad_arguments``, ``no_result`` or ``circular`` (the first that holds; no
    depth in the last case), and for results ``no_call``.  Needed ids that don't exist are ignored.  A repeated
    call id means the call at its earliest turn, and the result at its earliest.  JSON has sorted keys, no white
    space and no null members; arguments that can't be parsed stay text.  Calls and results are joined by conversation and
    call id, and messages aren't joined at all, so no conversation is gathered in one task, however long it is.
    """
    key = ["conv", "call_id"]
    events = events.select(F.struct("conv_id").alias("conv"), "turn", "role", "text", "call_id", "tool", "arguments", "needs")
    with_id = events.where("call_id IS NOT NULL")
    results = with_id.where("tool IS NULL").groupBy(*key).agg(F.min("turn").alias("result_turn"))
    calls = with_id.where("tool IS NOT NULL").groupBy(*key).agg(F.min("turn").alias("turn"), F.min_by("needs", "turn").alias("needs"))
    linked = Stage(calls.join(results, key, "left"), "calls").rows
    links = linked.select(*key, F.lit(True).alias("called"), "result_turn").join(_depths(linked), key, "left")
    unlinked = events.where("call_id IS NULL").select("*", *[F.lit(None).cast(t).alias(c) for c, t in links.dtypes if c not in key])
    rows = with_id.join(links, key, "left").unionByName(unlinked)

    is_call = F.col("tool").isNotNull()
    is_result = ~is_call & F.col("call_id").isNotNull()
    status = (F.when(is_call & ~arguments_fit(F.col("tool"), F.col("arguments"), tools), "bad_arguments")
              .when(is_call & F.col("result_turn").isNull(), "no_result").when(is_call & F.col("depth").isNull(), "circular")
              .when(is_result & F.col("called").isNull(), "no_call").otherwise("ok"))
    parsed = F.call_function("try_parse_json", F.col("arguments"))
    arguments = F.coalesce(parsed, F.call_function("to_variant_object", F.struct(F.col("arguments").alias("text"))))
    message = F.to_json(F.struct(F.when(is_call, arguments).alias("arguments"), F.col("call_id").alias("call_id"),
                                 F.col("text").alias("content"), F.col("role").alias("role"), F.col("tool").alias("tool")))
    # A result stands half a step below the call that it follows.
    depth = F.when(is_result, F.col("depth") + 0.5).otherwise(F.when(is_call, F.col("depth")).otherwise(F.lit(0)))
    return rows.select(
        "conv.conv_id", "turn", "role", "call_id", F.greatest("turn", F.when(is_call | is_result, F.col("place"))).alias("place"),
        depth.cast("double").alias("depth"), status.alias("status"), message.alias("message"))
