"""Assign documents to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.offsets import with_offset

MAX_JUMPS = 128
COPIES_PER_STEP = 65_536


def jump_shard(key: Column, shards: int) -> Column:
    """Shard number (0 to ``shards`` - 1) of a key by jump consistent hashing.

    A key starts in shard 0 and jumps forward: from shard b the next jump goes to floor((b + 1) / r), where
    r in (0, 1] comes from a hash of (key, b).  Its shard is the last one reached below ``shards``.  The
    jumps don't depend on the shard count, so with one more shard a key either stays or moves into the new
    one.  A key makes about ln(shards) jumps; more than ``MAX_JUMPS`` has a probability below 1e-50 for any
    32-bit shard count.  Null keys all share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        r = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2 ** 53))
        target = F.least(F.floor((at + 1) / r), F.lit(float(shards))).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"]).cast("int")


def shard_manifest(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: where it goes, and its place there.

    Columns: the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law`` ("key": the key and
    the shard count alone decide), ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``
    (the shard if there were one more).  A null text has size 1.  Rows alike in key, size and checksum are
    counted first and numbered together, so repeated rows get slots of their own and a key repeated any
    number of times stays one row until the end.  An empty table gives an empty manifest.  Only these small
    columns are shuffled, never the texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"))
    counted = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumns({"shard": jump_shard(F.col(key), shards),
                             "grown_shard": jump_shard(F.col(key), shards + 1)}))
    placed = with_offset(counted, ["shard"], F.col("_copies"), rows.columns, "_first")
    # Two steps, so that no array of slots grows with the number of copies.
    steps = placed.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1,
                                                            F.lit(COPIES_PER_STEP).cast("long"))))
    last = F.least(F.col("_step") + COPIES_PER_STEP, F.col("_copies")) - 1
    slots = steps.withColumn("slot", F.explode(F.sequence(F.col("_first") + F.col("_step"), F.col("_first") + last)))
    return slots.select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
