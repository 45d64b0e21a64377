"""Exact deduplication through an extendible-hash index kept on shared files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage, keep_rows, text_hash

BUCKET_ROWS = 1_000_000
SPARE_DEPTH = 2


def _directory(entries: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """Directory of the index: which bucket owns each cell (the leading bits of the hash).

    The directory starts with one bucket and doubles: a bucket over ``bucket_rows`` splits on the next bit of
    the hash.  The limit is lower where it would leave some of the session's shuffle partitions without a
    bucket.  Returns (``_cell``, ``bucket``) rows and the number of leading bits that make a cell.
    """
    rows = max(1, entries.count())
    owners = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_rows = max(1, min(bucket_rows, rows // owners))
    depth = math.ceil(math.log2(max(1, rows / bucket_rows))) + SPARE_DEPTH
    cells = entries.groupBy(_cell(depth)).agg(F.count(F.lit(1)).alias("_rows"))
    levels = (cells.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
              .withColumn("_prefix", F.expr(f"shiftrightunsigned(_cell, {depth} - _level)")))
    fitting = (levels.groupBy("_level", "_prefix").agg(F.sum("_rows").alias("_rows"))
               .where((F.col("_rows") <= bucket_rows) | (F.col("_level") == depth)).drop("_rows"))
    owner = F.min(F.struct("_level", "_prefix"))
    return (levels.join(fitting, ["_level", "_prefix"]).groupBy("_cell").agg(owner.alias("_owner"))
            .select("_cell", F.concat_ws("-", "_owner._level", "_owner._prefix").alias("bucket"))), depth


def _cell(depth: int):
    """The ``depth`` leading bits of the text hash."""
    return F.shiftrightunsigned(F.shiftrightunsigned(F.col("_hash"), 1), 63 - depth).alias("_cell")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Index of the different texts of ``docs``, written to the shared checkpoint folder.

    One entry per text: ``_hash`` (64 bits), ``text_sha256``, ``keep_id`` (the largest key) and
    ``group_size``.  Texts are grouped by their bytes, copies are counted before the shuffle.  Each bucket of
    the directory is one folder, written by one task in hash order, so texts that share a hash lie next to
    each other as a chain, told apart by their digest.
    """
    texts = (docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
             .groupBy("_text").agg(F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    entries = Stage(texts.select(text_hash("_text").alias("_hash"), F.sha2("_text", 256).alias("text_sha256"),
                                 "keep_id", "group_size"), "exact-entries")
    directory, depth = _directory(entries.rows, bucket_rows)
    owned = (entries.rows.withColumn("_cell", _cell(depth)).join(directory, "_cell").drop("_cell")
             .repartition("bucket").sortWithinPartitions("bucket", "_hash", "text_sha256"))
    index = Stage(owned, "exact-index", partition_by="bucket")
    entries.drop()
    return index.rows


def label_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; null counts as empty.  The row with the largest key of a group is
    kept.  Rows that repeat both key and text are all marked alike (:func:`drop_copies` leaves one of them).
    A null key is kept only where its whole group has none.  Only keys, hashes and digests are joined.
    """
    index = build_index(docs, key, text, bucket_rows)
    rows = docs.select(F.col(key), text_hash(text).alias("_hash"),
                       F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    return (rows.join(index, ["_hash", "text_sha256"])
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` with one row for each different text: the one with the largest key."""
    index = build_index(docs, key, text, bucket_rows)
    return keep_rows(docs, index.select(F.col("keep_id").alias("_key"), "_hash"), key, text)
