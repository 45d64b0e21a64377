"""Benchmark passages in documents, by a prefix-filtered join of word shingles."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage, text_hash

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Words of a text with A-Z in lower case: runs of 0-9, a-z and characters beyond ASCII.  Null has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _shingles(words: Column, size: int) -> Column:
    """(``pos``, ``shingle``) of every run of ``size`` words."""
    # The one-element array binds the words, so they are cut once and not for each position.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size),
        lambda i: F.struct(i.alias("pos"), F.array_join(F.slice(w, i + 1, size), " ").alias("shingle"))))
        .otherwise(F.array().cast("array<struct<pos:int,shingle:string>>"))))


def _windows(items: DataFrame, window: int, shingle: int, item_key: str, text: str) -> tuple[Stage, DataFrame]:
    """The items' different windows with their shingles, and which items hold which window.

    A window is ``window`` consecutive words; a shorter item is one window.  Each shingle carries its offset
    and whether it is one of those that together cover the window.
    """
    words = items.select(F.col(item_key).cast("string").alias("item"), words_of(text).alias("words")).where("size(words) > 0")
    length = F.least(F.lit(window), F.size("words"))
    held = (words.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)))
            .select("item", F.slice("words", F.col("start"), length).alias("words")).distinct())
    held = held.select("item", F.array_join("words", " ").alias("window"), "words")
    size = F.least(F.lit(shingle), F.size("words"))
    parts = (held.select("window", "words").distinct()
             .withColumns({"length": F.size("words"), "size": size})
             .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
             .select("window", "length", "size", "offset",
                     F.array_join(F.slice("words", F.col("offset") + 1, F.col("size")), " ").alias("shingle"),
                     ((F.col("offset") % F.col("size") == 0) | (F.col("offset") == F.col("length") - F.col("size"))).alias("covers")))
    return Stage(parts, "benchmark-windows"), held.select("item", "window")


def passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, key: str = "doc_id",
             text: str = "text", item_key: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Where windows of the items occur in the documents, and which items hold which ``window``.

    Occurrences are (``_key``, ``_hash``, ``start``, ``length``, ``window``), where ``_hash`` is the hash of the
    document's text and ``start`` counts words from 0.

    Documents are cut into shingles, and only positions of shingles that an item has are written.  Their counts
    order the shingles of each window by rarity.  As a window must occur whole, its necessary prefix is its
    rarest shingle alone: only that one is joined to propose a place, and a window with a shingle that no
    document has is given up before.  The place must lie within the document, and the shingles that cover the
    window must all stand at their offsets, which makes all its words equal.
    """
    parts, held = _windows(items, window, shingle, item_key, item_text)
    wanted = Stage(parts.rows.select("shingle").distinct().withColumn("id", F.monotonically_increasing_id()), "benchmark-shingles")
    parts_by_id = parts.rows.join(wanted.rows, "shingle").drop("shingle")
    # At most one size for each number of words up to ``shingle``.
    sizes = sorted(r["size"] for r in parts.rows.select("size").distinct().collect()) or [shingle]

    cut = docs.select(F.col(key).alias("_key"), text_hash(text).alias("_hash"), words_of(text).alias("_words"))
    cut = cut.select("_key", "_hash", F.size("_words").alias("n_words"),
                     F.inline(F.flatten(F.array(*[_shingles(F.col("_words"), s) for s in sizes]))))
    found = Stage(cut.join(wanted.rows, "shingle").select("_key", "_hash", "n_words", "pos", "id"), "benchmark-matches").rows

    counts = found.groupBy("id").agg(F.count(F.lit(1)).alias("times"))
    rarest = (parts_by_id.join(counts, "id", "left").groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "id", "offset")).alias("first"))
              .where("first.times > 0").select("window", "length", "first.id", "first.offset"))
    places = (found.join(rarest, "id").withColumn("start", F.col("pos") - F.col("offset"))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
              .select("_key", "_hash", "start", "length", "window"))
    cover = parts_by_id.where("covers").select("window", "offset", "id")
    needed = cover.groupBy("window").agg(F.count(F.lit(1)).alias("needed"))
    expected = (places.join(cover.join(needed, "window"), "window")
                .withColumn("pos", F.col("start") + F.col("offset")).alias("e"))
    standing = found.alias("f")
    same = (F.col("e._key").eqNullSafe(F.col("f._key")) & (F.col("e._hash") == F.col("f._hash"))
            & (F.col("e.pos") == F.col("f.pos")) & (F.col("e.id") == F.col("f.id")))
    occurring = (expected.join(standing, same, "left_semi")
                 .groupBy("_key", "_hash", "start", "length", "window", "needed")
                 .agg(F.count_distinct("pos").alias("standing")).where("standing = needed").drop("standing", "needed"))
    return Stage(occurring, "benchmark-passages").rows, held


def overlap_report(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, key: str = "doc_id",
                   text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit`` (words inside an item's window) and ``items`` (their ids).

    Null and empty texts have no words and no hits; so has every document if there are no items.  Repeated rows
    each get their row.  Items are told apart by their id, as text; an item without an id marks words but isn't
    listed.
    """
    occurring, held = passages(docs, items, window, shingle, key, text, item_key, item_text)
    one = ["_key", "_hash"]
    before = Window.partitionBy(*one).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = occurring.groupBy(*one, "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    new_from = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - new_from))
            .groupBy(*one).agg(F.sum("new").alias("n_hit")))
    listed = (occurring.select(*one, "window").distinct().join(held, "window").select(*one, "item").distinct()
              .groupBy(*one).agg(F.sort_array(F.collect_list("item")).alias("items")))
    found = Stage(hits.join(listed.toDF("_k", "_h", "items"), F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")),
                            "left").select(F.col("_key").alias("_k"), F.col("_hash").alias("_h"), "n_hit", "items"), "benchmark-hits").rows
    rows = docs.select(F.col(key).alias("_key"), text_hash(text).alias("_hash"), F.size(words_of(text)).cast("long").alias("n_words"))
    return (rows.join(found, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")), "left")
            .select(F.col("_key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
