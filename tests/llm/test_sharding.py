"""Shard assignment: size, gapless slots, and what moves when a shard is added."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from terramosaic.llm.sharding import jump_shard, shard_manifest


def test_manifest_of_odd_rows(spark):
    texts = {1: "é", 2: None, 3: "", 4: "x" * 200_000, None: "no key"}
    rows = [(k, t, 7) for k, t in texts.items()] + [(5, "repeated", 7)] * 40
    got = shard_manifest(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=4).collect()
    assert len(got) == len(rows)
    for r in got:
        body = (texts.get(r.doc_id, "repeated") or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 1, zlib.crc32(body), "key")
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert shard_manifest(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for shards in (1, 2, 8, 300):
        row = (keys.select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b"))
               .agg(F.sum(((F.col("a") != F.col("b")) & (F.col("b") != shards)).cast("int")).alias("stray"),
                    F.avg((F.col("a") != F.col("b")).cast("double")).alias("moved"),
                    F.max("a").alias("top")).first())
        assert row.stray == 0 and row.top == shards - 1
        assert abs(row.moved - 1 / (shards + 1)) < 0.02
    sizes = keys.groupBy(jump_shard(F.col("id"), 8)).count().toPandas()["count"]
    assert len(sizes) == 8 and sizes.min() > 2200 and sizes.max() < 2800
