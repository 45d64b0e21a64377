"""Whole jobs over the supplied tables: splits, quantiles, GeoJSON, upserts, streaming restarts, models."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from terramosaic.operators import composite as C
from terramosaic.plans import samples_io, trainlog
from terramosaic.session import work_path
from terramosaic.sources import tables as S
from terramosaic.sources.storage import VersionedTable
from terramosaic.streaming.catalog import SCENE_CATALOG_SQL, maintain_catalog
from terramosaic.streaming import composite_stream
from terramosaic.streaming.composite_stream import maintain_composites
from terramosaic.plans.composites import CLOUDFREE_COMPOSITE_SQL

from .compare import assert_same

UTC = dt.timezone.utc


def test_approx_quantiles_rank_bound(spark, sf001):
    obs = S.read_pixel_obs(spark, sf001)
    got = C.approx_band_quantiles(obs).where(F.col("band") == "b04").collect()
    clear = obs.where(~F.col("scl").isin(0, 3, 8, 9, 10)).where(F.col("b04").isNotNull())
    for r in got:
        vals = sorted(v["b04"] for v in clear.where(F.col("chip_id") == r["chip_id"]).select("b04").collect())
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_samples_geojson_features(spark, sf001):
    rows = samples_io.run_samples_to_geojson(spark, sf001).collect()
    for r in rows:
        f = json.loads(r["feature"])
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert set(f["properties"]) == {"uid", "date", "region", "severity"} and f["properties"]["uid"] == r["uid"]


def test_merge_train_log_is_idempotent(spark, sf001):
    root = work_path(spark, "metrics-test")
    log = S.read_train_log(spark, sf001)
    first = trainlog.upsert_train_log(spark, log, root)
    version = VersionedTable(spark, root).current_version()
    again = trainlog.upsert_train_log(spark, log, root)
    assert VersionedTable(spark, root).current_version() == version
    assert first.exceptAll(again).count() == 0 and again.count() == first.count()
    assert_same(again, trainlog.MERGE_TRAIN_LOG_SQL, sf001)


def _feed(spark, df, ts_col, folder, months):
    for lo, hi in months:
        df.where((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi))).coalesce(1).write.mode("append").parquet(folder)


def test_more_rows_in_closing_bins_give_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(composite_stream, "TASK_ROWS", 100)
    made_up = spark.range(4000).selectExpr("'A' AS chip_id", "'S' AS scene_id", "int(id) AS x", "0 AS y", "timestamp'2022-01-01' AS ts", "4 AS scl")
    columns = [f"CAST({f.name if f.name in made_up.columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in S.PIXEL_OBS.fields]
    made_up.selectExpr(*columns).write.parquet(str(tmp_path / "feed"))
    result = maintain_composites(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    sizes = [r["count"] for r in result.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 40 and max(sizes) < 200   # the session's 8 partitions would hold 500 each


def test_streaming_composite_survives_restart(spark, sf001):
    obs = S.read_pixel_obs(spark, sf001)
    feed = work_path(spark, "feed")
    out = work_path(spark, "stream")
    edges = [dt.datetime(2021, 1, 1, tzinfo=UTC)] + [dt.datetime(2021 + (m > 12), (m - 1) % 12 + 1, 1, tzinfo=UTC)
                                                      for m in range(11, 19)] + [dt.datetime(2030, 1, 1, tzinfo=UTC)]
    months = list(zip(edges, edges[1:]))
    months.reverse()                                                               # newest rows come first
    _feed(spark, obs, "ts", feed, months[:4])
    assert maintain_composites(spark, feed, out, max_files_per_trigger=2, close=False).count() == 0  # stopped part-way
    _feed(spark, obs, "ts", feed, months[4:])
    result = maintain_composites(spark, feed, out, max_files_per_trigger=2)        # resumed from checkpoint
    assert_same(result, CLOUDFREE_COMPOSITE_SQL, sf001)
    _feed(spark, obs, "ts", feed, months[5:6])                                     # too late: closed bins don't change
    assert_same(maintain_composites(spark, feed, out), CLOUDFREE_COMPOSITE_SQL, sf001)
    assert spark.read.parquet(f"{out}/late").count() > 0


def test_live_feed_closes_bins_after_the_delay(spark, sf001):
    feed, out = work_path(spark, "feed"), work_path(spark, "stream")
    S.read_pixel_obs(spark, sf001).where(F.col("ts") < F.lit(dt.datetime(2021, 12, 20, tzinfo=UTC))).write.parquet(feed)
    result = maintain_composites(spark, feed, out, delay=dt.timedelta(days=1), close=False)
    assert {r.bin for r in result.select("bin").distinct().collect()} == {0, 1, 2}


def test_catalog_upsert_survives_restart(spark, sf001):
    scenes = S.read_scenes(spark, sf001)
    feed = work_path(spark, "scenes-feed")
    out = work_path(spark, "catalog")
    cut = dt.datetime(2022, 1, 15, tzinfo=UTC)
    scenes.where(F.col("published") < F.lit(cut)).write.mode("append").parquet(feed)
    maintain_catalog(spark, feed, out)
    scenes.where(F.col("published") >= F.lit(cut)).write.mode("append").parquet(feed)
    scenes.limit(5).write.mode("append").parquet(feed)                               # repeated entries
    assert_same(maintain_catalog(spark, feed, out), SCENE_CATALOG_SQL, sf001)
