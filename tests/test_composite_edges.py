"""Composite semantics on hand-built observations: bin edges, cloud fallback, medians, NULLs, copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from terramosaic.config import BANDS
from terramosaic.operators.composite import all_composite, cloudfree_composite, composite_quality, masked_composite
from terramosaic.sources.tables import PIXEL_OBS

UTC = dt.timezone.utc
ORIGIN = dt.datetime(2021, 10, 30, tzinfo=UTC)


def obs(spark, rows):
    full = []
    for r in rows:
        vals = {b: r.get("v") for b in BANDS}
        vals.update({k: v for k, v in r.items() if k in BANDS})
        full.append(Row(chip_id=r.get("chip", "c1"), scene_id=r["scene"], ts=r["ts"], y=r.get("y", 0),
                        x=r.get("x", 0), scl=r["scl"], **vals))
    return spark.createDataFrame(full, PIXEL_OBS)


def by_bin(df):
    return {(r["y"], r["x"], r["bin"]): r for r in df.collect()}


def test_right_closed_bins(spark):
    rows = [
        {"scene": "s0", "ts": ORIGIN, "scl": 4, "v": 1},                                        # on origin: out
        {"scene": "s1", "ts": ORIGIN + dt.timedelta(days=14), "scl": 4, "v": 10},               # right edge of bin 0
        {"scene": "s2", "ts": ORIGIN + dt.timedelta(days=14, microseconds=1), "scl": 4, "v": 20},  # bin 1
        {"scene": "s3", "ts": ORIGIN + dt.timedelta(days=14 * 13), "scl": 4, "v": 30},          # last instant of bin 12
        {"scene": "s4", "ts": ORIGIN + dt.timedelta(days=14 * 13, microseconds=1), "scl": 4, "v": 40},  # bin 13: out
    ]
    got = by_bin(cloudfree_composite(obs(spark, rows)))
    assert sorted(k[2] for k in got) == [0, 1, 12]
    assert got[(0, 0, 0)]["b02"] == 10 and got[(0, 0, 1)]["b02"] == 20 and got[(0, 0, 12)]["b02"] == 30


def test_clear_median_then_fallback_with_fill_zeros(spark):
    t = ORIGIN + dt.timedelta(days=3)
    rows = [
        # pixel (0,0): two clear values (even count -> mean of middles, floored), one cloudy
        {"scene": "a", "ts": t, "scl": 4, "v": 100},
        {"scene": "b", "ts": t + dt.timedelta(days=1), "scl": 5, "v": 105},
        {"scene": "c", "ts": t + dt.timedelta(days=2), "scl": 9, "v": 9000},
        # pixel (0,1): cloudy and a fill row only -> fallback median of all rows, zeros included
        {"scene": "a", "ts": t, "scl": 8, "v": 3001, "x": 1},
        {"scene": "b", "ts": t + dt.timedelta(days=1), "scl": 0, "v": 0, "x": 1},
        # pixel (0,2): kept codes 1, 2, 11 count as clear
        {"scene": "a", "ts": t, "scl": 11, "v": 7, "x": 2},
        {"scene": "b", "ts": t + dt.timedelta(days=1), "scl": 3, "v": 900, "x": 2},
    ]
    df = obs(spark, rows)
    got = by_bin(cloudfree_composite(df))
    assert got[(0, 0, 0)]["b02"] == 102          # median(100, 105) = 102.5 -> 102
    assert got[(0, 1, 0)]["b02"] == 1500         # median(3001, 0) = 1500.5 -> 1500
    assert got[(0, 2, 0)]["b02"] == 7
    masked = by_bin(masked_composite(df))
    assert masked[(0, 0, 0)]["b02"] == 102.5 and masked[(0, 1, 0)]["b02"] is None
    allm = by_bin(all_composite(df))
    assert allm[(0, 0, 0)]["b02"] == 105.0 and allm[(0, 1, 0)]["b02"] == 1500.5


def test_copies_count_once_and_nulls_are_ignored(spark):
    t = ORIGIN + dt.timedelta(days=3)
    rows = [
        {"scene": "a", "ts": t, "scl": 4, "v": 10},
        {"scene": "a", "ts": t, "scl": 4, "v": 10},      # delivered twice
        {"scene": "b", "ts": t + dt.timedelta(days=1), "scl": 4, "v": 20},
        {"scene": "c", "ts": t + dt.timedelta(days=2), "scl": 4, "v": 40, "b03": None},
    ]
    df = obs(spark, rows)
    got = by_bin(cloudfree_composite(df))[(0, 0, 0)]
    assert got["b02"] == 20                          # median(10, 20, 40), the copy counted once
    assert got["b03"] == 15                          # NULL ignored: median(10, 20)
    q = composite_quality(df).collect()[0]
    assert (q["n_rows"], q["n_clear"], q["n_pixels"], q["n_fallback"]) == (3, 3, 1, 0)
