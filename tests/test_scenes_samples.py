"""Scene matching and sample handling on made-up samples and catalog entries."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Row

from terramosaic.operators import samples as A
from terramosaic.operators import scenes as Z
from terramosaic.sources.tables import SAMPLES, SCENES

UTC = dt.timezone.utc


def scene(sid, day, cloud, box=(-101.0, 19.0, -99.0, 21.0), platform="Sentinel-2A", hour=10):
    ts = dt.datetime(2022, 1, day, hour, tzinfo=UTC)
    return Row(scene_id=sid, ts=ts, platform=platform, min_lon=box[0], min_lat=box[1], max_lon=box[2],
               max_lat=box[3], cloud_cover=cloud, published=ts + dt.timedelta(days=1))


def test_best_scene_ties_window_and_missing(spark):
    samples = spark.createDataFrame([
        Row(uid="aaaaa", latitude=20.0, longitude=-100.0, date="2022-01-20"),
        Row(uid="bbbbb", latitude=20.0, longitude=-100.0, date=None),           # no date: no scene
        Row(uid="ccccc", latitude=50.0, longitude=10.0, date="2022-01-20"),     # outside every scene
        Row(uid="ddddd", latitude=20.0, longitude=-100.0, date=" 2022-01-05 "), # spaces around the date
    ], SAMPLES)
    scenes = spark.createDataFrame([
        scene("s-late", 21, 1.0),                 # after the sample date
        scene("s-b", 10, 5.0), scene("s-a", 10, 5.0),   # equal cloud, same day: smaller id wins
        scene("s-a", 10, 5.0),                    # repeated catalog row
        scene("s-cloud", 12, 25.0),               # not under 25
        scene("s-null", 12, None),                # null cloud never qualifies
        scene("s-l8", 12, 0.0, platform="landsat-8"),
        scene("s-early", 4, 4.0),                 # 16 days before aaaaa: outside its window
        scene("s-lower", 3, 3.0, platform="sentinel-2b"),  # lower-case platform, only in ddddd's window
    ], SCENES)
    best = {r["uid"]: r["scene_id"] for r in Z.best_scene_per_sample(samples, scenes).collect()}
    assert best == {"aaaaa": "s-a", "bbbbb": None, "ccccc": None, "ddddd": "s-lower"}
    latest = {r["uid"]: r["scene_id"] for r in Z.latest_scene_per_sample(samples, scenes).collect()}
    assert latest["aaaaa"] == "s-cloud"      # latest ts shared with s-null: smaller id wins


def test_box_candidates_emitted_once_across_cells(spark):
    # A sample box straddling the 1-degree cell corner at (-100, 20) meets the scene in four cells.
    samples = spark.createDataFrame([Row(uid="edgez", latitude=20.0, longitude=-100.0, date="2022-01-20")], SAMPLES)
    scenes = spark.createDataFrame([scene("s1", 19, 1.0, box=(-100.5, 19.5, -99.5, 20.5))], SCENES)
    rows = Z.scene_candidates(samples, scenes).collect()
    assert len(rows) == 1 and rows[0]["contains"]
    small = spark.createDataFrame([scene("s2", 19, 1.0, box=(-100.001, 19.0, -99.0, 21.0))], SCENES)
    rows = Z.scene_candidates(samples, small).collect()
    assert len(rows) == 1 and not rows[0]["contains"]


def test_sample_validation_and_dates(spark):
    df = spark.createDataFrame([
        Row(uid="ok", latitude=10.0, longitude=20.0, date="2022-02-28"),
        Row(uid="bad-day", latitude=10.0, longitude=20.0, date="2022-02-30"),
        Row(uid="bad-form", latitude=10.0, longitude=20.0, date="2022-2-3"),
        Row(uid="bad-lat", latitude=91.0, longitude=20.0, date="2022-02-01"),
        Row(uid=None, latitude=1.0, longitude=2.0, date="2022-02-01"),
    ], SAMPLES)
    checked = A.validate_samples(df)
    assert [r["uid"] for r in A.valid_samples(checked).collect()] == ["ok"]
    reasons = {r["uid"]: r["reject_reason"] for r in A.rejected_samples(checked).collect()}
    assert reasons == {"bad-day": "malformed date", "bad-form": "malformed date", "bad-lat": "latitude out of range",
                       None: "missing uid"}


def vincenty_direct(lat, lon, bearing, dist, a=6378137.0, f=1 / 298.257223563):
    """Reference solution of the direct geodesic problem (Vincenty 1975), iterated to 1e-12."""
    b = (1 - f) * a
    alpha1 = math.radians(bearing)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat)))
    sigma1 = math.atan2(math.tan(u1), math.cos(alpha1))
    sin_alpha = math.cos(u1) * math.sin(alpha1)
    cos2_alpha = 1 - sin_alpha ** 2
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sigma = dist / (b * big_a)
    for _ in range(200):
        two_sm = 2 * sigma1 + sigma
        ds = big_b * math.sin(sigma) * (math.cos(two_sm) + big_b / 4 * (math.cos(sigma) * (-1 + 2 * math.cos(two_sm) ** 2)
             - big_b / 6 * math.cos(two_sm) * (-3 + 4 * math.sin(sigma) ** 2) * (-3 + 4 * math.cos(two_sm) ** 2)))
        new = dist / (b * big_a) + ds
        if abs(new - sigma) < 1e-12:
            sigma = new
            break
        sigma = new
    two_sm = 2 * sigma1 + sigma
    tmp = math.sin(u1) * math.sin(sigma) - math.cos(u1) * math.cos(sigma) * math.cos(alpha1)
    lat2 = math.atan2(math.sin(u1) * math.cos(sigma) + math.cos(u1) * math.sin(sigma) * math.cos(alpha1),
                      (1 - f) * math.sqrt(sin_alpha ** 2 + tmp ** 2))
    lam = math.atan2(math.sin(sigma) * math.sin(alpha1),
                     math.cos(u1) * math.cos(sigma) - math.sin(u1) * math.sin(sigma) * math.cos(alpha1))
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    lon2 = lam - (1 - c) * f * sin_alpha * (sigma + c * math.sin(sigma) * (math.cos(two_sm) + c * math.cos(sigma)
                                                                          * (-1 + 2 * math.cos(two_sm) ** 2)))
    return math.degrees(lat2), lon + math.degrees(lon2)


def test_geodesic_boxes_within_one_percent(spark):
    pts = [(0.0, 0.0), (20.75, -102.96), (-33.9, 151.2), (64.1, -21.9), (31.99, -104.17)]
    df = spark.createDataFrame([Row(uid=str(i), latitude=la, longitude=lo, date=None)
                                for i, (la, lo) in enumerate(pts)], SAMPLES)
    got = {r["uid"]: r for r in A.sample_geodesic_boxes(df).collect()}
    for i, (la, lo) in enumerate(pts):
        r = got[str(i)]
        for key, bearing, idx in (("min_lat", 180, 0), ("max_lat", 0, 0), ("min_lon", 270, 1), ("max_lon", 90, 1)):
            ref = vincenty_direct(la, lo, bearing, 50_000.0)[idx]
            own = la if idx == 0 else lo
            assert abs((r[key] - own) - (ref - own)) <= 0.01 * abs(ref - own), (i, key)


def test_lcc_false_origin_and_mercator_round_trip(spark):
    df = spark.createDataFrame([Row(uid="o", latitude=12.0, longitude=-102.0, date=None)], SAMPLES)
    r = A.project_samples_lcc(df).collect()[0]
    assert abs(r["x"] - 2_500_000.0) < 1e-6 and abs(r["y"]) < 1e-6
    box = A.sample_mercator_boxes(df).collect()[0]
    assert box["min_lon"] < -102.0 < box["max_lon"] and box["min_lat"] < 12.0 < box["max_lat"]
    assert np.isclose(box["max_lon"] - box["min_lon"], math.degrees(2000 / 6378137.0))


def test_top_scenes_ties_and_missing_cloud(spark):
    found = spark.createDataFrame([
        scene("s-b", 20, 7.0), scene("s-a", 20, 9.0),   # newest day shared: smaller id wins
        scene("s-null", 21, None, hour=1),              # newest of all, but no cloud cover
        scene("s-c", 3, 2.0), scene("s-d", 3, 2.0),     # equal cloud, same time: smaller id wins
    ], SCENES).select("scene_id", "ts", "platform", "cloud_cover")
    picks = {r["criterion"]: r["scene_id"] for r in Z.top_scenes(found).collect()}
    assert picks == {"newest": "s-null", "least_cloudy": "s-c"}
    picks = {r["criterion"]: r["scene_id"] for r in Z.top_scenes(found.where("scene_id != 's-null'")).collect()}
    assert picks == {"newest": "s-a", "least_cloudy": "s-c"}
