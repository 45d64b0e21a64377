"""True scene coverage of sample boxes and geodesics, against grids of points and published coordinates."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from terramosaic.functions.geo import geodesic_destination
from terramosaic.operators.scenes import sample_boxes
from terramosaic.plans.samples_io import run_ingest_catalog_items, run_sample_scene_coverage
from terramosaic.sources import tables as S


def _share(ring, box, n=500):
    """Share of a box's grid points inside a ring, by the even-odd rule."""
    x0, y0, x1, y1 = box
    x, y = np.meshgrid(x0 + (np.arange(n) + 0.5) / n * (x1 - x0), y0 + (np.arange(n) + 0.5) / n * (y1 - y0))
    odd = np.zeros(x.shape, bool)
    for (ax, ay), (bx, by) in zip(ring, [*ring[1:], ring[0]]):
        if ay != by:
            odd ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
    return odd.mean()


def test_geodesic_of_a_published_survey_line(spark):
    """Flinders Peak to Buninyong, the line that Australia's survey manuals publish for testing."""
    def degrees(d, m, s):
        return (abs(d) + m / 60 + s / 3600) * (-1 if d < 0 else 1)

    end = geodesic_destination(F.lit(degrees(144, 25, 29.52440)), F.lit(degrees(-37, 57, 3.72030)), degrees(306, 52, 5.37), 54972.271)
    lon, lat = spark.range(1).select(*end).first()
    assert (lon, lat) == pytest.approx((degrees(143, 55, 35.38390), degrees(-37, 39, 10.15610)), abs=1e-7)  # 1 cm


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_equals_a_grid_of_points(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    boxes = {r.uid: r for r in sample_boxes(S.read_samples_table(spark, data)).where("sample_date is not null").collect()}
    scenes = [r for r in run_ingest_catalog_items(spark, data).select("*", F.unix_seconds("ts").alias("s")).collect()
              if r.footprint and r.platform.lower().startswith("sentinel-2")]
    wanted = {}
    for uid, b in boxes.items():
        for s in scenes:
            age = (b.sample_date - dt.date(1970, 1, 1)).days - s.s // 86400
            if 0 <= age <= 15 and s.min_lon <= b.s_min_lon and s.min_lat <= b.s_min_lat and s.max_lon >= b.s_max_lon and s.max_lat >= b.s_max_lat:
                box = (b.s_min_lon, b.s_min_lat, b.s_max_lon, b.s_max_lat)
                wanted[uid, s.scene_id] = _share(s.footprint[0], box, 60) - sum(_share(hole, box, 60) for hole in s.footprint[1:])
    got = {(r.uid, r.scene_id): r.covered for r in run_sample_scene_coverage(spark, data).collect()}
    assert got.keys() == wanted.keys() and got
    assert all(abs(got[k] - wanted[k]) < 0.03 for k in wanted)
