"""Scenes on UTM grids brought onto chip grids: projections, and every pixel against a direct lookup."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from terramosaic.config import BANDS
from terramosaic.functions.geo import lcc_project, lcc_unproject, utm_project
from terramosaic.operators.warp import FINE_BANDS
from terramosaic.plans.stack import build_stack, read_stack, run_stack_scenes
from terramosaic.session import work_path
from terramosaic.sources import tables as S


def _lon_lat(x, y):
    """Inverse conic by fixed-point steps for the latitude."""
    a, f = 6378137.0, 1 / 298.257222101
    e = math.sqrt(f * (2 - f))

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    p1, p2, p0 = map(math.radians, (17.5, 29.5, 12.0))
    n = math.log(m(p1) / m(p2)) / math.log(t(p1) / t(p2))
    big = m(p1) / (n * t(p1) ** n)
    r0 = a * big * t(p0) ** n
    ts = (math.hypot(x - 2_500_000, r0 - y) / (a * big)) ** (1 / n)
    phi = math.pi / 2 - 2 * math.atan(ts)
    for _ in range(12):
        phi = math.pi / 2 - 2 * math.atan(ts * ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2))
    return math.atan2(x - 2_500_000, r0 - y) / n + math.radians(-102), phi


def _utm(lon, lat, zone):
    """Transverse Mercator by the classical series in powers of the distance from the central meridian."""
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    ep = e2 / (1 - e2)
    n, t, c = a / math.sqrt(1 - e2 * math.sin(lat) ** 2), math.tan(lat) ** 2, ep * math.cos(lat) ** 2
    w = (lon - math.radians(zone * 6 - 183)) * math.cos(lat)
    arc = a * ((1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * lat - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * lat)
               + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * lat) - 35 * e2**3 / 3072 * math.sin(6 * lat))
    east = n * (w + (1 - t + c) * w**3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep) * w**5 / 120)
    north = arc + n * math.tan(lat) * (w**2 / 2 + (5 - t + 9 * c + 4 * c * c) * w**4 / 24 + (61 - 58 * t + t * t + 600 * c - 330 * ep) * w**6 / 720)
    return 500_000 + 0.9996 * east, 0.9996 * north


def test_projections(spark):
    places = spark.createDataFrame([(-99.1, 19.4), (-102.0, 12.0), (-91.2, 30.7), (-115.9, 31.5)], "lon double, lat double")
    x, y = lcc_project("lon", "lat")
    rows = places.select("*", x.alias("x"), y.alias("y")).select("*", *[c.alias(n) for n, c in zip(("lon2", "lat2"), lcc_unproject("x", "y"))])
    for r in rows.collect():
        assert (r.lon2, r.lat2) == pytest.approx((r.lon, r.lat), abs=1e-9)  # 0.1 mm
    # The CN Tower in Toronto, whose UTM coordinates are widely published to the metre.
    east, north = utm_project(F.lit(-79.387139), F.lit(43.642566), F.lit(17))
    assert tuple(spark.range(1).select(east, north).first()) == pytest.approx((630084, 4833438), abs=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stack_equals_a_lookup_of_each_pixel(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    columns = ("scl", *BANDS)
    cells, zones = {}, {}
    for scene, epsg, res, gx, gy, *values in con.execute(f"SELECT scene_id, epsg, res, gx, gy, {', '.join(columns)} FROM '{data}/scene_bands.parquet'").fetchall():
        cells[scene, res, gx, gy] = dict(zip(columns, values))
        zones[scene] = epsg % 100
    wanted, unsure = {}, set()
    for chip, t, h, w in con.execute(f"SELECT chip_id, transform, h, w FROM '{data}/chips.parquet' WHERE epsg = 6362 AND h * w < 10000").fetchall():
        places = {(y, x): _lon_lat(t[2] + t[0] * (x + 0.5), t[5] + t[4] * (y + 0.5)) for y in range(h) for x in range(w)}
        for scene, zone in zones.items():
            pixels, seen = {}, False
            for at, place in places.items():
                east, north = _utm(*place, zone)
                if min(v % 10 for v in (east, north, -east, -north)) < 0.01:
                    unsure.add((chip, scene, *at))
                fine, coarse = (cells.get((scene, r, east // r, north // r)) for r in (10, 20))
                seen = seen or bool(fine or coarse)
                pixels[chip, scene, *at] = tuple(((fine if c in FINE_BANDS else coarse) or {}).get(c) or 0 for c in columns)
            wanted |= pixels if seen else {}
    rows = run_stack_scenes(spark, data).collect()
    got = {(r.chip_id, r.scene_id, r.y, r.x): tuple(r)[5:] for r in rows}
    assert len(got) == len(rows) and wanted and got.keys() == wanted.keys()
    assert not [k for k in wanted if got[k] != wanted[k] and k not in unsure]


def test_written_chips_are_skipped(spark, sf001):
    out, bands, chips = work_path(spark, "stack-test"), S.read_table(spark, sf001, "scene_bands"), S.read_chips(spark, sf001)
    first = chips.orderBy("chip_id").limit(1)
    assert build_stack(spark, bands, first, out) == 1
    assert build_stack(spark, bands, chips, out) == chips.count() - 1
    assert build_stack(spark, bands, chips, out) == 0
    assert read_stack(spark, out).count() == run_stack_scenes(spark, sf001).count()
