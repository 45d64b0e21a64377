"""Coordinate expressions: Web Mercator boxes, geodesic offsets, Lambert conformal conic.

All formulas are plain column arithmetic, so they run inside whole-stage code
generation with no Python round trip.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import GRS80_A, GRS80_F, MERCATOR_RADIUS, WGS84_A, WGS84_F


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.col(v)


# ---------------------------------------------------------------- Web Mercator (EPSG:3857)

def mercator_xy(lon, lat, radius: float = MERCATOR_RADIUS) -> tuple[Column, Column]:
    """Spherical Web-Mercator metres of a lon/lat point in degrees."""
    x = F.lit(radius) * F.radians(_c(lon))
    y = F.lit(radius) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))
    return x, y


def mercator_inverse(x: Column, y: Column, radius: float = MERCATOR_RADIUS) -> tuple[Column, Column]:
    """Web-Mercator metres back to lon/lat degrees."""
    return F.degrees(x / F.lit(radius)), F.degrees(F.atan(F.sinh(y / F.lit(radius))))


def mercator_box(lon, lat, buffer_m: float = 1000.0, radius: float = MERCATOR_RADIUS) -> dict[str, Column]:
    """Box of +/- ``buffer_m`` Web-Mercator units around a point, corners back in degrees."""
    x, y = mercator_xy(lon, lat, radius)
    west, south = mercator_inverse(x - F.lit(buffer_m), y - F.lit(buffer_m), radius)
    east, north = mercator_inverse(x + F.lit(buffer_m), y + F.lit(buffer_m), radius)
    return {"min_lon": west, "min_lat": south, "max_lon": east, "max_lat": north}


# ---------------------------------------------------------------- geodesic offsets on an ellipsoid

GEODESIC_STEPS = 6


def geodesic_destination(lon, lat, bearing: float, distance_m: float, a: float = WGS84_A, f: float = WGS84_F) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) reached from a point along the geodesic that leaves at ``bearing`` (degrees).

    Vincenty's direct solution on the ellipsoid (Survey Review 23, 1975), right to about a millimetre.  Its angular
    distance settles within a few steps at any length.
    """
    start, sin_1, cos_1 = F.radians(_c(lat)), math.sin(math.radians(bearing)), math.cos(math.radians(bearing))
    flat = F.atan((1 - f) * F.tan(start))
    sin_u, cos_u = F.sin(flat), F.cos(flat)
    sin_a = cos_u * sin_1
    cos2_a = 1 - sin_a * sin_a
    u2 = cos2_a * (1 / (1 - f) ** 2 - 1)
    big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    first = F.atan2(F.tan(flat), F.lit(cos_1))
    even = F.lit(distance_m / (a * (1 - f))) / big_a

    def step(sigma: Column, _: Column) -> Column:
        middle = F.cos(2 * first + sigma)
        inner = F.cos(sigma) * (2 * middle * middle - 1) - big_b / 6 * middle * (4 * F.sin(sigma) * F.sin(sigma) - 3) * (4 * middle * middle - 3)
        return even + big_b * F.sin(sigma) * (middle + big_b / 4 * inner)

    def destination(sigma: Column) -> Column:
        sin_s, cos_s, middle = F.sin(sigma), F.cos(sigma), F.cos(2 * first + sigma)
        end = F.atan2(sin_u * cos_s + cos_u * sin_s * cos_1, (1 - f) * F.hypot(sin_a, sin_u * sin_s - cos_u * cos_s * cos_1))
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        away = F.atan2(sin_s * sin_1, cos_u * cos_s - sin_u * sin_s * cos_1)
        away = away - (1 - c) * f * sin_a * (sigma + c * sin_s * (middle + c * cos_s * (2 * middle * middle - 1)))
        return F.struct((_c(lon) + F.degrees(away)).alias("lon"), F.degrees(end).alias("lat"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(GEODESIC_STEPS)), even, step, destination)
    return found["lon"], found["lat"]


def geodesic_box(lon, lat, distance_m: float = 50_000.0, a: float = WGS84_A, f: float = WGS84_F) -> dict[str, Column]:
    """Latitudes reached going due south and north, and longitudes going due west and east, by ``distance_m``."""
    (_, south), (west, _), (_, north), (east, _) = (geodesic_destination(lon, lat, b, distance_m, a, f) for b in (180, 270, 0, 90))
    return {"min_lon": west, "min_lat": south, "max_lon": east, "max_lat": north}


# ---------------------------------------------------------------- Lambert conformal conic (2SP)

# Defining parameters of EPSG:6362 (Mexico ITRF92 / LCC): standard parallels 17.5 N and 29.5 N,
# false origin 12 N 102 W, false easting 2,500,000 m, false northing 0, GRS 1980 ellipsoid.
LCC_6362 = {"lat1": 17.5, "lat2": 29.5, "lat0": 12.0, "lon0": -102.0, "fe": 2_500_000.0, "fn": 0.0,
            "a": GRS80_A, "f": GRS80_F}


def _lcc_constants(p: dict) -> tuple[float, float, float, float]:
    a, f = p["a"], p["f"]
    e = math.sqrt(f * (2 - f))

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    p1, p2, p0 = (math.radians(p[k]) for k in ("lat1", "lat2", "lat0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    r0 = a * big_f * t(p0) ** n
    return e, n, big_f, r0


def lcc_project(lon, lat, params: dict | None = None) -> tuple[Column, Column]:
    """Easting/northing (metres) of geodetic lon/lat under a two-standard-parallel LCC projection.

    Closed form of the conformal conic on the ellipsoid (Snyder, Map
    Projections: A Working Manual, 1987, eqs. 15-1..15-10, 14-15).
    """
    p = params or LCC_6362
    e, n, big_f, r0 = _lcc_constants(p)
    phi = F.radians(_c(lat))
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
    r = F.lit(p["a"] * big_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * (F.radians(_c(lon)) - F.lit(math.radians(p["lon0"])))
    easting = F.lit(p["fe"]) + r * F.sin(theta)
    northing = F.lit(p["fn"] + r0) - r * F.cos(theta)
    return easting, northing


# ---------------------------------------------------------------- calendar helpers

def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def parse_iso_date(text) -> Column:
    """``YYYY-MM-DD`` text (edge spaces ignored) to a date; NULL when malformed or not a real date."""
    s = F.trim(_c(text))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


# ---------------------------------------------------------------- from the chips' grid to UTM

def lcc_unproject(x, y, params: dict | None = None) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) of a point in LCC metres; the inverse of :func:`lcc_project`.

    The geodetic latitude comes from the conformal one by a series in the eccentricity (Snyder 1987, eq. 3-5),
    right to well under a millimetre.
    """
    p = params or LCC_6362
    e, n, big_f, r0 = _lcc_constants(p)
    across, down = _c(x) - F.lit(p["fe"]), F.lit(r0 + p["fn"]) - _c(y)
    t = F.pow(F.hypot(across, down) / F.lit(p["a"] * big_f), F.lit(1 / n))
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    terms = (e**2 / 2 + 5 * e**4 / 24 + e**6 / 12 + 13 * e**8 / 360, 7 * e**4 / 48 + 29 * e**6 / 240 + 811 * e**8 / 11520,
             7 * e**6 / 120 + 81 * e**8 / 1120, 4279 * e**8 / 161280)
    phi = chi
    for i, term in enumerate(terms, 1):
        phi = phi + F.lit(term) * F.sin(2 * i * chi)
    return F.lit(p["lon0"]) + F.degrees(F.atan2(across, down) / F.lit(n)), F.degrees(phi)


def utm_project(lon, lat, zone, a: float = WGS84_A, f: float = WGS84_F) -> tuple[Column, Column]:
    """Easting and northing (metres) in a northern UTM zone, by Krueger's series in the third flattening.

    Right to well under a millimetre within the zone and its neighbours.
    """
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    radius = 0.9996 * a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alpha = (n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180, 13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
             61 * n**3 / 240 - 103 * n**4 / 140, 49561 * n**4 / 161280)
    s = F.sin(F.radians(_c(lat)))
    t = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))
    away = F.radians(_c(lon) - (_c(zone) * 6 - 183))
    xi = F.atan2(t, F.cos(away))
    eta = F.asinh(F.sin(away) / F.hypot(t, F.cos(away)))
    east, north = eta, xi
    for i, term in enumerate(alpha, 1):
        east = east + F.lit(term) * F.cos(2 * i * xi) * F.sinh(2 * i * eta)
        north = north + F.lit(term) * F.sin(2 * i * xi) * F.cosh(2 * i * eta)
    return F.lit(500_000.0) + F.lit(radius) * east, F.lit(radius) * north
