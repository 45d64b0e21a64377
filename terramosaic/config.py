"""Fixed values of the land-cover pipeline.

These values define the data model and must stay equal to the values the
original imagery pipeline used, or composites and labels stop lining up.
"""

from __future__ import annotations

import datetime as _dt

# The ten Sentinel-2 surface-reflectance bands kept for modelling, in model order.
BANDS: tuple[str, ...] = ("b02", "b03", "b04", "b05", "b06", "b07", "b08", "b8a", "b11", "b12")

# Scene-classification (SCL) codes treated as unusable: 0 no data, 3 cloud shadow,
# 8 cloud medium probability, 9 cloud high probability, 10 thin cirrus.
CLOUDY_SCL: tuple[int, ...] = (0, 3, 8, 9, 10)

# SCL codes that mark cloud or shadow only (no-data excluded).
CLOUD_ONLY_SCL: tuple[int, ...] = (3, 8, 9, 10)

# Valid ranges: SCL codes 0..11, uint16 reflectance.
SCL_MIN, SCL_MAX = 0, 11
BAND_MIN, BAND_MAX = 0, 65535

# Composite time axis: 14-day bins closed on the right, anchored at this instant (UTC),
# 13 bins covering the 2021-11-01..2022-04-30 search window.
BIN_ORIGIN = _dt.datetime(2021, 10, 30, tzinfo=_dt.timezone.utc)
BIN_DAYS = 14
N_BINS = 13

# Grid cell size of the chips in metres and the grid's coordinate reference system.
PIXEL_SIZE_M = 10.0
GRID_EPSG = 6362

# Inward buffer applied to label polygons so that labelled pixels are pure (metres).
LABEL_BUFFER_M = 20.0

# Number of land-cover classes and raster codes that mean "unlabelled" / "invalid".
N_CLASSES = 10
UNLABELLED_DN = 0
INVALID_DN = 255

# Minimum patch size kept by the sieve filter of the predicted class map (pixels).
SIEVE_MIN_PIXELS = 10

# Seed of the chip split and of the training batch shuffle.
SPLIT_SEED = 42

# Label smoothing of the cross-entropy loss.
LABEL_SMOOTHING = 0.1

# Batch-norm epsilon of the network's band normalisation.
NORM_EPS = 1e-5

# Spherical Web-Mercator radius (EPSG:3857), metres.
MERCATOR_RADIUS = 6378137.0

# WGS-84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563

# GRS 1980 ellipsoid.
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101
