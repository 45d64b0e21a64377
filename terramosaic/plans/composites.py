"""Batch jobs over pixel observations: composites and their quality reports.

Each ``run_*`` function takes a SparkSession and the folder holding the input
tables and returns the result DataFrame (lazy; nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import composite as C
from ..operators.series import cloudfree_series, dense_composite
from ..sources import tables as S

# Reference SQL (DuckDB dialect) over views named like the input tables.  The test-suite runs
# each statement and compares it with the Spark job; they restate the definitions, not the plans.
BANDS_SQL = ["b02", "b03", "b04", "b05", "b06", "b07", "b08", "b8a", "b11", "b12"]
CLEAR_SQL = "scl NOT IN (0, 3, 8, 9, 10)"
# Right-closed 14-day bin of ts counted from 2021-10-30T00:00Z (1635552000 s after the epoch).
_BIN_SQL = "CAST(floor((epoch_us(ts) - 1635552000000000 - 1) / 1209600000000.0) AS INTEGER)"

BINNED_OBS_CTE = f"""binned AS (
  SELECT *, {_BIN_SQL} AS bin FROM (SELECT DISTINCT * FROM pixel_obs)
)"""

CLOUDFREE_CTE = BINNED_OBS_CTE + """,
cloudfree AS (
  SELECT chip_id, y, x, bin, to_timestamp(1635552000 + bin * 1209600) AS bin_start,
""" + ",\n".join(
    f"    CAST(floor(coalesce(median({b}) FILTER (WHERE {CLEAR_SQL}), median({b}))) AS INTEGER) AS {b}"
    for b in BANDS_SQL) + """
  FROM binned WHERE bin BETWEEN 0 AND 12
  GROUP BY chip_id, y, x, bin
)"""

CLOUDFREE_COMPOSITE_SQL = f"WITH {CLOUDFREE_CTE}\nSELECT * FROM cloudfree"

MASKED_COMPOSITE_SQL = f"WITH {BINNED_OBS_CTE}\nSELECT chip_id, y, x, bin,\n" + ",\n".join(
    f"  CAST(median({b}) FILTER (WHERE {CLEAR_SQL}) AS DOUBLE) AS {b}" for b in BANDS_SQL
) + "\nFROM binned WHERE bin BETWEEN 0 AND 12 GROUP BY chip_id, y, x, bin"

ALL_COMPOSITE_SQL = f"WITH {BINNED_OBS_CTE}\nSELECT chip_id, y, x, bin,\n" + ",\n".join(
    f"  CAST(median({b}) AS DOUBLE) AS {b}" for b in BANDS_SQL
) + "\nFROM binned WHERE bin BETWEEN 0 AND 12 GROUP BY chip_id, y, x, bin"

COMPOSITE_QUALITY_SQL = f"""WITH {BINNED_OBS_CTE},
per_pixel AS (
  SELECT chip_id, y, x, bin, count(*) AS n, count(*) FILTER (WHERE {CLEAR_SQL}) AS n_clear
  FROM binned WHERE bin BETWEEN 0 AND 12 GROUP BY chip_id, y, x, bin
)
SELECT chip_id, bin, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n_clear) AS BIGINT) AS n_clear,
  CAST(count(*) AS BIGINT) AS n_pixels, CAST(count(*) FILTER (WHERE n_clear = 0) AS BIGINT) AS n_fallback,
  CAST(sum(n_clear) AS DOUBLE) / sum(n) AS clear_share
FROM per_pixel GROUP BY chip_id, bin"""

_UNPIVOT_CLOUDFREE = "UNPIVOT cloudfree ON " + ", ".join(BANDS_SQL) + " INTO NAME band VALUE value"

BAND_STATS_SQL = f"""WITH {CLOUDFREE_CTE},
long AS ({_UNPIVOT_CLOUDFREE})
SELECT chip_id, band, CAST(min(value) AS INTEGER) AS min_value, CAST(max(value) AS INTEGER) AS max_value,
  avg(value) AS mean_value, CAST(median(value) AS DOUBLE) AS median_value
FROM long WHERE value IS NOT NULL GROUP BY chip_id, band"""

RGB_PREVIEW_SQL = f"WITH {CLOUDFREE_CTE}\nSELECT chip_id, y, x, bin,\n" + ",\n".join(
    f"  CASE WHEN {b} IS NULL THEN NULL ELSE CAST(floor(least(255.0, greatest(0.0, 255.0 * {b} / 3000.0))) AS INTEGER)"
    f" END AS {c}" for c, b in (("r", "b04"), ("g", "b03"), ("b", "b02"))
) + "\nFROM cloudfree"

BAND_NORMALISE_STATS_SQL = f"""WITH {CLOUDFREE_CTE},
long AS ({_UNPIVOT_CLOUDFREE})
SELECT band, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, var_pop(value) AS var_pop,
  1.0 / sqrt(var_pop(value) + 0.00001) AS scale
FROM long WHERE value IS NOT NULL GROUP BY band"""

CLASS_SPECTRAL_PROFILE_SQL = f"""WITH {CLOUDFREE_CTE},
labelled AS (
  SELECT l.class_dn, c.* EXCLUDE (chip_id, y, x, bin_start)
  FROM cloudfree c JOIN label_masks l USING (chip_id, y, x) WHERE l.class_dn BETWEEN 1 AND 10
),
long AS (UNPIVOT labelled ON {", ".join(BANDS_SQL)} INTO NAME band VALUE value)
SELECT k.name, long.bin, long.band, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean_value
FROM long JOIN classes k ON k.dn = long.class_dn WHERE value IS NOT NULL
GROUP BY k.name, long.bin, long.band"""

# Every observed pixel with its 13 x 10 cloud-free series; bins without rows hold ten NULLs.
CUBE_CTE = CLOUDFREE_CTE + """,
pixels AS (SELECT DISTINCT chip_id, y, x FROM pixel_obs),
spine AS (SELECT chip_id, y, x, CAST(unnest(range(13)) AS INTEGER) AS bin FROM pixels),
steps AS (
  SELECT s.chip_id, s.y, s.x, s.bin,
    CASE WHEN c.chip_id IS NULL THEN CAST([NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL] AS INTEGER[])
         ELSE [c.b02, c.b03, c.b04, c.b05, c.b06, c.b07, c.b08, c.b8a, c.b11, c.b12] END AS vals
  FROM spine s LEFT JOIN cloudfree c USING (chip_id, y, x, bin)
),
cube AS (SELECT chip_id, y, x, list(vals ORDER BY bin) AS series FROM steps GROUP BY chip_id, y, x)"""

COMPOSITE_CUBE_SQL = f'WITH {CUBE_CTE}\nSELECT chip_id, y, x, series AS "X" FROM cube'

# Every observed pixel with all 13 bins; bins without rows hold NULL bands.
DENSE_COMPOSITE_SQL = f"WITH {CUBE_CTE}\nSELECT chip_id, y, x, bin,\n" + ",\n".join(
    f"  vals[{i + 1}] AS {b}" for i, b in enumerate(BANDS_SQL)) + "\nFROM steps"


def run_cloudfree_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form 14-day cloud-free composite of every observed pixel."""
    return C.cloudfree_composite(S.read_pixel_obs(spark, data_dir))


def run_masked_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.masked_composite(S.read_pixel_obs(spark, data_dir))


def run_all_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.all_composite(S.read_pixel_obs(spark, data_dir))


def run_composite_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.composite_quality(S.read_pixel_obs(spark, data_dir))


def run_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.band_stats(C.cloudfree_composite(S.read_pixel_obs(spark, data_dir)))


def run_rgb_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rgb_preview(C.cloudfree_composite(S.read_pixel_obs(spark, data_dir)))


def run_approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_band_quantiles(S.read_pixel_obs(spark, data_dir))


def run_band_normalise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.band_normalise_stats(C.cloudfree_composite(S.read_pixel_obs(spark, data_dir)))


def run_class_spectral_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = S.read_label_masks(spark, data_dir)
    comp = C.cloudfree_composite(S.read_pixel_obs(spark, data_dir), pixels=labels)
    return C.class_spectral_profile(comp, labels, S.read_classes(spark, data_dir))


def run_dense_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud-free composite of every observed pixel with all 13 bins present (NULL bands where a bin is empty)."""
    return dense_composite(composite_series(spark, data_dir))


def composite_series(spark: SparkSession, data_dir: str, pixels: DataFrame | None = None) -> DataFrame:
    """Per-pixel 13 x 10 cloud-free composite series of every observed pixel (shuffled once, on the pixel key).

    ``pixels`` (chip_id, y, x) restricts the work to those pixels.
    """
    return cloudfree_series(S.read_pixel_obs(spark, data_dir), pixels=pixels)
