"""Batch jobs reporting on what the input tables hold and how clean it is."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import grid as G
from ..operators import inventory as I
from ..operators.deliveries import delivery_check, files_to_load
from ..session import work_path
from ..sources import tables as S
from ..sources.storage import write_table

log = logging.getLogger(__name__)

_BANDS_SQL = ["b02", "b03", "b04", "b05", "b06", "b07", "b08", "b8a", "b11", "b12"]

# Reference SQL (DuckDB) of the report jobs.
MISSING_VALUE_REPORT_SQL = ("SELECT chip_id, CAST(count(*) AS BIGINT) AS n_rows,\n  CAST("
    + " + ".join(f"count(*) FILTER (WHERE {b} IS NULL)" for b in _BANDS_SQL) + " AS BIGINT) AS null_values,\n"
    + "  CAST(count(*) FILTER (WHERE scl = 0 AND " + " AND ".join(f"{b} = 0" for b in _BANDS_SQL)
    + ") AS BIGINT) AS fill_rows,\n  CAST("
    + " + ".join(f"count(*) FILTER (WHERE {b} = 65535)" for b in _BANDS_SQL) + " AS BIGINT) AS saturated_values,\n"
    + "  CAST(count(*) FILTER (WHERE scl < 0 OR scl > 11 OR "
    + " OR ".join(f"{b} < 0 OR {b} > 65535" for b in _BANDS_SQL) + ") AS BIGINT) AS out_of_range,\n  ("
    + " + ".join(f"count(*) FILTER (WHERE {b} IS NULL)" for b in _BANDS_SQL) + ") = 0 AS passes\n"
    + "FROM pixel_obs GROUP BY chip_id")

CHIP_INVENTORY_SQL = """WITH o AS (
  SELECT chip_id, count(*) AS n_rows, count(DISTINCT scene_id) AS n_scenes, count(DISTINCT [y, x]) AS n_pixels,
    CAST(max(y) + 1 AS INTEGER) AS seen_h, CAST(max(x) + 1 AS INTEGER) AS seen_w
  FROM pixel_obs GROUP BY chip_id
)
SELECT coalesce(c.chip_id, o.chip_id) AS chip_id, c.chip_id IS NOT NULL AS listed, c.epsg, c.h, c.w,
  coalesce(o.n_rows, 0) > 0 AS has_obs, CAST(coalesce(o.n_rows, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(o.n_scenes, 0) AS BIGINT) AS n_scenes, CAST(coalesce(o.n_pixels, 0) AS BIGINT) AS n_pixels,
  o.seen_h, o.seen_w
FROM chips c FULL OUTER JOIN o ON c.chip_id = o.chip_id"""

LABEL_COVERAGE_SQL = """SELECT c.chip_id,
  CAST(count(l.chip_id) FILTER (WHERE l.class_dn BETWEEN 1 AND 10) AS BIGINT) AS n_labelled,
  CAST(count(l.chip_id) FILTER (WHERE l.class_dn = 0) AS BIGINT) AS n_zero,
  CAST(count(l.chip_id) FILTER (WHERE l.class_dn NOT BETWEEN 0 AND 10) AS BIGINT) AS n_invalid,
  CAST(count(DISTINCT l.class_dn) FILTER (WHERE l.class_dn BETWEEN 1 AND 10) AS BIGINT) AS n_classes,
  count(l.chip_id) FILTER (WHERE l.class_dn BETWEEN 1 AND 10) / (c.h * c.w) AS coverage
FROM chips c LEFT JOIN label_masks l ON l.chip_id = c.chip_id GROUP BY c.chip_id, c.h, c.w"""

CLASS_HISTOGRAM_SQL = """WITH l AS (SELECT chip_id, class_dn AS dn FROM label_masks WHERE class_dn BETWEEN 1 AND 10),
g AS (
  SELECT chip_id, dn, count(*) AS n FROM l GROUP BY chip_id, dn
  UNION ALL SELECT CAST(NULL AS VARCHAR), dn, count(*) FROM l GROUP BY dn
)
SELECT g.chip_id, g.dn, k.name, CAST(g.n AS BIGINT) AS n, g.n / sum(g.n) OVER (PARTITION BY g.chip_id) AS share
FROM g LEFT JOIN classes k ON k.dn = g.dn"""

CLASS_LOOKUP_SQL = """SELECT dn, class_id, name, rgba, list_transform(rgba, lambda c: CAST(c AS DOUBLE) / 255) AS rgba_unit
FROM classes"""

SCENE_CLOUD_CHECK_SQL = """WITH o AS (SELECT DISTINCT * FROM pixel_obs),
p AS (
  SELECT scene_id, CAST(count(*) FILTER (WHERE scl <> 0) AS BIGINT) AS n_valid,
    CAST(count(*) FILTER (WHERE scl IN (3, 8, 9, 10)) AS BIGINT) AS n_cloudy
  FROM o GROUP BY scene_id
),
s AS (SELECT DISTINCT scene_id, cloud_cover FROM scenes)
SELECT p.scene_id, n_valid, n_cloudy,
  CASE WHEN n_valid > 0 THEN 100 * CAST(n_cloudy AS DOUBLE) / n_valid END AS observed_pct,
  s.cloud_cover AS catalog_pct,
  CASE WHEN n_valid > 0 THEN 100 * CAST(n_cloudy AS DOUBLE) / n_valid END - s.cloud_cover AS diff
FROM p LEFT JOIN s ON s.scene_id = p.scene_id"""

CLEAREST_SCENE_PER_CHIP_SQL = """WITH o AS (SELECT DISTINCT * FROM pixel_obs),
p AS (
  SELECT chip_id, scene_id, min(ts) AS ts, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE scl NOT IN (0, 3, 8, 9, 10)) AS DOUBLE) / count(*) AS clear_share
  FROM o GROUP BY chip_id, scene_id
)
SELECT chip_id, scene_id, ts, n, clear_share FROM (
  SELECT *, row_number() OVER (PARTITION BY chip_id ORDER BY clear_share DESC, n DESC, ts, scene_id) AS rn FROM p
) WHERE rn = 1"""

ASSEMBLE_CUBE_SQL = """WITH o AS (SELECT DISTINCT * FROM pixel_obs),
cs AS (SELECT chip_id, scene_id, min(ts) AS ts FROM pixel_obs GROUP BY chip_id, scene_id),
rows_ AS (SELECT cs.chip_id, cs.scene_id, cs.ts, c.w, CAST(unnest(range(c.h)) AS INTEGER) AS y
          FROM cs JOIN chips c ON c.chip_id = cs.chip_id),
spine AS (SELECT chip_id, scene_id, ts, y, CAST(unnest(range(w)) AS INTEGER) AS x FROM rows_)
SELECT s.chip_id, s.scene_id, s.ts, s.y, s.x, coalesce(o.scl, 0) AS scl,
""" + ",\n".join(f"  coalesce(o.{b}, 0) AS {b}" for b in _BANDS_SQL) + """
FROM spine s LEFT JOIN o ON o.chip_id = s.chip_id AND o.scene_id = s.scene_id AND o.y = s.y AND o.x = s.x"""

PIXEL_WORLD_COORDS_SQL = """WITH p AS (SELECT DISTINCT chip_id, y, x FROM pixel_obs)
SELECT p.chip_id, p.y, p.x, c.epsg,
  c.transform[3] + c.transform[1] * (p.x + 0.5) AS cx, c.transform[6] + c.transform[5] * (p.y + 0.5) AS cy,
  CAST(floor((c.transform[3] + c.transform[1] * p.x) / 10) AS BIGINT) AS wx,
  CAST(floor((c.transform[6] + c.transform[5] * p.y) / 10) AS BIGINT) AS wy
FROM p JOIN chips c ON c.chip_id = p.chip_id"""

CLIP_BOX_OBSERVATIONS_SQL = """WITH o AS (
  SELECT p.*, c.transform[3] + c.transform[1] * (p.x + 0.5) AS cx, c.transform[6] + c.transform[5] * (p.y + 0.5) AS cy
  FROM pixel_obs p JOIN chips c ON c.chip_id = p.chip_id
)
SELECT * FROM o WHERE cx BETWEEN 2780000 AND 2780500 AND cy BETWEEN 921000 AND 921400"""

CHIP_WINDOWS_SQL = """WITH r AS (SELECT chip_id, w, CAST(unnest(range(h // 8)) AS INTEGER) AS wy FROM chips)
SELECT chip_id, wy, wx, wy * 8 AS y0, wx * 8 AS x0, 64 AS n_pixels
FROM (SELECT chip_id, wy, CAST(unnest(range(w // 8)) AS INTEGER) AS wx FROM r)"""


def run_missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.missing_value_report(S.read_pixel_obs(spark, data_dir))


def run_chip_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.chip_inventory(S.read_chips(spark, data_dir), S.read_pixel_obs(spark, data_dir))


def run_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.label_coverage(S.read_label_masks(spark, data_dir), S.read_chips(spark, data_dir))


def run_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.class_histogram(S.read_label_masks(spark, data_dir), S.read_classes(spark, data_dir))


def run_class_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.class_lookup(S.read_classes(spark, data_dir))


def run_scene_cloud_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.scene_cloud_check(S.read_pixel_obs(spark, data_dir), S.read_scenes(spark, data_dir))


def run_clearest_scene_per_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.clearest_scene_per_chip(S.read_pixel_obs(spark, data_dir))


def run_assemble_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.assemble_cube(S.read_pixel_obs(spark, data_dir), S.read_chips(spark, data_dir))


def run_pixel_world_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.pixel_world_coords(S.read_pixel_obs(spark, data_dir), S.read_chips(spark, data_dir))


def run_clip_box_observations(spark: SparkSession, data_dir: str, xmin: float = 2_780_000.0,
                              ymin: float = 921_000.0, xmax: float = 2_780_500.0,
                              ymax: float = 921_400.0) -> DataFrame:
    """Observations of pixels whose centre lies in a box given in grid metres."""
    return G.clip_box(S.read_pixel_obs(spark, data_dir), S.read_chips(spark, data_dir), xmin, ymin, xmax, ymax)


def run_chip_windows(spark: SparkSession, data_dir: str, wh: int = 8, ww: int = 8) -> DataFrame:
    return G.chip_windows(S.read_chips(spark, data_dir), wh, ww)


DELIVERY_CHECK_SQL = """WITH f AS (SELECT chip_id, scene_id, count(*) AS n_files, CAST(sum(n_pixels) AS BIGINT) AS expected FROM obs_files GROUP BY ALL),
o AS (SELECT chip_id, scene_id, count(DISTINCT [y, x]) AS loaded FROM pixel_obs GROUP BY ALL),
b AS (SELECT chip_id, scene_id, coalesce(n_files, 0) AS n_files, coalesce(expected, 0) AS expected, coalesce(loaded, 0) AS loaded
      FROM f FULL JOIN o USING (chip_id, scene_id))
SELECT *, CASE WHEN n_files = 0 THEN 'unlisted' WHEN loaded = expected THEN 'complete' WHEN loaded = 0 THEN 'missing'
  WHEN loaded < expected THEN 'partial' ELSE 'surplus' END AS status FROM b"""


def run_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which announced observation files are loaded; the files to load again are written as a table."""
    files, out_dir = S.read_table(spark, data_dir, "obs_files"), work_path(spark, "deliveries")
    checked = write_table(delivery_check(files, S.read_pixel_obs(spark, data_dir)), f"{out_dir}/checked")
    again = write_table(files_to_load(files, checked), f"{out_dir}/load-again")
    log.info("%d observation files to load again, listed in %s/load-again", again.count(), out_dir)
    return checked
