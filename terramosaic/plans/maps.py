"""Batch jobs building class maps from per-pixel model outputs: patches, sieve, colours, mosaic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import GRID_EPSG, PIXEL_SIZE_M
from ..functions.logits import argmax
from ..operators import patches as K
from ..operators.composite import monthly_mosaic
from ..session import work_path
from ..sources import tables as S
from ..sources.storage import write_table
from .composites import BANDS_SQL, CLEAR_SQL


# Reference SQL (DuckDB).
_PRED_SQL = "CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)"

CONNECTED_PATCHES_SQL = f"""WITH RECURSIVE p AS (SELECT chip_id, y, x, {_PRED_SQL} AS class_id FROM pixel_scores),
e AS (
  SELECT a.chip_id, a.y AS ay, a.x AS ax, b.y AS ny, b.x AS nx
  FROM p a, (VALUES (0, 1), (0, -1), (1, 0), (-1, 0)) d(dy, dx)
  JOIN p b ON b.chip_id = a.chip_id AND b.y = a.y + d.dy AND b.x = a.x + d.dx AND b.class_id = a.class_id
),
reach(chip_id, y, x, oy, ox) AS (
  SELECT chip_id, y, x, y, x FROM p
  UNION
  SELECT r.chip_id, e.ny, e.nx, r.oy, r.ox FROM reach r JOIN e ON e.chip_id = r.chip_id AND e.ay = r.y AND e.ax = r.x
),
first_px AS (SELECT chip_id, y, x, min(oy * 1000000 + ox) AS k FROM reach GROUP BY chip_id, y, x),
sizes AS (SELECT chip_id, k, count(*) AS size FROM first_px GROUP BY chip_id, k)
SELECT p.chip_id, p.y, p.x, p.class_id, CAST(f.k // 1000000 AS INTEGER) AS patch_y,
  CAST(f.k % 1000000 AS INTEGER) AS patch_x, CAST(s.size AS BIGINT) AS size
FROM p JOIN first_px f USING (chip_id, y, x) JOIN sizes s ON s.chip_id = f.chip_id AND s.k = f.k"""

MOSAIC_CLASS_MAP_SQL = f"""WITH p AS (
  SELECT s.chip_id, {_PRED_SQL.replace("logits", "s.logits")} AS class_id,
    CAST(round((c.transform[3] + c.transform[1] * s.x) / 10) AS BIGINT) AS wx,
    CAST(round((c.transform[6] + c.transform[5] * s.y) / 10) AS BIGINT) AS wy
  FROM pixel_scores s JOIN chips c ON c.chip_id = s.chip_id WHERE c.epsg = 6362
)
SELECT wx, wy, min(chip_id) AS chip_id, arg_min(class_id, chip_id) AS class_id FROM p GROUP BY wx, wy"""


MONTHLY_MOSAIC_SQL = f"""WITH o AS (SELECT DISTINCT * FROM pixel_obs),
cells AS (SELECT o.*, CAST(date_trunc('month', timezone('UTC', o.ts)) AS DATE) AS month,
    CAST(floor((c.transform[3] + c.transform[1] * o.x) / 10) AS BIGINT) AS wx,
    CAST(floor((c.transform[6] + c.transform[5] * o.y) / 10) AS BIGINT) AS wy
  FROM o JOIN chips c ON c.chip_id = o.chip_id WHERE c.epsg = 6362)
SELECT month, wx, wy, chip_id, {", ".join(
    f"CAST(floor(coalesce(median({b}) FILTER (WHERE {CLEAR_SQL}), median({b}))) AS INTEGER) AS {b}" for b in BANDS_SQL)}
FROM cells GROUP BY month, wx, wy, chip_id
QUALIFY row_number() OVER (PARTITION BY month, wx, wy ORDER BY chip_id) = 1"""


def predicted_pixels(scores: DataFrame) -> DataFrame:
    return scores.select("chip_id", "y", "x", argmax("logits").alias("class_id"))


def run_connected_patches(spark: SparkSession, data_dir: str, tile: int = 256) -> DataFrame:
    """4-connected same-class patches of the predicted class raster, with first pixel and size."""
    pixels = predicted_pixels(S.read_pixel_scores(spark, data_dir))
    return K.connected_patches(pixels, tile).select("chip_id", "y", "x", "class_id", "patch_y", "patch_x", "size")


def run_sieve_small_patches(spark: SparkSession, data_dir: str, tile: int = 256) -> DataFrame:
    """Predicted class raster with every 4-connected patch under 10 pixels given its largest neighbour's class.

    This is the cleaning step of the class map on its own: chip_id, y, x, class_id.
    """
    pixels = predicted_pixels(S.read_pixel_scores(spark, data_dir))
    return K.sieve(K.connected_patches(pixels, tile))


def write_class_map(class_pixels: DataFrame, chips: DataFrame, classes: DataFrame, out_dir: str, tile: int = 256) -> DataFrame:
    """Write the class map per chip (partitioned by chip_id), its grid attributes and the colour table.

    Pixels are brought together by ``tile x tile`` blocks of a chip, so a chip has at most one file for each of
    its blocks, not one for each task.  Returns the written map joined to its colour table: chip_id, y, x, dn, name, rgba.
    """
    rows = K.class_map_rows(class_pixels, classes)
    blocks = rows.select("chip_id", "y", "x", "dn").repartition("chip_id", F.floor(F.col("y") / tile), F.floor(F.col("x") / tile))
    written = write_table(blocks, f"{out_dir}/class_map", partition_by=["chip_id"])
    grid = class_pixels.select("chip_id").distinct().join(chips.select("chip_id", "epsg", "transform"), "chip_id")
    write_table(grid, f"{out_dir}/grid")
    colours = write_table(classes.select("dn", "name", "rgba"), f"{out_dir}/colours")
    return written.join(colours, "dn", "left").select("chip_id", "y", "x", "dn", "name", "rgba")


def run_predict_class_map(spark: SparkSession, data_dir: str, tile: int = 256) -> DataFrame:
    """Argmax class per pixel, small patches sieved away, written with grid and colour table."""
    pixels = predicted_pixels(S.read_pixel_scores(spark, data_dir))
    cleaned = K.sieve(K.connected_patches(pixels, tile))
    return write_class_map(cleaned, S.read_chips(spark, data_dir), S.read_classes(spark, data_dir),
                           work_path(spark, "class_map"))


def write_mosaic(mosaic: DataFrame, out_dir: str, epsg: int = GRID_EPSG, cell: float = PIXEL_SIZE_M) -> DataFrame:
    """Write the mosaic cells and a one-row description of its grid (epsg, cell size, origin, extent)."""
    written = write_table(mosaic, f"{out_dir}/cells")
    meta = written.agg(F.min("wx").alias("min_wx"), F.max("wx").alias("max_wx"),
                       F.min("wy").alias("min_wy"), F.max("wy").alias("max_wy")).select(
        F.lit(epsg).alias("epsg"), F.lit(cell).alias("cell_size"),
        F.lit(0.0).alias("origin_x"), F.lit(0.0).alias("origin_y"), "*")
    write_table(meta, f"{out_dir}/grid")
    return written


def run_mosaic_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chip predicted classes merged onto one world grid; the smallest chip_id wins overlaps."""
    pixels = predicted_pixels(S.read_pixel_scores(spark, data_dir))
    cells = K.mosaic(pixels, S.read_chips(spark, data_dir))
    return write_mosaic(cells, work_path(spark, "mosaic"))


def run_monthly_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cloud-free image per calendar month over all chips, written with its grid description."""
    cells = monthly_mosaic(S.read_pixel_obs(spark, data_dir), S.read_chips(spark, data_dir))
    return write_mosaic(cells, work_path(spark, "monthly-mosaic"))
