"""Scene images on their own UTM grids, brought onto the chips' common grid.

A scene is delivered in cells of 10 m and of 20 m.  The two grids nest, so each 20 m cell is joined once and holds
the four 10 m cells inside it.  A pixel takes the values of the cells that hold its centre; values are never mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BANDS, GRID_EPSG
from ..functions.geo import lcc_unproject, utm_project
from .grid import index_range, pixel_centre

FINE, COARSE = 10, 20
FINE_BANDS = ("b02", "b03", "b04", "b08")
COARSE_BANDS = tuple(b for b in (*BANDS, "scl") if b not in FINE_BANDS)
BLOCK_M = 2560
TILE = 64


def _coarse_cells(bands: DataFrame) -> DataFrame:
    """One row per scene and 20 m cell: its values and those of its four 10 m cells (``q0`` .. ``q3``).

    Rows delivered twice are equal, so taking one of them counts them once.
    """
    at = [F.floor(F.col(g) * F.col("res") / COARSE).alias(f"_{g}") for g in ("gx", "gy")]
    quarter = F.pmod("gx", F.lit(2)) + 2 * F.pmod("gy", F.lit(2))
    fine = [F.max(F.when((F.col("res") == FINE) & (quarter == q), F.struct(*FINE_BANDS))).alias(f"_q{q}") for q in range(4)]
    coarse = F.max(F.when(F.col("res") == COARSE, F.struct(*COARSE_BANDS))).alias("_coarse")
    return bands.groupBy("scene_id", *at).agg(*fine, coarse)


def _block(east, north) -> list:
    return [F.floor(east / BLOCK_M).alias("_bx"), F.floor(north / BLOCK_M).alias("_by")]


def _scenes_near(chips: DataFrame, bands: DataFrame) -> DataFrame:
    """(``chip_id``, ``epsg``, ``_scenes``): scenes of each zone that have cells in the blocks around the chip.

    Chips are looked up by the corners of tiles, so a chip of any size meets few blocks per tile.
    """
    blocks = bands.select("scene_id", "epsg", *_block(F.col("gx") * F.col("res"), F.col("gy") * F.col("res"))).distinct()
    # A zone number names the code, so there are at most 60.
    zones = [r.epsg for r in blocks.select("epsg").distinct().collect()]
    tiles = (chips.withColumn("ty", F.explode(index_range(F.ceil(F.col("h") / TILE).cast("int"))))
             .withColumn("tx", F.explode(index_range(F.ceil(F.col("w") / TILE).cast("int"))))
             .withColumn("epsg", F.explode(F.array(*map(F.lit, zones)).cast("array<int>"))))
    corner = tiles.withColumn("_c", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])))
    x, y = pixel_centre((F.col("tx") + F.col("_c.j")) * TILE, (F.col("ty") + F.col("_c.i")) * TILE)
    lon, lat = lcc_unproject(x, y)
    east, north = utm_project(lon, lat, F.col("epsg") % 100)
    reach = corner.select("chip_id", "epsg", "ty", "tx", east.alias("_e"), north.alias("_n")).groupBy("chip_id", "epsg", "ty", "tx").agg(
        *[F.floor((low(c) + side) / BLOCK_M).alias(f"{c}{i}") for c in ("_e", "_n") for i, (low, side) in enumerate(((F.min, -FINE), (F.max, FINE)))])
    met = (reach.withColumn("_bx", F.explode(F.sequence("_e0", "_e1"))).withColumn("_by", F.explode(F.sequence("_n0", "_n1")))
           .join(blocks, ["epsg", "_bx", "_by"]))
    return met.groupBy("chip_id", "epsg").agg(F.collect_set("scene_id").alias("_scenes"))


def warp_scenes(bands: DataFrame, chips: DataFrame) -> DataFrame:
    """Every pixel of every chip for each scene near it: ``chip_id``, ``scene_id``, ``y``, ``x``, ``covered``, ``scl`` and the bands.

    Only chips on the common grid take part.  A band is 0 where there is no cell, or where its value is null.
    ``covered`` tells whether any cell lies under the pixel's centre.

    Pixels are projected once for each UTM zone, not for each scene, and dealt by image row, so a large chip is
    spread over all tasks.
    """
    grid = chips.where(F.col("epsg") == GRID_EPSG).select("chip_id", "transform", "h", "w")
    near = _scenes_near(grid, bands)
    pixels = (grid.join(near, "chip_id").withColumn("y", F.explode(index_range(F.col("h")))).repartition("chip_id", "epsg", "y")
              .withColumn("x", F.explode(index_range(F.col("w")))))
    x, y = pixel_centre(F.col("x"), F.col("y"))
    placed = pixels.withColumns({"_x": x, "_y": y})
    lon, lat = lcc_unproject("_x", "_y")
    placed = placed.withColumns({"_lon": lon, "_lat": lat})
    east, north = utm_project("_lon", "_lat", F.col("epsg") % 100)
    placed = placed.select("chip_id", "y", "x", F.floor(east / FINE).alias("_fx"), F.floor(north / FINE).alias("_fy"), F.explode("_scenes").alias("scene_id"))
    placed = placed.withColumns({"_gx": F.floor(F.col("_fx") / 2), "_gy": F.floor(F.col("_fy") / 2)})
    found = placed.join(_coarse_cells(bands), ["scene_id", "_gx", "_gy"], "left")
    quarter = F.pmod("_fx", F.lit(2)) + 2 * F.pmod("_fy", F.lit(2))
    fine = F.when(quarter == 0, F.col("_q0")).when(quarter == 1, F.col("_q1")).when(quarter == 2, F.col("_q2")).otherwise(F.col("_q3"))
    found = found.withColumn("_fine", fine)
    return found.select("chip_id", "scene_id", "y", "x", (F.col("_fine").isNotNull() | F.col("_coarse").isNotNull()).alias("covered"),
                        *[F.coalesce(F.col(f"{'_fine' if b in FINE_BANDS else '_coarse'}.{b}"), F.lit(0)).alias(b) for b in ("scl", *BANDS)])
