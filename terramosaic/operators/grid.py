"""Chip grids: dense cubes, pixel world coordinates, clipping and fixed windows.

A chip's affine ``transform = [a, b, c, d, e, f]`` (``b = d = 0``) maps pixel
``(y, x)`` to world x ``c + a*x`` .. ``c + a*(x+1)`` and world y ``f + e*y`` ..
``f + e*(y+1)``.  The chip table is a small dimension (one row per chip); joins
against it are left to the planner, which broadcasts it when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BANDS, PIXEL_SIZE_M
from .composite import OBS_KEYS, PIXEL_KEYS


def affine(transform_col: str = "transform") -> dict[str, Column]:
    t = F.col(transform_col)
    return {"a": t[0], "c": t[2], "e": t[4], "f": t[5]}


def pixel_centre(x: Column, y: Column, transform_col: str = "transform") -> tuple[Column, Column]:
    """World coordinates of the centre of pixel (y, x)."""
    t = affine(transform_col)
    return t["c"] + t["a"] * (x + F.lit(0.5)), t["f"] + t["e"] * (y + F.lit(0.5))


def pixel_corner(x: Column, y: Column, transform_col: str = "transform") -> tuple[Column, Column]:
    """World coordinates of the upper-left corner of pixel (y, x)."""
    t = affine(transform_col)
    return t["c"] + t["a"] * x, t["f"] + t["e"] * y


def index_range(n: Column) -> Column:
    """``[0, n)`` as an array; empty when ``n <= 0`` (``sequence`` alone would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def pixel_world_coords(obs: DataFrame, chips: DataFrame, cell: float = PIXEL_SIZE_M) -> DataFrame:
    """Distinct observed pixels of listed chips with centre (cx, cy) and global cell index (wx, wy)."""
    pixels = obs.select(*PIXEL_KEYS).distinct()
    joined = pixels.join(chips.select("chip_id", "epsg", "transform"), "chip_id", "inner")
    cx, cy = pixel_centre(F.col("x"), F.col("y"))
    ux, uy = pixel_corner(F.col("x"), F.col("y"))
    return joined.select(*PIXEL_KEYS, "epsg", cx.alias("cx"), cy.alias("cy"),
                         F.floor(ux / F.lit(cell)).cast("long").alias("wx"),
                         F.floor(uy / F.lit(cell)).cast("long").alias("wy"))


def clip_box(obs: DataFrame, chips: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Observations whose pixel centre lies in ``[xmin, xmax] x [ymin, ymax]`` (grid metres).

    Chips are first narrowed to those whose extent meets the box and turned
    into per-chip pixel index ranges; the observation scan is then joined to
    that short list on ``chip_id`` with the index bounds as a residual.  The
    smallest and largest chip id, row and column among them are also stated as
    literal filters, which reach the Parquet scan and skip row groups outside;
    the join still applies the exact per-chip bounds.
    """
    t = affine()
    # Pixel column x has its centre inside [xmin, xmax] when
    # xmin <= c + a*(x+0.5) <= xmax  (a > 0);  row y when ymin <= f + e*(y+0.5) <= ymax (e < 0).
    x_lo = F.ceil((F.lit(xmin) - t["c"]) / t["a"] - F.lit(0.5))
    x_hi = F.floor((F.lit(xmax) - t["c"]) / t["a"] - F.lit(0.5))
    y_lo = F.ceil((F.lit(ymax) - t["f"]) / t["e"] - F.lit(0.5))
    y_hi = F.floor((F.lit(ymin) - t["f"]) / t["e"] - F.lit(0.5))
    ranges = (chips.select("chip_id", "transform", x_lo.alias("_x_lo"), x_hi.alias("_x_hi"),
                           y_lo.alias("_y_lo"), y_hi.alias("_y_hi"))
              .where((F.col("_x_lo") <= F.col("_x_hi")) & (F.col("_y_lo") <= F.col("_y_hi"))))
    hit = ranges.agg(F.min("chip_id"), F.max("chip_id"), F.min("_x_lo"), F.max("_x_hi"), F.min("_y_lo"), F.max("_y_hi")).first()
    if hit[0] is None:
        obs = obs.where(F.lit(False))
    else:
        obs = obs.where(F.col("chip_id").between(*hit[0:2]) & F.col("x").between(*hit[2:4]) & F.col("y").between(*hit[4:6]))
    joined = obs.join(ranges, "chip_id", "inner").where(
        F.col("x").between(F.col("_x_lo"), F.col("_x_hi")) & F.col("y").between(F.col("_y_lo"), F.col("_y_hi")))
    cx, cy = pixel_centre(F.col("x"), F.col("y"))
    # Exact residual on the centre keeps the result independent of the rounding above.
    out = joined.withColumn("cx", cx).withColumn("cy", cy).where(
        F.col("cx").between(xmin, xmax) & F.col("cy").between(ymin, ymax))
    return out.select(*obs.columns, "cx", "cy")


def chip_windows(chips: DataFrame, wh: int = 8, ww: int = 8) -> DataFrame:
    """Full ``wh x ww`` pixel windows of each chip grid; partial windows at the edges are dropped."""
    rows = chips.select("chip_id", F.explode(index_range(F.floor(F.col("h") / wh).cast("int"))).alias("wy"), "w")
    cells = rows.select("chip_id", "wy", F.explode(index_range(F.floor(F.col("w") / ww).cast("int"))).alias("wx"))
    return cells.select("chip_id", F.col("wy").cast("int"), F.col("wx").cast("int"),
                        (F.col("wy") * wh).cast("int").alias("y0"), (F.col("wx") * ww).cast("int").alias("x0"),
                        F.lit(wh * ww).cast("int").alias("n_pixels"))


def assemble_cube(obs: DataFrame, chips: DataFrame, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Dense cube: every pixel of every chip for every scene observed over it, fill 0 where absent.

    Plan: the join is made per image row, not per pixel.  Observations are
    hash-partitioned on ``(chip_id, scene_id, y)``, copies are dropped, and each
    row's pixels are collected into a map ``x -> (scl, bands)`` (at most the
    chip width entries).  The spine's grid rows (one per chip, scene and ``y``)
    are hash-partitioned on the same key, so the row-to-row join needs no
    further shuffle.  Each task then explodes its joined rows into pixels: the
    dense side, the largest relation of the job, is produced where it is used
    and never shuffled, and spreading by image row splits even one scene of a
    very large chip over every task.
    """
    row_keys = ["chip_id", "scene_id", "y"]
    pixel = F.struct(F.col("x"), F.struct("scl", *bands))
    rows = (obs.select(*OBS_KEYS, "scl", *bands)
            .repartition(*row_keys)
            .dropDuplicates(OBS_KEYS)
            .groupBy(*row_keys)
            .agg(F.map_from_entries(F.collect_list(pixel)).alias("_pixels")))
    chip_scenes = obs.groupBy("chip_id", "scene_id").agg(F.min("ts").alias("ts"))
    grid = chips.select("chip_id", "h", "w")
    spine_rows = (chip_scenes.join(grid, "chip_id", "inner")
                  .select("chip_id", "scene_id", "ts", "w", F.explode(index_range(F.col("h"))).alias("y"))
                  .repartition(*row_keys))
    joined = spine_rows.join(rows, row_keys, "left")
    cube = joined.select("chip_id", "scene_id", "ts", "y", "_pixels",
                         F.explode(index_range(F.col("w"))).alias("x"))
    v = F.try_element_at(F.col("_pixels"), F.col("x"))
    zero = F.lit(0)
    return cube.select("chip_id", "scene_id", "ts", F.col("y").cast("int"), F.col("x").cast("int"),
                       F.coalesce(v["scl"], zero).alias("scl"),
                       *[F.coalesce(v[b], zero).alias(b) for b in bands])
