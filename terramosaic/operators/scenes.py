"""Scene catalog search and sample-to-scene matching.

Spatial matching is a range join (point or box against box).  Written as
inequalities alone it would plan as a broadcast nested-loop join over all
pairs.  Instead both sides are keyed on integer grid cells of ``cell_deg``
degrees (and, for time-windowed matches, on fixed day buckets), equi-joined on
those keys, and the exact predicate is applied as a residual:

* a point falls in exactly one cell, so point-in-box matches need no dedup;
* for box-against-box, a pair is kept only in the cell that holds the
  lower-left corner of the two boxes' intersection, so each pair is emitted
  exactly once without a de-duplication shuffle;
* a sample's ``[date - window, date]`` range spans at most two day buckets of
  ``window + 1`` days, so the time key costs at most a 2x explode of samples.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import mercator_box, mercator_xy, parse_iso_date, utc_date
from ..functions.polygon import area_in_box

SCENE_COLS = ["scene_id", "ts", "platform", "min_lon", "min_lat", "max_lon", "max_lat", "cloud_cover"]


def unique_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene_id (repeated catalog rows are copies)."""
    return scenes.dropDuplicates(["scene_id"])


def is_sentinel2(platform: Column) -> Column:
    return F.lower(platform).startswith("sentinel-2")


def is_sentinel(platform: Column) -> Column:
    return F.lower(platform).contains("sentinel")


def _cells(lo: Column, hi: Column, cell_deg: float) -> Column:
    return F.sequence(F.floor(lo / cell_deg).cast("int"), F.floor(hi / cell_deg).cast("int"))


def _cell_of(v: Column, cell_deg: float) -> Column:
    return F.floor(v / cell_deg).cast("int")


def scene_cells(scenes: DataFrame, cell_deg: float) -> DataFrame:
    """Scenes exploded to the grid cells their bounding box touches (keys ``_cx``, ``_cy``)."""
    return (scenes
            .withColumn("_cx", F.explode(_cells(F.col("min_lon"), F.col("max_lon"), cell_deg)))
            .withColumn("_cy", F.explode(_cells(F.col("min_lat"), F.col("max_lat"), cell_deg))))


def scene_search(scenes: DataFrame, west: float = -100.0, south: float = 18.0, east: float = -98.0,
                 north: float = 21.0, start: _dt.date = _dt.date(2021, 11, 1), end: _dt.date = _dt.date(2022, 4, 30),
                 max_cloud: float = 100.0) -> DataFrame:
    """Sentinel-2 scenes whose box meets the search box, acquired on UTC dates start..end, cloud <= max_cloud.

    The acquisition window is also stated on ``ts`` itself (UTC day bounds) so
    it prunes Parquet row groups; the box and cloud limits are plain column
    comparisons and push down as well.
    """
    lo = _dt.datetime(start.year, start.month, start.day, tzinfo=_dt.timezone.utc)
    hi = _dt.datetime(end.year, end.month, end.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)
    cloud_ok = F.col("cloud_cover") <= F.lit(max_cloud)
    if max_cloud >= 100.0:
        cloud_ok = cloud_ok | F.col("cloud_cover").isNull()
    cond = ((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))
            & utc_date("ts").between(F.lit(start), F.lit(end))
            & (F.col("min_lon") <= east) & (F.col("max_lon") >= west)
            & (F.col("min_lat") <= north) & (F.col("max_lat") >= south)
            & is_sentinel2(F.col("platform")) & cloud_ok)
    return unique_scenes(scenes.where(cond)).select("scene_id", "ts", "platform", "cloud_cover")


def top_scenes(found: DataFrame) -> DataFrame:
    """The newest and the least cloudy scene of a search result, one row each (``criterion`` names which).

    Ties go to the earlier, then the smaller scene id.  Scenes without a cloud
    cover never count as least cloudy.  Each pick is a distributed top-1: every
    partition keeps its best row and only those meet on the driver.
    """
    newest = found.orderBy(F.desc("ts"), F.asc("scene_id")).limit(1)
    clearest = (found.where(F.col("cloud_cover").isNotNull())
                .orderBy(F.asc("cloud_cover"), F.asc("ts"), F.asc("scene_id")).limit(1))
    cols = ["scene_id", "ts", "platform", "cloud_cover"]
    return (newest.select(F.lit("newest").alias("criterion"), *cols)
            .unionByName(clearest.select(F.lit("least_cloudy").alias("criterion"), *cols)))


def samples_with_dates(samples: DataFrame) -> DataFrame:
    """Samples with their text date parsed (``sample_date``; NULL when missing or malformed)."""
    return samples.withColumn("sample_date", parse_iso_date(F.col("date")))


def scenes_containing_point(samples: DataFrame, scenes: DataFrame, cell_deg: float = 1.0, how: str = "inner") -> DataFrame:
    """(sample, scene) pairs where the scene box strictly contains the point; any date, any platform.

    Output: uid, sample_date, scene columns.  With ``how="left_semi"`` each sample inside any scene comes once,
    without scene columns, and no pairs are built.
    """
    pts = samples_with_dates(samples).select(
        "uid", "latitude", "longitude", "sample_date",
        _cell_of(F.col("longitude"), cell_deg).alias("_cx"), _cell_of(F.col("latitude"), cell_deg).alias("_cy"))
    sc = scene_cells(unique_scenes(scenes).select(*SCENE_COLS), cell_deg)
    sc = sc.withColumnsRenamed({"_cx": "_scx", "_cy": "_scy"})
    inside = ((F.col("_cx") == F.col("_scx")) & (F.col("_cy") == F.col("_scy"))
              & (F.col("min_lat") < F.col("latitude")) & (F.col("latitude") < F.col("max_lat"))
              & (F.col("min_lon") < F.col("longitude")) & (F.col("longitude") < F.col("max_lon")))
    return pts.join(sc, inside, how).drop("_cx", "_cy", "_scx", "_scy")


def scenes_containing_sample(samples: DataFrame, scenes: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    pairs = scenes_containing_point(samples, scenes, cell_deg)
    days = F.datediff(F.col("sample_date"), utc_date("ts"))
    return pairs.select("uid", "scene_id", "ts", days.cast("int").alias("days_before"))


def _day_bucket(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(width)).cast("int")


def _with_time_buckets(samples_dated: DataFrame, window_days: int) -> DataFrame:
    """Explode dated samples to the (at most two) day buckets their window touches."""
    width = window_days + 1
    first = _day_bucket(F.date_sub(F.col("sample_date"), window_days), width)
    last = _day_bucket(F.col("sample_date"), width)
    return samples_dated.withColumn("_tb", F.explode(F.sequence(first, last)))


def latest_scene_per_sample(samples: DataFrame, scenes: DataFrame, window_days: int = 15,
                            cell_deg: float = 1.0) -> DataFrame:
    """Most recent Sentinel scene within ``window_days`` before each sample date that strictly contains it."""
    width = window_days + 1
    dated = samples_with_dates(samples)
    pts = _with_time_buckets(dated.where(F.col("sample_date").isNotNull()), window_days).select(
        "uid", "latitude", "longitude", "sample_date", "_tb",
        _cell_of(F.col("longitude"), cell_deg).alias("_cx"), _cell_of(F.col("latitude"), cell_deg).alias("_cy"))
    sc = unique_scenes(scenes).where(is_sentinel(F.col("platform"))).select(*SCENE_COLS)
    sc = scene_cells(sc.withColumn("_day", utc_date("ts")).withColumn("_tb", _day_bucket(F.col("_day"), width)),
                     cell_deg)
    pairs = pts.join(sc, ["_cx", "_cy", "_tb"], "inner").where(
        (F.col("min_lat") < F.col("latitude")) & (F.col("latitude") < F.col("max_lat"))
        & (F.col("min_lon") < F.col("longitude")) & (F.col("longitude") < F.col("max_lon"))
        & F.col("_day").between(F.date_sub(F.col("sample_date"), window_days), F.col("sample_date")))
    best = pairs.groupBy("uid").agg(
        F.min_by(F.struct("scene_id", "ts"), F.struct(-F.unix_micros("ts"), F.col("scene_id"))).alias("b"))
    return (dated.select("uid").join(best, "uid", "left")
            .select("uid", F.col("b.scene_id").alias("scene_id"), F.col("b.ts").alias("ts")))


def sample_boxes(samples: DataFrame, buffer_m: float = 1000.0) -> DataFrame:
    """Samples with parsed date and their Web-Mercator search box (columns ``s_*``)."""
    box = mercator_box("longitude", "latitude", buffer_m)
    return samples_with_dates(samples).select(
        "uid", "latitude", "longitude", "sample_date",
        box["min_lon"].alias("s_min_lon"), box["min_lat"].alias("s_min_lat"),
        box["max_lon"].alias("s_max_lon"), box["max_lat"].alias("s_max_lat"))


def scene_candidates(samples: DataFrame, scenes: DataFrame, buffer_m: float = 1000.0, window_days: int = 15,
                     max_cloud: float | None = 25.0, cell_deg: float = 1.0) -> DataFrame:
    """Sentinel-2 scenes under ``max_cloud`` (None: all) within the date window whose box meets the sample box.

    ``contains`` flags scenes whose box contains the whole sample box.
    """
    width = window_days + 1
    boxes = sample_boxes(samples, buffer_m).where(F.col("sample_date").isNotNull())
    boxes = _with_time_buckets(boxes, window_days)
    boxes = (boxes.withColumn("_cx", F.explode(_cells(F.col("s_min_lon"), F.col("s_max_lon"), cell_deg)))
             .withColumn("_cy", F.explode(_cells(F.col("s_min_lat"), F.col("s_max_lat"), cell_deg))))
    clear = F.lit(True) if max_cloud is None else F.col("cloud_cover") < F.lit(max_cloud)
    sc = (unique_scenes(scenes)
          .where(is_sentinel2(F.col("platform")) & clear)
          .select(*SCENE_COLS)
          .withColumn("_day", utc_date("ts")))
    sc = scene_cells(sc.withColumn("_tb", _day_bucket(F.col("_day"), width)), cell_deg)
    meets = ((F.col("min_lon") <= F.col("s_max_lon")) & (F.col("max_lon") >= F.col("s_min_lon"))
             & (F.col("min_lat") <= F.col("s_max_lat")) & (F.col("max_lat") >= F.col("s_min_lat")))
    # Keep each pair only in the cell holding the lower-left corner of the boxes' intersection.
    home = ((F.col("_cx") == _cell_of(F.greatest("min_lon", "s_min_lon"), cell_deg))
            & (F.col("_cy") == _cell_of(F.greatest("min_lat", "s_min_lat"), cell_deg)))
    in_window = F.col("_day").between(F.date_sub(F.col("sample_date"), window_days), F.col("sample_date"))
    pairs = boxes.join(sc, ["_cx", "_cy", "_tb"], "inner").where(meets & home & in_window)
    contains = ((F.col("min_lon") <= F.col("s_min_lon")) & (F.col("min_lat") <= F.col("s_min_lat"))
                & (F.col("max_lon") >= F.col("s_max_lon")) & (F.col("max_lat") >= F.col("s_max_lat")))
    return pairs.select("uid", "scene_id", "ts", "cloud_cover", contains.alias("contains"))


def best_scene_per_sample(samples: DataFrame, scenes: DataFrame, buffer_m: float = 1000.0, window_days: int = 15,
                          max_cloud: float = 25.0, cell_deg: float = 1.0) -> DataFrame:
    """Least cloudy qualifying scene whose box contains the sample box; ties: earliest, then smallest id."""
    cands = scene_candidates(samples, scenes, buffer_m, window_days, max_cloud, cell_deg).where("contains")
    best = cands.groupBy("uid").agg(
        F.min_by(F.struct("scene_id", "ts", "cloud_cover"), F.struct("cloud_cover", "ts", "scene_id")).alias("b"))
    return (samples.select("uid").join(best, "uid", "left")
            .select("uid", "b.scene_id", "b.ts", "b.cloud_cover"))


def sample_images(samples: DataFrame, scenes: DataFrame, pixels: DataFrame, buffer_m: float = 1000.0,
                  pixel_size: float = 100.0, block: int = 64) -> DataFrame:
    """Pixels of each sample's best scene with their centre in its box: uid, scene_id, wx, wy, red, green, blue.

    Boxes and pixels meet on (scene, block of ``block x block`` pixels), of which a box touches few, and the
    exact test follows.  Samples without a best scene, or without pixels in it, have no rows.
    """
    best = best_scene_per_sample(samples, scenes, buffer_m).where(F.col("scene_id").isNotNull()).select("uid", "scene_id")
    x, y = mercator_xy("longitude", "latitude")
    side = pixel_size * block

    def blocks(centre: Column) -> Column:
        return F.explode(F.sequence(F.floor((centre - buffer_m) / side), F.floor((centre + buffer_m) / side)))

    boxes = (samples.select("uid", x.alias("_x"), y.alias("_y")).join(best, "uid")
             .withColumn("_bx", blocks(F.col("_x"))).withColumn("_by", blocks(F.col("_y"))))
    placed = pixels.select("*", F.floor(F.col("wx") / block).alias("_bx"), F.floor(F.col("wy") / block).alias("_by"))
    inside = ((F.abs(pixel_size * (F.col("wx") + 0.5) - F.col("_x")) <= buffer_m)
              & (F.abs(pixel_size * (F.col("wy") + 0.5) - F.col("_y")) <= buffer_m))
    found = boxes.join(placed, ["scene_id", "_bx", "_by"]).where(inside)
    return found.dropDuplicates(["uid", "wx", "wy"]).select("uid", "scene_id", "wx", "wy", "red", "green", "blue")


def scene_coverage(samples: DataFrame, scenes: DataFrame, buffer_m: float = 1000.0, window_days: int = 15) -> DataFrame:
    """How much of each sample's box a scene really imaged: uid, scene_id, ts, cloud_cover, covered (0 to 1).

    ``scenes`` has a ``footprint``: rings of (lon, lat), the first the outer boundary, the others holes.  Candidates are
    scenes of the date window whose bounding box contains the sample box; their footprint may still miss it.
    """
    known = scenes.where(F.col("footprint").isNotNull())
    found = (scene_candidates(samples, known, buffer_m, window_days, None).where("contains")
             .join(known.select("scene_id", "footprint"), "scene_id").join(sample_boxes(samples, buffer_m), "uid"))
    box = {k: F.col(f"s_{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}
    areas = F.transform("footprint", lambda ring: area_in_box(F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))), box))
    # The outer ring's area counts twice here, as it is also taken off with the holes.
    imaged = 2 * F.try_element_at("_areas", F.lit(1)) - F.aggregate("_areas", F.lit(0.0), lambda total, area: total + area)
    share = imaged / ((box["max_lon"] - box["min_lon"]) * (box["max_lat"] - box["min_lat"]))
    return found.withColumn("_areas", areas).select(
        "uid", "scene_id", "ts", "cloud_cover", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(share, F.lit(0.0)))).alias("covered"))


def scene_match_rate(samples: DataFrame, scenes: DataFrame, buffer_m: float = 1000.0, window_days: int = 15,
                     max_cloud: float = 25.0, cell_deg: float = 1.0) -> DataFrame:
    """Samples matched at each stage: all, any containing scene, a candidate, a chosen (containing) candidate."""
    containing = scenes_containing_point(samples, scenes, cell_deg, "left_semi").select("uid").distinct()
    cands = scene_candidates(samples, scenes, buffer_m, window_days, max_cloud, cell_deg)
    per_uid = cands.groupBy("uid").agg(F.max(F.col("contains").cast("int")).alias("_chosen"))
    total = samples.select(F.lit("samples").alias("stage"), F.count(F.lit(1)).alias("n"))
    rows = (total
            .unionByName(containing.select(F.lit("containing").alias("stage"), F.count(F.lit(1)).alias("n")))
            .unionByName(per_uid.select(F.lit("candidate").alias("stage"), F.count(F.lit(1)).alias("n")))
            .unionByName(per_uid.select(F.lit("chosen").alias("stage"), F.count_if(F.col("_chosen") == 1).alias("n"))))
    # Four rows: the whole-frame window below is trivially small.
    n_all = F.max(F.when(F.col("stage") == "samples", F.col("n"))).over(Window.partitionBy())
    return rows.select("stage", "n", (F.col("n") / n_all).alias("share"))
