"""Data inventory and quality reports over observations, chips, label rasters and classes.

All of them are aggregates with a map-side partial step; distinct counts are
computed from a second grouping level instead of ``count(DISTINCT ...)`` so no
``Expand`` multiplies the rows of a hot chip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BAND_MAX, BANDS, N_CLASSES, UNLABELLED_DN
from ..functions.bands import is_clear, is_cloud, is_fill, out_of_range
from .composite import OBS_KEYS


def valid_label(dn_col: str = "class_dn"):
    return F.col(dn_col).between(1, N_CLASSES)


def missing_value_report(obs: DataFrame, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Per chip: rows, NULL band cells, fill rows, saturated cells, out-of-range rows; passes = no NULL.

    Every row counts, duplicates included (this reports on the delivery itself).
    """
    null_cells = sum((F.col(b).isNull().cast("int") for b in bands), F.lit(0))
    saturated = sum((F.coalesce((F.col(b) == BAND_MAX).cast("int"), F.lit(0)) for b in bands), F.lit(0))
    return (obs.groupBy("chip_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(null_cells).cast("long").alias("null_values"),
        F.count_if(F.coalesce(is_fill("scl", bands), F.lit(False))).alias("fill_rows"),
        F.sum(saturated).cast("long").alias("saturated_values"),
        F.count_if(out_of_range("scl", bands)).alias("out_of_range"),
    ).withColumn("passes", F.col("null_values") == 0))


def chip_inventory(chips: DataFrame, obs: DataFrame) -> DataFrame:
    """Every chip of the chip table or the observations, its declared grid and what was observed."""
    per_scene = obs.groupBy("chip_id", "scene_id").agg(F.count(F.lit(1)).alias("rows"))
    scene_part = per_scene.groupBy("chip_id").agg(
        F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_scenes"))
    per_pixel = obs.groupBy("chip_id", "y", "x").agg(F.count(F.lit(1)).alias("_n"))
    pixel_part = per_pixel.groupBy("chip_id").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        (F.max("y") + 1).cast("int").alias("seen_h"),
        (F.max("x") + 1).cast("int").alias("seen_w"))
    observed = scene_part.join(pixel_part, "chip_id", "inner")
    listed = chips.select("chip_id", "epsg", "h", "w", F.lit(True).alias("_listed"))
    both = listed.join(observed, "chip_id", "full_outer")
    zero = F.lit(0).cast("long")
    n_rows = F.coalesce(F.col("n_rows"), zero)
    return both.select(
        "chip_id",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        "epsg", "h", "w",
        (n_rows > 0).alias("has_obs"),
        n_rows.alias("n_rows"),
        F.coalesce(F.col("n_scenes"), zero).alias("n_scenes"),
        F.coalesce(F.col("n_pixels"), zero).alias("n_pixels"),
        "seen_h", "seen_w",
    )


def label_coverage(label_masks: DataFrame, chips: DataFrame) -> DataFrame:
    """Per chip: labelled, unlabelled (0) and invalid raster values, distinct classes, grid coverage.

    The distinct class count uses a bit set of the class codes (``bit_or`` of
    ``1 << dn``), an ordinary mergeable aggregate instead of a distinct one.
    """
    lab = valid_label()
    per_chip = label_masks.groupBy("chip_id").agg(
        F.count_if(lab).alias("n_labelled"),
        F.count_if(F.col("class_dn") == UNLABELLED_DN).alias("n_zero"),
        F.count_if(~lab & (F.col("class_dn") != UNLABELLED_DN)).alias("n_invalid"),
        F.bit_or(F.when(lab, F.expr("shiftleft(1L, class_dn)"))).alias("_classes"),
    )
    joined = chips.select("chip_id", "h", "w").join(per_chip, "chip_id", "left")
    zero = F.lit(0).cast("long")
    n_lab = F.coalesce(F.col("n_labelled"), zero)
    return joined.select(
        "chip_id",
        n_lab.alias("n_labelled"),
        F.coalesce(F.col("n_zero"), zero).alias("n_zero"),
        F.coalesce(F.col("n_invalid"), zero).alias("n_invalid"),
        F.coalesce(F.bit_count(F.col("_classes")), F.lit(0)).cast("long").alias("n_classes"),
        (n_lab / (F.col("h").cast("double") * F.col("w"))).alias("coverage"),
    )


def class_histogram(label_masks: DataFrame, classes: DataFrame) -> DataFrame:
    """Labelled-pixel count per (chip, class) and per class over all chips (chip_id NULL), with shares."""
    lab = label_masks.where(valid_label()).select("chip_id", F.col("class_dn").alias("dn"))
    rolled = (lab.rollup("dn", "chip_id").agg(F.count(F.lit(1)).alias("n"), F.grouping("dn").alias("_gdn"))
              .where(F.col("_gdn") == 0).drop("_gdn"))
    share = F.col("n") / F.sum("n").over(_chip_window())
    names = classes.select("dn", "name")
    return rolled.join(names, "dn", "left").select("chip_id", "dn", "name", "n", share.alias("share"))


def _chip_window():
    from pyspark.sql import Window
    return Window.partitionBy("chip_id")


def class_lookup(classes: DataFrame) -> DataFrame:
    """Class dimension with the colour scaled to 0..1."""
    return classes.select("dn", "class_id", "name", "rgba",
                          F.transform("rgba", lambda c: c.cast("double") / F.lit(255.0)).alias("rgba_unit"))


def scene_cloud_check(obs: DataFrame, scenes: DataFrame) -> DataFrame:
    """Catalog cloud cover of each observed scene against the cloudy share seen in its pixels."""
    dedup = obs.select(*OBS_KEYS, "scl").dropDuplicates(OBS_KEYS)
    per_scene = dedup.groupBy("scene_id").agg(
        F.count_if(F.col("scl") != 0).alias("n_valid"),
        F.count_if(is_cloud("scl")).alias("n_cloudy"))
    catalog = scenes.select("scene_id", F.col("cloud_cover").alias("catalog_pct")).dropDuplicates(["scene_id"])
    observed = F.when(F.col("n_valid") > 0, F.lit(100.0) * F.col("n_cloudy") / F.col("n_valid"))
    return (per_scene.join(catalog, "scene_id", "left")
            .select("scene_id", "n_valid", "n_cloudy", observed.alias("observed_pct"), "catalog_pct")
            .withColumn("diff", F.col("observed_pct") - F.col("catalog_pct")))


def clearest_scene_per_chip(obs: DataFrame) -> DataFrame:
    """Per chip, the scene with the highest clear share (ties: more rows, earlier, smaller id)."""
    dedup = obs.select(*OBS_KEYS, "ts", "scl").dropDuplicates(OBS_KEYS)
    per_pair = dedup.groupBy("chip_id", "scene_id").agg(
        F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"), F.count_if(is_clear("scl")).alias("n_clear"))
    per_pair = per_pair.withColumn("clear_share", F.col("n_clear") / F.col("n"))
    best = F.min_by(F.struct("scene_id", "ts", "n", "clear_share"),
                    F.struct(-F.col("clear_share"), -F.col("n"), F.col("ts"), F.col("scene_id")))
    return per_pair.groupBy("chip_id").agg(best.alias("b")).select(
        "chip_id", "b.scene_id", "b.ts", "b.n", "b.clear_share")
