"""Per-pixel temporal composites of satellite observations.

A composite replaces the irregular stream of scenes over a pixel by one value
per band and fixed time bin.  The cloud-free composite takes the median of the
clear observations of a bin and falls back, band by band, to the median of all
observations of that bin (cloudy rows and fill zeros included) when no clear
value exists.

Plan shape.  Observations are hash-partitioned once on the pixel key
``(chip_id, y, x)``.  The per-``(pixel, bin)`` collection of observations
(which also drops delivered copies) and the per-pixel series assembly group on
supersets of that key, so Catalyst satisfies both from the same partitioning:
one shuffle for the whole chain.  Medians are then taken by JVM array
functions on each small group, not by one exact-percentile aggregate per
band.  Partitioning on the pixel rather than the chip spreads a hot chip (one
chip may hold a large share of all rows) across every task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BIN_DAYS, BIN_ORIGIN, BANDS, GRID_EPSG, N_BINS, NORM_EPS, PIXEL_SIZE_M
from ..functions.bands import floor_int, is_clear, stretch_8bit
from ..functions.geo import utc_date
from ..functions.time_bins import bin_index, bin_start, in_bins

PIXEL_KEYS = ["chip_id", "y", "x"]
OBS_KEYS = ["chip_id", "scene_id", "y", "x"]
BIN_KEYS = ["chip_id", "y", "x", "bin"]


def pixel_bin_groups(obs: DataFrame, origin: _dt.datetime = BIN_ORIGIN, days: int = BIN_DAYS,
                     n_bins: int = N_BINS, bands: tuple[str, ...] = BANDS, keep_all_pixels: bool = False,
                     tile: int | None = None, pixels: DataFrame | None = None,
                     partitions: int | None = None) -> DataFrame:
    """One row per (chip_id, y, x, bin) holding the bin's distinct observations as an array ``obs``.

    Each element is ``struct(scene_id, clear, bands...)``.  Rows equal on
    (chip, scene, y, x) are copies, so ``array_distinct`` over structs that
    carry ``scene_id`` removes them without a separate de-duplication
    aggregate.  A bin holds one entry per scene that passed over the pixel in
    ``days`` days, a count fixed by the satellites' revisit time and not by the
    size of the data, so the per-group array stays small at any scale.  The
    explicit hash partitioning on the pixel key spreads a hot chip over every
    task and is reused by per-pixel steps downstream.

    With ``keep_all_pixels`` rows outside the bins are not filtered out but
    reduced to their pixel key: each such pixel gets one group with a NULL
    ``bin`` and an empty ``obs`` array, so the pixel survives without a second
    scan of the observations and without keeping any of its values.

    With ``tile`` the rows are hash-partitioned on ``tile x tile`` pixel blocks
    of a chip instead (columns ``_ty``, ``_tx`` are added and kept in the
    group keys so later per-pixel steps reuse the partitioning).  A task then
    holds whole blocks, so a table written partitioned by chip gets about one
    file per block rather than one per task and chip; a block bounds the
    largest unit of work just as a pixel does.

    ``pixels`` (``PIXEL_KEYS``) restricts the work to those pixels.  They are matched after the
    partitioning on the pixel key, which the match and the grouping share.

    ``partitions`` sets their number; without it the session's setting holds.
    """
    entry = F.struct(F.col("scene_id"), is_clear("scl").alias("clear"), *[F.col(b) for b in bands])
    if keep_all_pixels:
        inside = in_bins("ts", origin, days, n_bins)
        df = obs.select(*PIXEL_KEYS, F.when(inside, bin_index("ts", origin, days)).alias("bin"),
                        F.when(inside, entry).alias("_entry"))
    else:
        df = (obs.where(in_bins("ts", origin, days, n_bins))
              .select(*PIXEL_KEYS, bin_index("ts", origin, days).alias("bin"), entry.alias("_entry")))
    if tile:
        df = df.select("*", F.floor(F.col("y") / tile).cast("int").alias("_ty"),
                       F.floor(F.col("x") / tile).cast("int").alias("_tx"))
    block_keys = ["_ty", "_tx"] if tile else []
    df = df.repartition(*([partitions] if partitions else []), *(["chip_id", *block_keys] if tile else PIXEL_KEYS))
    if pixels is not None:
        df = df.join(pixels.select(*PIXEL_KEYS), PIXEL_KEYS, "left_semi")
    return df.groupBy(*block_keys, *BIN_KEYS).agg(F.array_distinct(F.collect_list("_entry")).alias("obs"))


def array_median(values: Column) -> Column:
    """Exact median of a sorted array without NULLs: the middle value, or the mean of the two middle ones."""
    n = F.size(values)
    lower = F.element_at(values, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(values, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lower.cast("double") + upper.cast("double")) / F.lit(2.0))


def _band_values(source: str, band: str) -> Column:
    """Sorted non-NULL values of one band in the observation array ``source``.

    ``sort_array`` compares natively; ``array_sort`` without a comparator would
    run an interpreted comparison function per pair.
    """
    kept = F.filter(source, lambda o: o[band].isNotNull())
    return F.sort_array(F.transform(kept, lambda o: o[band]))


def composite_from_groups(groups: DataFrame, mode: str = "cloudfree", bands: tuple[str, ...] = BANDS,
                          origin: _dt.datetime = BIN_ORIGIN, days: int = BIN_DAYS) -> DataFrame:
    """Reduce each group of observations (column ``obs``, the other columns are its keys) to one value per band.

    ``mode``: ``cloudfree`` (clear median, else all-row median, floored to int),
    ``masked`` (clear median as double, NULL without clear values) or ``all``
    (median of every value as double).  Medians are exact: the mean of the two
    middle values for an even count; NULL band values are ignored.

    The work is staged in separate projections: the clear observations are
    filtered once per group, and each band's sorted values are computed once
    and then read three times by the median.  (Higher-order functions are
    evaluated outside generated code, so repeating them in one expression would
    repeat the work.)  The all-observation fallback of ``cloudfree`` sits inside
    ``coalesce`` and is only evaluated for groups without a clear value.
    """
    if mode not in ("cloudfree", "masked", "all"):
        raise ValueError(f"unknown composite mode {mode!r}")
    keys = [c for c in groups.columns if c != "obs"]
    if mode == "all":
        staged = groups.select(*keys, *[_band_values("obs", b).alias(f"_s_{b}") for b in bands])
    else:
        clear = groups.select(*keys, "obs", F.filter("obs", lambda o: o["clear"]).alias("_clear"))
        staged = clear.select(*keys, "obs", *[_band_values("_clear", b).alias(f"_s_{b}") for b in bands])
    cols = []
    for b in bands:
        value = array_median(F.col(f"_s_{b}"))
        if mode == "cloudfree":
            value = floor_int(F.coalesce(value, array_median(_band_values("obs", b))))
        cols.append(value.alias(b))
    if mode == "cloudfree" and "bin" in keys:
        return staged.select(*keys, bin_start("bin", origin, days).alias("bin_start"), *cols)
    return staged.select(*keys, *cols)


def cloudfree_composite(obs: DataFrame, **bin_args) -> DataFrame:
    """Long-form cloud-free composite: chip_id, y, x, bin, bin_start, one int per band."""
    return composite_from_groups(pixel_bin_groups(obs, **bin_args), "cloudfree")


def masked_composite(obs: DataFrame, **bin_args) -> DataFrame:
    """Median of clear observations per band (double), NULL where a bin has no clear value."""
    return composite_from_groups(pixel_bin_groups(obs, **bin_args), "masked")


def all_composite(obs: DataFrame, **bin_args) -> DataFrame:
    """Median of every observation per band (double), clouds and fill zeros included."""
    return composite_from_groups(pixel_bin_groups(obs, **bin_args), "all")


def composite_quality(obs: DataFrame, **bin_args) -> DataFrame:
    """Per (chip_id, bin): rows, clear rows, pixels, pixels needing the fallback, clear share.

    Two aggregation levels: per pixel-bin (local to the pixel partitioning),
    then per chip-bin with a map-side partial aggregate, so the hot chip is
    reduced before it is shuffled.
    """
    per_pixel = pixel_bin_groups(obs, **bin_args).select(
        "chip_id", "bin",
        F.size("obs").alias("rows"),
        F.size(F.filter("obs", lambda o: o["clear"])).alias("clear"),
    )
    return (per_pixel.groupBy("chip_id", "bin").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("clear").cast("long").alias("n_clear"),
        F.count(F.lit(1)).alias("n_pixels"),
        F.count_if(F.col("clear") == 0).alias("n_fallback"),
    ).withColumn("clear_share", F.col("n_clear") / F.col("n_rows")))


def per_band(rows: DataFrame, keys: list[str], measures: Callable[[str], list[Column]],
             bands: tuple[str, ...] = BANDS) -> DataFrame:
    """One row per (keys..., band) with the aggregates ``measures(band)``; the first must be the count ``n``.

    All bands are aggregated side by side in one pass; only the few result rows are then turned into one row
    per band.  Bands without a value are left out.
    """
    wide = rows.groupBy(*keys).agg(*[F.struct(*measures(b)).alias(f"_{b}") for b in bands])
    each = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"_{b}").alias("m")) for b in bands])
    return wide.select(*keys, F.explode(each).alias("_e")).select(*keys, "_e.band", "_e.m.*").where(F.col("n") > 0)


def band_stats(composite: DataFrame, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Min, max, mean and exact median of each band over each chip's composite values.

    The exact median of a (chip, band) group keeps a count per distinct value;
    reflectance is uint16, so the buffer is bounded by 65,536 entries per group
    whatever the chip size, and it merges across map-side partial aggregates.
    """
    return per_band(composite, ["chip_id"], lambda b: [
        F.count(b).alias("n"),
        F.min(b).cast("int").alias("min_value"),
        F.max(b).cast("int").alias("max_value"),
        F.avg(b).alias("mean_value"),
        F.median(b).cast("double").alias("median_value")], bands).drop("n")


def rgb_preview(composite: DataFrame, top: float = 3000.0) -> DataFrame:
    """True-colour 8-bit preview per composite row: r, g, b from b04, b03, b02."""
    return composite.select(
        "chip_id", "y", "x", "bin",
        stretch_8bit(F.col("b04"), top).alias("r"),
        stretch_8bit(F.col("b03"), top).alias("g"),
        stretch_8bit(F.col("b02"), top).alias("b"),
    )


def approx_band_quantiles(obs: DataFrame, probs: tuple[float, ...] = (0.1, 0.5, 0.9),
                          accuracy: int = 10_000, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Approximate percentiles of each band over clear observations per chip.

    ``percentile_approx`` keeps a bounded-size sketch per group (relative rank
    error 1/accuracy) that merges map-side, so a hot chip costs no more memory
    than a small one.  Duplicates are included by definition.
    """
    q = per_band(obs.where(is_clear("scl")), ["chip_id"], lambda b: [
        F.count(b).alias("n"), F.percentile_approx(b, list(probs), accuracy).alias("q")], bands)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return q.select("chip_id", "band", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def band_normalise_stats(composite: DataFrame, eps: float = NORM_EPS, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Per-band count, mean and population variance of composite values, and 1/sqrt(var + eps)."""
    stats = per_band(composite, [], lambda b: [
        F.count(b).alias("n"), F.avg(b).alias("mean"), F.var_pop(b).alias("var_pop")], bands)
    return stats.withColumn("scale", F.lit(1.0) / F.sqrt(F.col("var_pop") + F.lit(eps)))


def class_spectral_profile(composite: DataFrame, label_masks: DataFrame, classes: DataFrame,
                           bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Mean composite value per (class name, bin, band) over pixels with a valid raster label."""
    labels = label_masks.where(F.col("class_dn").between(1, 10)).select("chip_id", "y", "x", "class_dn")
    per_dn = per_band(composite.join(labels, PIXEL_KEYS, "inner"), ["class_dn", "bin"], lambda b: [
        F.count(b).alias("n"), F.sum(b).cast("double").alias("total")], bands)
    names = classes.select(F.col("dn").alias("class_dn"), "name")
    return (per_dn.join(names, "class_dn", "inner")
            .groupBy("name", "bin", "band")
            .agg(F.sum("n").cast("long").alias("n"), F.sum("total").alias("total"))
            .select("name", "bin", "band", "n", (F.col("total") / F.col("n")).alias("mean_value")))


def monthly_mosaic(obs: DataFrame, chips: DataFrame, epsg: int = GRID_EPSG, cell: float = PIXEL_SIZE_M,
                   bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Cloud-free composite per calendar month on the world grid: month, wx, wy, chip_id, one int per band.

    Chips on another grid than ``epsg`` are left out.  Where chips overlap, the smallest chip id with an
    observation in the cell and month supplies every band.  Observations are shuffled once, on the cell.
    """
    t = F.col("transform")
    entry = F.struct("chip_id", "scene_id", "y", "x", is_clear("scl").alias("clear"), *bands)
    cells = obs.join(chips.where(F.col("epsg") == epsg).select("chip_id", "transform"), "chip_id").select(
        F.trunc(utc_date("ts"), "month").alias("month"),
        F.floor((t[2] + t[0] * F.col("x")) / cell).cast("long").alias("wx"),
        F.floor((t[5] + t[4] * F.col("y")) / cell).cast("long").alias("wy"), entry.alias("_entry"))
    seen = cells.repartition("wx", "wy").groupBy("month", "wx", "wy").agg(
        F.array_distinct(F.collect_list("_entry")).alias("_all"))
    first = seen.withColumn("chip_id", F.array_min(F.transform("_all", lambda o: o["chip_id"])))
    own = F.filter("_all", lambda o: o["chip_id"] == F.col("chip_id"))
    return composite_from_groups(first.select("month", "wx", "wy", "chip_id", own.alias("obs")), "cloudfree", bands)
