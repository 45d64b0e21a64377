"""Overlapping image patches of series and labels, for models that see a pixel's surroundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BANDS, N_BINS, N_CLASSES
from .composite import PIXEL_KEYS
from .grid import index_range
from .series import SERIES

WINDOW_KEYS = ["chip_id", "y0", "x0"]


def windows_over(pixels: DataFrame, chips: DataFrame, size: int, overlap: int) -> DataFrame:
    """Each row of ``pixels`` once for every window that covers its pixel, with the window's first pixel (``y0``, ``x0``).

    Windows of ``size`` x ``size`` pixels start at every multiple of ``size - overlap`` and lie fully inside the chip.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and less than the size")
    step = size - overlap

    def starts(at: str, limit: str) -> Column:
        first = F.greatest(F.lit(0), F.ceil((F.col(at) - size + 1) / step)).cast("int")
        last = F.floor(F.least(F.col(at), F.col(limit) - size) / step).cast("int")
        return F.explode(F.transform(F.when(first <= last, F.sequence(first, last)), lambda i: i * step))

    return (pixels.join(chips.select("chip_id", F.col("h").alias("_h"), F.col("w").alias("_w")), "chip_id")
            .withColumn("y0", starts("y", "_h")).withColumn("x0", starts("x", "_w")).drop("_h", "_w"))


def labelled_window_pixels(labels: DataFrame, chips: DataFrame, size: int = 8, overlap: int = 4) -> DataFrame:
    """The pixels of all windows with a label, each once: those whose series :func:`training_patches` needs."""
    def along(first: str) -> Column:
        return F.explode(F.transform(index_range(F.lit(size)), lambda i: F.col(first) + i))

    known = labels.where(F.col("class_dn").between(1, N_CLASSES)).select(*PIXEL_KEYS).distinct()
    windows = windows_over(known, chips, size, overlap).select(*WINDOW_KEYS).distinct()
    lines = windows.select("chip_id", "x0", along("y0").alias("y")).distinct()
    return lines.select("chip_id", "y", along("x0").alias("x")).distinct()


def training_patches(series: DataFrame, labels: DataFrame, chips: DataFrame, size: int = 8, overlap: int = 4) -> DataFrame:
    """One row per window with a label: ``chip_id``, ``y0``, ``x0``, ``X`` and ``labels``, both by row and column.

    ``X`` holds the series of each pixel, with 0 for missing values and for pixels without observations.  ``labels``
    holds class ids, null where a pixel has none.  Series are shuffled once, to their windows.  A group is one window,
    so it has ``size * size`` series and labels at most.
    """
    known = labels.where(F.col("class_dn").between(1, N_CLASSES)).groupBy(*PIXEL_KEYS).agg((F.max("class_dn") - 1).alias("_label"))
    labelled = windows_over(known, chips, size, overlap)
    filled = F.transform(SERIES, lambda step: F.transform(step, lambda v: F.coalesce(v, F.lit(0))))
    seen = windows_over(series.select(*PIXEL_KEYS, filled.alias(SERIES)), chips, size, overlap)
    place = ((F.col("y") - F.col("y0")) * size + F.col("x") - F.col("x0")).alias("_place")
    rows = (labelled.select(*WINDOW_KEYS, place, "_label", F.lit(None).cast(seen.schema[SERIES].dataType).alias(SERIES))
            .unionByName(seen.select(*WINDOW_KEYS, place, F.lit(None).cast("int").alias("_label"), SERIES)))

    def held(name: str) -> Column:
        entry = F.when(F.col(name).isNotNull(), F.struct("_place", name))
        return F.map_from_entries(F.collect_list(entry)).alias(name)

    grouped = rows.groupBy(*WINDOW_KEYS).agg(held("_label"), held(SERIES)).where(F.size("_label") > 0)
    nothing = F.array_repeat(F.array_repeat(F.lit(0), len(BANDS)), N_BINS)

    def square(value) -> Column:
        line = index_range(F.lit(size))
        return F.transform(line, lambda i: F.transform(line, lambda j: value(i * size + j)))

    return grouped.select(*WINDOW_KEYS, square(lambda at: F.coalesce(F.try_element_at(SERIES, at), nothing)).alias("X"),
                          square(lambda at: F.try_element_at("_label", at)).alias("labels"))
