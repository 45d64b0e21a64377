"""Whether the observation files that were announced have been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_check(files: DataFrame, obs: DataFrame) -> DataFrame:
    """One row per chip and scene: files announced, pixels expected and loaded, and a ``status``.

    The first that fits: ``unlisted`` (no file), ``complete``, ``missing`` (nothing loaded), ``partial``, ``surplus``.
    Pixels count once however often they were loaded; they are told apart before they are counted, so a large
    chip isn't counted in one task.
    """
    key = ["chip_id", "scene_id"]
    announced = files.groupBy(*key).agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_pixels").alias("expected"))
    loaded = obs.select(*key, "y", "x").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("loaded"))
    zero = F.lit(0)
    both = announced.join(loaded, key, "full_outer").select(
        *key, *[F.coalesce(c, zero).cast("long").alias(c) for c in ("n_files", "expected", "loaded")])
    status = (F.when(F.col("n_files") == 0, "unlisted").when(F.col("loaded") == F.col("expected"), "complete")
              .when(F.col("loaded") == 0, "missing").when(F.col("loaded") < F.col("expected"), "partial").otherwise("surplus"))
    return both.withColumn("status", status)


def files_to_load(files: DataFrame, checked: DataFrame) -> DataFrame:
    """The files of chips and scenes that are missing or partly loaded."""
    return files.join(checked.where(F.col("status").isin("missing", "partial")), ["chip_id", "scene_id"], "left_semi")
