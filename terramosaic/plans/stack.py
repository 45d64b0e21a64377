"""Restartable build of the image stack: scenes as delivered, brought onto each chip's grid.

Layout under the output folder::

    pixels/chip_id=<id>/part-*.parquet   scene_id, y, x, scl and bands of every scene near the chip
    manifest/v=<n>/                      committed snapshots: chips written, their grid, and the scenes that cover them

A chip counts as written once it is in the manifest, and isn't built again.  A run that stops before leaves the
last snapshot valid, and its chips are written anew by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BANDS
from ..operators.warp import warp_scenes
from ..session import work_path
from ..sources import tables as S
from ..sources.storage import HadoopFS, VersionedTable

PIXELS = T.StructType([T.StructField("scene_id", T.StringType()), T.StructField("covered", T.BooleanType()),
                       *[T.StructField(c, T.IntegerType()) for c in ("y", "x", "scl", *BANDS)], T.StructField("chip_id", T.StringType())])
MANIFEST = T.StructType([*S.CHIPS.fields, T.StructField("scenes", T.ArrayType(T.StringType()))])


def build_stack(spark: SparkSession, bands: DataFrame, chips: DataFrame, out_dir: str) -> int:
    """Write the chips that aren't in ``out_dir`` yet; returns how many were left to write."""
    manifest = VersionedTable(spark, f"{out_dir}/manifest", MANIFEST)
    done = manifest.read()
    todo = chips if done is None else chips.join(done.select("chip_id"), "chip_id", "left_anti")
    count = todo.count()
    if not count:
        return 0
    (warp_scenes(bands, todo).select(*PIXELS.fieldNames()).repartition("chip_id", "scene_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("chip_id").parquet(f"{out_dir}/pixels"))
    covering = (spark.read.schema(PIXELS).parquet(f"{out_dir}/pixels").where("covered")
                .groupBy("chip_id").agg(F.sort_array(F.collect_set("scene_id")).alias("scenes")))
    written = todo.join(covering, "chip_id", "left").select(*MANIFEST.fieldNames())
    manifest.commit(written if done is None else done.unionByName(written))
    return count


def read_stack(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pixels of every chip for each scene that has a cell under at least one of them."""
    pairs = VersionedTable(spark, f"{out_dir}/manifest", MANIFEST).read()
    pixels = spark.createDataFrame([], PIXELS)
    if HadoopFS(spark).exists(f"{out_dir}/pixels"):
        pixels = spark.read.schema(PIXELS).parquet(f"{out_dir}/pixels")
    return pixels.join(pairs.select("chip_id", F.explode("scenes").alias("scene_id")), ["chip_id", "scene_id"]).drop("covered")


def run_stack_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered scene on the 10 m grid of the chips that it covers."""
    out_dir = work_path(spark, "stack")
    build_stack(spark, S.read_table(spark, data_dir, "scene_bands"), S.read_chips(spark, data_dir), out_dir)
    times = S.read_scenes(spark, data_dir).groupBy("scene_id").agg(F.min("ts").alias("ts"))
    return read_stack(spark, out_dir).join(times, "scene_id", "left").select("chip_id", "scene_id", "ts", "y", "x", "scl", *BANDS)
