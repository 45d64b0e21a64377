"""Restartable build of the per-pixel composite series table.

Layout under the output folder::

    series/chip_id=<id>/part-*.parquet   one row per pixel: y, x, series (13 x 10 ints)
    chips/                               grid attributes of written chips (epsg, transform, h, w)
    manifest/v=<n>/                      committed snapshots of (chip_id, n_rows, fingerprint)

A chip's fingerprint is the row count and the sum of 64-bit row hashes of its
observations (rows delivered twice count twice), both ordinary mergeable aggregates, so fingerprinting costs one
partially aggregated pass.  A run composites only chips whose fingerprint is
not in the manifest (new or changed chips), writes them with dynamic partition
overwrite (each chip folder is replaced as a whole at job commit), and only
then commits the new manifest snapshot.  A run stopped at any point therefore
leaves a consistent table, and re-running repeats at most the unfinished work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BANDS
from ..functions.bands import out_of_range
from ..operators.composite import PIXEL_KEYS
from ..operators.series import SERIES, cloudfree_series
from ..session import case_sensitive_session, work_path
from ..sources import tables as S
from ..sources.storage import HadoopFS, VersionedTable

log = logging.getLogger(__name__)

SERIES_TABLE = T.StructType([
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField(SERIES, T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("chip_id", T.StringType()),
])

# Pixel blocks of this size are kept together from the shuffle to the file: a standard chip is written as one file.
CUBE_TILE = 256

MANIFEST = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("fingerprint", T.DecimalType(30, 0)),
])


def chip_fingerprints(obs: DataFrame) -> DataFrame:
    """(chip_id, n_rows, fingerprint, n_out_of_range) of every chip with observations.

    ``n_out_of_range`` counts rows with SCL outside 0..11 or a band outside
    0..65535; it rides along the fingerprint pass, which reads every column
    anyway, so the input check costs no scan of its own.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in obs.columns])
    return obs.groupBy("chip_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_hash.cast("decimal(20,0)")).alias("fingerprint"),
                                      F.count_if(out_of_range("scl", BANDS)).alias("n_out_of_range"))


def read_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written series table (chip_id, y, x, series); empty if nothing was written yet."""
    path = f"{out_dir}/series"
    if not HadoopFS(spark).exists(path):
        return spark.createDataFrame([], SERIES_TABLE).select("chip_id", "y", "x", SERIES)
    return spark.read.schema(SERIES_TABLE).parquet(path).select("chip_id", "y", "x", SERIES)


def build_cube(spark: SparkSession, obs: DataFrame, chips: DataFrame, out_dir: str) -> dict[str, int]:
    """Composite every new or changed chip of ``obs`` into ``out_dir``; returns run counts."""
    manifest = VersionedTable(spark, f"{out_dir}/manifest", MANIFEST)
    done = manifest.read()
    # One row per chip: small enough to cache, and read three times below.
    prints = chip_fingerprints(obs).cache()
    quality = prints.agg(F.sum("n_rows").alias("rows"), F.sum("n_out_of_range").alias("out_of_range")).first()
    if done is not None:
        todo = prints.join(done, ["chip_id", "n_rows", "fingerprint"], "left_anti")
    else:
        todo = prints
    todo = todo.select("chip_id", "n_rows", "fingerprint").cache()
    n_todo = todo.count()
    if n_todo:
        work = obs.join(todo.select("chip_id"), "chip_id", "left_semi")
        series = cloudfree_series(work, tile=CUBE_TILE)
        (series.select("y", "x", SERIES, "chip_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("chip_id").parquet(f"{out_dir}/series"))
        merged = todo if done is None else done.join(todo.select("chip_id"), "chip_id", "left_anti").unionByName(todo)
        manifest.commit(merged.select("chip_id", "n_rows", "fingerprint"))
        written = manifest.read().select("chip_id")
        attrs = chips.join(written, "chip_id", "inner").select("chip_id", "epsg", "transform", "h", "w")
        attrs.write.mode("overwrite").parquet(f"{out_dir}/chips")
    todo.unpersist()
    prints.unpersist()
    counts = {"rows_read": int(quality["rows"] or 0), "rows_out_of_range": int(quality["out_of_range"] or 0),
              "chips_built": int(n_todo)}
    log.info("cube build %s: %s", out_dir, counts)
    return counts


def cube_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The series table in its published form: chip_id, y, x, X (of a case-sensitive session)."""
    return read_series(case_sensitive_session(spark), out_dir).select(*PIXEL_KEYS, F.col(SERIES).alias("X"))


def run_composite_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 x 10 cloud-free series of every observed pixel into a fresh cube folder."""
    out_dir = work_path(spark, "cube")
    build_cube(spark, S.read_pixel_obs(spark, data_dir), S.read_chips(spark, data_dir), out_dir)
    return cube_result(spark, out_dir)
