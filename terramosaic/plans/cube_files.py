"""Keep the composite series up to date with a folder of observation files, reading only what changed.

The output folder has ``series/`` as in :mod:`terramosaic.plans.cube`, and ``files/v=<n>/``: snapshots of the input files
that the series were made of (path, size, time of change) and the chips in each.  A run lists the folder, reads new and
changed files, and builds their chips anew from all files that hold them.  The snapshot is committed last, so a run
that stops before is repeated by the next one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.composite import PIXEL_KEYS
from ..operators.series import SERIES, cloudfree_series
from ..session import case_sensitive_session, work_path
from ..sources import tables as S
from ..sources.storage import VersionedTable, write_table
from .cube import CUBE_TILE, read_series

log = logging.getLogger(__name__)

VERSION = ["file", "size", "modified"]
FILES = T.StructType([T.StructField("file", T.StringType()), T.StructField("size", T.LongType()), T.StructField("modified", T.TimestampType()),
                      T.StructField("chip_id", T.StringType())])


def list_files(spark: SparkSession, obs_dir: str) -> DataFrame:
    """Path, size and time of change of every Parquet file under ``obs_dir``; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(obs_dir)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                        F.col("_metadata.file_modification_time").alias("modified"))


def _read(spark: SparkSession, files: DataFrame) -> DataFrame:
    # A list of paths, as Spark itself keeps one of the files that it scans.
    paths = [r.file for r in files.select("file").distinct().collect()]
    return spark.read.schema(S.PIXEL_OBS).parquet(*paths) if paths else spark.createDataFrame([], S.PIXEL_OBS)


def update_from_files(spark: SparkSession, obs_dir: str, out_dir: str) -> dict[str, int]:
    """Bring the series in ``out_dir`` up to date with the files in ``obs_dir``; returns counts of files read and chips built.

    A file that is gone takes its observations with it: its chips are built from what is left.
    """
    manifest, work = VersionedTable(spark, f"{out_dir}/files", FILES), work_path(spark, "cube-files")
    current = write_table(list_files(spark, obs_dir), f"{work}/current")
    known = manifest.read()
    known = spark.createDataFrame([], FILES) if known is None else known
    new, gone = current.join(known, VERSION, "left_anti"), known.join(current, VERSION, "left_anti")
    n_new = new.count()
    if not n_new and gone.isEmpty():
        return {"files_read": 0, "chips_built": 0}
    fresh = _read(spark, new)
    chips_of = (fresh.select(F.col("_metadata.file_path").alias("file"), "chip_id") if n_new else spark.createDataFrame([], "file string, chip_id string")).distinct()
    added = write_table(new.join(chips_of, "file", "left").select(*FILES.fieldNames()), f"{work}/added")
    touched = write_table(added.select("chip_id").union(gone.select("chip_id")).where("chip_id is not null").distinct(), f"{work}/touched")
    held = write_table(known.join(current, VERSION, "left_semi").unionByName(added), f"{work}/held")

    obs = _read(spark, held.join(touched, "chip_id", "left_semi")).join(touched, "chip_id", "left_semi")
    (cloudfree_series(obs, tile=CUBE_TILE).select("y", "x", SERIES, "chip_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("chip_id").parquet(f"{out_dir}/series"))
    manifest.commit(held)
    counts = {"files_read": n_new, "chips_built": touched.count()}
    log.info("cube update %s: %s", out_dir, counts)
    return counts


def current_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The series of all chips that some file holds: chip_id, y, x, X (of a case-sensitive session)."""
    session = case_sensitive_session(spark)
    chips = VersionedTable(session, f"{out_dir}/files", FILES).read().select("chip_id").distinct()
    return read_series(session, out_dir).join(chips, "chip_id", "left_semi").select(*PIXEL_KEYS, F.col(SERIES).alias("X"))
