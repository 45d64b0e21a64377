"""14-day cloud-free composites kept current while observation files arrive, in any order.

Layout under the output folder::

    rows/batch=<id>/bin=<k>/      observations of bins still open, one folder per streaming batch
    late/batch=<id>/              observations that came after their bin was closed
    composites/bins=<k>-<k>.../   finished bins, written once and never again
    checkpoint/                   progress of the stream

The stream only files the rows of each new file under their bin.  A batch that is repeated after a stop
overwrites its own folder, so no row is lost or counted twice, and no bin's rows are kept in memory.  A bin is
composited by the batch composite when it closes: at the end of the input, or once rows newer than its end by a
given delay have been seen.  Spark's commit marker makes a group of closed bins visible as a whole.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BANDS, BIN_DAYS, BIN_ORIGIN, N_BINS
from ..functions.time_bins import bin_index, in_bins
from ..operators.composite import cloudfree_composite
from ..sources.storage import HadoopFS
from ..sources.tables import PIXEL_OBS

log = logging.getLogger(__name__)

# Observations that a task composites when bins close, on average at most, however many have gathered.
TASK_ROWS = 1_000_000

OUT_COLS = ["chip_id", "y", "x", "bin", "bin_start", *BANDS]
FILED = T.StructType([*PIXEL_OBS.fields, T.StructField("bin", T.IntegerType())])


def _closings(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the complete folders of finished bins."""
    fs = HadoopFS(spark)
    return [n for n in fs.list_dirs(f"{out_dir}/composites") if fs.exists(f"{out_dir}/composites/{n}/_SUCCESS")]


def closed_bins(spark: SparkSession, out_dir: str) -> set[int]:
    return {int(k) for name in _closings(spark, out_dir) for k in name.removeprefix("bins=").split("-")}


def file_rows(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Read all new files of ``source`` and file their rows by bin; rows of closed bins go to ``late``."""
    closed = sorted(closed_bins(spark, out_dir))

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(in_bins("ts")).withColumn("bin", bin_index("ts").cast("int"))
        (rows.where(~F.col("bin").isin(closed)).write.mode("overwrite").partitionBy("bin")
         .parquet(f"{out_dir}/rows/batch={batch_id}"))
        if closed:
            late = f"{out_dir}/late/batch={batch_id}"
            rows.where(F.col("bin").isin(closed)).write.mode("overwrite").parquet(late)
            count = batch.sparkSession.read.parquet(late).count()
            if count:
                log.warning("%d rows came after their bin was closed; they are kept in %s", count, late)

    reader = spark.readStream.schema(PIXEL_OBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    (reader.parquet(source).writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def close_bins(spark: SparkSession, out_dir: str, delay: dt.timedelta | None = None) -> None:
    """Composite the open bins that ended at least ``delay`` before the newest row, or all of them without a delay."""
    if not HadoopFS(spark).exists(f"{out_dir}/rows"):
        return
    rows = spark.read.schema(FILED).option("basePath", f"{out_dir}/rows").parquet(f"{out_dir}/rows")
    bins = set(range(N_BINS))
    if delay is not None:
        newest = rows.agg(F.unix_seconds(F.max("ts"))).first()[0]
        last = BIN_ORIGIN.timestamp() + delay.total_seconds()
        bins = {k for k in bins if newest is not None and last + (k + 1) * BIN_DAYS * 86400 <= newest}
    bins = sorted(bins - closed_bins(spark, out_dir))
    if bins:
        rows = rows.where(F.col("bin").isin(bins)).select(*PIXEL_OBS.names)
        tasks = -(-rows.count() // TASK_ROWS)
        partitions = tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
        (cloudfree_composite(rows, partitions=partitions).select(*OUT_COLS)
         .write.mode("overwrite").parquet(f"{out_dir}/composites/bins={'-'.join(map(str, bins))}"))


def read_composites(spark: SparkSession, out_dir: str) -> DataFrame:
    """All finished bins."""
    empty = cloudfree_composite(spark.createDataFrame([], PIXEL_OBS)).select(*OUT_COLS)
    paths = [f"{out_dir}/composites/{name}" for name in _closings(spark, out_dir)]
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def maintain_composites(spark: SparkSession, source: str, out_dir: str, delay: dt.timedelta | None = None,
                        max_files_per_trigger: int | None = None, close: bool = True) -> DataFrame:
    """Take in the new files of ``source`` and return all finished bins.

    Running again with the same ``out_dir`` goes on where the last run stopped.  With ``close`` the input is
    complete and every bin is finished.  A live feed sets ``close=False`` and a ``delay`` by which rows may come
    late; without a delay its bins stay open.
    """
    file_rows(spark, source, out_dir, max_files_per_trigger)
    if close or delay is not None:
        close_bins(spark, out_dir, None if close else delay)
    return read_composites(spark, out_dir)
