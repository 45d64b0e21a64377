"""Batch jobs over training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import split as P
from ..operators import trainlog as L
from ..session import work_path
from ..sources import tables as S
from ..sources.storage import VersionedTable

# Reference SQL (DuckDB) of the training-log jobs.
_EPOCH_CTE = """d AS (SELECT DISTINCT * FROM train_log),
em AS (SELECT run, stage, epoch, metric, count(*) AS n_batches, max(step) AS last_step,
         sum(value * batch_size) / sum(batch_size) AS value FROM d GROUP BY run, stage, epoch, metric)"""

EPOCH_METRICS_SQL = f"""WITH {_EPOCH_CTE}
SELECT run, stage, epoch, metric, CAST(n_batches AS BIGINT) AS n_batches, last_step, value FROM em"""

BEST_RUNS_SQL = f"""WITH {_EPOCH_CTE},
vs AS (SELECT run, epoch, max(step) AS last_step FROM d WHERE stage = 'val' GROUP BY run, epoch),
ranked AS (
  SELECT em.run, em.epoch, vs.last_step, em.value,
    row_number() OVER (PARTITION BY em.run ORDER BY em.value DESC, em.epoch) AS rk
  FROM em JOIN vs ON vs.run = em.run AND vs.epoch = em.epoch
  WHERE em.stage = 'val' AND em.metric = 'f1' AND NOT isnan(em.value)
)
SELECT run, CAST(rk AS INTEGER) AS rank, epoch, last_step, value AS val_f1 FROM ranked WHERE rk <= 2"""

RUN_SUMMARY_SQL = f"""WITH {_EPOCH_CTE},
base AS (SELECT run, count(DISTINCT epoch) AS n_epochs, max(step) AS max_step, max(epoch) AS last_epoch,
           count(*) FILTER (WHERE isnan(value)) AS nan_rows FROM d GROUP BY run),
best AS (SELECT run, value, epoch FROM (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY value DESC, epoch) AS rk FROM em
  WHERE stage = 'val' AND metric = 'f1' AND NOT isnan(value)) WHERE rk = 1)
SELECT base.run, CAST(n_epochs AS BIGINT) AS n_epochs, max_step, best.value AS best_val_f1, best.epoch AS best_epoch,
  tl.value AS last_train_loss, vl.value AS last_val_loss, CAST(nan_rows AS BIGINT) AS nan_rows
FROM base LEFT JOIN best ON best.run = base.run
LEFT JOIN em tl ON tl.run = base.run AND tl.epoch = base.last_epoch AND tl.stage = 'train' AND tl.metric = 'loss'
LEFT JOIN em vl ON vl.run = base.run AND vl.epoch = base.last_epoch AND vl.stage = 'val' AND vl.metric = 'loss'"""

MERGE_TRAIN_LOG_SQL = """SELECT run, stage, epoch, step, metric, arg_max(batch_size, value) AS batch_size, max(value) AS value
FROM train_log GROUP BY run, stage, epoch, step, metric"""

METRICS_TABLE = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def run_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.epoch_metrics(S.read_train_log(spark, data_dir))


def run_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best epochs of each run by validation F1: the checkpoints a trainer keeps."""
    return L.best_epochs(S.read_train_log(spark, data_dir), k=2)


def run_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.run_summary(S.read_train_log(spark, data_dir))


def run_chip_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chip_split(S.read_chips(spark, data_dir))


def run_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.training_batches(S.read_label_masks(spark, data_dir))


def upsert_train_log(spark: SparkSession, log: DataFrame, table_root: str) -> DataFrame:
    """Idempotently upsert log rows into the metrics table at ``table_root``; returns the current table.

    The merged snapshot is committed only when it differs from the current one,
    so merging the same rows again leaves the table (and its version) unchanged.
    A stop before the commit leaves the previous snapshot in place.
    """
    table = VersionedTable(spark, table_root, METRICS_TABLE)
    current = table.read()
    merged = L.merge_log_rows(current, log)
    if current is None or merged.exceptAll(current).limit(1).count() > 0:
        table.commit(merged)
    return table.read()


def run_merge_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the training log into a fresh metrics table keyed by run, stage, epoch, step and metric."""
    return upsert_train_log(spark, S.read_train_log(spark, data_dir), work_path(spark, "metrics"))
