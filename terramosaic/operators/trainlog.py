"""Training-log analytics: epoch aggregates, best checkpoints and run summaries.

Logs of resumed runs repeat rows exactly; they are removed first.  NaN values
follow Spark's total order for doubles (NaN above every number), which is what
the upsert rule "NaN counts as the largest value" asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH_KEYS = ["run", "stage", "epoch", "metric"]
LOG_KEYS = ["run", "stage", "epoch", "step", "metric"]


def epoch_metrics(log: DataFrame) -> DataFrame:
    """Batch-size-weighted mean of each (run, stage, epoch, metric); a NaN batch makes it NaN."""
    dedup = log.dropDuplicates()
    return dedup.groupBy(*EPOCH_KEYS).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.max("step").alias("last_step"),
        (F.sum(F.col("value") * F.col("batch_size")) / F.sum("batch_size")).alias("value"),
    ).select(*EPOCH_KEYS, "n_batches", "last_step", "value")


def best_epochs(log: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` epochs of each run with the highest non-NaN validation F1 (earlier epoch on ties)."""
    em = epoch_metrics(log)
    val_f1 = em.where((F.col("stage") == "val") & (F.col("metric") == "f1") & ~F.isnan("value"))
    val_steps = (log.where(F.col("stage") == "val").groupBy("run", "epoch")
                 .agg(F.max("step").alias("val_last_step")))
    ranked = val_f1.join(val_steps, ["run", "epoch"], "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("run").orderBy(F.desc("value"), F.asc("epoch"))))
    return ranked.where(F.col("rank") <= k).select(
        "run", F.col("rank").cast("int"), "epoch",
        F.coalesce("val_last_step", "last_step").alias("last_step"), F.col("value").alias("val_f1"))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: epochs, last step, best validation F1 and its epoch, last-epoch losses, NaN rows."""
    dedup = log.dropDuplicates()
    basics = dedup.groupBy("run").agg(
        F.countDistinct("epoch").alias("n_epochs"),
        F.max("step").alias("max_step"),
        F.max("epoch").alias("_last_epoch"),
        F.count_if(F.isnan("value")).alias("nan_rows"),
    )
    em = epoch_metrics(dedup)
    best = (em.where((F.col("stage") == "val") & (F.col("metric") == "f1") & ~F.isnan("value"))
            .groupBy("run").agg(F.min_by(F.struct("value", "epoch"),
                                         F.struct(-F.col("value"), F.col("epoch"))).alias("b")))
    losses = (em.where(F.col("metric") == "loss")
              .groupBy("run", "epoch").agg(
                  F.max(F.when(F.col("stage") == "train", F.col("value"))).alias("train_loss"),
                  F.max(F.when(F.col("stage") == "val", F.col("value"))).alias("val_loss")))
    out = (basics.join(best, "run", "left")
           .join(losses.withColumnRenamed("epoch", "_last_epoch"), ["run", "_last_epoch"], "left"))
    return out.select(
        "run", F.col("n_epochs").cast("long"), "max_step",
        F.col("b.value").alias("best_val_f1"), F.col("b.epoch").alias("best_epoch"),
        F.col("train_loss").alias("last_train_loss"), F.col("val_loss").alias("last_val_loss"),
        F.col("nan_rows").cast("long"))


def merge_log_rows(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` on the log key; the largest value (NaN largest) wins."""
    rows = updates.select(*LOG_KEYS, "batch_size", "value")
    if current is not None:
        rows = current.select(*LOG_KEYS, "batch_size", "value").unionByName(rows)
    best = F.max_by(F.struct("batch_size", "value"), F.col("value"))
    return rows.groupBy(*LOG_KEYS).agg(best.alias("b")).select(*LOG_KEYS, "b.batch_size", "b.value")
