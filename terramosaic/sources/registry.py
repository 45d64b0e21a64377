"""Model registry: fitted Spark ML models saved with their metrics, best-k retention, reload.

Layout under the registry root::

    models/run=<run>/epoch=<e>/   saved model (Spark ML writer)
    index/                        appended rows (run, epoch, path, metric values), one per checkpoint
    removed/                      appended rows (run, epoch) of checkpoints dropped by retention

All tables are tiny (one row per checkpoint).  Retention removes only model
folders that this registry wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import HadoopFS, few_rows

Model = TypeVar("Model")

INDEX = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("val_f1", T.DoubleType()),
    T.StructField("train_f1", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("train_loss", T.DoubleType()),
])

REMOVED = T.StructType([T.StructField("run", T.StringType()), T.StructField("epoch", T.IntegerType())])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str, keep: int = 2, metric: str = "val_f1"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.metric = metric
        self.fs = HadoopFS(spark)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self.fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def index(self) -> DataFrame:
        """Checkpoints still kept, ranked per run by the selection metric (ties: earlier epoch)."""
        kept = self._read("index", INDEX).join(self._read("removed", REMOVED), ["run", "epoch"], "left_anti")
        order = Window.partitionBy("run").orderBy(F.desc_nulls_last(self.metric), F.asc("epoch"))
        return kept.withColumn("rank", F.row_number().over(order).cast("int"))

    def register(self, save: Callable[[str], None], run: str, epoch: int, metrics: dict[str, float]) -> str:
        """Let ``save`` write checkpoint (run, epoch) to its path, record its metrics, apply best-k retention."""
        path = f"{self.root}/models/run={run}/epoch={epoch}"
        save(path)
        row = {"run": run, "epoch": int(epoch), "path": path,
               **{k: (float(metrics[k]) if metrics.get(k) is not None else None)
                  for k in ("val_f1", "train_f1", "val_loss", "train_loss")}}
        few_rows(self.spark, [row], INDEX).write.mode("append").parquet(f"{self.root}/index")
        self._retain(run)
        return path

    def _retain(self, run: str) -> None:
        # One run's checkpoint list: at most a few dozen rows.
        drop = [r for r in self.index().where((F.col("run") == run) & (F.col("rank") > self.keep))
                .select("run", "epoch", "path").collect()]
        if not drop:
            return
        removed = few_rows(self.spark, [{"run": r["run"], "epoch": r["epoch"]} for r in drop], REMOVED)
        removed.write.mode("append").parquet(f"{self.root}/removed")
        for r in drop:
            self.fs.delete_own(r["path"])

    def best(self, run: str | None = None):
        """Row (run, epoch, path, metrics) of the best kept checkpoint, over all runs or one run."""
        idx = self.index()
        if run is not None:
            idx = idx.where(F.col("run") == run)
        rows = idx.orderBy(F.desc_nulls_last(self.metric), F.asc("epoch"), F.asc("run")).limit(1).collect()
        return rows[0] if rows else None

    def load_best(self, load: Callable[[str], Model], run: str | None = None) -> Model:
        """What ``load`` reads from the path of the best checkpoint."""
        row = self.best(run)
        if row is None:
            raise LookupError("registry holds no checkpoint")
        return load(row["path"])
