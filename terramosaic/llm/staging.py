"""Intermediate tables in the shared checkpoint folder, and the choice of rows that stay after deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terramosaic.session import work_path
from terramosaic.sources.storage import HadoopFS


class Stage:
    """One written intermediate table.  Reading it needs none of the tasks that made it."""

    def __init__(self, rows: DataFrame, name: str, partition_by: str | None = None):
        self._spark = rows.sparkSession
        self.path = work_path(self._spark, name)
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the folder that this object wrote."""
        HadoopFS(self._spark).delete_own(self.path)


def text_hash(text: str):
    """64-bit hash of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, chosen: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose key and text hash (``_key``, ``_hash``) are in ``chosen``, each such pair once.

    The columns of ``docs`` come back unchanged, whatever their names.  Of rows that repeat both key and text,
    the one whose other columns hash lowest stays.
    """
    columns = docs.columns
    numbered = docs.toDF(*[f"_c{i}" for i in range(len(columns))])
    key_at, text_at = f"_c{columns.index(key)}", f"_c{columns.index(text)}"
    rows = numbered.withColumn("_text_hash", text_hash(text_at))
    kept = rows.join(chosen, rows[key_at].eqNullSafe(chosen["_key"]) & (rows["_text_hash"] == chosen["_hash"]), "left_semi")
    alike = Window.partitionBy(key_at, "_text_hash").orderBy(F.xxhash64(*numbered.columns))
    return (kept.withColumn("_nth", F.row_number().over(alike)).where("_nth = 1")
            .select(*numbered.columns).toDF(*columns))
