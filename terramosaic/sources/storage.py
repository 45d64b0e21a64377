"""Table storage helpers: Hadoop file-system access and versioned Parquet tables.

File operations go through the Hadoop ``FileSystem`` of the session, so the
same code works on a local disk, HDFS or an object store.

A :class:`VersionedTable` is a folder of immutable snapshots
``<root>/v=<n>``.  Spark's job commit writes ``_SUCCESS`` into a snapshot
only after every task has committed, so a snapshot is visible exactly when it
is complete: a job stopped mid-write leaves an invisible partial snapshot and
the table still reads as its last committed version.  Upserts read the current
snapshot, merge, and commit the result as the next version.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class HadoopFS:
    """Minimal file-system access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory()]

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker/metadata file (overwriting)."""
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, path: str) -> None:
        """Remove a folder this job created itself in the same run (never a caller's path)."""
        self._fs(path).delete(self._path(path), True)


class VersionedTable:
    """Parquet table made of immutable, atomically committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fs = HadoopFS(spark)

    def _committed(self) -> list[int]:
        out = []
        for name in self.fs.list_dirs(self.root):
            if name.startswith("v=") and name[2:].isdigit():
                if self.fs.exists(f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self._committed()
        return versions[-1] if versions else None

    def _next_version(self) -> int:
        taken = [int(n[2:]) for n in self.fs.list_dirs(self.root) if n.startswith("v=") and n[2:].isdigit()]
        return (max(taken) + 1) if taken else 0

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next snapshot; returns its version number."""
        v = self._next_version()
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/v={v}")
        return v

    def property(self, key: str) -> str | None:
        v = self.current_version()
        if v is None:
            return None
        return self.fs.read_text(f"{self.root}/v={v}/_meta_{key}")

    def set_property(self, version: int, key: str, value: str) -> None:
        self.fs.write_text(f"{self.root}/v={version}/_meta_{key}", value)


def few_rows(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    """A few rows of the driver's as one small partition, which no Python worker has to unpack."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and return the written table read back with its schema."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
