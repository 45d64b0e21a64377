"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("pixel_obs", "scenes", "chips", "features", "label_masks", "pixel_scores", "classes", "samples",
          "scene_pixels", "sample_labels", "train_log", "documents", "pages",
          "scene_bands", "catalog_items", "survey_files", "obs_files", "deployed_map")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    # Positional names: Spark resolves names case-insensitively, so "x" and "X" would clash.
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    cols = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"c{i}")
        cols.append(F.unix_micros(c).alias(f"c{i}") if isinstance(f.dataType, T.TimestampType) else c)
    rows = renamed.select(*cols).collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    # DuckDB de-duplicates names case-insensitively ("x", "X" -> "x", "X_1").
    d_names = [c[:-2] if c.endswith("_1") and c[:-2].lower() in [d.lower() for d in d_cols[:i]] else c
               for i, c in enumerate(d_cols)]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_names], (s_cols, d_cols)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduckdb-only {only_duck}"
    return len(s_rows)
