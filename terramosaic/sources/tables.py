"""Explicit schemas of the input tables and their Parquet readers.

Every table is read with a declared ``StructType`` (no inference), so a file
with a drifting schema fails loudly at the scan instead of deep in a job, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import BANDS

_BAND_FIELDS = [T.StructField(b, T.IntegerType()) for b in BANDS]

PIXEL_OBS = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("scene_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("scl", T.IntegerType()),
    *_BAND_FIELDS,
])

SCENES = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("published", T.TimestampType()),
])

CHIPS = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("transform", T.ArrayType(T.DoubleType())),
    T.StructField("h", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
])

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(VERTEX))

FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("chip_id", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("rings", RINGS),
])

LABEL_MASKS = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("class_dn", T.IntegerType()),
])

PIXEL_SCORES = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

CLASSES = T.StructType([
    T.StructField("dn", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("rgba", T.ArrayType(T.IntegerType())),
])

SAMPLES = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

SCENE_PIXELS = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("wx", T.LongType()),
    T.StructField("wy", T.LongType()),
    T.StructField("red", T.IntegerType()),
    T.StructField("green", T.IntegerType()),
    T.StructField("blue", T.IntegerType()),
])

SAMPLE_LABELS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("severity", T.IntegerType()),
])

TRAIN_LOG = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SCENE_BANDS = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("res", T.IntegerType()),
    T.StructField("gx", T.LongType()),
    T.StructField("gy", T.LongType()),
    *[T.StructField(b, T.IntegerType()) for b in (*BANDS, "scl")],
])

CATALOG_ITEMS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("received", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SURVEY_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

OBS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("chip_id", T.StringType()),
    T.StructField("scene_id", T.StringType()),
    T.StructField("n_pixels", T.IntegerType()),
    T.StructField("received", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "pixel_obs": PIXEL_OBS,
    "scenes": SCENES,
    "chips": CHIPS,
    "features": FEATURES,
    "label_masks": LABEL_MASKS,
    "pixel_scores": PIXEL_SCORES,
    "classes": CLASSES,
    "samples": SAMPLES,
    "scene_pixels": SCENE_PIXELS,
    "sample_labels": SAMPLE_LABELS,
    "train_log": TRAIN_LOG,
    "scene_bands": SCENE_BANDS,
    "catalog_items": CATALOG_ITEMS,
    "survey_files": SURVEY_FILES,
    "obs_files": OBS_FILES,
    "deployed_map": LABEL_MASKS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pixel_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixel_obs")


def read_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes")


def read_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chips")


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "features")


def read_label_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_masks")


def read_pixel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixel_scores")


def read_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classes")


def read_samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def read_scene_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_pixels")


def read_sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_labels")


def read_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_log")
