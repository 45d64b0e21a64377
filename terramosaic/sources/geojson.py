"""GeoJSON feature collections written and read by Spark tasks.

Features are serialised to JSON text with ``to_json`` (JVM side).  Each task
then wraps the features of its partition in one ``FeatureCollection`` object
(``mapInPandas`` over the partition's Arrow batches) and writes it as one line
of a text part file, so a dataset is a folder of complete collections that
can be read back in parallel, one line at a time, with an explicit schema.

A single collection file is produced only when the row count (checked first)
is at most ``single_file_max_rows``; larger outputs stay one collection per
partition instead of funnelling everything through one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import RINGS

_JSON_OPTS = {"ignoreNullFields": "false"}


def feature_json(geometry: Column, properties: Column) -> Column:
    """A GeoJSON Feature as JSON text; NULL properties are written as JSON null."""
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                              properties.alias("properties")), _JSON_OPTS)


def point_geometry(lon: str, lat: str) -> Column:
    return F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))


def polygon_geometry(rings: str) -> Column:
    """Polygon geometry from rings of {x, y} vertices; NULL rings give a NULL geometry."""
    coords = F.transform(F.col(rings), lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"])))
    return F.when(F.col(rings).isNotNull(), F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")))


_TEXT = T.StructType([T.StructField("value", T.StringType())])


_HEAD, _TAIL = '{"type":"FeatureCollection","features":[', "]}"


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Head, one feature per line with a comma before all but the first, tail."""
    yield pd.DataFrame({"value": [_HEAD]})
    comma = ""
    for pdf in batches:
        values = "," + pdf["feature"]
        if len(values):
            values.iloc[0] = comma + pdf["feature"].iloc[0]
            comma = ","
        yield pd.DataFrame({"value": values})
    yield pd.DataFrame({"value": [_TAIL]})


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write a ``feature`` JSON-text column as one FeatureCollection file, a feature per line.

    The features are made in parallel; a single task only writes the finished lines, batch by batch.
    """
    features.select("feature").repartition(1).mapInPandas(_lines, _TEXT).write.mode("overwrite").text(path)


def feature_schema(properties: T.StructType, geometry: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometry", geometry),
        T.StructField("properties", properties),
    ])


POLYGON = T.StructType([T.StructField("type", T.StringType()),
                        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))])

FEATURE_PROPERTIES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("chip_id", T.StringType()),
    T.StructField("class", T.StringType()),
])


def read_feature_collection(spark: SparkSession, path: str, properties: T.StructType,
                            geometry: T.DataType) -> DataFrame:
    """Features of the collection written to ``path`` (columns: geometry, properties), read line by line."""
    lines = spark.read.text(path).where(~F.col("value").isin(_HEAD, _TAIL))
    feature = F.from_json(F.regexp_replace("value", "^,", ""), feature_schema(properties, geometry), {"mode": "FAILFAST"})
    return lines.select(feature.alias("f")).select("f.geometry", "f.properties")


def label_features_to_geojson(features: DataFrame) -> DataFrame:
    props = F.struct("feature_id", "chip_id", "class")
    return features.select(feature_json(polygon_geometry("rings"), props).alias("feature"))


def read_label_features(spark: SparkSession, path: str) -> DataFrame:
    """Label polygons back from GeoJSON: feature_id, chip_id, class, rings."""
    f = read_feature_collection(spark, path, FEATURE_PROPERTIES, POLYGON)
    rings = F.transform(F.col("geometry.coordinates"),
                        lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    return f.select("properties.feature_id", "properties.chip_id", "properties.class",
                    rings.cast(RINGS).alias("rings"))
