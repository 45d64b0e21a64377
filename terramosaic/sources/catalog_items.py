"""Scene catalog entries: nested JSON text to flat, checked columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
NUMBER = "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
FOOTPRINT = "array<array<array<double>>>"


def _typed(item: Column, path: str, kind: str, cast: str) -> Column:
    """The value at ``path`` if it has the JSON type ``kind`` (a pattern of its Spark name), else null."""
    value = F.try_variant_get(item, path, "variant")
    return F.when(F.schema_of_variant(value).rlike(kind), F.try_variant_get(item, path, cast))


def parse_items(items: DataFrame, body: str = "body") -> DataFrame:
    """The columns of ``items`` without ``body``, the flat columns of its scene, and ``reason``.

    ``reason`` names the first thing that makes an entry unusable (null if it is fine): the text isn't one complete
    JSON object, there is no ``id``, no ``datetime`` with a zone, no ``platform``, or ``bbox`` isn't west, south, east,
    north.  A missing cloud cover, image or footprint is null.
    """
    # An object with the text inside only parses if nothing is left over after the text.
    whole = F.call_function("try_parse_json", F.concat(F.lit('{"item":'), F.col(body), F.lit(',"end of item":0}')))
    kept = [c for c in items.columns if c != body]
    item = F.col("_item")
    text = "^STRING$"
    box = F.when(F.schema_of_variant(F.try_variant_get(item, "$.item.bbox", "variant")).rlike("^ARRAY<"), F.try_variant_get(item, "$.item.bbox", "array<variant>"))
    numbers = F.when((F.size(box) == 4) & F.forall(box, lambda v: F.coalesce(F.schema_of_variant(v).rlike(NUMBER), F.lit(False))),
                     F.try_variant_get(item, "$.item.bbox", "array<double>"))
    written = _typed(item, "$.item.properties.datetime", text, "string")
    polygon = _typed(item, "$.item.geometry.type", text, "string") == "Polygon"
    flat = items.withColumn("_item", whole).select(
        *kept, F.coalesce(F.schema_of_variant(F.try_variant_get(item, "$.item", "variant")).startswith("OBJECT<"), F.lit(False)).alias("_whole"),
        _typed(item, "$.item.id", text, "string").alias("scene_id"),
        F.when(written.rlike(INSTANT), F.try_to_timestamp(written)).alias("ts"),
        _typed(item, "$.item.properties.platform", text, "string").alias("platform"), numbers.alias("_box"),
        _typed(item, "$.item.properties['eo:cloud_cover']", NUMBER, "double").alias("cloud_cover"),
        _typed(item, "$.item.assets.visual.href", text, "string").alias("visual_href"),
        F.when(polygon, F.try_variant_get(item, "$.item.geometry.coordinates", FOOTPRINT)).alias("footprint"))
    b = F.col("_box")
    reason = (F.when(~F.col("_whole"), "not one JSON object").when(F.coalesce("scene_id", F.lit("")) == "", "no id")
              .when(F.col("ts").isNull(), "no datetime").when(F.col("platform").isNull(), "no platform")
              .when(b.isNull() | (b[0] > b[2]) | (b[1] > b[3]), "no bounding box"))
    return flat.select(*kept, "scene_id", "ts", "platform", *[b[i].alias(n) for i, n in enumerate(("min_lon", "min_lat", "max_lon", "max_lat"))],
                       "cloud_cover", "visual_href", "footprint", reason.alias("reason"))


def latest_scenes(usable: DataFrame) -> DataFrame:
    """One row per scene: its entry received last, on ties the one with the largest ``entry_id``."""
    newest = Window.partitionBy("scene_id").orderBy(F.desc("received"), F.desc("entry_id"))
    return (usable.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1")
            .drop("_nth", "entry_id", "received"))
