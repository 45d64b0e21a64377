"""Sample ingestion jobs that write tables: validated samples with a quarantine, chosen scenes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import samples as A
from ..operators import scenes as Z
from ..session import work_path
from ..sources import tables as S
from ..sources.catalog_items import latest_scenes, parse_items
from ..sources.storage import write_table
from ..sources.survey_files import parse_survey_files

log = logging.getLogger(__name__)


# Reference SQL (DuckDB) of the round trip: the features table itself.
FEATURES_GEOJSON_ROUNDTRIP_SQL = "SELECT feature_id, chip_id, class, rings FROM features"


def ingest_samples(samples: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Validate samples; write valid rows and the quarantine (rejected rows with a reason).

    Returns (valid, rejected, counts) where counts has read / valid / rejected.
    The counts are read from the two written tables, not by validating again.
    """
    checked = A.validate_samples(samples)
    valid = write_table(A.valid_samples(checked), f"{out_dir}/samples_valid")
    rejected = write_table(A.rejected_samples(checked), f"{out_dir}/samples_quarantine")
    n_valid, n_rejected = valid.count(), rejected.count()
    counts = {"read": n_valid + n_rejected, "valid": n_valid, "rejected": n_rejected}
    log.info("samples read=%(read)d valid=%(valid)d rejected=%(rejected)d", counts)
    return valid, rejected, counts


def run_read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated sample metadata (fixed schema); rejected rows go to a quarantine table."""
    valid, _, _ = ingest_samples(S.read_samples_table(spark, data_dir), work_path(spark, "samples"))
    return valid


def run_best_scene_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least cloudy Sentinel-2 scene per sample, written as a table and read back."""
    best = Z.best_scene_per_sample(S.read_samples_table(spark, data_dir), S.read_scenes(spark, data_dir))
    return write_table(best, work_path(spark, "best_scene_per_sample"))


def run_sample_box_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image of each sample's 1000 m box, cut from its best scene and written under the sample's uid."""
    images = Z.sample_images(S.read_samples_table(spark, data_dir), S.read_scenes(spark, data_dir),
                             S.read_scene_pixels(spark, data_dir))
    return write_table(images.repartition("uid"), work_path(spark, "sample-images"), partition_by=["uid"])


def samples_geojson(samples: DataFrame, sample_labels: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per labelled-sample row: uid, feature (JSON text)."""
    from ..operators.samples import labelled_samples
    from ..sources.geojson import feature_json, point_geometry
    rows = labelled_samples(samples, sample_labels)
    props = F.struct("uid", "date", "region", "severity")
    return rows.select("uid", feature_json(point_geometry("longitude", "latitude"), props).alias("feature"))


def run_samples_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples as GeoJSON point features, also written as one FeatureCollection file."""
    from ..sources.geojson import write_feature_collection
    feats = samples_geojson(S.read_samples_table(spark, data_dir), S.read_sample_labels(spark, data_dir))
    write_feature_collection(feats, work_path(spark, "samples-geojson"))
    return feats


def run_features_geojson_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label polygons written as GeoJSON and read back with an explicit schema."""
    from ..sources.geojson import label_features_to_geojson, read_label_features, write_feature_collection
    path = work_path(spark, "features-geojson")
    write_feature_collection(label_features_to_geojson(S.read_features(spark, data_dir)), path)
    return read_label_features(spark, path)


def set_broken_apart(parsed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows, the usable ones and the broken ones (with a ``reason``) apart."""
    rows = write_table(parsed, f"{out_dir}/parsed")
    broken = write_table(rows.where("reason is not null"), f"{out_dir}/broken")
    return rows.where("reason is null").drop("reason"), broken


def run_import_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable sample points of the field teams' CSV files; broken records and counts per file are written beside them."""
    out_dir = work_path(spark, "survey-files")
    usable, broken = set_broken_apart(parse_survey_files(S.read_table(spark, data_dir, "survey_files")), out_dir)
    counts = write_table(usable.select("file_id", F.lit(0).alias("bad")).unionByName(broken.select("file_id", F.lit(1).alias("bad")))
                         .groupBy("file_id").agg(F.count_if(F.col("bad") == 0).alias("valid"), F.sum("bad").alias("broken")), f"{out_dir}/counts")
    log.info("survey records: %s", counts.agg(F.sum("valid").alias("valid"), F.sum("broken").alias("broken")).first())
    return usable


def run_ingest_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current entry of each scene; broken entries are written beside them and counted."""
    usable, broken = set_broken_apart(parse_items(S.read_table(spark, data_dir, "catalog_items")), work_path(spark, "catalog-items"))
    log.info("catalog entries usable: %d, broken: %d", usable.count(), broken.count())
    return latest_scenes(usable)


def run_sample_scene_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each sample's surroundings every candidate scene really imaged, by its true footprint."""
    scenes = write_table(run_ingest_catalog_items(spark, data_dir), work_path(spark, "catalog-scenes"))
    return Z.scene_coverage(S.read_samples_table(spark, data_dir), scenes)
