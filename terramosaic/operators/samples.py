"""Dated field samples and their labels: validation, joins, profiles and search geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import geodesic_box, lcc_project, mercator_box, parse_iso_date


def validate_samples(samples: DataFrame) -> DataFrame:
    """Samples with a parsed ``date_value`` and a ``reject_reason`` (NULL for valid rows).

    A row is valid when uid is present, latitude is in [-90, 90], longitude in
    [-180, 180] and date is a real calendar date written ``YYYY-MM-DD``.
    """
    parsed = parse_iso_date(F.col("date"))
    reason = (F.when(F.col("uid").isNull(), F.lit("missing uid"))
              .when(~F.coalesce(F.col("latitude").between(-90.0, 90.0), F.lit(False)), F.lit("latitude out of range"))
              .when(~F.coalesce(F.col("longitude").between(-180.0, 180.0), F.lit(False)),
                    F.lit("longitude out of range"))
              .when(F.col("date").isNull(), F.lit("missing date"))
              .when(parsed.isNull(), F.lit("malformed date")))
    return samples.withColumn("date_value", parsed).withColumn("reject_reason", reason)


def valid_samples(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull()).select(
        "uid", "latitude", "longitude", F.col("date_value").alias("date"))


def rejected_samples(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "uid", "latitude", "longitude", "date", "reject_reason")


def labelled_samples(samples: DataFrame, sample_labels: DataFrame) -> DataFrame:
    """Samples left-joined with their distinct label rows on uid; unlabelled samples kept once."""
    labels = sample_labels.dropDuplicates()
    return (samples.join(labels, "uid", "left")
            .select("uid", "latitude", "longitude", "date", "region", "severity"))


def label_value_counts(sample_labels: DataFrame) -> DataFrame:
    """Counts of distinct label rows per severity and per normalised region, ranked most common first."""
    labels = sample_labels.dropDuplicates()
    sev = labels.where(F.col("severity").isNotNull()).select(
        F.lit("severity").alias("field"), F.col("severity").cast("string").alias("value"))
    reg = labels.where(F.col("region").isNotNull()).select(
        F.lit("region").alias("field"), F.lower(F.trim(F.col("region"))).alias("value"))
    counts = sev.unionByName(reg).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    # One window partition per field, holding one row per distinct value: a handful of rows.
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc("value")))
    return counts.select("field", "value", "n", rank.cast("int").alias("rank"))


def describe_columns(named_values: DataFrame) -> DataFrame:
    """count / n_unique / top / freq per column from a (column, value) long table.

    Ties for the most frequent value go to the smallest value in binary string order.
    """
    counts = (named_values.where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )


def describe_sample_columns(samples: DataFrame, sample_labels: DataFrame) -> DataFrame:
    parts = [
        samples.select(F.lit("samples.uid").alias("column"), F.col("uid").alias("value")),
        samples.select(F.lit("samples.date").alias("column"), F.col("date").alias("value")),
        sample_labels.select(F.lit("sample_labels.uid").alias("column"), F.col("uid").alias("value")),
        sample_labels.select(F.lit("sample_labels.region").alias("column"), F.col("region").alias("value")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return describe_columns(union)


def samples_by_year_month(samples: DataFrame) -> DataFrame:
    """Sample counts per year, per month (all years) and per (year, month) of valid dates."""
    d = parse_iso_date(F.col("date"))
    dated = samples.select(F.year(d).alias("year"), F.month(d).alias("month")).where(F.col("year").isNotNull())
    cubed = dated.cube("year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id("year", "month").alias("_g"))
    return cubed.where(F.col("_g") != 3).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "n")


def sample_search_windows(samples: DataFrame, days: int = 15) -> DataFrame:
    """'YYYY-MM-DD/YYYY-MM-DD' catalog search window from ``days`` before each sample date to it."""
    d = parse_iso_date(F.col("date"))
    start = F.date_sub(d, days)
    window = F.concat_ws("/", F.date_format(start, "yyyy-MM-dd"), F.date_format(d, "yyyy-MM-dd"))
    return samples.select("uid", start.alias("start"), d.alias("end"),
                          F.when(d.isNotNull(), window).alias("window"))


def sample_geodesic_boxes(samples: DataFrame, distance_m: float = 50_000.0) -> DataFrame:
    box = geodesic_box("longitude", "latitude", distance_m)
    return samples.select("uid", *[box[k].alias(k) for k in ("min_lon", "min_lat", "max_lon", "max_lat")])


def sample_mercator_boxes(samples: DataFrame, buffer_m: float = 1000.0) -> DataFrame:
    box = mercator_box("longitude", "latitude", buffer_m)
    return samples.select("uid", *[box[k].alias(k) for k in ("min_lon", "min_lat", "max_lon", "max_lat")])


def project_samples_lcc(samples: DataFrame, params: dict | None = None) -> DataFrame:
    x, y = lcc_project("longitude", "latitude", params)
    return samples.select("uid", x.alias("x"), y.alias("y"))
