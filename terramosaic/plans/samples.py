"""Batch jobs over sample metadata and sample labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import samples as A
from ..sources import tables as S


# Reference SQL (DuckDB).
_DATE_SQL = ("CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(trim(date) AS DATE) END")

READ_SAMPLES_SQL = f"""SELECT uid, latitude, longitude, {_DATE_SQL} AS date FROM samples
WHERE uid IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND {_DATE_SQL} IS NOT NULL"""

LABELLED_SAMPLES_SQL = """SELECT s.uid, s.latitude, s.longitude, s.date, l.region, l.severity
FROM samples s LEFT JOIN (SELECT DISTINCT * FROM sample_labels) l ON l.uid = s.uid"""

LABEL_VALUE_COUNTS_SQL = """WITH l AS (SELECT DISTINCT * FROM sample_labels),
v AS (
  SELECT 'severity' AS field, CAST(severity AS VARCHAR) AS value FROM l WHERE severity IS NOT NULL
  UNION ALL SELECT 'region', lower(trim(region)) FROM l WHERE region IS NOT NULL
),
c AS (SELECT field, value, count(*) AS n FROM v GROUP BY field, value)
SELECT field, value, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS INTEGER) AS rank FROM c"""

DESCRIBE_SAMPLE_COLUMNS_SQL = """WITH v AS (
  SELECT 'samples.uid' AS "column", uid AS value FROM samples
  UNION ALL SELECT 'samples.date', date FROM samples
  UNION ALL SELECT 'sample_labels.uid', uid FROM sample_labels
  UNION ALL SELECT 'sample_labels.region', region FROM sample_labels
),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk FROM c)
SELECT "column", CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS n_unique,
  max(CASE WHEN rk = 1 THEN value END) AS top, CAST(max(n) AS BIGINT) AS freq
FROM r GROUP BY 1"""

SAMPLES_BY_YEAR_MONTH_SQL = f"""WITH d AS (SELECT {_DATE_SQL} AS d FROM samples)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n
FROM d WHERE d IS NOT NULL GROUP BY GROUPING SETS ((year(d)), (month(d)), (year(d), month(d)))"""

SAMPLE_SEARCH_WINDOWS_SQL = f"""WITH d AS (SELECT uid, {_DATE_SQL} AS d FROM samples)
SELECT uid, CAST(d - 15 AS DATE) AS start, d AS "end",
  strftime(CAST(d - 15 AS DATE), '%Y-%m-%d') || '/' || strftime(d, '%Y-%m-%d') AS window FROM d"""

SAMPLE_MERCATOR_BOXES_SQL = """WITH m AS (SELECT uid, 6378137 * radians(longitude) AS mx,
    6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS my FROM samples)
SELECT uid, degrees((mx - 1000) / 6378137) AS min_lon, degrees(atan(sinh((my - 1000) / 6378137))) AS min_lat,
  degrees((mx + 1000) / 6378137) AS max_lon, degrees(atan(sinh((my + 1000) / 6378137))) AS max_lat FROM m"""

# Lambert conformal conic (two standard parallels) on GRS 1980, EPSG:6362 parameters, in closed form.
PROJECT_SAMPLES_LCC_SQL = """WITH k AS (
  SELECT 6378137.0 AS a, sqrt((2 - 1 / 298.257222101) / 298.257222101) AS e,
    radians(17.5) AS p1, radians(29.5) AS p2, radians(12.0) AS p0, radians(-102.0) AS l0
),
mt AS (
  SELECT *, cos(p1) / sqrt(1 - pow(e * sin(p1), 2)) AS m1, cos(p2) / sqrt(1 - pow(e * sin(p2), 2)) AS m2,
    tan(pi() / 4 - p1 / 2) / pow((1 - e * sin(p1)) / (1 + e * sin(p1)), e / 2) AS t1,
    tan(pi() / 4 - p2 / 2) / pow((1 - e * sin(p2)) / (1 + e * sin(p2)), e / 2) AS t2,
    tan(pi() / 4 - p0 / 2) / pow((1 - e * sin(p0)) / (1 + e * sin(p0)), e / 2) AS t0
  FROM k
),
c AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM mt),
f AS (SELECT *, m1 / (n * pow(t1, n)) AS big_f FROM c),
r0 AS (SELECT *, a * big_f * pow(t0, n) AS rf FROM f),
p AS (
  SELECT s.uid, r0.*, radians(s.longitude) AS lam,
    tan(pi() / 4 - radians(s.latitude) / 2)
      / pow((1 - r0.e * sin(radians(s.latitude))) / (1 + r0.e * sin(radians(s.latitude))), r0.e / 2) AS t
  FROM samples s, r0
)
SELECT uid, 2500000 + a * big_f * pow(t, n) * sin(n * (lam - l0)) AS x,
  rf - a * big_f * pow(t, n) * cos(n * (lam - l0)) AS y FROM p"""


def run_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.labelled_samples(S.read_samples_table(spark, data_dir), S.read_sample_labels(spark, data_dir))


def run_label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.label_value_counts(S.read_sample_labels(spark, data_dir))


def run_describe_sample_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe_sample_columns(S.read_samples_table(spark, data_dir), S.read_sample_labels(spark, data_dir))


def run_samples_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.samples_by_year_month(S.read_samples_table(spark, data_dir))


def run_sample_search_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sample_search_windows(S.read_samples_table(spark, data_dir))


def run_sample_geodesic_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sample_geodesic_boxes(S.read_samples_table(spark, data_dir))


def run_sample_mercator_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sample_mercator_boxes(S.read_samples_table(spark, data_dir))


def run_project_samples_lcc(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.project_samples_lcc(S.read_samples_table(spark, data_dir))
