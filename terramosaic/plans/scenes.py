"""Batch jobs matching dated field samples to catalog scenes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import scenes as Z
from ..sources import tables as S


# Reference SQL (DuckDB).  Sample dates: trimmed ISO text that is a real calendar date, else NULL.
SAMPLE_DATE_SQL = ("CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "THEN TRY_CAST(trim(date) AS DATE) END")
SCENE_DAY_SQL = "CAST(timezone('UTC', ts) AS DATE)"

SCENE_SEARCH_SQL = f"""SELECT DISTINCT scene_id, ts, platform, cloud_cover FROM scenes
WHERE lower(platform) LIKE 'sentinel-2%' AND min_lon <= -98 AND max_lon >= -100 AND min_lat <= 21 AND max_lat >= 18
  AND {SCENE_DAY_SQL} BETWEEN DATE '2021-11-01' AND DATE '2022-04-30' AND (cloud_cover <= 100 OR cloud_cover IS NULL)"""

TOP_SCENE_SQL = f"""WITH found AS ({SCENE_SEARCH_SQL}),
newest AS (SELECT * FROM found ORDER BY ts DESC, scene_id LIMIT 1),
clearest AS (SELECT * FROM found WHERE cloud_cover IS NOT NULL ORDER BY cloud_cover, ts, scene_id LIMIT 1)
SELECT 'newest' AS criterion, * FROM newest
UNION ALL
SELECT 'least_cloudy' AS criterion, * FROM clearest"""

SCENES_CONTAINING_SAMPLE_SQL = f"""WITH s AS (SELECT uid, latitude, longitude, {SAMPLE_DATE_SQL} AS d FROM samples),
sc AS (SELECT DISTINCT * FROM scenes)
SELECT s.uid, sc.scene_id, sc.ts, CAST(s.d - CAST(timezone('UTC', sc.ts) AS DATE) AS INTEGER) AS days_before
FROM s JOIN sc ON sc.min_lat < s.latitude AND s.latitude < sc.max_lat
  AND sc.min_lon < s.longitude AND s.longitude < sc.max_lon"""

_BOX_CTE = f"""s AS (SELECT uid, {SAMPLE_DATE_SQL} AS d,
    6378137 * radians(longitude) AS mx, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS my FROM samples),
b AS (SELECT uid, d, degrees((mx - 1000) / 6378137) AS w, degrees((mx + 1000) / 6378137) AS e,
    degrees(atan(sinh((my - 1000) / 6378137))) AS so, degrees(atan(sinh((my + 1000) / 6378137))) AS n FROM s),
sc AS (SELECT DISTINCT * FROM scenes),
cand AS (
  SELECT b.uid, sc.scene_id, sc.ts, sc.cloud_cover,
    sc.min_lon <= b.w AND sc.min_lat <= b.so AND sc.max_lon >= b.e AND sc.max_lat >= b.n AS contains
  FROM b JOIN sc ON lower(sc.platform) LIKE 'sentinel-2%' AND sc.cloud_cover < 25
    AND {SCENE_DAY_SQL.replace("ts", "sc.ts")} BETWEEN b.d - 15 AND b.d
    AND sc.min_lon <= b.e AND sc.max_lon >= b.w AND sc.min_lat <= b.n AND sc.max_lat >= b.so
)"""

SCENE_CANDIDATES_PER_SAMPLE_SQL = f"WITH {_BOX_CTE}\nSELECT * FROM cand"

BEST_SCENE_PER_SAMPLE_SQL = f"""WITH {_BOX_CTE},
best AS (SELECT uid, scene_id, ts, cloud_cover FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY cloud_cover, ts, scene_id) AS rk FROM cand WHERE contains)
  WHERE rk = 1)
SELECT samples.uid, best.scene_id, best.ts, best.cloud_cover FROM samples LEFT JOIN best ON best.uid = samples.uid"""

SAMPLE_BOX_OBSERVATIONS_SQL = f"""WITH chosen AS ({BEST_SCENE_PER_SAMPLE_SQL}),
centre AS (SELECT uid, 6378137 * radians(longitude) AS cx, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS cy FROM samples)
SELECT DISTINCT uid, p.scene_id, p.wx, p.wy, p.red, p.green, p.blue
FROM chosen JOIN centre USING (uid) JOIN scene_pixels p ON p.scene_id = chosen.scene_id
  AND abs(100 * (p.wx + 0.5) - cx) <= 1000 AND abs(100 * (p.wy + 0.5) - cy) <= 1000"""

LATEST_SCENE_PER_SAMPLE_SQL = f"""WITH s AS (SELECT uid, latitude, longitude, {SAMPLE_DATE_SQL} AS d FROM samples),
sc AS (SELECT DISTINCT * FROM scenes),
m AS (
  SELECT s.uid, sc.scene_id, sc.ts FROM s JOIN sc ON lower(sc.platform) LIKE '%sentinel%'
    AND {SCENE_DAY_SQL.replace("ts", "sc.ts")} BETWEEN s.d - 15 AND s.d
    AND sc.min_lat < s.latitude AND s.latitude < sc.max_lat AND sc.min_lon < s.longitude AND s.longitude < sc.max_lon
),
best AS (SELECT uid, scene_id, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, scene_id) AS rk FROM m) WHERE rk = 1)
SELECT samples.uid, best.scene_id, best.ts FROM samples LEFT JOIN best ON best.uid = samples.uid"""

SCENE_MATCH_RATE_SQL = f"""WITH {_BOX_CTE},
total AS (SELECT count(*) AS n FROM samples),
containing AS (SELECT count(DISTINCT p.uid) AS n FROM samples p JOIN sc ON sc.min_lat < p.latitude
  AND p.latitude < sc.max_lat AND sc.min_lon < p.longitude AND p.longitude < sc.max_lon),
stages AS (
  SELECT 'samples' AS stage, (SELECT n FROM total) AS n
  UNION ALL SELECT 'containing', (SELECT n FROM containing)
  UNION ALL SELECT 'candidate', (SELECT count(DISTINCT uid) FROM cand)
  UNION ALL SELECT 'chosen', (SELECT count(DISTINCT uid) FROM cand WHERE contains)
)
SELECT stage, CAST(n AS BIGINT) AS n, n / (SELECT n FROM total) AS share FROM stages"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return S.read_samples_table(spark, data_dir), S.read_scenes(spark, data_dir)


def run_scene_search(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Sentinel-2 scenes meeting an area, date window and cloud limit (defaults: the study area)."""
    return Z.scene_search(S.read_scenes(spark, data_dir), **search)


def run_top_scene(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """The newest and the least cloudy Sentinel-2 scene of the catalog search (defaults: the study area)."""
    return Z.top_scenes(Z.scene_search(S.read_scenes(spark, data_dir), **search))


def run_scenes_containing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.scenes_containing_sample(*_inputs(spark, data_dir))


def run_scene_candidates_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.scene_candidates(*_inputs(spark, data_dir))


def run_latest_scene_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.latest_scene_per_sample(*_inputs(spark, data_dir))


def run_scene_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.scene_match_rate(*_inputs(spark, data_dir))
