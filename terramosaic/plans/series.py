"""Batch jobs that reshape or filter per-pixel composite series along time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import series as R
from ..operators.image_patches import labelled_window_pixels, training_patches
from ..operators.composite import PIXEL_KEYS, band_normalise_stats
from ..operators.split import chip_split
from ..session import work_path
from ..sources import tables as S
from ..sources.storage import write_table
from .composites import CUBE_CTE, composite_series
from .evaluation import SPLIT_CTE

_BAND_LIST_SQL = "['b02', 'b03', 'b04', 'b05', 'b06', 'b07', 'b08', 'b8a', 'b11', 'b12']"

# Reference SQL (DuckDB) of the series jobs, built on the cube definition.
MODEL_INPUT_SQL = f"""WITH {CUBE_CTE}
SELECT chip_id, y, x,
  list_transform(range(1, 11), lambda b: list_transform(range(1, 14), lambda t: CAST(coalesce(series[t][b], 0) AS FLOAT))) AS "Xt",
  list_transform(flatten(series), lambda v: CAST(coalesce(v, 0) AS FLOAT)) AS flat
FROM cube"""

SERIES_LONG_FORM_SQL = f"""WITH {CUBE_CTE},
bins_ AS (SELECT chip_id, y, x, CAST(t - 1 AS INTEGER) AS bin, series[t] AS vals FROM cube, range(1, 14) r(t))
SELECT chip_id, y, x, bin, {_BAND_LIST_SQL}[b] AS band, vals[b] AS value FROM bins_, range(1, 11) q(b)"""

_BAND_ROWS_SQL = f"""band_rows AS (
  SELECT chip_id, y, x, {_BAND_LIST_SQL}[b] AS band, list_transform(series, lambda step: step[b]) AS v
  FROM cube, range(1, 11) q(b)
)"""

CONV1D_TIME_SQL = f"""WITH {CUBE_CTE}, {_BAND_ROWS_SQL}
SELECT chip_id, y, x, band, list_transform(range(1, 14), lambda t:
  0.25 * coalesce(CASE WHEN t > 1 THEN v[t - 1] END, 0)
  + 0.5 * coalesce(v[t], 0)
  + 0.25 * coalesce(CASE WHEN t < 13 THEN v[t + 1] END, 0)) :: DOUBLE[] AS out
FROM band_rows"""

MAX_POOL_TIME_SQL = f"""WITH {CUBE_CTE}, {_BAND_ROWS_SQL}
SELECT chip_id, y, x, band,
  list_transform(range(0, 6), lambda i: CAST(greatest(v[2 * i + 1], v[2 * i + 2]) AS INTEGER)) AS pooled
FROM band_rows"""


# Statistics come from the training chips alone; missing values count as 0.
NORMALISED_MODEL_INPUT_SQL = f"""WITH {CUBE_CTE}, {SPLIT_CTE}, {_BAND_ROWS_SQL},
filled AS (SELECT chip_id, y, x, band, list_transform(v, lambda u: coalesce(u, 0)) AS v FROM band_rows),
vals AS (SELECT band, unnest(v) AS value FROM filled JOIN split USING (chip_id) WHERE split = 'train'),
stats AS (SELECT band, avg(value) AS mean, sqrt(var_pop(value) + 0.00001) AS spread FROM vals GROUP BY band)
SELECT chip_id, y, x, any_value(split) AS split,
  CASE WHEN any_value(spread) IS NOT NULL THEN
    list(list_transform(v, lambda u: CAST((u - mean) / spread AS FLOAT)) ORDER BY list_position({_BAND_LIST_SQL}, band)) END AS normalised
FROM filled LEFT JOIN stats USING (band) LEFT JOIN split USING (chip_id) GROUP BY chip_id, y, x"""


def run_normalised_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input of every pixel, each band normalised with the saved statistics of the training chips.

    The series are written first, as the statistics and the result both read them.
    """
    out_dir = work_path(spark, "normalised-input")
    series = write_table(composite_series(spark, data_dir), f"{out_dir}/series")
    split = write_table(chip_split(S.read_chips(spark, data_dir)), f"{out_dir}/split")
    train = series.join(split.where(F.col("split") == "train"), "chip_id", "left_semi")
    stats = write_table(band_normalise_stats(R.dense_composite(train).na.fill(0)), f"{out_dir}/band-statistics")
    known = {r["band"]: (r["mean"], r["scale"]) for r in stats.collect()}  # one row per band
    return series.join(split, "chip_id", "left").select(*PIXEL_KEYS, "split", R.normalised_input(known).alias("normalised"))


def run_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-major float model input (missing as 0) and its flat 130-value form per pixel."""
    return R.model_input(composite_series(spark, data_dir))


def run_series_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.series_long_form(composite_series(spark, data_dir))


def run_conv1d_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tap (0.25, 0.5, 0.25) temporal smoothing of every band series, zero padded."""
    return R.conv1d_time(composite_series(spark, data_dir))


def run_max_pool_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_pool_time(composite_series(spark, data_dir))


# Windows of 8 x 8 pixels every 4 pixels, kept where at least one pixel has a label.
TRAINING_PATCHES_SQL = f"""WITH {CUBE_CTE},
{SPLIT_CTE},
known AS (SELECT chip_id, y, x, max(class_dn) - 1 AS label FROM label_masks WHERE class_dn BETWEEN 1 AND 10 GROUP BY ALL),
window_rows AS (SELECT chip_id, w, unnest(range(0, h - 7, 4)) AS y0 FROM chips),
windows AS (SELECT chip_id, y0, unnest(range(0, w - 7, 4)) AS x0 FROM window_rows),
window_lines AS (SELECT *, unnest(range(8)) AS i FROM windows),
cells AS (SELECT *, unnest(range(8)) AS j FROM window_lines),
filled AS (SELECT c.chip_id, y0, x0, i, j, label,
    coalesce(list_transform(series, lambda s: list_transform(s, lambda v: coalesce(v, 0))), list_transform(range(13), lambda t: list_transform(range(10), lambda b: 0))) AS steps
  FROM cells c LEFT JOIN cube q ON q.chip_id = c.chip_id AND q.y = y0 + i AND q.x = x0 + j
    LEFT JOIN known k ON k.chip_id = c.chip_id AND k.y = y0 + i AND k.x = x0 + j),
lines AS (SELECT chip_id, y0, x0, i, list(steps ORDER BY j) AS steps, list(label ORDER BY j) AS labels, count(label) AS n FROM filled GROUP BY ALL)
SELECT l.chip_id, y0, x0, any_value(split) AS split, list(steps ORDER BY i) AS "X", list(labels ORDER BY i) AS labels
FROM lines l JOIN split s ON s.chip_id = l.chip_id GROUP BY l.chip_id, y0, x0 HAVING sum(n) > 0"""


def run_training_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 8 x 8 patches of series and labels, with the set that their chip belongs to."""
    chips = S.read_chips(spark, data_dir)
    labels = S.read_label_masks(spark, data_dir)
    patches = training_patches(composite_series(spark, data_dir, labelled_window_pixels(labels, chips)), labels, chips)
    return patches.join(chip_split(chips), "chip_id").select("chip_id", "y0", "x0", "split", "X", "labels")
