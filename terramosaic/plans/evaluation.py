"""Batch jobs scoring model outputs against label rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics as M
from ..operators.split import chip_split
from ..sources import tables as S

# Reference SQL (DuckDB).  pred = first position of the largest logit (0-based); truth = class_dn - 1.
_PAIRS_CTE = """pairs AS (
  SELECT s.chip_id, CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER) AS pred,
    CAST(l.class_dn - 1 AS INTEGER) AS truth, CAST(s.logits AS DOUBLE[]) AS logits
  FROM pixel_scores s JOIN label_masks l ON l.chip_id = s.chip_id AND l.y = s.y AND l.x = s.x
  WHERE l.class_dn BETWEEN 1 AND 10
)"""

CLASS_PROBABILITIES_SQL = """WITH p AS (
  SELECT chip_id, y, x, list_transform(logits, lambda v: exp(CAST(v AS DOUBLE) - list_max(logits))) AS e,
    CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred_id
  FROM pixel_scores
)
SELECT chip_id, y, x, list_transform(e, lambda v: v / list_sum(e)) AS probs, pred_id, e[pred_id + 1] / list_sum(e) AS max_prob
FROM p"""

CONFUSION_MATRIX_SQL = f"""WITH {_PAIRS_CTE},
spine AS (SELECT CAST(t.range AS INTEGER) AS truth, CAST(q.range AS INTEGER) AS pred FROM range(10) t, range(10) q),
c AS (SELECT truth, pred, count(*) AS n FROM pairs GROUP BY truth, pred),
m AS (SELECT spine.truth, spine.pred, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM spine LEFT JOIN c USING (truth, pred))
SELECT truth, pred, n,
  CASE WHEN sum(n) OVER (PARTITION BY truth) > 0 THEN n / sum(n) OVER (PARTITION BY truth) ELSE 0.0 END AS rate
FROM m"""

_CLASS_TABLE_CTE = """cls AS (SELECT CAST(range AS INTEGER) AS class_id FROM range(10)),
tab AS (
  SELECT cls.class_id,
    CAST((SELECT count(*) FROM pairs WHERE truth = cls.class_id) AS BIGINT) AS support,
    CAST((SELECT count(*) FROM pairs WHERE pred = cls.class_id) AS BIGINT) AS predicted,
    CAST((SELECT count(*) FROM pairs WHERE truth = cls.class_id AND pred = cls.class_id) AS BIGINT) AS tp
  FROM cls
)"""

PER_CLASS_SCORES_SQL = f"""WITH {_PAIRS_CTE}, {_CLASS_TABLE_CTE}
SELECT tab.class_id, k.name, support, predicted, tp,
  CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
  CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
  CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0.0 END AS f1
FROM tab LEFT JOIN classes k ON k.class_id = tab.class_id"""

EVALUATE_MODEL_SQL = f"""WITH {_PAIRS_CTE}, {_CLASS_TABLE_CTE},
lse AS (SELECT truth, logits, list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))
  AS z FROM pairs)
SELECT 'n' AS metric, CAST((SELECT count(*) FROM pairs) AS DOUBLE) AS value
UNION ALL SELECT 'accuracy', (SELECT avg(CASE WHEN pred = truth THEN 1.0 ELSE 0.0 END) FROM pairs)
UNION ALL SELECT 'weighted_f1', (SELECT sum(CASE WHEN support + predicted > 0 THEN support * 2.0 * tp
  / (support + predicted) ELSE 0 END) / sum(support) FROM tab)
UNION ALL SELECT 'loss', (SELECT avg(-(0.01 * (list_sum(logits) - 10 * z) + 0.9 * (logits[truth + 1] - z))) FROM lse)"""

# Chips in the order of md5('42:' || chip_id); a quarter is held out, two fifths of it for testing.
SPLIT_CTE = """ranked AS (SELECT chip_id, row_number() OVER (ORDER BY md5('42:' || chip_id), chip_id) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT chip_id FROM chips)),
split AS (SELECT chip_id, CASE WHEN r <= n - ceil(0.25 * n) THEN 'train' WHEN r <= n - ceil(0.4 * ceil(0.25 * n)) THEN 'val'
  ELSE 'test' END AS split FROM ranked)"""

EVALUATE_SPLITS_SQL = f"""WITH {_PAIRS_CTE}, {SPLIT_CTE},
p AS (SELECT split, truth, pred, logits[truth + 1] AS own, list_sum(logits) AS total,
    list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) AS z
  FROM pairs JOIN split USING (chip_id)),
cls AS (SELECT split, c, count(*) FILTER (WHERE truth = c) AS support, count(*) FILTER (WHERE pred = c) AS predicted,
    count(*) FILTER (WHERE truth = c AND pred = c) AS tp FROM p, range(10) r(c) GROUP BY split, c)
SELECT split, 'n' AS metric, CAST(count(*) AS DOUBLE) AS value FROM p GROUP BY split
UNION ALL SELECT split, 'accuracy', avg(CASE WHEN pred = truth THEN 1.0 ELSE 0.0 END) FROM p GROUP BY split
UNION ALL SELECT split, 'loss', avg(-(0.01 * (total - 10 * z) + 0.9 * (own - z))) FROM p GROUP BY split
UNION ALL SELECT split, 'weighted_f1', sum(CASE WHEN support + predicted > 0 THEN support * 2.0 * tp / (support + predicted)
  ELSE 0 END) / sum(support) FROM cls GROUP BY split"""

CHIP_ACCURACY_SQL = f"""WITH {_PAIRS_CTE},
cls AS (SELECT DISTINCT chip_id, truth AS class_id FROM pairs UNION SELECT DISTINCT chip_id, pred FROM pairs),
tab AS (
  SELECT cls.chip_id, cls.class_id,
    (SELECT count(*) FROM pairs p WHERE p.chip_id = cls.chip_id AND p.truth = cls.class_id) AS support,
    (SELECT count(*) FROM pairs p WHERE p.chip_id = cls.chip_id AND p.pred = cls.class_id) AS predicted,
    (SELECT count(*) FROM pairs p WHERE p.chip_id = cls.chip_id AND p.pred = cls.class_id
       AND p.truth = cls.class_id) AS tp
  FROM cls
)
SELECT chip_id, CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
  sum(CASE WHEN support + predicted > 0 THEN support * 2.0 * tp / (support + predicted) ELSE 0 END) / sum(support)
    AS weighted_f1
FROM tab GROUP BY chip_id"""

CLASS_AREA_SUMMARY_SQL = """WITH p AS (
  SELECT chip_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS class_id, count(*) AS n
  FROM pixel_scores GROUP BY ALL
)
SELECT p.chip_id, p.class_id, k.name, CAST(p.n AS BIGINT) AS n_pixels, p.n * 0.01 AS hectares,
  p.n / sum(p.n) OVER (PARTITION BY p.chip_id) AS share
FROM p LEFT JOIN classes k ON k.class_id = p.class_id"""


def run_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_probabilities(S.read_pixel_scores(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prediction_pairs(S.read_pixel_scores(spark, data_dir), S.read_label_masks(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_pairs(spark, data_dir))


def run_per_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class_scores(_pairs(spark, data_dir), S.read_classes(spark, data_dir))


def run_evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.evaluate_model(S.read_pixel_scores(spark, data_dir), S.read_label_masks(spark, data_dir))


def run_evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics of run_evaluate_model for training, validation and test chips apart."""
    return M.evaluate_model(S.read_pixel_scores(spark, data_dir), S.read_label_masks(spark, data_dir),
                            chip_split(S.read_chips(spark, data_dir)))


def run_chip_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.chip_accuracy(_pairs(spark, data_dir))


def run_class_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_area_summary(S.read_pixel_scores(spark, data_dir), S.read_classes(spark, data_dir))


COMPARE_MODELS_SQL = """WITH p AS (
  SELECT l.class_dn - 1 AS truth, list_position(s.logits, list_max(s.logits)) - 1 AS series, d.class_dn - 1 AS deployed
  FROM label_masks l JOIN pixel_scores s USING (chip_id, y, x) JOIN deployed_map d USING (chip_id, y, x) WHERE l.class_dn BETWEEN 1 AND 10
)
SELECT CAST(k.truth AS INTEGER) AS class_id, count(*) FILTER (p.truth = k.truth) AS n,
  2 * count(*) FILTER (p.truth = k.truth AND series = k.truth) / (count(*) FILTER (p.truth = k.truth) + count(*) FILTER (series = k.truth)) AS f1_series,
  2 * count(*) FILTER (p.truth = k.truth AND deployed = k.truth) / (count(*) FILTER (p.truth = k.truth) + count(*) FILTER (deployed = k.truth)) AS f1_deployed,
  count(*) FILTER (p.truth = k.truth AND series = k.truth AND deployed <> k.truth) AS only_series,
  count(*) FILTER (p.truth = k.truth AND series <> k.truth AND deployed = k.truth) AS only_deployed
FROM p CROSS JOIN (SELECT DISTINCT truth FROM p) k GROUP BY k.truth"""


def run_compare_with_deployed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-series model and the deployed class map, class by class, on the same labelled pixels."""
    return M.compare_models(S.read_pixel_scores(spark, data_dir), S.read_table(spark, data_dir, "deployed_map"), S.read_label_masks(spark, data_dir))
