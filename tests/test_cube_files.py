"""The cube follows a folder of observation files: only new, changed and lost files are worked on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from terramosaic.plans.composites import COMPOSITE_CUBE_SQL
from terramosaic.plans.cube import run_composite_cube
from terramosaic.plans.cube_files import current_series, update_from_files
from terramosaic.session import work_path
from terramosaic.sources import tables as S

from .compare import assert_same


def _rows(series):
    return {tuple(r)[:3]: r[3] for r in series.collect()}


def test_updates_equal_a_full_build(spark, sf001):
    obs, inbox, out = S.read_pixel_obs(spark, sf001), work_path(spark, "inbox"), work_path(spark, "cube")
    chip = obs.groupBy("chip_id").count().orderBy("count", "chip_id").first().chip_id
    is_chip, later = F.col("chip_id") == chip, F.col("ts") >= "2022-02-01"
    deliveries = [obs.where(~is_chip), obs.where(is_chip & ~later), obs.where(is_chip & later)]
    built = []
    for rows in deliveries:
        rows.coalesce(1).write.mode("append").parquet(inbox)
        built.append(update_from_files(spark, inbox, out))
    others = obs.where(~is_chip).select("chip_id").distinct().count()
    assert built == [{"files_read": 1, "chips_built": others}, *[{"files_read": 1, "chips_built": 1}] * 2]
    assert update_from_files(spark, inbox, out) == {"files_read": 0, "chips_built": 0}
    assert_same(current_series(spark, out), COMPOSITE_CUBE_SQL, sf001)
    assert _rows(current_series(spark, out)) == _rows(run_composite_cube(spark, sf001))


def test_a_lost_file_and_a_stopped_run(spark, sf001, monkeypatch):
    obs, inbox, out = S.read_pixel_obs(spark, sf001).where("ts < '2021-12-15'"), work_path(spark, "inbox"), work_path(spark, "cube")
    chips = [r.chip_id for r in obs.select("chip_id").distinct().orderBy("chip_id").limit(2).collect()]
    for part in chips:
        obs.where(F.col("chip_id") == part).coalesce(1).write.parquet(f"{inbox}/{part}")
    with monkeypatch.context() as stop:
        stop.setattr("terramosaic.plans.cube_files.VersionedTable.commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            update_from_files(spark, inbox, out)
        except RuntimeError:
            pass
    assert update_from_files(spark, inbox, out) == {"files_read": 2, "chips_built": 2}
    lost = next(f for f in os.listdir(f"{inbox}/{chips[0]}") if f.endswith(".parquet"))
    os.remove(f"{inbox}/{chips[0]}/{lost}")
    assert update_from_files(spark, inbox, out) == {"files_read": 0, "chips_built": 1}
    assert {k[0] for k in _rows(current_series(spark, out))} == {chips[1]}
