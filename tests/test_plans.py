"""Physical-plan shape of the jobs whose cost grows with the observation table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from terramosaic.operators import scenes as Z
from terramosaic.operators.composite import cloudfree_composite
from terramosaic.sources import tables as S


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges(df) -> int:
    # With AQE the initial plan is what is shown before execution; shuffles appear as "Exchange hashpartitioning".
    return plan_text(df).count("Exchange hashpartitioning")


def test_composite_scan_prunes_time_and_columns(spark, sf001):
    plan = plan_text(cloudfree_composite(S.read_pixel_obs(spark, sf001)))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts" in plan


def test_scene_matches_use_equi_joins(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    samples, scenes = S.read_samples_table(spark, data_dir), S.read_scenes(spark, data_dir)
    for df in (Z.best_scene_per_sample(samples, scenes), Z.latest_scene_per_sample(samples, scenes),
               Z.scenes_containing_sample(samples, scenes)):
        plan = plan_text(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dense_cube_is_never_shuffled(spark, sf001):
    from terramosaic.operators.grid import assemble_cube
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")           # the plan a large observation table gets
        plan = plan_text(assemble_cube(S.read_pixel_obs(spark, sf001), S.read_chips(spark, sf001)))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any(", x#" in line for line in exchanges)
    assert "SortMergeJoin [chip_id" in plan


def test_cube_writes_one_file_per_standard_chip(spark, sf001):
    from terramosaic.plans.cube import build_cube
    from terramosaic.session import work_path
    out = work_path(spark, "cube-files")
    obs = S.read_pixel_obs(spark, sf001)
    build_cube(spark, obs, S.read_chips(spark, sf001), out)
    chip_dirs = [d for d in os.listdir(os.path.join(out, "series")) if d.startswith("chip_id=")]
    assert len(chip_dirs) == obs.select("chip_id").distinct().count()
    for d in chip_dirs:
        files = [f for f in os.listdir(os.path.join(out, "series", d)) if f.endswith(".parquet")]
        assert len(files) == 1, (d, files)


def test_cube_build_counts_rows_and_out_of_range(spark, sf001):
    import duckdb
    from terramosaic.config import BANDS
    from terramosaic.plans.cube import build_cube
    from terramosaic.session import work_path
    counts = build_cube(spark, S.read_pixel_obs(spark, sf001), S.read_chips(spark, sf001), work_path(spark, "cube-n"))
    bad = " OR ".join(["scl NOT BETWEEN 0 AND 11"] + [f"{b} NOT BETWEEN 0 AND 65535" for b in BANDS])
    rows, out = duckdb.sql(f"SELECT count(*), count(*) FILTER (WHERE {bad}) "
                           f"FROM '{os.path.join(sf001, 'pixel_obs.parquet')}'").fetchall()[0]
    assert (counts["rows_read"], counts["rows_out_of_range"]) == (rows, out)


def test_clip_box_filters_reach_the_scan(spark, sf001):
    from terramosaic.plans.inventory import run_clip_box_observations
    plan = plan_text(run_clip_box_observations(spark, sf001))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line or "FileScan parquet" in line]
    assert any("GreaterThanOrEqual(chip_id" in line for line in scan), scan


def test_clip_box_keeps_pixels_with_centre_inside(spark, sf001):
    from terramosaic.operators.grid import clip_box
    obs, chips = S.read_pixel_obs(spark, sf001), S.read_chips(spark, sf001)
    box = (2_780_000.0, 921_000.0, 2_780_500.0, 921_400.0)
    pushed = clip_box(obs, chips, *box)
    t = F.col("transform")
    every = obs.join(chips.select("chip_id", "transform"), "chip_id").select(
        *obs.columns, (t[2] + t[0] * (F.col("x") + 0.5)).alias("cx"), (t[5] + t[4] * (F.col("y") + 0.5)).alias("cy"))
    inside = every.where(F.col("cx").between(box[0], box[2]) & F.col("cy").between(box[1], box[3]))
    assert pushed.count() > 0
    assert sorted(pushed.collect(), key=str) == sorted(inside.collect(), key=str)
    assert clip_box(obs, chips, -1e9, -1e9, -1e9 + 10, -1e9 + 10).count() == 0   # meets no chip
