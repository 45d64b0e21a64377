"""Connected patches and the sieve against plain-Python breadth-first search on made-up rasters."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import Row

from terramosaic.operators import patches
from terramosaic.operators.patches import connected_patches, label_tile, sieve


def brute_patches(grid):
    h, w = len(grid), len(grid[0])
    first, size = {}, {}
    for y in range(h):
        for x in range(w):
            if (y, x) in first:
                continue
            comp, q = [], deque([(y, x)])
            first[(y, x)] = (y, x)
            while q:
                cy, cx = q.popleft()
                comp.append((cy, cx))
                for ny, nx in ((cy + 1, cx), (cy - 1, cx), (cy, cx + 1), (cy, cx - 1)):
                    if 0 <= ny < h and 0 <= nx < w and (ny, nx) not in first and grid[ny][nx] == grid[cy][cx]:
                        first[(ny, nx)] = (y, x)
                        q.append((ny, nx))
            for p in comp:
                size[p] = len(comp)
    return first, size


def brute_sieve(grid, min_size=10):
    first, size = brute_patches(grid)
    h, w = len(grid), len(grid[0])
    patches = {}
    for p, f in first.items():
        patches.setdefault(f, []).append(p)
    target = {}
    for f, pix in patches.items():
        if len(pix) >= min_size:
            continue
        nbs = set()
        for (y, x) in pix:
            for ny, nx in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if 0 <= ny < h and 0 <= nx < w and first[(ny, nx)] != f:
                    nbs.add(first[(ny, nx)])
        if nbs:
            target[f] = min(nbs, key=lambda q: (-len(patches[q]), q))
    final = {}
    for f in patches:
        cur, seen = f, set()
        while cur in target and cur not in seen:
            seen.add(cur)
            cur = target[cur]
        final[f] = grid[cur[0]][cur[1]] if len(patches[cur]) >= min_size else grid[f[0]][f[1]]
    return {(y, x): final[first[(y, x)]] for y in range(h) for x in range(w)}


def raster(seed, h=17, w=13, classes=3):
    rnd = random.Random(seed)
    grid = [[rnd.randrange(classes) for _ in range(w)] for _ in range(h)]
    for _ in range(3):  # smooth so patches of several sizes appear
        grid = [[grid[y][x] if rnd.random() < 0.6 else grid[max(0, y - 1)][x] for x in range(w)] for y in range(h)]
    return grid


def frame(spark, grids):
    return spark.createDataFrame([Row(chip_id=c, y=y, x=x, class_id=v) for c, g in grids.items()
                                  for y, row in enumerate(g) for x, v in enumerate(row)])


@pytest.mark.parametrize("tile", [3, 5, 256])
def test_connected_patches_match_bfs(spark, tile):
    grids = {"a": raster(1), "b": raster(2, classes=2)}
    got = {(r["chip_id"], r["y"], r["x"]): r for r in connected_patches(frame(spark, grids), tile).collect()}
    for chip, g in grids.items():
        first, size = brute_patches(g)
        for (y, x), f in first.items():
            r = got[(chip, y, x)]
            assert (r["patch_y"], r["patch_x"], r["size"]) == (f[0], f[1], size[(y, x)])


def test_label_tile_handles_holes_in_the_grid():
    import pandas as pd
    pdf = pd.DataFrame({"chip_id": ["c"] * 3, "y": [0, 0, 2], "x": [0, 1, 1], "class_id": [1, 1, 1]})
    out = label_tile(pdf)
    assert out["local"].tolist()[:2] == [0, 0] and out["local"].tolist()[2] == (2 << 32) + 1


@pytest.mark.parametrize("seed", [3, 4])
def test_sieve_matches_reference_rule(spark, seed):
    grids = {"a": raster(seed, classes=4), "b": [[0] * 4 for _ in range(2)]}   # b: one small patch, no neighbour
    got = {(r["chip_id"], r["y"], r["x"]): r["class_id"]
           for r in sieve(connected_patches(frame(spark, grids), 4)).collect()}
    for chip, g in grids.items():
        for (y, x), v in brute_sieve(g).items():
            assert got[(chip, y, x)] == v, (chip, y, x)


def test_sieve_stops_when_only_circles_are_left(spark, monkeypatch):
    """300 chips of two small patches that point at each other, and one whose chain of small patches ends at a large one."""
    written = []
    monkeypatch.setattr(patches, "_materialize", lambda df, name, write=patches._materialize: written.append(name) or write(df, name))
    grids = {f"c{i}": [[1, 2]] for i in range(300)} | {"chain": [[3] + [1] * 2 + [2] * 3 + [3] * 4 + [1] * 12]}
    got = {(r["chip_id"], r["y"], r["x"]): r["class_id"] for r in sieve(connected_patches(frame(spark, grids))).collect()}
    assert got == {(chip, y, x): v for chip, g in grids.items() for (y, x), v in brute_sieve(g).items()}
    assert written.count("sieve-ptr") <= 5   # the pointers, two jumps along the chain, one without a change, and one to spare


def test_sieve_job_matches_brute_force_on_scores(spark, sf001):
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from terramosaic.plans.maps import run_sieve_small_patches
    scores = pq.read_table(os.path.join(sf001, "pixel_scores.parquet")).to_pylist()
    grids = {}
    for r in scores:
        grids.setdefault(r["chip_id"], {})[(r["y"], r["x"])] = int(np.argmax(r["logits"]))
    expected = {}
    for chip, cells in grids.items():
        h = max(y for y, _ in cells) + 1
        w = max(x for _, x in cells) + 1
        assert len(cells) == h * w  # scored chips are dense
        grid = [[cells[(y, x)] for x in range(w)] for y in range(h)]
        expected.update({(chip, y, x): v for (y, x), v in brute_sieve(grid).items()})
    assert any(v != grids[c][(y, x)] for (c, y, x), v in expected.items())  # the sieve has specks to remove
    got = {(r["chip_id"], r["y"], r["x"]): r["class_id"] for r in run_sieve_small_patches(spark, sf001).collect()}
    assert got == expected


def test_class_map_has_one_file_for_each_block_of_a_chip(spark, sf001, tmp_path):
    from terramosaic.plans.maps import write_class_map
    from terramosaic.sources import tables as S
    made_up = spark.range(6000).selectExpr("concat('chip', id % 6) AS chip_id", "int(id / 6) AS y", "0 AS x", "int(id % 10) AS class_id")
    written = write_class_map(made_up.repartition(8), S.read_chips(spark, sf001), S.read_classes(spark, sf001), str(tmp_path), tile=500)
    assert written.count() == 6000
    assert all(1 <= len(list((tmp_path / f"class_map/chip_id=chip{i}").glob("*.parquet"))) <= 2 for i in range(6))
