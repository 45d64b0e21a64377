"""Image patches: which pixels they need, and that series are dealt to their windows without a join."""

from __future__ import annotations

from terramosaic.operators.image_patches import labelled_window_pixels, training_patches


def test_only_pixels_of_labelled_windows_are_needed(spark):
    chips = spark.createDataFrame([("A", 20, 20), ("B", 20, 20)], "chip_id string, h int, w int")
    labels = spark.createDataFrame([("A", 0, 5, 3), ("A", 19, 19, 2), ("B", 4, 4, 0)], "chip_id string, y int, x int, class_dn int")
    found = {tuple(r) for r in labelled_window_pixels(labels, chips).collect()}
    starts = [(y, x) for y in (0, 4, 8, 12) for x in (0, 4, 8, 12)]
    kept = [(y, x) for y, x in starts for ly, lx in ((0, 5), (19, 19)) if y <= ly < y + 8 and x <= lx < x + 8]
    assert found == {("A", y + i, x + j) for y, x in kept for i in range(8) for j in range(8)}
    series = spark.createDataFrame([("A", 1, 1, [[7] * 10] * 13), ("B", 4, 4, [[7] * 10] * 13)], "chip_id string, y int, x int, series array<array<int>>")
    patches = training_patches(series, labels, chips)
    assert "LeftSemi" not in patches._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.chip_id, r.y0, r.x0) for r in patches.collect()) == sorted(("A", y, x) for y, x in kept)
