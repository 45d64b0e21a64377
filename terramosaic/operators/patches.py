"""Connected same-class patches of a class raster and the sieve filter that removes small ones.

Connected components (4-connectivity, equal class, within one chip) are found
in two phases:

1. **Tiles.**  Pixels are grouped into ``tile x tile`` blocks of a chip; each
   block (a bounded group, whatever the chip size) is labelled with a
   union-find in ``applyInPandas``.  A tile-local component is named by its
   first pixel in (y, x) order, packed into one long ``y << 32 | x``.
2. **Borders.**  Pixels on a tile's bottom row / right column are joined to
   their neighbour across the border; equal classes give an edge between two
   tile-local components.  Minimum-label propagation with pointer jumping over
   that (much smaller) graph runs as a DataFrame loop; each round is written
   to the shared checkpoint folder to cut lineage.

The minimum over the merged tile-local names is the global first pixel of the
patch, so ``patch_y`` / ``patch_x`` fall out of the label directly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import SIEVE_MIN_PIXELS
from ..session import work_path

_SHIFT = 32
_LOW = (1 << _SHIFT) - 1

TILE_OUT = T.StructType([
    T.StructField("chip_id", T.StringType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("local", T.LongType()),
])


def pack(y, x):
    """Pixel (y, x) -> sortable long key (order equals (y, x) lexicographic order for y, x >= 0)."""
    return F.shiftleft(y.cast("long"), _SHIFT) + x.cast("long")


def unpack_y(key):
    return F.shiftright(key, _SHIFT).cast("int")


def unpack_x(key):
    return key.bitwiseAND(F.lit(_LOW)).cast("int")


def label_tile(pdf: pd.DataFrame) -> pd.DataFrame:
    """Union-find of one tile's pixels; ``local`` = packed first pixel of each component."""
    if pdf.empty:
        return pdf.assign(local=pd.Series(dtype="int64"))[["chip_id", "y", "x", "class_id", "local"]]
    ys = pdf["y"].to_numpy(np.int64)
    xs = pdf["x"].to_numpy(np.int64)
    cls = pdf["class_id"].to_numpy(np.int64)
    y0, x0 = int(ys.min()), int(xs.min())
    hh, ww = int(ys.max()) - y0 + 1, int(xs.max()) - x0 + 1
    index = np.full((hh, ww), -1, dtype=np.int64)
    index[ys - y0, xs - x0] = np.arange(len(ys))
    parent = list(range(len(ys)))

    def find(i: int) -> int:
        root = i
        while parent[root] != root:
            root = parent[root]
        while parent[i] != root:
            parent[i], i = root, parent[i]
        return root

    def unite(a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            ri, rj = find(i), find(j)
            if ri != rj:
                parent[max(ri, rj)] = min(ri, rj)

    # Horizontal and vertical neighbour pairs with equal class, found with array slicing.
    for a, b in ((index[:, :-1], index[:, 1:]), (index[:-1, :], index[1:, :])):
        a, b = a.ravel(), b.ravel()
        ok = (a >= 0) & (b >= 0)
        a, b = a[ok], b[ok]
        same = cls[a] == cls[b]
        unite(a[same], b[same])
    roots = np.fromiter((find(i) for i in range(len(ys))), dtype=np.int64, count=len(ys))
    keys = (ys << _SHIFT) + xs
    first = pd.Series(keys).groupby(roots).transform("min").to_numpy(np.int64)
    return pd.DataFrame({"chip_id": pdf["chip_id"].to_numpy(), "y": ys.astype(np.int32),
                         "x": xs.astype(np.int32), "class_id": cls.astype(np.int32), "local": first})


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back (cuts lineage)."""
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def tile_components(pixels: DataFrame, tile: int = 256) -> DataFrame:
    """chip_id, y, x, class_id, local: tile-local component names."""
    tiled = pixels.select("chip_id", "y", "x", "class_id",
                          F.floor(F.col("y") / tile).alias("_ty"), F.floor(F.col("x") / tile).alias("_tx"))
    return (tiled.groupBy("chip_id", "_ty", "_tx")
            .applyInPandas(lambda pdf: label_tile(pdf.drop(columns=["_ty", "_tx"])), TILE_OUT))


def border_edges(local: DataFrame, tile: int) -> DataFrame:
    """Edges (chip_id, a, b) between tile-local components that touch across a tile border.

    Only pixels on the last row (column) of a tile and on the first row
    (column) of the next one take part, so the join shuffles about ``2 / tile``
    of the raster, not all of it.
    """
    edges = None
    for dy, dx, last, first in ((1, 0, F.pmod(F.col("y"), tile) == tile - 1, F.pmod(F.col("y"), tile) == 0),
                                (0, 1, F.pmod(F.col("x"), tile) == tile - 1, F.pmod(F.col("x"), tile) == 0)):
        src = local.where(last).select(
            "chip_id", (F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"),
            F.col("class_id").alias("_c"), F.col("local").alias("a"))
        dst = local.where(first).select("chip_id", "y", "x", F.col("class_id").alias("_c2"),
                                        F.col("local").alias("b"))
        part = (src.join(dst, ["chip_id", "y", "x"], "inner")
                .where((F.col("_c") == F.col("_c2")) & (F.col("a") != F.col("b")))
                .select("chip_id", "a", "b"))
        edges = part if edges is None else edges.unionByName(part)
    both = edges.unionByName(edges.select("chip_id", F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def merge_labels(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (chip_id, a, b): (chip_id, node, label=min node).

    Each round: every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label.  Rounds stop when no label
    changes; every round is materialized.
    """
    labels = edges.select("chip_id", F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = _materialize(labels, "cc-labels")
    while True:
        via_nb = (edges.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "_nl"),
                             ["chip_id", "b"], "inner")
                  .groupBy("chip_id", F.col("a").alias("node")).agg(F.min("_nl").alias("_m")))
        step = (labels.join(via_nb, ["chip_id", "node"], "left")
                .select("chip_id", "node", "label", F.least("label", F.coalesce("_m", "label")).alias("_new")))
        jump = step.join(labels.select("chip_id", F.col("node").alias("_new"), F.col("label").alias("_jl")),
                         ["chip_id", "_new"], "left")
        nxt = jump.select("chip_id", "node", F.least("_new", F.coalesce("_jl", "_new")).alias("label"),
                          (F.least("_new", F.coalesce("_jl", "_new")) != F.col("label")).alias("_changed"))
        nxt = _materialize(nxt, "cc-labels")
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            return labels


def connected_patches(pixels: DataFrame, tile: int = 256) -> DataFrame:
    """chip_id, y, x, class_id, patch (packed first pixel), patch_y, patch_x, size."""
    local = _materialize(tile_components(pixels, tile), "cc-tiles")
    merged = merge_labels(border_edges(local, tile))
    labelled = (local.join(merged.select("chip_id", F.col("node").alias("local"), "label"),
                           ["chip_id", "local"], "left")
                .withColumn("patch", F.coalesce("label", "local")).drop("label", "local"))
    sizes = labelled.groupBy("chip_id", "patch").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, ["chip_id", "patch"], "inner").select(
        "chip_id", "y", "x", "class_id", "patch",
        unpack_y(F.col("patch")).alias("patch_y"), unpack_x(F.col("patch")).alias("patch_x"), "size")


def sieve(patches: DataFrame, min_size: int = SIEVE_MIN_PIXELS) -> DataFrame:
    """Replace every patch under ``min_size`` pixels by the class of its largest 4-adjacent patch.

    Ties between neighbours go to the patch whose first pixel comes first in
    (y, x) order (the smallest packed name).  Sizes are those before any
    change.  When the chosen neighbour is itself small, the class it ends with
    is taken, following the chain; a chain that never reaches a patch of
    ``min_size`` or more keeps its own class.  Output: chip_id, y, x, class_id.
    """
    patches = _materialize(patches, "patches")
    per_patch = patches.groupBy("chip_id", "patch").agg(F.first("class_id").alias("class_id"),
                                                        F.first("size").alias("size"))
    small_px = patches.where(F.col("size") < min_size).select("chip_id", "y", "x", F.col("patch").alias("p"))
    nb = patches.select("chip_id", "y", "x", F.col("patch").alias("q"))
    # The four neighbours of every small-patch pixel, joined to the raster in one pass (one shuffle of it).
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy, dx in ((0, 1), (0, -1), (1, 0), (-1, 0))])
    shifted = small_px.select("chip_id", "y", "x", "p", F.explode(offsets).alias("_d")).select(
        "chip_id", (F.col("y") + F.col("_d.dy")).alias("y"), (F.col("x") + F.col("_d.dx")).alias("x"), "p")
    adj = shifted.join(nb, ["chip_id", "y", "x"], "inner").where(F.col("p") != F.col("q")).select("chip_id", "p", "q")
    adj = adj.distinct().join(per_patch.select("chip_id", F.col("patch").alias("q"), F.col("size").alias("_qs")),
                              ["chip_id", "q"], "inner")
    target = adj.groupBy("chip_id", "p").agg(
        F.min_by(F.col("q"), F.struct(-F.col("_qs"), F.col("q"))).alias("ptr"))
    small = per_patch.where(F.col("size") < min_size).select("chip_id", F.col("patch").alias("p"))
    big = per_patch.where(F.col("size") >= min_size).select(
        "chip_id", F.col("patch").alias("ptr"), F.col("class_id").alias("_final"))
    ptrs = _materialize(small.join(target, ["chip_id", "p"], "inner"), "sieve-ptr")
    before = None
    while True:
        hop = ptrs.join(ptrs.select("chip_id", F.col("p").alias("ptr"), F.col("ptr").alias("_pp")),
                        ["chip_id", "ptr"], "left")
        # A pointer to a small patch jumps to that patch's pointer; pointers to big patches stay.
        nxt = hop.select("chip_id", "p", F.coalesce("_pp", "ptr").alias("ptr"),
                         F.col("_pp").isNotNull().alias("_moved"))
        nxt = _materialize(nxt, "sieve-ptr")
        moved = nxt.where("_moved").count()
        ptrs = nxt.drop("_moved")
        # Jumps double in length.  When no further pointer has reached a big patch, the rest run in circles of small ones.
        if moved in (0, before):
            break
        before = moved
    resolved = ptrs.join(big, ["chip_id", "ptr"], "inner").select("chip_id", F.col("p").alias("patch"), "_final")
    out = patches.join(resolved, ["chip_id", "patch"], "left")
    return out.select("chip_id", "y", "x", F.coalesce("_final", "class_id").cast("int").alias("class_id"))


def class_map_rows(pixels: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach raster value, name and colour to (chip_id, y, x, class_id) pixels."""
    lut = classes.select("class_id", "dn", "name", "rgba")
    return pixels.join(lut, "class_id", "left").select("chip_id", "y", "x", "dn", "name", "rgba")


def mosaic(pixels: DataFrame, chips: DataFrame, epsg: int = 6362, cell: float = 10.0) -> DataFrame:
    """Merge per-chip class maps onto one world grid; the smallest chip_id wins on overlap.

    A class of 0 is a real class: cells are taken by row presence, not value.
    """
    grid = chips.where(F.col("epsg") == epsg).select("chip_id", "transform")
    t = F.col("transform")
    world = pixels.join(grid, "chip_id", "inner").select(
        F.round((t[2] + t[0] * F.col("x")) / cell).cast("long").alias("wx"),
        F.round((t[5] + t[4] * F.col("y")) / cell).cast("long").alias("wy"),
        "chip_id", "class_id")
    return world.groupBy("wx", "wy").agg(
        F.min_by(F.struct("chip_id", "class_id"), F.col("chip_id")).alias("_w")).select(
        "wx", "wy", "_w.chip_id", F.col("_w.class_id").cast("int").alias("class_id"))
