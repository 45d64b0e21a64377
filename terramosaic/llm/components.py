"""Connected components of a link table, by hooking nodes to their smallest neighbour and contracting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``): the smallest node it can reach.

    Each round hooks every node to the smallest of itself and its neighbours, then replaces both ends of each
    link by what they hooked to, until no link is left.  Minima are combined before each shuffle and looked up
    by joins, so a node with very many links doesn't gather them in one task.  Rounds are written to the
    shared checkpoint folder, which cuts the lineage.
    """
    left = Stage(links.where("a <> b").distinct(), "links")
    roots = None
    while True:
        both = left.rows.union(left.rows.select("b", "a")).toDF("node", "other")
        hooks = Stage(both.groupBy("node").agg(F.min("other").alias("other"))
                      .select("node", F.least("node", "other").alias("parent")), "hooks")
        if roots is None:
            roots = Stage(hooks.rows.withColumnRenamed("parent", "root"), "roots")
        else:
            moved = roots.rows.join(hooks.rows.toDF("root", "parent"), "root", "left")
            older, roots = roots, Stage(moved.select("node", F.coalesce("parent", "root").alias("root")), "roots")
            older.drop()
        ends = (left.rows.join(hooks.rows.toDF("a", "pa"), "a").join(hooks.rows.toDF("b", "pb"), "b")
                .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        older, left = left, Stage(ends, "links")
        older.drop()
        hooks.drop()
        if left.rows.isEmpty():
            left.drop()
            return roots.rows
