"""Running totals within groups of any size, computed without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage

BLOCKS = 1024


def with_offset(rows: DataFrame, group: list[str], weight: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows that come earlier in the row's group.

    ``order`` must tell the rows of a group apart.  A group is dealt into ``BLOCKS`` blocks by a hash of
    those columns; totals are summed per block, and only the block totals are run through in group order,
    so a group holding a third of all rows is still spread over all tasks.  With a weight of 1 the result
    is a gapless row number from 0.
    """
    dealt = rows.withColumns({"_weight": weight.cast("long"),
                              "_block": F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int")})
    keys = [*group, "_block"]
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
              .select(*keys, F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_start")))
    return (dealt.join(starts, keys)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_weight").over(earlier_rows), F.lit(0)))
            .drop("_weight", "_block", "_start"))


def with_position(rows: DataFrame, group: list[str], order: list[Column], name: str, stage_name: str) -> DataFrame:
    """Add ``name``: the row's place in its group by ``order``, from 0; ties get places of their own.

    Rows are dealt into ranges of (group, order) and written, so a large group is spread over many ranges.  Only
    the ranges' row counts are added up along a group.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    dealt = Stage(ranged, stage_name).rows
    keys = [*group, "_range"]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return dealt.join(starts, keys).withColumn(name, F.col("_start") + within).drop("_range", "_start")
