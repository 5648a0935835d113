"""Running totals over large groups without sorting a group in one task.

Rows are ordered by a hash of their id. Hash ranges cut every group into
cells, about as many as a cell has rows, so that both the table of cell totals
and each cell stay small even if one group holds most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_start(rows: DataFrame, group: str, value: Column, ids: list[str], name: str = "start") -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the same `group` (a
    column without nulls) that come earlier by hash of `ids`, then by `ids`.
    With a value of 1 this numbers each group's rows from 0."""
    bits = (max(rows.count(), 1).bit_length() + 1) // 2
    rows = rows.withColumn("_hash", F.xxhash64(*ids)).withColumn("_value", value.cast("long"))
    rows = rows.withColumn("_cell", F.shiftright("_hash", 64 - bits))
    before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_cell"))
        .agg(F.sum("_value").alias("_total"))
        .select("_group", "_cell", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
        .withColumnRenamed("_cell", "_range")
    )
    joined = rows.join(totals, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_range")))
    earlier = Window.partitionBy("_group", "_range").orderBy("_hash", *ids).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_base") + F.coalesce(F.sum("_value").over(earlier), F.lit(0))
    return joined.withColumn(name, start).drop("_hash", "_value", "_cell", "_group", "_range", "_base")
