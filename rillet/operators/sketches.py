"""Bounded-memory estimates: distinct counts, per-key counts, hot keys.

* Distinct counts use HyperLogLog++ (`approx_count_distinct`); its registers
  merge by maximum, so the estimate does not depend on partitioning.
* Per-key counts use a count-min sketch built with plain aggregations: each
  row adds one to `depth` cells chosen by seeded hashes, the cells are summed
  with map-side combining, and a key's estimate is the smallest of its cells.
  The sketch has depth x width cells whatever the data size, so every task
  gets it as one array, and the estimate never under-counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1 percent keeps
# a 5 percent error bound at five standard deviations (16k registers).
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, col: str | Column, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated number of distinct non-null values of `col`."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.approx_count_distinct(c, rsd).cast("long").alias(out))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) so that an estimate exceeds the true count by more than
    eps * N with probability at most delta."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / eps))


def _cell(row: Column, key: Column, width: int) -> Column:
    return F.pmod(F.xxhash64(row, key), F.lit(width)).cast("int")


def count_min_sketch(df: DataFrame, key_col: str, eps: float, delta: float) -> DataFrame:
    """Sketch cells `_row, _cell, _n` over non-null keys of `df`."""
    depth, width = count_min_shape(eps, delta)
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    exploded = df.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("_key"), row)
    cells = exploded.select("_row", _cell(F.col("_row"), F.col("_key"), width).alias("_cell"))
    return cells.groupBy("_row", "_cell").agg(F.count(F.lit(1)).alias("_n"))


def approx_key_counts(
    df: DataFrame, key_col: str = "value", out_key: str = "word", eps: float = 0.0005, delta: float = 0.001
) -> DataFrame:
    """Per-key count estimates `word, count` from a count-min sketch.

    count >= true count always, and count <= true count + eps * N for each
    key with probability 1 - delta. Only the sketch carries counts; the keys
    themselves are listed once each to report them.
    """
    depth, width = count_min_shape(eps, delta)
    sketch = count_min_sketch(df, key_col, eps, delta)
    # depth * width numbers regardless of the input size, in cell order.
    cells = df.sparkSession.range(depth * width).select(
        F.floor(F.col("id") / width).cast("int").alias("_row"), (F.col("id") % width).cast("int").alias("_cell")
    )
    filled = cells.join(sketch, ["_row", "_cell"], "left").select("_row", "_cell", F.coalesce("_n", F.lit(0)).alias("_n"))
    table = filled.agg(F.array_sort(F.collect_list(F.struct("_row", "_cell", "_n"))).alias("s")).select("s._n").scalar()
    keys = df.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias(out_key)).distinct()
    found = [F.get(table, _cell(F.lit(row), F.col(out_key), width) + row * width) for row in range(depth)]
    return keys.select(out_key, F.least(*found).alias("count") if depth > 1 else found[0].alias("count"))


def heavy_hitters(
    messages: DataFrame, key_col: str = "value", out_key: str = "word", share: float = 0.01
) -> DataFrame:
    """Keys carrying at least `share` of all rows: `word, count, share`.

    Counts are exact, from a partially aggregated count per key; the total is
    a scalar aggregate over the same input.
    """
    total = messages.agg(F.count(F.lit(1))).scalar()
    counts = messages.groupBy(F.col(key_col).alias(out_key)).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share) * total).withColumn(
        "share", F.col("count") / total
    )
