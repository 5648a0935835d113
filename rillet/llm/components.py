"""Connected components of a large graph by alternating star operations
(Kiveris et al., 2014), each a few aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back: it is
    computed once, and a lost executor loses none of it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(pairs: DataFrame, and_self: bool) -> DataFrame:
    """Link the neighbours `b` of each `a` to the smallest of a and them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = pairs.join(least, "a")
    if not and_self:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.withColumnRenamed("low", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, root` for each node of `edges` (a, b: BIGINT) that is not the
    smallest of its component; `root` is the smallest."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = saved(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, False).where("a != b").distinct()
        small = _to_smallest(large, True).where("a != b").distinct()
        edges = saved(small, "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
