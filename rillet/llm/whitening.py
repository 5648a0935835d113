"""Whitened embeddings: vectors projected on their leading principal
components and scaled to variance one.

Means and covariance are sums over all distinct vectors, added up per task and
then per row of the matrix. Only the covariance matrix itself, whose size is
that of one vector squared, reaches Spark's driver, where `eigen` finds its
leading components. Every vector is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import saved
from rillet.llm.eigen import leading_eigenpairs

#: Steps per unit of a rounded component.
STEPS = 256
LARGEST = 2.0**16


def rounded(vector: Column) -> Column:
    """Components in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def measurable(vector: Column) -> Column:
    """Neither null nor empty, and every component a number of less than
    `LARGEST`, whose steps can be squared and summed exactly."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all of `vectors` of `products(x)`, a matrix for each block
    `x` of rows. Tasks add up their own blocks; their sums are then added row by
    row, in 32 lanes first."""
    kind = "row bigint, lane int, part array<double>"

    def table(rows, lane: int, parts) -> pa.Table:
        columns = [pa.array(rows, pa.int64()), pa.array([lane] * len(rows), pa.int32()), pa.array(list(parts), pa.list_(pa.float64()))]
        return pa.table(columns, ["row", "lane", "part"])

    def partial(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + products(_matrix(batch["x"]))
        if np.ndim(total):
            yield from table(np.arange(len(total)), TaskContext.get().partitionId() % 32, total).to_batches()

    def added(parts: pa.Table) -> pa.Table:
        return table([parts["row"][0].as_py()], 0, [_matrix(parts["part"].combine_chunks()).sum(axis=0)])

    lanes = vectors.select("x").mapInArrow(partial, kind).groupBy("row", "lane").applyInArrow(added, kind)
    rows = lanes.groupBy("row").applyInArrow(added, kind).collect()
    return np.array([r["part"] for r in sorted(rows, key=lambda r: r["row"])])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Per row of `vectors` (id, vector) and component: `id, component, n,
    deviation, whitened, explained, identity_error`.

    Vectors that are null or empty, or hold a component that is null, not finite
    or beyond 65,536, are dropped, as are those whose length is not the most
    common one (of equally common lengths, the greater). The rest are rounded down to
    steps of 1/256 and fitted on `n` distinct ones, so rows that repeat don't
    count twice. `deviation` is the squared distance from their mean times
    n * n, a whole number. `component` counts from 1 by falling variance;
    `whitened` is the row's distance from the mean along it, in standard
    deviations, and `explained` the component's share of the variance.
    `identity_error` is how far the covariance of the whitened fit list, measured
    on its rows, is from the identity at most. Directions without variance are no
    components: if all vectors are equal, there are no rows.
    """
    usable = saved(vectors.where(measurable(F.col("vector"))).select("id", rounded("vector").alias("x")), "rounded-vectors")
    length = usable.groupBy(F.size("x").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    usable = usable.where(F.size("x") == F.lit(length))
    fit = saved(usable.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = [r["sum"] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()]
    mean = np.array(sums, float) / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = summed(fit, products) / n if n else np.zeros((0, 0))
    values, axes = leading_eigenpairs(covariance, components)
    axes = axes / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ axes).T @ ((x - mean) @ axes)

    error = float(np.abs(summed(fit, whitened_products) / n - np.eye(len(values))).max()) if len(values) else 0.0
    shares = (values / np.trace(covariance)).tolist() if len(values) else []

    @F.arrow_udf("array<double>")
    def whitened(x: pa.Array) -> pa.Array:
        return pa.array(list((_matrix(x) - mean) @ axes), pa.list_(pa.float64()))

    whole = lambda value: (value if isinstance(value, Column) else F.lit(str(value))).cast("decimal(38,0)")
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)
    squares = total(F.transform("x", lambda c: c * c))
    along_mean = total(F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda c, s: c * s))
    deviation = whole(n * n) * whole(squares) - whole(2 * n) * whole(along_mean) + whole(sum(s * s for s in sums))
    rows = usable.select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode(whitened("x")).alias("place", "whitened"))
    return rows.select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all embeddings. A `deviation` too
    large for a BIGINT is null."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
