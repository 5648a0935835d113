"""Nearest vectors by a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one
task's matrix product. Vectors are first rounded to int8: the product of the
rounded blocks gives every distance up to a known error, which rules out nearly
all pairs. The distances of the others are computed from the original vectors
in double precision, so the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 1024
#: Products of int8 vectors up to this length are exact in float32.
EXACT_LENGTH = 1024
TILE_QUERIES = 512


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, and the lengths of the rounded rows and of
    what rounding took away."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = np.finfo(float).tiny
    q = np.clip(np.rint(x / scale[:, None]), -127, 127).astype(np.int8)
    near = q * scale[:, None]
    return q, scale, np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def distance_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances of all rows of a and b."""
    (qa, sa, na, ea), (qb, sb, nb, eb) = quantise(a), quantise(b)
    dots = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_LENGTH):
        dots += qa[:, i : i + EXACT_LENGTH].astype(np.float32) @ qb[:, i : i + EXACT_LENGTH].astype(np.float32).T
    dots *= sa[:, None] * sb
    error = na[:, None] * eb + ea[:, None] * (nb + eb)
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    error = 2 * error + 1e-12 * squares
    return squares - 2 * dots - error, squares - 2 * dots + error


def _search(k: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["is_query", "id"])
        asked, rows = block[block["is_query"]], block[~block["is_query"]]
        found = []
        if len(asked) and len(rows):
            ids = rows["id"].to_numpy()
            vectors = np.array(rows["vector"].tolist(), float)
            for i in range(0, len(asked), TILE_QUERIES):
                tile = asked.iloc[i : i + TILE_QUERIES]
                queries = np.array(tile["vector"].tolist(), float)
                low, high = distance_bounds(queries, vectors)
                own = tile["id"].to_numpy()[:, None] == ids
                low[own] = high[own] = np.inf
                limit = np.partition(high, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for query, vector, row, most in zip(tile["id"], queries, low, limit, strict=True):
                    near = np.flatnonzero((row <= most) & (row < np.inf))
                    exact = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                    found += [(query, i, d) for d, i in heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist(), strict=True))]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    return search


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` candidates nearest to each query by Euclidean distance:
    `query_id, rank, id, score`, ties by smaller id.

    Both tables hold `id BIGINT` and `vector ARRAY`; a query's own id is no
    candidate for it. Vectors that are not `usable` are left out, and only
    vectors of equal length are compared. Rows that repeat an id count once.
    """
    ready = lambda df: df.where(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", F.col("vector").cast("array<double>"))
    candidates, queries = ready(candidates), ready(queries)
    n_rows = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    n_asked = max(1, -(-queries.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    rows = candidates.select("id", "vector", F.lit(False).alias("is_query"), length, own(n_rows).alias("row_block"), every(n_asked).alias("query_block"))
    asked = queries.select("id", "vector", F.lit(True).alias("is_query"), length, every(n_rows).alias("row_block"), own(n_asked).alias("query_block"))
    pairs = (
        rows.unionByName(asked)
        .groupBy("length", "row_block", "query_block")
        .applyInPandas(_search(k), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding (ids divisible by
    100) among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
