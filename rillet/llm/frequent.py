"""The most frequent keys of a counted table, without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of `counts` (key, n) whose n is high enough that at most
    `limit` rows have it. Counts within a few percent of each other stay or go
    together. `counts` is read twice, so it should be a written table."""
    step = F.floor(F.log2("n") * 16)
    left, lowest = limit, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    return counts.where(step >= lowest) if lowest is not None else counts.limit(0)
