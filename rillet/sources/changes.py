"""A keyed table kept as the log of its changes, in plain Parquet.

A write appends the rows of the keys that it changes, with its number in the
column `write_no`; nothing stored is read or rewritten for it. Reading takes the
row of each key that was written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources import files

WRITE_NO = "write_no"


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key with the highest `write_no`. A partial `max_by` per
    task keeps keys that change often cheap."""
    rest = [c for c in changes.columns if c not in (*keys, WRITE_NO)]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), WRITE_NO).alias("_row")).select(*keys, "_row.*")


def append(rows: DataFrame, path: str) -> None:
    """Write `rows`, at most one per key, as the next change of the table at
    `path`. One job at a time may do so."""
    spark = rows.sparkSession
    stored = any(name.startswith("part-") for name in files.list_names(spark, path))
    last = spark.read.parquet(path).agg(F.max(WRITE_NO)).first()[0] if stored else None
    number = 0 if last is None else last + 1
    rows.withColumn(WRITE_NO, F.lit(number).cast("bigint")).write.mode("append").parquet(path)
