"""Numbering, counting and deduplicating streams.

* `numbering_sink`: numbers the rows of each key, continuing across
  micro-batches and restarts. A micro-batch is numbered like a batch table, so a
  hot key is spread over many tasks; each batch also writes the last numbers of
  its own keys, and later ones look up only the keys they hold.
* `changes_sink`: keeps the rows that a stream in update mode has changed, each
  micro-batch in proportion to its own size. `read_newest` returns the table.
* `read_counts`: counts straight from the checkpoint of a stopped query.
* `distinct_stream`: each (part_id, msg_offset) passed once for all time.
  Without a watermark the seen keys stay in the state store (use RocksDB).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.sources.changes import WRITE_NO, newest
from rillet.sources.topics import MESSAGE_KEY
from rillet.streaming.commits import BatchLog


def distinct_stream(sdf: DataFrame) -> DataFrame:
    return sdf.dropDuplicates(MESSAGE_KEY)


def numbering_sink(out: str, rank: Callable[[DataFrame], DataFrame], key: str, number: str):
    """A `foreachBatch` sink that writes `part_id, msg_offset, key, number`
    under `out` (read with `BatchLog(spark, out).read("rows")`).

    `rank` adds `number`, counted from 1 within each `key` (a STRING) of one
    micro-batch.
    """
    kind = T.StructType().add(key, "string").add(number, "long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchLog(spark, out)
        place = log.place(batch_id, batch)
        if place is None:
            return
        held = log.unseen(batch, "rows").persist()
        same_key = F.col(key).eqNullSafe(F.col("_key"))
        before = log.read("last", schema=kind).join(held.select(F.col(key).alias("_key")).distinct(), same_key, "left_semi")
        before = before.groupBy(F.col(key).alias("_key")).agg(F.max(number).alias("_before"))
        total = (F.col(number) + F.coalesce("_before", F.lit(0))).alias(number)
        rows = log.batch_dir("rows", place)
        rank(held).join(before, same_key, "left").select(*MESSAGE_KEY, key, total).write.mode("overwrite").parquet(rows)
        last = spark.read.parquet(rows).groupBy(key).agg(F.max(number).alias(number))
        last.write.mode("overwrite").parquet(log.batch_dir("last", place))
        log.publish(place, {})
        held.unpersist()

    return sink


def changes_sink(out: str, rows: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A `foreachBatch` sink for a stream in update mode: keeps `rows` of each
    micro-batch, at most one per key."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch.sparkSession, out)
        place = log.place(batch_id, batch)
        if place is not None:
            changed = rows(batch).withColumn(WRITE_NO, F.lit(place).cast("bigint"))
            changed.write.mode("overwrite").parquet(log.batch_dir("changes", place))
            log.publish(place, {})

    return sink


def read_newest(spark: SparkSession, out: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """What `changes_sink` has kept under `out`: the newest row of each key."""
    stored = T.StructType([*schema.fields, T.StructField(WRITE_NO, T.LongType())])
    return newest(BatchLog(spark, out).read("changes", schema=stored), keys)


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts per key that a stopped query with one `groupBy(key).count()`
    keeps in its checkpoint: the key and `count`."""
    kept = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", kept.first()["operatorId"]).load(checkpoint)
    return state.select("key.*", "value.count")
