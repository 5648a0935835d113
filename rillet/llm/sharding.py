"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: no ring
table, and adding a shard moves only the rows that the new shard takes.
Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.cells import with_start

#: The published generator: key = key * MULTIPLIER + 1 modulo 2**64.
MULTIPLIER = 2862933555777941757
HALF = 0xFFFFFFFF
FIRST_STEPS = 64


def _jump(state: Column, n_shards: int) -> Column:
    """One jump. The 64-bit key is kept as two halves, since a product of
    BIGINTs that overflows is an error in ANSI mode."""
    high, low, at = state["high"], state["low"], state["next"]
    m_high, m_low = MULTIPLIER >> 32, MULTIPLIER & HALF
    upper = F.shiftright(low, 16) * m_low
    lower = low.bitwiseAND(F.lit(0xFFFF)) * m_low + F.shiftleft(upper.bitwiseAND(F.lit(0xFFFF)), 16) + 1
    carried = F.shiftright(lower, 32) + F.shiftright(upper, 16)
    new_high = (carried + low * m_high + high * (m_low - (1 << 32))).bitwiseAND(F.lit(HALF))
    draw = F.shiftright(new_high, 1) + 1
    moved = F.struct(
        new_high.alias("high"),
        lower.bitwiseAND(F.lit(HALF)).alias("low"),
        at.alias("shard"),
        ((at + 1) * (F.lit(float(1 << 31)) / draw)).cast("long").alias("next"),
    )
    return F.when(at < n_shards, moved).otherwise(state)


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard (0 to n_shards - 1) of a BIGINT key; a null key counts as 0.

    A key jumps about ln(n_shards) times. The rare key that is not done after
    FIRST_STEPS jumps gets as many more as there are shards, which is always
    enough.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(HALF)).alias("low"),
        F.lit(0).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )
    step = lambda state, _: _jump(state, n_shards)
    done = F.reduce(F.sequence(F.lit(1), F.lit(min(n_shards, FIRST_STEPS))), start, step)
    if n_shards > FIRST_STEPS:
        rest = lambda s: F.when(s["next"] < n_shards, F.reduce(F.sequence(F.lit(1), F.lit(n_shards)), s, step)).otherwise(s)
        return F.transform(F.array(done), rest)[0]["shard"].cast("int")
    return done["shard"].cast("int")


def with_slots(rows: DataFrame, ids: list[str], shard: str = "shard") -> DataFrame:
    """Add `slot`: each row's place in its shard, from 0 without gaps, in an
    order that looks random but depends on `ids` alone."""
    return with_start(rows, shard, F.lit(1), ids, "slot")


def write_shards(rows: DataFrame, path: str, key: str, n_shards: int, rows_per_file: int = 1_000_000) -> None:
    """Write `rows` under `path`, one folder `shard=N` per shard, each split
    into files of about `rows_per_file` rows."""
    files = max(1, -(-rows.count() // (n_shards * rows_per_file)))
    placed = rows.withColumn("shard", jump_shard(F.col(key), n_shards))
    part = F.pmod(F.xxhash64(key), F.lit(files))
    placed.repartition(n_shards * files, "shard", part).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """All documents dealt to `n_shards` shards by document id.

    `size` is the text's UTF-8 length plus 1 and `text_crc32` its checksum; a
    null text counts as empty. `grown_shard` is the shard that the document
    has once another shard is added. Rows that repeat whole share a shard and
    get slots of their own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(key, n_shards).alias("shard"),
        jump_shard(key, n_shards + 1).alias("grown_shard"),
    )
    return with_slots(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
