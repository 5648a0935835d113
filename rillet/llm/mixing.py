"""Interleave sources at target weights by Pfair scheduling.

Every source is a stream of blocks of equally many characters, by default as many
as a document has on average, so that sources alternate every few documents
whatever the size of the corpus. With integer weights, a round takes as many blocks from each source as its weight, or what
the source has left, so every round starts with no source ahead or behind.
Within a round a source's ideal share grows steadily. A block may start once
that share reaches the blocks before it (its release) and must be placed before
the share passes it (its deadline). Taking the released block with the earliest
deadline keeps each source less than one block from its ideal share throughout.
When a source runs out, the others go on at their weights, so each document is
placed exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.cells import with_start

ROUND_BLOCKS = 100
#: Blocks of a source that one row stands for until they are listed.
LISTED_BLOCKS = 10_000


def round_slots(weights: list[int], counts: list[int]) -> list[tuple[int, int]]:
    """The order of one round's blocks as (source, block) numbers; source i has
    counts[i] blocks, at most weights[i]."""

    def scaled_time(source: int, block: int) -> int:
        """Slots that ideally lie before the block, times its source's weight."""
        return sum(min(c * weights[source], w * block) for w, c in zip(weights, counts, strict=True))

    blocks = []
    for s, (w, n) in enumerate(zip(weights, counts, strict=True)):
        blocks += [(scaled_time(s, b) // w, -(-scaled_time(s, b + 1) // w), s, b) for b in range(n)]
    blocks.sort(reverse=True)
    ready: list[tuple[int, int, int]] = []
    order = []
    while blocks or ready:
        while blocks and blocks[-1][0] <= len(order):
            heapq.heappush(ready, blocks.pop()[1:])
        order.append(heapq.heappop(ready)[1:])
    return order


def _place(round_rows: pd.DataFrame) -> pd.DataFrame:
    """Slots of one round: one row per block, at most the sum of weights."""
    rows = round_rows.sort_values(["source", "block"], ignore_index=True)
    sources = rows.groupby("source", sort=True).agg(weight=("weight", "first"), n=("block", "size"), first=("block", "min"))
    order = round_slots(sources["weight"].tolist(), sources["n"].tolist())
    return pd.DataFrame(
        {
            "source": [sources.index[s] for s, _ in order],
            "block": [int(sources["first"].iloc[s]) + b for s, b in order],
            "round": rows["round"].iloc[0],
            "slot": range(len(order)),
        }
    )


def tempered_weights(totals: DataFrame, power: float) -> DataFrame:
    """Weights of about ROUND_BLOCKS in all, by each source's size to `power`:
    under 1, small sources come earlier than their size alone would have it.
    `totals` has one row per source."""
    share = F.pow(F.col("total"), F.lit(power))
    part = F.round(ROUND_BLOCKS * share / F.sum(share).over(Window.partitionBy()))
    return totals.withColumn("weight", F.greatest(part.cast("int"), F.lit(1)))


def mix_sources(
    docs: DataFrame, weights: dict[str, int] | None = None, power: float = 0.7, block_chars: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The place of every row of `docs` (doc_id, text, source) in the mix:
    `doc_id, source, weight, round, slot, start`, to be read in the order of
    the last three. The columns `keep` of `docs` follow.

    `weights` gives blocks per round; sources that it leaves out get 1. Without
    it, weights follow the sources' sizes. A null source is a source of its
    own, named ''. A document counts as its characters plus 1 and belongs to
    the block in which it starts. Blocks have `block_chars` characters, or the
    mean size of a document if that is None.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        (F.length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        *keep,
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("docs"))
    every = Window.partitionBy()
    mean = F.ceil(F.sum("total").over(every) / F.sum("docs").over(every))
    totals = totals.withColumn("block_chars", mean if block_chars is None else F.lit(block_chars).cast("long"))
    if weights is None:
        totals = tempered_weights(totals, power)
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,int>")
        totals = totals.withColumn("weight", F.greatest(F.coalesce(known[F.col("source")], F.lit(1)), F.lit(1)))
    last = F.floor((F.col("total") - 1) / F.col("block_chars"))
    # There are few sources but many blocks: a fixed number of tasks lists and places them.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.sparkSession.sparkContext.defaultParallelism)
    step = F.lit(LISTED_BLOCKS).cast("long")
    runs = totals.select("source", "weight", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last, step)).alias("first"))
    listed = F.sequence("first", F.least(F.col("first") + step - 1, F.col("last")))
    blocks = runs.repartition(tasks, "source", "first").select("source", "weight", F.explode(listed).alias("block"))
    blocks = blocks.withColumn("round", F.floor(F.col("block") / F.col("weight"))).repartition(tasks, "round")
    slots = blocks.groupBy("round").applyInPandas(_place, "source string, block long, round long, slot int")
    placed = with_start(rows, "source", F.col("size"), ["doc_id", "size"])
    placed = placed.join(totals.select("source", "weight", "block_chars"), "source")
    placed = placed.withColumn("block", F.floor(F.col("start") / F.col("block_chars")))
    return placed.join(slots, ["source", "block"]).select("doc_id", "source", "weight", "round", "slot", "start", *keep)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, their sources mixed at weights that
    follow their sizes to the power 0.7."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
