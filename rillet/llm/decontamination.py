"""Find benchmark items inside documents by size-partitioned MinHash.

An item of a few dozen shingles and a document of thousands have almost no
Jaccard similarity, whatever the document contains. Items are therefore parted
by size into classes of at most 4, 8, 16, ... shingles. For each class the
document is read in windows of twice that size which overlap by half. A copied
item lies whole in one window and is at least an eighth of it, so one of HASHES
minima almost surely agrees. Each pair that agrees is checked exactly: an item
is found when the document holds at least `threshold` of its distinct shingles.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.shingles import distinct, shingle_rows

HASHES = 64
SMALLEST_CLASS = 4
FILTER_BITS = 20
SEGMENT = 1 << 15
#: Most shingles of items that are sent to the executors at once (8 MB).
BLOCK_SHINGLES = 1_000_000
FOUND = "array<struct<item_id: bigint, containment: double>>"

_random = np.random.default_rng(20)
XOR = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
TIMES = _random.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhash_rows(shingles: np.ndarray) -> np.ndarray:
    """HASHES rows of 32-bit hashes, one column per shingle."""
    return ((shingles >> np.uint64(32)).astype(np.uint32) ^ XOR) * TIMES


class ItemIndex:
    """Items by size class: their minima, and their shingles to check with."""

    def __init__(self, items: list[tuple[int, np.ndarray]], threshold: float):
        self.items, self.threshold = items, threshold
        classes = defaultdict(list)
        for at, (_, shingles) in enumerate(items):
            classes[max(SMALLEST_CLASS, 1 << (len(shingles) - 1).bit_length())].append(at)
        self.classes = []
        for size, members in sorted(classes.items()):
            minima = np.stack([minhash_rows(items[at][1]).min(axis=1) for at in members])
            owners = np.repeat(members, HASHES)
            order = np.argsort(minima.ravel(), kind="stable")
            values = minima.ravel()[order]
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[values >> np.uint32(32 - FILTER_BITS)] = True
            self.classes.append((size, values, owners[order], seen))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a minimum with some window of a text."""
        found: set[int] = set()
        largest = self.classes[-1][0]
        step = max(SEGMENT, largest)
        for i in range(0, len(shingles), step):
            part = shingles[i : i + step + largest]
            size = self.classes[0][0]
            hashes = np.full((HASHES, -(-len(part) // size) * size), np.uint32(0xFFFFFFFF))
            hashes[:, : len(part)] = minhash_rows(part)
            minima = hashes.reshape(HASHES, -1, size).min(axis=2)
            for wanted, values, owners, seen in self.classes:
                while size < wanted:
                    if minima.shape[1] % 2:
                        minima = np.concatenate([minima, np.full((HASHES, 1), np.uint32(0xFFFFFFFF))], axis=1)
                    minima = np.minimum(minima[:, ::2], minima[:, 1::2])
                    size *= 2
                windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
                probes = windows[seen[windows >> np.uint32(32 - FILTER_BITS)]]
                if len(probes):
                    first, last = np.searchsorted(values, probes, "left"), np.searchsorted(values, probes, "right")
                    for a, b in set(zip(first.tolist(), last.tolist(), strict=True)):
                        found.update(owners[a:b].tolist())
        return found

    def search(self, shingles: np.ndarray) -> list[dict]:
        held = None
        found = []
        for at in sorted(self.candidates(shingles)):
            item, wanted = self.items[at]
            held = distinct(shingles) if held is None else held
            place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            share = float((held[place] == wanted).mean())
            if share >= self.threshold:
                found.append({"item_id": item, "containment": share})
        return found


def leaked_items(spark: SparkSession, text: Column, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> Column:
    """The items of `benchmark` (item_id, text) that `text` contains, as an
    array of (item_id, containment); empty for null and empty texts.

    Items without words are never found. One of fewer than `width` words is found
    where it is the whole text, not inside a longer one: so short a phrase also
    stands in texts that have nothing to do with it. The items pass through in blocks of
    at most BLOCK_SHINGLES shingles, or one longer item.
    """

    @F.arrow_udf("binary")
    def item_shingles(texts: pa.Array) -> pa.Array:
        return pa.array([distinct(s).tobytes() for s in shingle_rows(texts, width)], pa.binary())

    blocks, size = [[]], 0
    for item, packed in benchmark.select("item_id", item_shingles("text")).toLocalIterator():
        shingles = np.frombuffer(packed, np.uint64)
        if size and size + len(shingles) > BLOCK_SHINGLES:
            blocks.append([])
            size = 0
        if len(shingles):
            blocks[-1].append((item, shingles))
            size += len(shingles)

    def search(block: list) -> Column:
        index = spark.sparkContext.broadcast(ItemIndex(block, threshold))

        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
            return pa.array([index.value.search(s) for s in shingle_rows(texts, width)], kind)

        return found(text)

    columns = [search(block) for block in blocks if block]
    return F.concat(*columns) if columns else F.array().cast(FOUND)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document contains: `doc_id, item_id,
    containment` (share of the item's five-word shingles, at least 0.8)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = leaked_items(spark, F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))
