"""Near copies by an LSH forest (Bawa, Condie and Ganesan, 2005).

Every distinct set of shingles gets one key per tree: eight min-hash values of
a byte each, first to last. The keys of a tree are sorted, so that sets which
agree on a long prefix of values lie next to each other. Neighbours that share
a prefix are candidates; how long it must be depends on the region. Where few
sets share three values, three are enough; where thousands do, more are asked
for. A sketch, one bit each of half of all min-hash values (Li and König,
2010), rules out candidates that only share the prefix. It goes along with the
keys of all trees, so its size decides how much is shuffled.

Candidates are gathered into groups, and a link counts only once the whole sets
of both documents confirm it. Groups larger than a block are compared block by
block with some common members, which joins the many copies of one text in time
proportional to their number; only members left outside the group's largest
component are then compared with all others.

Two sets that are exactly 80 percent similar miss each other with a probability
below 1e-6 where three values are asked for, and 1e-4 where six are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components, saved
from rillet.llm.jaccard_join import set_digest, texts_of
from rillet.llm.shingles import distinct, shingle_rows

TREES = 32
DEPTH = 8
#: Values that candidates share at least, and the size of a region from which
#: on they must share more.
LEAST_DEPTH = 3
REGION = 512
#: Rows of all trees that one task sorts.
TASK_ROWS = 250_000
#: Of the 128 bits of a sketch, so many differ at most between candidates. Sets of
#: 80 percent similarity fail this with a probability of 1e-6.
MOST_DIFFERENT = 31
#: A block of a group holds about so many shingles and documents, and so many
#: members of a large group are in each of its blocks.
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 1000
COMMON_MEMBERS = 50

FACTORS = np.random.default_rng(11).integers(0, 2**32, (TREES * DEPTH, 1), np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """A byte for each hash function: the low bits of its smallest value over
    a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(least, (FACTORS * values[i : i + 4096]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def _signed_sets(width: int):
    kind = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("signature", pa.binary())])

    @F.arrow_udf("struct<n: bigint, node: bigint, signature: binary>")
    def signed(texts: pa.Array) -> pa.Array:
        sets = [distinct(s) for s in shingle_rows(texts, width)]
        return pa.array([{"n": len(s), "node": set_digest(s), "signature": signature(s).tobytes() if len(s) else None} for s in sets], kind)

    return signed


def sketches(signatures: np.ndarray) -> np.ndarray:
    """For each row of signatures the lowest bits of the second half of each
    tree's values, as two numbers."""
    bits = signatures.reshape(-1, TREES, DEPTH)[:, :, DEPTH // 2 :] & 1
    return np.packbits(bits.reshape(-1, TREES * DEPTH // 2), axis=1).view(np.uint64)


def shared_values(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, how many leading bytes it shares with the
    one before it (0 for the first)."""
    differ = keys[1:] ^ keys[:-1]
    shared = np.zeros(len(keys), np.int64)
    for depth in range(1, DEPTH + 1):
        shared[1:] += (differ >> np.uint64(64 - 8 * depth)) == 0
    return shared


def regions(keys: np.ndarray) -> np.ndarray:
    """A region number for each of the sorted keys. Members of a region share
    `LEAST_DEPTH` values, or as many more as it takes to have at most `REGION`
    members; only sets that share all values form larger ones."""
    shared = shared_values(keys)
    starts = shared < LEAST_DEPTH
    starts[:1] = True
    for depth in range(LEAST_DEPTH + 1, DEPTH + 1):
        first = np.flatnonzero(starts)
        size = np.diff(first, append=len(keys))
        starts |= np.repeat(size > REGION, size) & (shared < depth)
    return np.cumsum(starts)


def neighbour_links(region: np.ndarray, n: np.ndarray, sketch: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all neighbours of each region whose sizes and sketches
    allow `percent` similarity: first next to each other, then ever further
    apart, until a region is joined or every pair has been looked at."""
    root = np.arange(len(region))
    links = []
    last = np.searchsorted(region, region, side="right")
    rows = np.flatnonzero(last - root > 1)
    apart = 1
    while len(rows):
        other = rows + apart
        open_ = root[rows] != root[other]
        a, b = rows[open_], other[open_]
        near = np.minimum(n[a], n[b]) * 100 >= percent * np.maximum(n[a], n[b])
        a, b = a[near], b[near]
        near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1) <= MOST_DIFFERENT
        for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
            while root[i] != i:
                i = int(root[i])
            while root[j] != j:
                j = int(root[j])
            if i != j:
                root[max(i, j)] = min(i, j)
                links.append((i, j))
        while near.any() and (root[root] != root).any():
            root = root[root]
        apart += 1
        rows = rows[last[rows] - rows > apart]
        if len(rows) and apart & (apart - 1) == 0:
            whole = np.ones(region[-1] + 1, bool)
            whole[region[root != root[np.searchsorted(region, region)]]] = False
            rows = rows[~whole[region[rows]]]
    return links


def candidate_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links `a, b` that join the nodes (node, n, signature) which may be
    similar. Where the sorted order of a tree is cut between two tasks, that
    tree alone misses the links across the cut."""

    @F.arrow_udf("struct<keys: array<bigint>, low: bigint, high: bigint>")
    def keys(signatures: pa.Array) -> pa.Array:
        bytes_ = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, len(FACTORS))
        found = bytes_.view(">u8").astype(np.uint64) ^ np.uint64(1 << 63)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * TREES, pa.int32()), pa.array(found.view(np.int64).ravel()))
        return pa.StructArray.from_arrays([lists, *map(pa.array, sketches(bytes_).view(np.int64).T)], ["keys", "low", "high"])

    def links(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        tree, key, node, n = (rows[c].to_numpy() for c in ("tree", "key", "node", "n"))
        sketch = np.stack([rows["low"].to_numpy(), rows["high"].to_numpy()], axis=1).view(np.uint64)
        for own in np.unique(tree):
            a, b = np.searchsorted(tree, [own, own + 1])
            found = neighbour_links(regions(key[a:b].view(np.uint64) ^ np.uint64(1 << 63)), n[a:b], sketch[a:b], percent)
            pairs = node[a:b][np.array(found, np.int64).reshape(-1, 2)]
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rows = nodes.select("n", "node", keys("signature").alias("found")).select("n", F.posexplode("found.keys").alias("tree", "key"), "node", "found.low", "found.high")
    tasks = nodes.count() * TREES // TASK_ROWS + 1
    ordered = rows.repartitionByRange(tasks, "tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    return ordered.mapInArrow(links, "a long, b long")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar to which: a symmetric boolean matrix."""
    n = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), n)
    shared = count[column] > 1
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, [first, first + 1024])
        part = np.zeros((len(sets), 1024), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        both += (part @ part.T).astype(np.int64)
    return both * (100 + percent) >= percent * (n[:, None] + n)


def confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links `a, b` that join the similar nodes of each part. `members` holds
    `pack, part, root, node, text`; rows of one pack and part meet in a task,
    and those with the same root are compared."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["root", "node"]).sort_values("root", ignore_index=True)
        sets = [distinct(s) for s in shingle_rows(pa.array(block["text"], pa.large_string()), width)]
        nodes, found = block["node"].to_numpy(), []
        for rows in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block["root"])) + 1):
            if len(rows) < 2:
                continue
            linked = similar([sets[i] for i in rows], percent)
            low, before = np.arange(len(rows)), None
            while (low != before).any():
                before, low = low, np.minimum(low, np.where(linked, low, len(rows)).min(axis=1))
            joined = low != np.arange(len(rows))
            found.append(np.stack([nodes[rows[joined]], nodes[rows[low[joined]]]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return members.groupBy("pack", "part").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): `doc_id, n_shingles, component_id, kept`.

    Two rows link when the Jaccard similarity of their sets of `width`-word
    shingles is at least `percent` (80 or more) in a hundred. `component_id` is
    the smallest doc_id that links lead to, the row's own included, and `kept`
    marks the row that has it. A null text or one without words has no shingles
    and links with nothing. Rows that repeat link with each other, and if their
    id repeats too, all are `kept`. A null doc_id is never the smallest; a
    component of such rows alone has a null id, and all of them are `kept`.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = saved(docs.select("doc_id", "row", _signed_sets(width)("text").alias("set")).select("doc_id", "row", "set.*"), "signatures")
    nodes = rows.where("n > 0").groupBy("node", "n")
    nodes = saved(nodes.agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.any_value("signature").alias("signature")), "shingle-sets")
    groups = connected_components(candidate_links(nodes, percent))
    groups = groups.unionByName(groups.select("root").distinct().select(F.col("root").alias("node"), "root"))
    members = saved(nodes.select("node", "n", "row").join(groups, "node"), "candidates")
    joined = connected_components(_group_links(docs, members, width, percent))
    nodes = nodes.select("node", "doc_id").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return (
        rows.join(nodes.join(first, "root").select("node", "component_id"), "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _with_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """`members` with the text of the row that each names."""
    return texts_of(docs.select(F.col("row").alias("doc_id"), "text"), members.withColumnRenamed("row", "doc_id"))


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """How many blocks each group's members need."""
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCS)).cast("int")
    return members.groupBy("root").agg(blocks.alias(name), F.count(F.lit(1)).alias(f"in_{name}"))


def _group_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links that join each group's similar members."""
    members = members.join(_blocks(members, "blocks"), "root")
    packs = (members.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    common = F.pmod(F.xxhash64("node", F.lit(1)), "in_blocks") < COMMON_MEMBERS
    parts = _with_texts(docs, members).select(
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(packs))).alias("pack"),
        F.explode(F.when(common, every).otherwise(F.array(own))).alias("part"),
        "root",
        "node",
        "text",
    )
    links = saved(confirmed_links(parts, width, percent), "confirmed")
    large = saved(members.where("blocks > 1"), "large-groups")
    if large.isEmpty():
        return links
    joined = connected_components(links).select("node", F.col("root").alias("joined"))
    joined = large.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    largest = joined.groupBy("root", "joined").count().groupBy("root").agg(F.max_by("joined", F.struct("count", "joined")).alias("largest"))
    outside = saved(joined.join(largest, "root").where("joined != largest").select(large.columns), "outside")
    if outside.isEmpty():
        return links
    strips = _blocks(outside, "strips")
    cell = lambda strip, block: (strip * F.col("blocks") + block).cast("int")
    strip = F.pmod(F.xxhash64("node", F.lit(2)), "strips")
    columns = F.transform(F.sequence(F.lit(0), F.col("strips") - 1), lambda i: cell(i, own))
    rows = F.transform(every, lambda i: cell(strip, i))
    cells = lambda df, parts: df.join(strips, "root").select("root", "node", "row", F.explode(parts).alias("part"))
    again = _with_texts(docs, cells(large, columns).unionByName(cells(outside, rows)))
    return links.unionByName(confirmed_links(again.withColumn("pack", F.col("root")), width, percent))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies among all documents, by two-word shingles and a Jaccard
    similarity of at least 0.8, and the one document of each to keep."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), 2, 80)
